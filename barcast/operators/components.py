"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in the component size, and the number of edges never grows. Every step is an
aggregation and a join, so the edges of a high-degree node are never collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.operators.skew import join_lookup
from barcast.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, parent` rows that map each non-root node to the root of its component.

    The root is the component's minimum node. `edges` has two columns, the endpoints of an
    undirected edge.
    """
    endpoint_columns = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("parent"),
    )
    parent_edges = materialize(
        directed_edges.filter(F.col("node") != F.col("parent")).distinct()
    )
    while not _has_converged(parent_edges):
        parent_edges = materialize(_small_star(_large_star(parent_edges)))
    return parent_edges


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge from its parent to that parent's minimum parent, if it has one."""
    grandparents = _find_min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_lookup(edges, grandparents, ["parent"], "left")
    return joined.select(
        "node", F.coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = join_lookup(edges, _find_min_parents(edges), ["node"])
    return joined.select(child.alias("node"), F.col("least").alias("parent")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.unpivot([], ["node", "parent"], "role", "name")
    node_stats = endpoints.groupBy("name").agg(
        F.bool_or(F.col("role") == "node").alias("has_parent"),
        F.count("*").alias("links"),
    )
    return node_stats.filter(F.col("has_parent") & (F.col("links") > 1)).isEmpty()
