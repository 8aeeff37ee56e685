"""Jobs that evaluate the forecast quality of the stored predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators import audits, blending, metrics
from barcast.operators.return_statistics import compute_approx_percentiles
from barcast.operators.runs import (
    deduplicate_predictions,
    with_sequence_number,
    fill_null_splits,
)
from barcast.operators.skew import find_large_groups, estimate_partition_count
from barcast.plans.common import load_stored_runs
from barcast.schemas import CROSS_SECTION_KEY
from barcast.sources.inputs import read_input
from barcast.sources.tables import Warehouse

ERROR_PERCENTILES = (50, 90, 95, 99)
# Spark numbers part files with five digits, so at most this many sort correctly by name.
MAX_SORTED_FILES = 100_000


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute squared error and rounded accuracy per run and split."""
    return metrics.compute_forecast_metrics(load_stored_runs(spark, data_dir))


def experiment_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the experiments by their test error across all tickers."""
    return metrics.build_leaderboard(load_stored_runs(spark, data_dir))


def baseline_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run against naive baseline forecasts on its test split."""
    return metrics.compute_baseline_skill(load_stored_runs(spark, data_dir))


def direction_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the directional accuracy of the forecasts per experiment and split."""
    return metrics.compute_direction_hit_rates(load_stored_runs(spark, data_dir))


def lookahead_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lookahead bias: runs whose predictions leak same-row or later returns."""
    return audits.audit_lookahead_bias(load_stored_runs(spark, data_dir))


def degenerate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose model diverged, collapsed to a constant or predicts only one direction."""
    return audits.audit_degenerate_predictions(load_stored_runs(spark, data_dir))


def scatter_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export actual and predicted returns, partitioned by experiment with files in `seq` order."""
    predictions = with_sequence_number(
        deduplicate_predictions(read_input(spark, data_dir, "stored_predictions"))
    )
    num_partitions = min(estimate_partition_count(spark), MAX_SORTED_FILES)
    sort_columns = "experiment", "seq"
    sorted_df = predictions.repartitionByRange(
        num_partitions, *sort_columns
    ).sortWithinPartitions(*sort_columns)
    return (
        Warehouse(spark, out_dir)
        .table("scatter_series")
        .replace(sorted_df, ["experiment"])
    )


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each experiment's scatter plot into a 2D histogram, plottable at any data volume."""
    return metrics.build_density_grid(load_stored_runs(spark, data_dir))


def prediction_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise returns by exact prediction decile, to check that they rise with the forecast."""
    return metrics.compute_prediction_deciles(load_stored_runs(spark, data_dir))


def experiment_pair_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a paired t statistic for each pair of experiments on the same ticker and test days."""
    return metrics.paired_error_test(load_stored_runs(spark, data_dir))


def daily_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's daily cross-sectional rank correlation with actual returns."""
    large_groups = find_large_groups(
        read_input(spark, data_dir, "stored_predictions"), CROSS_SECTION_KEY
    )
    return metrics.daily_rank_correlation(
        load_stored_runs(spark, data_dir), large_groups
    )


def forecast_error_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the absolute forecast error per experiment and split."""
    abs_error = F.abs(F.col("prediction") - F.col("ret"))
    errors = fill_null_splits(load_stored_runs(spark, data_dir)).withColumn(
        "error", abs_error
    )
    return compute_approx_percentiles(
        errors, ["experiment", "split"], "error", ERROR_PERCENTILES
    )


def ensemble_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-ticker experiment weights that minimise the ensemble's training error."""
    return blending.compute_blend_weights(load_stored_runs(spark, data_dir))
