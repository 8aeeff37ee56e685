"""Versioned Parquet tables with atomic commits.

Each write goes to a new folder and is then committed by adding a small manifest that lists the
table's folders. An interrupted job therefore leaves the previous version readable, and a DataFrame
that was read earlier stays valid. Nothing is ever deleted: `Table.unused_folders` lists what a
retention job may remove. A table supports one writer at a time; a write fails if another writer
commits first.
"""

import dataclasses
import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barcast.folders import Folder
from barcast.operators.series import get_latest_per_key
from barcast.scratch import create_scratch_folder
from barcast.session import run_concurrently

MAX_CHANGE_SETS = 16
_DATA_PREFIX = "data-"


@dataclasses.dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version: a base folder and the change sets to apply to it in order."""

    version: int = 0
    schema: dict | None = None
    partition_by: Sequence[str] = ()
    base: str | None = None
    changes: Sequence[str] = ()
    keys: Sequence[str] = ()
    precedence: Sequence[str] = ()
    labels: Sequence[str] = ()


class Table:
    """A versioned, merge-on-read Parquet table.

    Each write takes an optional `label` as an idempotency key, such as the name of a delivery or a
    job run. A write whose label is already committed is skipped, so a restarted job resumes where
    it stopped.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._has_version(1)

    @property
    def version(self) -> int:
        """The current version number, incremented by every commit; 0 before the first."""
        return self._manifest().version

    def read(self) -> DataFrame:
        """Read the current snapshot. Base rows that no upsert affects skip deduplication."""
        manifest = self._manifest()
        if not manifest.version:
            raise FileNotFoundError(f"No table at {self.path}")
        base_df = self._scan(manifest, manifest.base)
        if not manifest.changes:
            return base_df
        changes_df = self._scan_changes(manifest)
        keys = list(manifest.keys)
        if not keys:
            return base_df.unionByName(changes_df)
        unchanged_df = base_df.join(changes_df, keys, "left_anti")
        if manifest.precedence:
            matched_df = base_df.join(changes_df, keys, "left_semi")
            latest_df = get_latest_per_key(
                changes_df.unionByName(matched_df), keys, manifest.precedence
            )
        else:
            latest_df = self._net_changes(manifest)
        return unchanged_df.unionByName(latest_df).select(base_df.columns)

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        label: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with `rows` and return the stored table."""
        manifest = self._manifest()
        if label not in manifest.labels:
            new_manifest = _Manifest(
                version=manifest.version,
                schema=rows.schema.jsonValue(),
                partition_by=partition_by,
                base=self._write(rows, partition_by),
                labels=manifest.labels,
            )
            self._commit(new_manifest, label)
        return self.read()

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append `rows` to the table."""
        self.upsert(rows, keys=(), label=label)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        label: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Insert `rows`, replacing existing rows with the same keys. Only `rows` are written.

        Keys in `rows` must be unique and non-null. With `precedence`, the row with the highest
        values in those columns is kept, regardless of write order. `partition_by` applies only if
        the table is new.
        """
        manifest = self._manifest()
        if label in manifest.labels:
            return
        if not manifest.version:
            self.replace(rows, partition_by, label)
            return
        keyed_manifest = dataclasses.replace(
            manifest, keys=list(keys), precedence=list(precedence)
        )
        if manifest.changes and keyed_manifest != manifest:
            raise ValueError(
                f"{self.path} has pending changes under other keys; compact it first"
            )
        stored_types = _column_types(StructType.fromJson(manifest.schema))
        if _column_types(rows.schema) != stored_types:
            raise ValueError(
                f"{self.path} has the columns {stored_types}, not {rows.dtypes}"
            )
        change_folders = [*manifest.changes, self._write(rows, manifest.partition_by)]
        self._commit(dataclasses.replace(keyed_manifest, changes=change_folders), label)
        if len(change_folders) > MAX_CHANGE_SETS:
            self._fold_changes()

    def compact(self) -> None:
        """Rewrite the table as one folder of plain Parquet files."""
        self.replace(self.read(), self._manifest().partition_by)

    def unused_folders(self) -> list[str]:
        """List the unreferenced data folders of earlier versions and uncommitted writes."""
        manifest = self._manifest()
        data_folders = {name for name in self._folder if name.startswith(_DATA_PREFIX)}
        unused = data_folders - {manifest.base, *manifest.changes}
        return [f"{self.path}/{name}" for name in sorted(unused)]

    def _fold_changes(self) -> None:
        """Compact the change sets to keep reads fast.

        The base is rewritten only once the changes exceed a quarter of its size.
        """
        manifest = self._manifest()
        changed_bytes = sum(map(self._folder.size_of, manifest.changes))
        if 4 * changed_bytes > self._folder.size_of(manifest.base):
            self.compact()
        else:
            merged_folder = self._write(
                self._net_changes(manifest), manifest.partition_by
            )
            self._commit(dataclasses.replace(manifest, changes=[merged_folder]), None)

    def _write(self, rows: DataFrame, partition_by: Sequence[str]) -> str:
        folder = f"{_DATA_PREFIX}{uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(f"{self.path}/{folder}")
        return folder

    def _scan(self, manifest: _Manifest, folder: str) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        return read_parquet(
            self.spark, f"{self.path}/{folder}", schema, manifest.partition_by
        )

    def _scan_changes(self, manifest: _Manifest) -> DataFrame:
        change_dfs = [self._scan(manifest, folder) for folder in manifest.changes]
        return reduce(DataFrame.unionByName, change_dfs)

    def _net_changes(self, manifest: _Manifest) -> DataFrame:
        """Merge all change sets, deduplicating by key if the table has keys."""
        if not manifest.keys or len(manifest.changes) == 1:
            return self._scan_changes(manifest)
        change_dfs = [
            self._scan(manifest, folder).withColumn("_written", F.lit(index))
            for index, folder in enumerate(manifest.changes)
        ]
        changes_df = reduce(DataFrame.unionByName, change_dfs)
        order_by = manifest.precedence
        return get_latest_per_key(
            changes_df, manifest.keys, order_by or ["_written"]
        ).drop("_written")

    def _has_version(self, version: int) -> bool:
        return self._folder.has(_manifest_name(version))

    def _manifest(self) -> _Manifest:
        """Load the latest manifest, using binary search because streams create many versions."""
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        latest_version = bisect_left(
            range(1, upper_bound), True, key=lambda n: not self._has_version(n)
        )
        if not latest_version:
            return _Manifest()
        return _Manifest(
            **json.loads(self._folder.read_text(_manifest_name(latest_version)))
        )

    def _commit(self, manifest: _Manifest, label: str | None) -> None:
        """Commit `manifest` as the version after the one it was derived from."""
        labels = [*manifest.labels] if label is None else [*manifest.labels, label]
        next_manifest = dataclasses.replace(
            manifest, version=manifest.version + 1, labels=labels
        )
        manifest_json = json.dumps(dataclasses.asdict(next_manifest))
        self._folder.create_text(_manifest_name(next_manifest.version), manifest_json)


class Warehouse:
    """A folder of named tables. Without a path, it is temporary and lasts until the app exits."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or create_scratch_folder(spark)

    def path_of(self, name: str) -> str:
        """Return the path of the named table, export or streaming checkpoint."""
        return f"{self.path}/{name}"

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, self.path_of(name))

    def replace_table(
        self, rows: DataFrame, name: str, label: str | None = None
    ) -> DataFrame:
        """Create or overwrite the named table with `rows` and return the stored table."""
        return self.table(name).replace(rows, label=label)

    def replace_tables(
        self, tables: Mapping[str, DataFrame], label: str | None = None
    ) -> list[DataFrame]:
        """Run `replace_table` for several tables concurrently. Each commits independently."""
        writes = [
            partial(self.replace_table, rows, name, label)
            for name, rows in tables.items()
        ]
        return run_concurrently(self.spark, *writes)

    def read_query(self, sql: str, args: dict | None = None) -> DataFrame:
        """Run a SQL query over the warehouse's tables, exposed as CTEs scoped to that query."""
        names = [
            name for name in Folder(self.spark, self.path) if self.table(name).exists()
        ]
        if not names:
            return self.spark.sql(sql, args)
        tables = {f"table_{n}": self.table(name).read() for n, name in enumerate(names)}
        ctes = ", ".join(
            f"`{_escape_braces(name).replace('`', '``')}` AS (SELECT * FROM {{{placeholder}}})"
            for name, placeholder in zip(names, tables)
        )
        query = _escape_braces(sql.rstrip().removesuffix(";"))
        return self.spark.sql(f"WITH {ctes} ({query}\n)", args, **tables)


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Read Parquet data whose partition columns, if any, are non-null strings.

    The explicit schema stops a partition value such as `01` from being inferred as a number. Spark
    writes empty strings to the null partition, so they are restored here.
    """
    rows = spark.read.schema(schema).parquet(path)
    return (
        rows.fillna("", list(partition_by)).select(schema.names)
        if partition_by
        else rows
    )


def _escape_braces(text: str) -> str:
    """Escape braces so that they are not parsed as format placeholders."""
    return text.replace("{", "{{").replace("}", "}}")


def _manifest_name(version: int) -> str:
    return f"_manifest-{version:06d}.json"


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
