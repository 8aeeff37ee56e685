"""Test that writes to stored tables are atomic."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from barcast import scratch
from barcast.sources import tables
from barcast.sources.database import create_embedded_database
from tests.building import RUN_SCHEMA, day, table


@pytest.fixture
def rows(spark):
    return lambda *values: table(spark, "key string, value int", values)


def content(target: tables.Table) -> list[tuple]:
    return sorted(map(tuple, target.read().collect()))


def test_replace_keeps_earlier_snapshots_readable(warehouse, rows):
    target = warehouse.table("t")
    snapshot_df = target.replace(rows(("a", 1)))
    target.replace(snapshot_df.withColumn("value", F.col("value") + 1))
    assert content(warehouse.table("t")) == [("a", 2)]
    assert snapshot_df.first().value == 1
    assert len(target.unused_folders()) == 1


@pytest.mark.parametrize("write", [tables.Table.replace, tables.Table.append])
def test_failed_write_leaves_table_unchanged(warehouse, rows, write):
    target = warehouse.table("t")
    failing_df = target.replace(rows(("a", 1))).withColumn(
        "value", F.raise_error("stop").cast("int")
    )
    with pytest.raises(PySparkException, match="stop"):
        write(target, failing_df)
    assert content(warehouse.table("t")) == [("a", 1)]


def test_write_conflict_fails_and_preserves_concurrent_commit(
    warehouse, rows, monkeypatch
):
    target = warehouse.table("t")
    target.replace(rows(("a", 1)))
    original_write = target._write

    def write_with_concurrent_commit(*args):
        warehouse.table("t").append(rows(("b", 2)))
        return original_write(*args)

    monkeypatch.setattr(target, "_write", write_with_concurrent_commit)
    with pytest.raises(FileExistsError):
        target.append(rows(("c", 3)))
    assert content(target) == [("a", 1), ("b", 2)]


def test_upsert_keeps_latest_value_even_if_null(warehouse, rows):
    target = warehouse.table("t")
    for updates_df in (
        rows(("a", 1), ("b", 1)),
        rows(("b", 2), ("c", 2)),
        rows(("c", None)),
        rows(),
    ):
        target.upsert(updates_df, ["key"])
    assert content(target) == [("a", 1), ("b", 2), ("c", None)]
    target.compact()
    assert content(target) == [("a", 1), ("b", 2), ("c", None)]


def test_upsert_precedence_overrides_write_order(warehouse, rows):
    target = warehouse.table("t")
    for updates_df in (
        rows(("a", 5), ("b", 1)),
        rows(("a", 3), ("b", 4)),
        rows(("b", 2)),
    ):
        target.upsert(updates_df, ["key"], precedence=["value"])
    assert content(target) == [("a", 5), ("b", 4)]


def test_labelled_write_is_idempotent(warehouse, rows):
    for _ in range(2):
        warehouse.table("t").append(rows(("a", 1)), label="monday")
        warehouse.table("t").append(rows(("a", 1)), label="tuesday")
        warehouse.table("t").compact()
    assert content(warehouse.table("t")) == [("a", 1), ("a", 1)]


@pytest.mark.parametrize("base_rows", [1, 50_000])
def test_change_sets_are_compacted_when_limit_is_exceeded(
    spark, warehouse, rows, monkeypatch, base_rows
):
    monkeypatch.setattr(tables, "MAX_CHANGE_SETS", 2)
    target = warehouse.table("t")
    target.replace(spark.range(base_rows).selectExpr("string(id) AS key", "0 AS value"))
    for value in (1, 2, 3):
        target.upsert(rows(("0", value)), ["key"])
    assert len({Path(file).parent for file in target.read().inputFiles()}) <= 2
    assert tuple(target.read().agg(F.count("*"), F.sum("value")).first()) == (
        base_rows,
        3,
    )


def test_rejects_writes_with_mismatched_schema_or_keys(warehouse, rows):
    target = warehouse.table("t")
    target.replace(rows(("a", 1)))
    with pytest.raises(ValueError, match="columns"):
        target.upsert(rows(("a", 2)).drop("value"), ["key"])
    target.upsert(rows(("a", 2)), ["key"])
    with pytest.raises(ValueError, match="other keys"):
        target.append(rows(("a", 3)))


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("t").read()


def test_sql_reads_latest_table_version(warehouse, rows):
    warehouse.replace_table(rows(("a", 1)), "numbers")
    warehouse.replace_table(rows(("b", 2), ("c", 3)), "numbers")
    result_df = warehouse.read_query(
        "SELECT key FROM numbers WHERE value < :top", {"top": 3}
    )
    assert [row.key for row in result_df.collect()] == ["b"]


def test_sql_is_isolated_per_warehouse_and_preserves_temp_views(spark, warehouse, rows):
    other_warehouse = tables.Warehouse(spark)
    other_warehouse.replace_table(rows(("z", 0)), "others")
    warehouse.replace_tables({"mine": rows(("{a}", 1), ("b", 2)), "shadowed": rows()})
    rows(("view", 9)).createOrReplaceTempView("shadowed")
    sql = (
        "WITH t AS (SELECT * FROM mine) SELECT key = '{a}' FROM t ORDER BY value DESC;"
    )
    assert [row[0] for row in warehouse.read_query(sql).collect()] == [False, True]
    with pytest.raises(PySparkException, match="mine"):
        other_warehouse.read_query("SELECT * FROM mine")
    assert spark.table("shadowed").first().key == "view"


@pytest.fixture
def results(spark):
    def make_results(*experiments):
        rows = [
            (experiment, "A", day(n), 0.1, 0.5)
            for experiment in experiments
            for n in (5, 2)
        ]
        return table(spark, RUN_SCHEMA, rows)

    return make_results


def test_database_table_is_never_overwritten(spark, rows):
    database = create_embedded_database(spark)
    database.create_table(rows(("a ", 1), (None, None)), "numbers")
    with pytest.raises(FileExistsError, match="already exists"):
        database.create_table(rows(("b", 2)), "numbers")
    stored_df = database.read_query(spark, "SELECT * FROM numbers", split_on='"value"')
    assert set(map(tuple, stored_df.collect())) == {("a ", 1), (None, None)}


def test_removes_duplicates_written_by_task_retry(spark, rows, monkeypatch):
    original_save = DataFrameWriter.save

    def save_first_attempt_twice(writer, mode):
        original_save(writer, mode=mode)
        if mode == "errorifexists":
            original_save(writer, mode="append")

    monkeypatch.setattr(DataFrameWriter, "save", save_first_attempt_twice)
    database = create_embedded_database(spark)
    database.create_table(rows(("a", 1)), "numbers")
    assert database.read_query(spark, "SELECT * FROM numbers").count() == 1


def test_scratch_folders_are_created_under_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        spark.conf, "get", {scratch.CHECKPOINT_DIR_KEY: str(tmp_path)}.get
    )
    unscoped_folder = scratch.create_scratch_folder(spark)
    with scratch.scratch_scope():
        assert scratch.create_scratch_folder(spark) != unscoped_folder
        assert len(list(tmp_path.iterdir())) == 2
    assert [f"file:{path}" for path in tmp_path.iterdir()] == [unscoped_folder]


def test_rejects_cluster_without_shared_storage():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    stub_session = SimpleNamespace(sparkContext=stub_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(stub_session)
    with pytest.raises(RuntimeError, match="jdbc.url"):
        create_embedded_database(stub_session)
