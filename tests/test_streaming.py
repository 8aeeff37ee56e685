"""Test that streaming results match batch results regardless of arrival order or restarts."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from barcast.plans.common import load_stock_returns
from barcast.scratch import materialize
from barcast.sources.inputs import read_input
from barcast.streaming import backfill, updates
from barcast.streaming.batches import for_each_batch, read_input_stream
from tests.building import collect_column, day, make_loaded_bars
from tests.stopping import stopped_at_commit


def run_out_of_order_stream(data_dir, warehouse, build_writer, input_names, table_name):
    """Stream out-of-order, partly duplicated rows and return the output table.

    The second micro-batch is interrupted at commit to exercise recovery.
    """
    spark = warehouse.spark

    def write_to_landing(*buckets):
        for name in input_names:
            input_df = read_input(spark, data_dir, name)
            subset_df = input_df.filter(
                F.pmod(F.xxhash64(*input_df.columns), F.lit(4)).isin(*buckets)
            )
            subset_df.write.parquet(warehouse.path_of(f"landing/{name}"), mode="append")

    def run_available_now():
        streams = [
            read_input_stream(spark, warehouse.path_of(f"landing/{name}"), name)
            for name in input_names
        ]
        build_writer(*streams, warehouse).trigger(
            availableNow=True
        ).start().awaitTermination()

    write_to_landing(0, 1)
    run_available_now()
    write_to_landing(2)
    with stopped_at_commit(table_name):
        run_available_now()
    write_to_landing(3, 0)
    run_available_now()
    return warehouse.table(table_name).read()


def test_incremental_updates_resume_after_backfill(spark, data_dir, warehouse):
    backfill_count = backfill.stream_daily_returns(
        spark, data_dir, warehouse.path
    ).count()
    landing_path = warehouse.path_of("landing/component_bars")
    new_bars_df = make_loaded_bars(
        spark, [(10**9 + n, "NEW", day(n), 10.0 + n) for n in (0, 1)]
    )
    new_bars_df.write.parquet(landing_path, mode="append")
    updated_df = updates.update_live_returns(warehouse, landing_path)
    assert updated_df.count() == backfill_count + 2
    assert collect_column(updated_df.filter("ticker = 'NEW'"), "ret") == [None, 0.1]


def test_backlog_is_split_into_micro_batches_that_clean_up_scratch_folders(
    spark, warehouse
):
    landing_path = warehouse.path_of("landing")
    scratch_files = []
    for n in range(3):
        make_loaded_bars(spark, [(n, "A", day(n), 1.0)]).coalesce(1).write.parquet(
            landing_path, mode="append"
        )

    def process_batch(batch_df):
        assert not any(file.exists() for file in scratch_files)
        scratch_files.append(Path(urlparse(materialize(batch_df).inputFiles()[0]).path))
        assert scratch_files[-1].exists()

    stream_df = read_input_stream(spark, landing_path, "component_bars", batch_bytes=1)
    writer = for_each_batch(stream_df, warehouse, "batches", process_batch)
    writer.trigger(availableNow=True).start().awaitTermination()
    assert len(scratch_files) == 3
