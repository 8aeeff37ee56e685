"""A two-level sorted key-value index that supports lookups by key prefix.

Sorted entries are range-partitioned into shards, and each shard is split into compressed blocks.
Every shard has a sparse index file with the first key, offset and length of each block. A lookup
binary-searches the sparse index, fetches the matching blocks with range reads, and binary-searches
those. The `shards` Parquet table stores each shard's key range. It is written last and commits
the index.
"""

import gzip
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.files import TaskFolder, task_file_name
from barcast.llm.tasks import WorkerSingleton, Rows, map_rows
from barcast.llm.warc_records import compress
from barcast.operators.skew import estimate_partition_count

BLOCK_LINES = 256
SHARD_SCHEMA = "shard string, first_key string, last_key string"
MAX_SHARDS = 20_000
MAX_KEY_PREFIX_BYTES = 256
ASCII_UPPER_BOUND = "\x7f"


def write_index(entries: DataFrame, path: str, block_lines: int = BLOCK_LINES) -> None:
    """Write `key, value` rows to an index in a new folder. Both must be printable ASCII."""
    spark = entries.sparkSession
    folder = TaskFolder.unused(spark, path)

    def write_shard(rows: Rows) -> Rows:
        blocks = batched(rows, block_lines)
        if not (first_block := next(blocks, None)):
            return
        shard = task_file_name(0, "cdx.gz")
        with folder.create(shard) as data_file, folder.create(
            f"{shard}.idx"
        ) as index_file:
            for block in chain([first_block], blocks):
                compressed = compress(
                    "".join(f"{key}\t{value}\n" for key, value in block).encode()
                )
                index_file.write(
                    f"{block[0][0]}\t{data_file.tell()}\t{len(compressed)}\n".encode()
                )
                data_file.write(compressed)
        yield shard, first_block[0][0], block[-1][0]

    partitioned_df = entries.repartitionByRange(
        min(estimate_partition_count(spark), MAX_SHARDS), "key", "value"
    )
    sorted_df = partitioned_df.sortWithinPartitions("key", "value").select(
        "key", "value"
    )
    map_rows(sorted_df, write_shard, SHARD_SCHEMA).write.parquet(f"{path}/shards")


def search_index(prefixes: DataFrame, path: str) -> DataFrame:
    """Return the `key, value` entries whose key starts with a `prefix`, once per distinct prefix."""
    spark = prefixes.sparkSession
    folder = TaskFolder(spark, path)
    # Safe to collect: there are at most MAX_SHARDS ranges, and truncating keys only widens them.
    key_ranges_df = (
        spark.read.schema(SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .select(
            "shard",
            *(
                F.substring(name, 1, MAX_KEY_PREFIX_BYTES)
                for name in ("first_key", "last_key")
            ),
        )
    )
    shards = WorkerSingleton(spark, sorted, list(map(tuple, key_ranges_df.collect())))

    def route_to_shards(rows: Rows) -> Rows:
        key_ranges = shards.get()
        for (prefix,) in rows:
            start = bisect_left(
                key_ranges, prefix[:MAX_KEY_PREFIX_BYTES], key=itemgetter(2)
            )
            stop = bisect_left(
                key_ranges, prefix + ASCII_UPPER_BOUND, key=itemgetter(1)
            )
            yield from ((shard_id, prefix) for shard_id in range(start, stop))

    def search_partition(rows: Rows) -> Rows:
        for shard_id, group in groupby(rows, itemgetter(0)):
            yield from _search_shard(
                folder, shards.get()[shard_id][0], map(itemgetter(1), group)
            )

    distinct_df = prefixes.select("prefix").dropna().distinct()
    routed_df = map_rows(distinct_df, route_to_shards, "number int, prefix string")
    partitioned_df = routed_df.repartitionById(
        estimate_partition_count(spark), "number"
    )
    sorted_df = partitioned_df.sortWithinPartitions("number", "prefix")
    return map_rows(sorted_df, search_partition, "key string, value string")


def _search_shard(folder: TaskFolder, shard: str, prefixes: Iterator[str]) -> Rows:
    with folder.open(f"{shard}.idx") as file:
        sparse_index = [line.split("\t") for line in file.read().decode().splitlines()]
    first_keys = [key for key, _, _ in sparse_index]
    with folder.open(shard) as file:

        @lru_cache(maxsize=2)
        def read_block(block_id: int) -> list[str]:
            offset, length = map(int, sparse_index[block_id][1:])
            return gzip.decompress(file.read_at(length, offset)).decode().splitlines()

        for prefix in prefixes:
            upper_bound = prefix + ASCII_UPPER_BOUND
            first_block = max(bisect_left(first_keys, prefix) - 1, 0)
            for lines in map(
                read_block, range(first_block, bisect_left(first_keys, upper_bound))
            ):
                matches = lines[
                    bisect_left(lines, prefix) : bisect_left(lines, upper_bound)
                ]
                yield from (line.split("\t") for line in matches)
