"""Web archives: WARC files with revisit records, and a capture index for range reads.

An archive is a directory with `records/*.warc.gz` and an `index`. The index maps each capture key
to its record's location and, for a revisit, also to the location of the response with its payload.
"""

import datetime
import hashlib
from functools import lru_cache
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.capture_index import BLOCK_LINES, search_index, write_index
from barcast.llm.corpus import text_bytes
from barcast.llm.files import TaskFolder, task_file_name
from barcast.llm.tasks import Rows, map_rows
from barcast.llm.warc_records import Capture, WarcRecord, pack_record, unpack_record
from barcast.operators.skew import repartition_by_keys
from barcast.scratch import materialize, scratch_scope

MIN_REVISIT_BYTES = 100
FILE_BYTES = 1 << 30
MAX_OPEN_FILES = 32
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, "
    "payload binary"
)


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime.datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
    block_lines: int = BLOCK_LINES,
) -> None:
    """Write one WARC record per `page_id, url, html` row to a new directory and index the records.

    Payloads of at least `min_revisit_bytes` are deduplicated by SHA-256: the smallest id is written
    as the response and the others as revisits. Rows that share that id, and rows with a null id,
    are also responses. Null html is written as an empty payload and a null URL as `about:blank`.
    Other columns are ignored.
    """
    spark = pages.sparkSession
    folder = TaskFolder.unused(spark, f"{path}/records")
    capture_time = (captured_at or datetime.datetime.now(datetime.UTC)).astimezone(
        datetime.UTC
    )
    warc_date = capture_time.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_records(rows: Rows) -> Rows:
        rows = iter(rows)
        for file_index, first_row in zip(count(), rows):
            file_name = task_file_name(file_index, "warc.gz")
            with folder.create(file_name) as file:
                for page_id, url, payload, digest, first_id, first_url in chain(
                    [first_row], rows
                ):
                    capture = Capture(page_id, url)
                    is_revisit = first_id not in (None, page_id)
                    original = Capture(first_id, first_url) if is_revisit else None
                    offset = file.tell()
                    length = file.write(
                        pack_record(capture, warc_date, payload, original)
                    )
                    shared_digest = None if first_id is None else digest
                    yield capture.key, f"{file_name}:{offset}:{length}", shared_digest, is_revisit
                    if file.tell() >= file_bytes:
                        break

    schema = "key string, place string, digest string, revisits boolean"
    with scratch_scope():
        pages_with_originals = _with_original_captures(pages, min_revisit_bytes)
        captures = materialize(map_rows(pages_with_originals, write_records, schema))
        responses = captures.filter(~F.col("revisits"))
        sources = (
            responses.dropna().groupBy("digest").agg(F.min("place").alias("source"))
        )
        revisits = captures.filter("revisits").join(materialize(sources), "digest")
        index_entries = responses.select("key", F.col("place").alias("value")).union(
            revisits.select("key", F.concat_ws(" ", "place", "source"))
        )
        write_index(index_entries, f"{path}/index", block_lines)


def read_captures(prefixes: DataFrame, path: str) -> DataFrame:
    """Read the records whose key starts with any `prefix`, using `RECORD_SCHEMA`.

    `org,example)` matches a host, `org,example,` its subdomains, and the empty prefix all records.
    A revisit is returned with the payload of its response. A digest mismatch fails the job.
    """
    folder = TaskFolder(prefixes.sparkSession, f"{path}/records")

    def read_records(rows: Rows) -> Rows:
        open_cached = lru_cache(MAX_OPEN_FILES)(folder.open)

        def read_record(location: str) -> WarcRecord:
            file_name, offset, length = location.split(":")
            return unpack_record(
                open_cached(file_name).read_at(int(length), int(offset))
            )

        read_response = lru_cache(MAX_OPEN_FILES)(read_record)
        for (value,) in rows:
            location, *response_location = value.split()
            record = read_record(location)
            if response_location:
                record = record._replace(
                    payload=read_response(*response_location).payload
                )
            if hashlib.sha256(record.payload).hexdigest() != record.payload_digest:
                raise ValueError(f"The record at {location} does not match its digest.")
            yield record

    # Small index entries expand into large records, so repartition them evenly across all tasks.
    locations = repartition_by_keys(
        search_index(prefixes, f"{path}/index").select("value"), ["value"]
    )
    return map_rows(
        locations.sortWithinPartitions("value"), read_records, RECORD_SCHEMA
    )


def build_capture_keys(pages: DataFrame) -> DataFrame:
    """Return, for each `page_id, url` row, the `prefix` that matches exactly its captures."""

    def to_keys(rows: Rows) -> Rows:
        return ((Capture(*row).key,) for row in rows)

    return map_rows(pages.select(*_page_key_columns()), to_keys, "prefix string")


def _page_key_columns() -> list[Column]:
    return [F.col("page_id").cast("long"), F.make_valid_utf8("url").alias("url")]


def _with_original_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's `digest` and, for duplicate payloads, the id and URL of the first capture."""
    is_eligible = F.col("page_id").isNotNull() & (
        F.length("payload") >= min_revisit_bytes
    )
    # Give ineligible rows a join key that never matches but spreads them across tasks to avoid skew.
    fallback_key = F.xxhash64("page_id", "url", "payload").cast("string")
    digest = F.when(is_eligible, F.sha2("payload", 256)).otherwise(fallback_key)
    payloads = pages.select(*_page_key_columns(), text_bytes("html").alias("payload"))
    payloads = payloads.withColumn("digest", digest)
    originals = (
        payloads.filter(is_eligible)
        .groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("first"),
            F.count("*").alias("captures"),
        )
        .filter(F.col("captures") > 1)
        .select("digest", "first")
    )
    joined = payloads.join(materialize(originals), "digest", "left")
    original_columns = [
        F.col(f"first.{name}").alias(f"first_{name}") for name in ("page_id", "url")
    ]
    return joined.select("page_id", "url", "payload", "digest", *original_columns)
