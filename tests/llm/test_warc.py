"""Tests for WARC archives: lossless round trips, format validity and index lookups."""

import gzip
import hashlib
import re

import pytest

from barcast.llm.warc import build_capture_keys, read_captures, write_archive
from barcast.llm.warc_records import to_surt_key
from tests.building import make_timestamp, table
from tests.llm.texts import (
    to_multiset,
    generate_text,
    encode_utf8,
    with_conflicting_columns,
)

# All URLs and pages are synthetic.
COMMON, SHORT = "é" * 50, "s" * 99
PAGES = [
    (1, "https://www.Example.org/a?b#c", COMMON),
    (1, "https://www.Example.org/a?b#c", COMMON),
    (None, "http://example.org/no-id", COMMON),
    (2, None, None),
    (3, "", ""),
    (4, "not a url\r\nPage-ID: 99\t日本", SHORT),
    (5, "http://user@example.org:8080", SHORT),
    (
        6,
        f"http://example.org/{'long' * 500}",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 9,
    ),
    (-7, "http://example.net/big", generate_text(0, 200_000)),
    *((10 + n, "http://hot.example.org/same", COMMON) for n in range(40)),
    *(
        (100 + n, f"http://s{n % 7}.example.com/{n}", generate_text(n % 50, 30))
        for n in range(80)
    ),
]


def make_pages(spark, rows):
    return with_conflicting_columns(
        table(spark, "page_id long, url string, html string", rows).repartition(3)
    )


def make_prefixes(spark, *values):
    return table(spark, "prefix string", zip(values))


def expected_records(rows):
    for page_id, _, html in rows:
        first_id = min(
            n
            for n, _, other in PAGES
            if n is not None and encode_utf8(other) == encode_utf8(html)
        )
        is_revisit = len(encode_utf8(html)) >= 100 and page_id not in (None, first_id)
        type_and_ref = ("revisit", first_id) if is_revisit else ("response", None)
        yield page_id, *type_and_ref, hashlib.sha256(
            encode_utf8(html)
        ).hexdigest(), encode_utf8(html)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web archive")
    write_archive(
        make_pages(spark, PAGES),
        str(archive_dir),
        make_timestamp(0),
        file_bytes=5000,
        block_lines=4,
    )
    return archive_dir


def test_pages_round_trip_by_capture_key(spark, archive):
    actual = read_captures(build_capture_keys(make_pages(spark, PAGES)), str(archive))
    assert to_multiset(actual.drop("url")) == to_multiset(expected_records(PAGES))


@pytest.mark.parametrize(
    "prefix", ["", "org,example)", "org,example,", "com,example,s3)/1", "zz"]
)
def test_prefix_lookup_matches_hosts_and_domains(spark, archive, prefix):
    actual = read_captures(
        make_prefixes(spark, prefix, prefix, None), str(archive)
    ).drop("url")
    matching = [
        row for row in PAGES if to_surt_key(row[1] or "about:blank").startswith(prefix)
    ]
    assert to_multiset(actual) == to_multiset(expected_records(matching))


def test_surt_key_reverses_host():
    assert to_surt_key("https://www.Example.org/A?b#c") == "org,example)/A?b"
    assert to_surt_key("http://blog.example.com") == "com,example,blog)/"


def test_files_parse_as_standard_warc(archive):
    records = []
    for path in archive.glob("records/*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            assert header.startswith(b"WARC/1.1\r\n")
            records.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
            remaining = remaining[int(records[-1]["Content-Length"]) :]
            assert remaining.startswith(b"\r\n\r\n")
            remaining = remaining[4:]
    assert len(records) == len(PAGES)
    assert {record["WARC-Date"] for record in records} == {"2017-04-03T00:00:00Z"}
    response_ids = {
        r["WARC-Record-ID"] for r in records if r["WARC-Type"] == "response"
    }
    assert {
        r["WARC-Refers-To"] for r in records if r["WARC-Type"] == "revisit"
    } < response_ids


def test_write_fails_if_archive_exists(spark, archive):
    with pytest.raises(FileExistsError):
        write_archive(make_pages(spark, PAGES), str(archive))


def test_empty_archive_round_trips(spark, tmp_path):
    write_archive(make_pages(spark, []), str(tmp_path))
    assert read_captures(make_prefixes(spark, ""), str(tmp_path)).isEmpty()
