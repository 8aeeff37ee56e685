"""WARC 1.1 records (ISO 28500), each stored as a separate gzip member to allow random access."""

import gzip
import hashlib
import re
import string
import uuid
from typing import NamedTuple
from urllib.parse import quote

HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"
PLACEHOLDER_URL = "about:blank"
COMPRESSION_LEVEL = 4
URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)([^#]*)", re.I
)


class Capture(NamedTuple):
    """A single fetch of a page."""

    page_id: int | None
    url: str | None

    @property
    def target(self) -> str:
        """The URL with everything but visible ASCII percent-encoded, so it fits on one line."""
        return quote(self.url or PLACEHOLDER_URL, safe=string.punctuation)

    @property
    def key(self) -> str:
        """The index sort key: reversed host, then path, then page id."""
        return f"{to_surt_key(self.target)} {_format_page_id(self.page_id)} "

    def record_id(self, digest: str) -> str:
        name = f"{self.target} {self.page_id} {digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


class WarcRecord(NamedTuple):
    """A parsed WARC record. A revisit's payload is empty and is stored in the referenced response."""

    page_id: int | None
    url: str
    record_type: str
    refers_to: int | None
    payload_digest: str
    payload: bytes


def to_surt_key(url: str) -> str:
    """`https://www.Example.org/a?b#c` as `org,example)/a?b`, which sorts by domain."""
    host, rest = URL_PATTERN.match(quote(url, safe=string.punctuation)).groups()
    return f"{','.join(reversed(host.lower().split('.')))}){rest or '/'}"


def pack_record(
    capture: Capture, warc_date: str, payload: bytes, original: Capture | None
) -> bytes:
    """Serialize a response record, or a revisit record if `original` already holds the payload."""
    digest = hashlib.sha256(payload).hexdigest()
    block = (
        HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
        + BLANK_LINE
        + (b"" if original else payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": _format_page_id(capture.page_id),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original.page_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return compress(header.encode() + BLANK_LINE + block + BLANK_LINE)


def unpack_record(gzip_member: bytes) -> WarcRecord:
    """Parse a gzip member produced by `pack_record`."""
    header, _, body = gzip.decompress(gzip_member).partition(BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    page_id, refers_to = (
        fields.get(name, "-") for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return WarcRecord(
        page_id=None if page_id == "-" else int(page_id),
        url=fields["WARC-Target-URI"],
        record_type=fields["WARC-Type"],
        refers_to=None if refers_to == "-" else int(refers_to),
        payload_digest=fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        payload=body[: int(fields["Content-Length"])].partition(BLANK_LINE)[2],
    )


def compress(data: bytes) -> bytes:
    """Compress `data` into a single gzip member with deterministic output."""
    return gzip.compress(data, COMPRESSION_LEVEL, mtime=0)


def _format_page_id(page_id: int | None) -> str:
    return "-" if page_id is None else str(page_id)
