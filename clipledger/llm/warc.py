"""Derivatives of web archive (WARC) responses: linked metadata and plain-text records.

Each response record gives a ``metadata`` record with what its server said, and
a ``conversion`` record with the page's text.  Both refer to the response by
its record id and carry its address, date and digest.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = ("warc_type string, record_id string, refers_to string, target_uri string, date string, content_type string, "
          "source_headers string, source_digest string, block_digest string, content_length long, block string")

_DROPPED = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAKS = re.compile(r"</?(?:p|div|br|h[1-6]|li|ul|ol|tr|table|section|article|header|footer|nav|title|blockquote|pre)\b[^>]*>", re.I)
_TAGS = re.compile(r"<[/!?a-zA-Z][^>]*>")
_BLANKS = re.compile(r"[^\S\n]+")


def page_text(page: str) -> str:
    """Readable text of a page: scripts, styles, comments and tags go, blocks become lines."""
    plain = html.unescape(_TAGS.sub("", _BREAKS.sub("\n", _DROPPED.sub(" ", page))))
    return "\n".join(line for line in (_BLANKS.sub(" ", line).strip() for line in plain.split("\n")) if line)


def digest(block: str) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block.encode()).digest()).decode()


def _derived(kind: str, source: dict, content_type: str, block: str) -> dict:
    named = uuid.uuid5(uuid.NAMESPACE_URL, f"{kind} {source['record_id']}")
    return {"warc_type": kind, "record_id": f"<urn:uuid:{named}>", "refers_to": source["record_id"],
            "target_uri": source["target_uri"], "date": source["date"], "content_type": content_type,
            "source_headers": source["headers"], "source_digest": source["digest"], "block_digest": digest(block),
            "content_length": len(block.encode()), "block": block}


def derive(source: dict) -> list[dict]:
    """The metadata and conversion records of one response record."""
    head, _, body = (source["block"] or "").replace("\r\n", "\n").partition("\n\n")
    status, _, headers = head.partition("\n")
    source = source | {"headers": headers, "digest": source["digest"] or digest(source["block"] or "")}
    text = _derived("conversion", source, "text/plain; charset=utf-8", page_text(body))
    fields = [f"http-status: {(status.split(' ') + [''])[1]}", f"text-record: {text['record_id']}",
              f"source-digest: {source['digest']}", *(f"http-{line}" for line in headers.split("\n") if line)]
    return [_derived("metadata", source, "application/warc-fields", "\r\n".join([*fields, ""])), text]


def build_derivatives(responses: DataFrame) -> DataFrame:
    """Two records for every response row with ``record_id, target_uri, date, digest, block``.

    ``block`` is the HTTP response: status line, headers, empty line, page.  A
    NULL or empty block gives records with empty text; a missing digest is
    worked out.  Ids follow from the source's id, so a rerun gives the same
    records, and repeated responses repeat theirs.  Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                records = [record for source in part.to_pylist() for record in derive(source)]
                yield pa.RecordBatch.from_pylist(records, schema=pa.schema(
                    [(name, pa.int64() if name == "content_length" else pa.string()) for name in
                     (field.split()[0] for field in SCHEMA.split(", "))]))
    return responses.select(*[F.col(c).cast("string") for c in ("record_id", "target_uri", "date", "digest", "block")]
                            ).mapInArrow(run, SCHEMA)


def as_warc(records: DataFrame) -> DataFrame:
    """Records as WARC/1.1 text, one ``value`` each, ready for a text or binary sink."""
    headers = [("WARC-Type", "warc_type"), ("WARC-Record-ID", "record_id"), ("WARC-Refers-To", "refers_to"),
               ("WARC-Target-URI", "target_uri"), ("WARC-Date", "date"), ("WARC-Block-Digest", "block_digest"),
               ("Content-Type", "content_type"), ("Content-Length", "content_length")]
    lines = [F.concat(F.lit(f"{name}: "), F.col(column).cast("string")) for name, column in headers]
    return records.select(F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n"),
                                   F.col("block"), F.lit("\r\n\r\n")).alias("value"))
