"""Read and write web archives in the WARC format (ISO 28500) using Spark's built-in file sources.

Headers are stored as arrays of (name, value) to preserve their order, casing and duplicates.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.llm.batches import BatchIterator, map_batches
from adstrata.llm.columns import evaluate_once

LINE_END = "\r\n"
MAGIC = b"WARC/"
BATCH_BYTES = 2 << 20
LOOKAHEAD_BYTES = 128 << 20

_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})\s*$", re.I | re.M
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"^content-type:[ \t]*application/http", re.I | re.M
)
_FRAME_SCHEMA = (
    "file string, warc_head string, http_head string, payload binary, intact boolean"
)
_FRAME_TYPE = pa.struct(
    dict(
        file="utf8", warc_head="utf8", http_head="utf8", payload="binary", intact="bool"
    )
)


def read_warc(
    spark: SparkSession, path: str, lookahead_bytes: int = LOOKAHEAD_BYTES
) -> DataFrame:
    """Read plain or gzipped archives record by record, without loading whole files into memory.

    Returns file, record_id, record_type, url, fetched_at, warc_headers, status_line, status,
    http_headers, payload and intact. The payload is the raw HTTP body, or the entire content block
    for non-HTTP records. Missing or unparseable fields are null. Truncated records, records with an
    incorrect length and any text outside a record are returned with `intact` set to false.
    Subsequent records are read normally.

    A payload may contain a line that looks like the start of a record. Reading continues past that
    line if the declared end is within `lookahead_bytes` and, for uncompressed archives, within the
    same file split. Otherwise the record is treated as truncated at that line.
    """
    fragments = spark.read.text(path, lineSep="\n" + MAGIC.decode()).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.col("value").cast("binary"),
    )
    parse_frames = partial(_parse_frame_batches, lookahead_bytes=lookahead_bytes)
    frames = map_batches(fragments, parse_frames, _FRAME_SCHEMA)
    # The generator blocks predicate pushdown, which would make each filter re-parse the headers.
    warc_headers = F.explode(F.array(_parse_headers(F.col("warc_head"))))
    parsed = frames.withColumn("warc_headers", warc_headers)

    def get_warc_header(name: str) -> Column:
        return get_header(F.col("warc_headers"), name)

    return parsed.select(
        "file",
        get_warc_header("WARC-Record-ID").alias("record_id"),
        F.lower(get_warc_header("WARC-Type")).alias("record_type"),
        F.btrim(get_warc_header("WARC-Target-URI"), F.lit("<>")).alias("url"),
        get_warc_header("WARC-Date").try_cast("timestamp").alias("fetched_at"),
        "warc_headers",
        F.regexp_extract("http_head", r"^[^\r\n]*", 0).alias("status_line"),
        F.regexp_extract("http_head", r"^HTTP/\S+ +(\d{3})\b", 1)
        .try_cast("int")
        .alias("status"),
        _parse_headers(F.col("http_head")).alias("http_headers"),
        "payload",
        "intact",
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write `records` (warc_headers, status_line, http_headers, payload) to a new directory.

    Each partition is written as one gzipped archive, named by Spark. The WARC Content-Length is
    recomputed. If a record has no status line, its payload is the entire content block. Null
    headers are omitted, line breaks in headers become spaces, and a null payload is written empty.
    """
    status_line = F.col("status_line")
    http_head = F.when(
        status_line.isNotNull(), _format_head(status_line, F.col("http_headers"))
    )
    block = F.concat(
        *(F.coalesce(part, F.lit(b"")) for part in (http_head, F.col("payload")))
    )
    warc_headers = F.filter(
        "warc_headers", lambda header: F.lower(header["name"]) != "content-length"
    )

    def format_record(block: Column) -> Column:
        length_header = F.concat(
            F.lit("Content-Length: "), F.length(block).cast("string")
        )
        return F.concat(
            _format_head(F.lit("WARC/1.1"), warc_headers, length_header), block
        )

    writer = records.select(evaluate_once(block, format_record).cast("string")).write
    writer = writer.option("zlib.compress.level", "BEST_SPEED")
    writer.text(path, compression="gzip", lineSep=2 * LINE_END)


def get_header(headers: Column, name: str) -> Column:
    """Return the value of the first header matching `name` (case-insensitive), or null."""
    matches = F.filter(headers, lambda header: F.lower(header["name"]) == name.lower())
    return F.get(matches, 0)["value"]


def _format_head(first_line: Column, headers: Column, *extra_lines: Column) -> Column:
    def format_header(header: Column) -> Column:
        line = F.concat(header["name"], F.lit(": "), header["value"])
        return F.regexp_replace(line, r"[\r\n]", " ")

    lines = F.concat_ws(
        LINE_END, first_line, F.transform(headers, format_header), *extra_lines
    )
    return F.concat(lines, F.lit(2 * LINE_END)).cast("binary")


def _parse_headers(head: Column) -> Column:
    def build_header(parts: Column) -> Column:
        name, value = (F.btrim(parts[i], F.lit(" \t")) for i in (0, 1))
        return F.struct(name.alias("name"), value.alias("value"))

    unfolded = F.regexp_replace(head, r"\r?\n[ \t]+", " ")
    lines = F.regexp_extract_all(unfolded, F.lit(r"\n([^:\r\n]+:[^\r\n]*)"), 1)
    return F.transform(
        lines, lambda line: evaluate_once(F.split(line, ":", 2), build_header)
    )


def _parse_frame_batches(batches: BatchIterator, lookahead_bytes: int) -> BatchIterator:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    frames, buffered_bytes = [], 0
    for (file, split_start), split_rows in groupby(rows, itemgetter(0, 1)):
        fragments = (
            MAGIC + fragment if split_start or index else fragment
            for index, (_, _, fragment) in enumerate(split_rows)
        )
        for warc_head, http_head, payload, intact in _iter_frames(
            fragments, lookahead_bytes
        ):
            frames.append((file, warc_head, http_head, payload, intact))
            buffered_bytes += len(warc_head) + len(payload)
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(frames, _FRAME_TYPE))
                frames, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(frames, _FRAME_TYPE))


def _iter_frames(
    fragments: Iterator[bytes], lookahead_bytes: int
) -> Iterator[tuple[str, str | None, bytes, bool]]:
    """Yield records framed by Content-Length, since a payload may contain the record delimiter."""
    lookahead = deque()
    while (
        fragment := lookahead.popleft() if lookahead else next(fragments, None)
    ) is not None:
        head, body = _split_head(fragment)
        length_match = (
            _CONTENT_LENGTH_PATTERN.search(head) if head.startswith(MAGIC) else None
        )
        length = int(length_match[1]) if length_match else len(body)
        if 0 < length - len(body) <= lookahead_bytes:
            body = b"\n".join(
                [body, *_read_continuation(length - len(body), lookahead, fragments)]
            )
        intact = (
            bool(length_match) and len(body) >= length and not body[length:].strip()
        )
        http_head, payload = None, body[:length]
        if payload and _HTTP_CONTENT_TYPE_PATTERN.search(head):
            http_bytes, payload = _split_head(payload)
            http_head = http_bytes.decode(errors="replace")
        yield head.decode(errors="replace"), http_head, payload, intact


def _read_continuation(
    remaining_bytes: int, lookahead: deque[bytes], fragments: Iterator[bytes]
) -> list[bytes]:
    """Consume the fragments holding a record's `remaining_bytes`, if it ends at a fragment boundary.

    Otherwise the declared length is wrong, so the fragments are pushed back onto `lookahead` to be
    parsed as separate records, and an empty list is returned.
    """
    consumed = []
    while remaining_bytes > 0 and (
        fragment := lookahead.popleft() if lookahead else next(fragments, None)
    ):
        consumed.append(fragment)
        remaining_bytes -= 1 + len(fragment)
    if remaining_bytes == 0 or (
        remaining_bytes < 0 and not consumed[-1][remaining_bytes:].strip()
    ):
        return consumed
    lookahead.extendleft(reversed(consumed))
    return []


def _split_head(data: bytes) -> tuple[bytes, bytes]:
    head, *rest = _BLANK_LINE_PATTERN.split(data, maxsplit=1)
    return head, b"".join(rest)
