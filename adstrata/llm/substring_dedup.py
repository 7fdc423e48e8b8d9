"""Remove passages that also occur in an earlier document, using super-k-mer partitioning.

The minimiser of a window is the smallest hash among its word n-grams. Identical windows share a
minimiser, as do most adjacent windows. A span of consecutive windows with the same minimiser (a
super-k-mer) is shuffled to that minimiser's bucket as a single string. Within a bucket, windows are
sorted by their words, so hashes only affect partitioning and collisions cannot cause false matches.

Minimisers are counted first, and a span's text is not shuffled to a bucket unless another document
shares its minimiser. Skewed buckets are salted into parts. Each part resolves all but its earliest
copy of a window, and the few segments containing those copies go through another round, in which
the minimiser is the hash of the whole window.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adstrata.llm.batches import (
    TokenizedBatch,
    make_arrow_udf,
    hash_all,
    map_batches,
    map_groups,
    utf8,
)
from adstrata.llm.columns import content_hash, evaluate_once, split_words
from adstrata.operators.joins import broadcast_if_small, join_lookup
from adstrata.operators.schema import union_all
from adstrata.session import checkpoint_to_parquet

WINDOW_WORDS = 50
MINIMISER_WORDS = 16
BUCKET_SIZE = 512

_MAX_DOC_ID = np.iinfo(np.int64).max
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])

_DOCUMENT_KEYS = ["doc", "content"]
# A segment is a slice of a document starting at word `offset`. The first round uses the full text.
_SEGMENT_KEYS = [*_DOCUMENT_KEYS, "offset"]
_SEGMENT_SCHEMA = "doc long, content long, offset long"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    minimiser: int = MINIMISER_WORDS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller doc_id.

    Returns doc_id, n_words, n_removed, `removed` (start and exclusive end of each removed span, in
    words) and the remaining `text` for every row of `docs`. Each word is removed with its trailing
    whitespace; all other whitespace is preserved. Windows are compared on the original input, and
    repeats within a document are kept. `minimiser` and `bucket_size` only affect performance.

    Null text is returned as empty, and text shorter than a window is unchanged. Rows that share a
    doc_id are not deduplicated against each other, and a null doc_id sorts last.
    """
    if window < 1 or minimiser < 1 or bucket_size < 2:
        raise ValueError(
            "window and minimiser must be at least 1 and bucket_size at least 2"
        )
    doc_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)).alias("doc")
    docs = docs.select("doc_id", doc_key, content_hash().alias("content"), "text")

    segments = docs.withColumn("offset", F.lit(0).cast("long")).select(
        *_SEGMENT_KEYS, "text"
    )
    spans_by_round = []
    while not spans_by_round or not segments.isEmpty():
        width = window if spans_by_round else min(minimiser, window)
        shared_spans = _find_shared_minimiser_spans(
            segments, window, width, bucket_size, seed=len(spans_by_round)
        )
        bucketed = _assign_spans_to_buckets(segments, shared_spans, window)
        schema = f"{_SEGMENT_SCHEMA}, end long, text string"
        classify = partial(_classify_windows, window=window)
        classified = checkpoint_to_parquet(
            map_groups(bucketed, ["minimiser", "part"], classify, schema)
        )
        spans_by_round.append(classified.where("end IS NOT NULL"))
        segments = classified.where("text IS NOT NULL").select(*_SEGMENT_KEYS, "text")

    gaps = checkpoint_to_parquet(_merge_spans(union_all(spans_by_round)))
    n_gaps = gaps.agg(F.sum(F.size("gaps"))).first()[0] or 0
    return_type = (
        "n_words long, n_removed long, removed array<array<long>>, text string"
    )
    removal_result = make_arrow_udf(
        docs.sparkSession, _remove_spans_batch, return_type
    )("text", "gaps")
    joined = docs.join(broadcast_if_small(gaps, n_gaps), _DOCUMENT_KEYS, "left")
    return joined.select("doc_id", removal_result.alias("cut")).select(
        "doc_id", "cut.*"
    )


def _find_shared_minimiser_spans(
    segments: DataFrame, window: int, width: int, bucket_size: int, seed: int
) -> DataFrame:
    """Collect each segment's spans whose minimiser occurs in another document into `stretches`."""
    find_spans = partial(_find_minimiser_spans, window=window, width=width, seed=seed)
    schema = f"{_SEGMENT_SCHEMA}, start long, n_windows long, minimiser long"
    spans = checkpoint_to_parquet(
        map_batches(segments, partial(map, find_spans), schema)
    )
    buckets = spans.groupBy("minimiser").agg(
        (F.min("doc") < F.max("doc")).alias("shared"),
        F.ceil(F.count("*") / bucket_size).alias("n_parts"),
    )
    shared_spans = join_lookup(spans, buckets.where("shared"), "minimiser", how="inner")
    salt = F.pmod(F.xxhash64(*_SEGMENT_KEYS, "start", F.lit(seed)), "n_parts").alias(
        "part"
    )
    is_split = (F.col("n_parts") > 1).alias("is_split")
    span = F.struct("start", "n_windows", "minimiser", salt, is_split)
    return shared_spans.groupBy(*_SEGMENT_KEYS).agg(
        F.collect_set(span).alias("stretches")
    )


def _find_minimiser_spans(
    batch: pa.RecordBatch, window: int, width: int, seed: int
) -> pa.RecordBatch:
    tokenized = TokenizedBatch.of(batch["text"])
    starts = tokenized.window_starts(window)
    hashes = _compute_ngram_hashes(
        hash_all(tokenized.distinct, seed)[tokenized.codes], width
    )
    minimisers = _sliding_minimum(hashes, window - width + 1)[starts]
    run_starts = _find_run_starts(minimisers, tokenized.text_index[starts])
    # The minimiser never changes in periodic text, so spans are also split at a maximum length.
    run_offsets = np.arange(len(starts)) - np.repeat(
        run_starts, np.diff(run_starts, append=len(starts))
    )
    run_starts = np.flatnonzero(run_offsets % window == 0)
    segment_keys = batch.select(_SEGMENT_KEYS).take(
        tokenized.text_index[starts[run_starts]]
    )
    columns = {
        "start": tokenized.within_text(starts[run_starts]),
        "n_windows": np.diff(run_starts, append=len(starts)),
        "minimiser": minimisers[run_starts].view(np.int64),
    }
    return pa.record_batch(
        {**dict(zip(_SEGMENT_KEYS, segment_keys.columns)), **columns}
    )


def _compute_ngram_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        hashes += word_hashes[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = np.minimum(values[:-shift], values[shift:])
        current_width += shift
    return values


def _find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index where any column differs from its previous value."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_run_start)


def _assign_spans_to_buckets(
    segments: DataFrame, spans: DataFrame, window: int
) -> DataFrame:
    """Return one row per span, with its bucket and its words as a new segment."""

    def extract_span_texts(all_words: Column) -> Column:
        def with_text(span: Column) -> Column:
            start = span["start"] + 1
            length = span["n_windows"] + window - 1
            span_words = F.slice(all_words, start.cast("int"), length.cast("int"))
            return span.withField("text", F.array_join(span_words, " "))

        return F.transform("stretches", with_text)

    # Duplicate rows would all get the same salt and skew one part, so deduplicate them first.
    joined = segments.join(spans, _SEGMENT_KEYS).dropDuplicates(_SEGMENT_KEYS)
    exploded = joined.select(
        *_SEGMENT_KEYS,
        F.inline(evaluate_once(split_words(F.col("text")), extract_span_texts)),
    )
    return exploded.withColumn("offset", F.col("offset") + F.col("start")).drop(
        "start", "n_windows"
    )


def _classify_windows(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return duplicate spans (`end` set) and unresolved segments (`text` set) for whole buckets."""
    tokenized = TokenizedBatch.of(batch["text"])
    starts = tokenized.window_starts(window)
    row_indices = tokenized.text_index[starts]
    doc_ids = batch["doc"].to_numpy()[row_indices]
    windows = np.ascontiguousarray(sliding_window_view(tokenized.codes, window)[starts])
    unique_windows, window_ids = np.unique(
        windows.view(f"V{windows[0].nbytes}").ravel(), return_inverse=True
    )
    min_doc_ids = np.full(len(unique_windows), _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, window_ids, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[window_ids]

    duplicate_starts = starts[is_duplicate]
    run_starts = _find_run_starts(
        duplicate_starts - np.arange(len(duplicate_starts)), row_indices[is_duplicate]
    )
    segment_keys = batch.select(_SEGMENT_KEYS).take(
        row_indices[is_duplicate][run_starts]
    )
    offsets = segment_keys["offset"].to_numpy() + tokenized.within_text(
        duplicate_starts[run_starts]
    )
    ends = offsets + np.diff(run_starts, append=len(duplicate_starts)) + window - 1
    null_texts = pa.nulls(len(ends), batch["text"].type)
    spans = [segment_keys["doc"], segment_keys["content"], offsets, ends, null_texts]

    unresolved = batch.take(np.unique(row_indices[~is_duplicate]))
    unresolved = unresolved.filter(unresolved["is_split"])
    null_ends = pa.nulls(len(unresolved), pa.int64())
    segments = [
        *unresolved.select(_SEGMENT_KEYS).columns,
        null_ends,
        unresolved["text"],
    ]
    names = [*_SEGMENT_KEYS, "end", "text"]
    return pa.concat_batches(
        [pa.record_batch(spans, names), pa.record_batch(segments, names)]
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into a sorted `gaps` array."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("offset", "end")
    max_previous_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("opens", F.col("offset") > max_previous_end)
    gaps = flagged.withColumn("gap", F.count_if("opens").over(doc_window)).groupBy(
        *_DOCUMENT_KEYS, "gap"
    )
    bounds = gaps.agg(F.array(F.min("offset"), F.max("end")).alias("bounds"))
    return bounds.groupBy(*_DOCUMENT_KEYS).agg(
        F.sort_array(F.collect_list("bounds")).alias("gaps")
    )


def _remove_spans_batch(texts: pa.Array, gaps: pa.Array) -> pa.Array:
    fields = {
        "n_words": "int64",
        "n_removed": "int64",
        "removed": gaps.type,
        "text": "string",
    }
    return pa.array(
        map(_remove_spans, utf8(texts), gaps.fill_null([]).to_pylist()),
        pa.struct(fields),
    )


def _remove_spans(
    text: bytes, gaps: list[list[int]]
) -> tuple[int, int, list[list[int]], str]:
    is_space = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    boundaries = [
        0,
        *(word_starts[word_index] for gap in gaps for word_index in gap),
        len(text),
    ]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    n_removed = sum(end - start for start, end in gaps)
    return (
        len(word_starts) - 1,
        n_removed,
        gaps,
        remaining_text.decode(errors="replace"),
    )
