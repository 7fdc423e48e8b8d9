"""Filter out texts that are too short, repetitive or random, using counts and compression ratios.

The compression ratio of prose falls within a band that depends on its length. Templates and
repeated text fall below the band; keys, encoded blobs and noise fall above it. Fixed-size chunks
are also checked, because a text that is half repetition and half blob has a normal overall ratio.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from string import whitespace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame

from adstrata.llm.batches import TokenizedBatch, make_arrow_udf, utf8

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
COMPRESSION_LEVEL = 3

# Text length in bytes, and the minimum and maximum compression ratio allowed at that length.
# English is about 0.70 at 256 bytes, 0.50 at 1 KB and 0.38 at 16 KB; base64 is never below 0.75.
COMPRESSION_RATIO_BANDS = (
    (64, 0.50, 1.30),
    (256, 0.35, 1.05),
    (1_024, 0.25, 0.78),
    (4_096, 0.19, 0.70),
    (16_384, 0.15, 0.66),
    (262_144, 0.10, 0.62),
)

_VERDICT_FIELDS = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "base_failed": "boolean",
    "kept": "boolean",
    "reason": "string",
    "ratio": "double",
    "odd_chunk_share": "double",
}
_ARROW_TYPES = {
    "long": "int64",
    "boolean": "bool",
    "string": "string",
    "double": "float64",
}


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Ratio bounds are interpolated between `bands` on a log length scale."""

    min_words: int = 20
    max_repeat_percent: int = 30
    bands: tuple[tuple[int, float, float], ...] = COMPRESSION_RATIO_BANDS
    chunk_bytes: int = 2048
    max_odd_chunk_share: float = 0.3

    def band(self, n_bytes: int) -> tuple[float, float]:
        """Return the minimum and maximum compression ratio allowed for a text of `n_bytes`."""
        lengths, lows, highs = zip(*self.bands)
        log_length = np.log(max(n_bytes, 1))
        knots = np.log(lengths)
        return np.interp(log_length, knots, lows), np.interp(log_length, knots, highs)


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return doc_id and the following metrics and verdicts for every row of `docs`:

    - n_words, word_chars (code points in words) and n_symbols (characters in `SYMBOLS`);
    - n_dup_lines: non-blank lines that duplicate an earlier line;
    - n_repeat_words: words covered by an 8-gram that occurs more than once;
    - base_failed: the text has too few words or too many repeated words;
    - kept, and the reason if rejected: short, repeats, compressible, incompressible or chunks;
    - ratio: compressed size divided by uncompressed size;
    - odd_chunk_share: the fraction of chunks whose ratio is outside their band.

    A null or empty text has counts of 0 and a null ratio, and is rejected as short. A value equal
    to its threshold passes. Rows with a duplicate or null doc_id are evaluated individually.
    """
    verdicts = docs.select(
        "doc_id", _build_verdict_column(docs, rules).alias("verdict")
    )
    return verdicts.select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, unchanged and without a shuffle."""
    return docs.where(_build_verdict_column(docs, rules)["kept"])


def _build_verdict_column(docs: DataFrame, rules: QualityRules) -> Column:
    arrow_type = pa.struct(
        {name: _ARROW_TYPES[dtype] for name, dtype in _VERDICT_FIELDS.items()}
    )

    def evaluate_batch(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, write_content_size=False
        )
        evaluate = partial(_evaluate_text, rules, compressor)
        words = TokenizedBatch.of(texts)
        n_words = np.bincount(words.text_index, minlength=len(texts)).tolist()
        n_repeat_words = _count_repeated_words(words, len(texts)).tolist()
        return pa.array(map(evaluate, utf8(texts), n_words, n_repeat_words), arrow_type)

    return_type = ", ".join(
        f"{name} {dtype}" for name, dtype in _VERDICT_FIELDS.items()
    )
    return make_arrow_udf(docs.sparkSession, evaluate_batch, return_type)("text")


def _evaluate_text(
    rules: QualityRules,
    compressor: zstandard.ZstdCompressor,
    text: bytes,
    n_words: int,
    n_repeat_words: int,
) -> dict:
    lines = [line for line in text.split(b"\n") if line.strip()]
    ratio = len(compressor.compress(text)) / max(len(text), 1)
    outlier_fraction = _outlier_chunk_fraction(text, rules, compressor)
    low, high = rules.band(len(text))
    violations = {
        "short": n_words < rules.min_words,
        "repeats": 100 * n_repeat_words > rules.max_repeat_percent * n_words,
        "compressible": ratio < low,
        "incompressible": ratio > high,
        "chunks": outlier_fraction > rules.max_odd_chunk_share,
    }
    reason = next((name for name, failed in violations.items() if failed), None)
    return {
        "n_words": n_words,
        "word_chars": len(
            text.translate(None, whitespace.encode()).decode(errors="replace")
        ),
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": violations["short"] or violations["repeats"],
        "kept": reason is None,
        "reason": reason,
        "ratio": ratio if text else None,
        "odd_chunk_share": outlier_fraction,
    }


def _count_repeated_words(words: TokenizedBatch, n_texts: int) -> np.ndarray:
    """Count each text's words in repeated n-grams, using prefix doubling for exact n-gram ids."""
    ngram_keys = words.codes.astype(np.int64) * n_texts + words.text_index
    width = 1
    while width < REPEAT_WINDOW:
        ngram_ids = _number(ngram_keys)
        shift = min(width, REPEAT_WINDOW - width)
        ngram_keys = ngram_ids[:-shift] * len(ngram_ids) + ngram_ids[shift:]
        width += shift
    starts = words.window_starts(REPEAT_WINDOW)
    ngram_ids = _number(ngram_keys[starts])
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    newly_covered = np.minimum(
        np.diff(repeat_starts, prepend=-REPEAT_WINDOW), REPEAT_WINDOW
    )
    return np.bincount(words.text_index[repeat_starts], newly_covered, n_texts).astype(
        np.int64
    )


def _number(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _outlier_chunk_fraction(
    text: bytes, rules: QualityRules, compressor: zstandard.ZstdCompressor
) -> float:
    """Return the fraction of chunks whose compression ratio is outside the allowed band.

    The last chunk is aligned to the end of the text and may overlap the previous one, so that all
    chunks have the same size.
    """
    size = rules.chunk_bytes
    if len(text) <= size:
        return 0.0
    low, high = rules.band(size)
    starts = [*range(0, len(text) - size, size), len(text) - size]
    ratios = (
        len(compressor.compress(text[start : start + size])) / size for start in starts
    )
    return sum(not low <= ratio <= high for ratio in ratios) / len(starts)
