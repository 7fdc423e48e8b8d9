"""Helpers for building small test corpora. All prose is synthesized from random syllables."""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

_SYLLABLES = "ka lo mi nu ser tan vo è ri pel ush dor e a ix".split()
_RANDOM = Random(0)
VOCABULARY = [
    "".join(_RANDOM.choices(_SYLLABLES, k=1 + rank % 4)) for rank in range(3000)
]
_FREQUENCIES = [1 / rank for rank in range(3, len(VOCABULARY) + 3)]

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    " Two\twords\n",
    "no\u00a0break\u2003here\x1c or\x85there",
    "ÉCOLE İstanbul 予約 🌿🌿 e\u0301 \x00 \U0010ffff",
)

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "content kept copies count run digest claim winner fingerprint component size key node weight"
    " target doc offset end spans verdict host path position range point label draw pooled score"
    " token_ids decoded n_rows capture outcome payload_key _key_hash"
).split()


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate text with twelve words per line and a Zipf-like word distribution."""
    words = Random(seed).choices(VOCABULARY, _FREQUENCIES, k=n_words)
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def split(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _to_arrow_table(rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, source]) rows and add conflicting columns."""
    return with_conflicting_columns(
        spark.createDataFrame(_to_arrow_table(rows)).repartition(partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's internal columns."""
    return df.withColumns(
        {name: F.lit("extra") for name in (*CONFLICTING_COLUMN_NAMES, "a.b")}
    )


def write_documents(data_dir: Path, rows: Iterable[tuple]) -> str:
    """Write the `documents` table and return its directory."""
    pq.write_table(_to_arrow_table(rows), data_dir / "documents.parquet")
    return str(data_dir)


def read_sample_texts(sf_dir: Path) -> dict[int, str]:
    """Read the texts of a sample `documents` table, keyed by doc_id."""
    table = pq.read_table(sf_dir / "documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by `key`, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    assert len(rows) == len({row[key] for row in rows})
    return {row[key]: row for row in rows}
