"""Group near-duplicate documents by their SimHash fingerprints.

Fingerprints are deduplicated before the similarity search, so exact copies add no search cost.
`hamming` finds the edges between distinct fingerprints, and each connected component is a group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstrata.llm.batches import make_arrow_udf, hash_all, utf8
from adstrata.llm.columns import content_hash
from adstrata.llm.hamming import BITS, find_hamming_edges
from adstrata.llm.selection import filter_kept_documents
from adstrata.operators.components import connected_components
from adstrata.operators.joins import join_lookup
from adstrata.session import checkpoint_to_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHINGLE_SEED = 42


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return doc_id, fingerprint, component_id, kept and content for every row of `docs`.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. `component_id`
    is the smallest doc_id in the connected component (nulls last), and that document is `kept`.
    `content` is a hash of the text. Text shorter than `shingle_words` forms a single shingle. Null
    or blank text has fingerprint 0, which is matched like any other. Duplicate rows get the same
    result.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in utf8(texts)], pa.int64()
        )

    fingerprint_udf = make_arrow_udf(docs.sparkSession, fingerprint_batch, "long")
    content = content_hash().alias("content")
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", content)
    fingerprinted = checkpoint_to_parquet(
        docs.select(
            fingerprint_udf("text").alias("fingerprint"), sort_key.alias("claim")
        )
    )
    distinct = checkpoint_to_parquet(
        fingerprinted.groupBy("fingerprint").agg(F.min("claim").alias("claim"))
    )

    labels = connected_components(find_hamming_edges(distinct, max_distance))
    labelled = distinct.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled = checkpoint_to_parquet(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    canonical_docs = labelled.groupBy("component").agg(F.min("claim").alias("winner"))
    canonical_lookup = join_lookup(labelled, canonical_docs, "component").select(
        "fingerprint", "winner"
    )
    return join_lookup(fingerprinted, canonical_lookup, "fingerprint").select(
        "claim.doc_id",
        "fingerprint",
        F.col("winner.doc_id").alias("component_id"),
        (F.col("winner") == F.col("claim")).alias("kept"),
        "claim.content",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one unchanged row of `docs` per group found by `find_near_duplicates`."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def fingerprint(text: bytes, shingle_words: int) -> np.int64:
    """Compute the SimHash of ASCII-lowercased text: the bitwise majority of its shingle hashes."""
    words = text.lower().split()
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    hashes = hash_all(map(b" ".join, shingles), SHINGLE_SEED)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]
