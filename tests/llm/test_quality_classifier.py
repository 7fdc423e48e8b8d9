"""Tests for the quality classifier. The low-quality texts are synthetic."""

from __future__ import annotations

import zlib
from statistics import mean

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from adstrata.llm import queries
from adstrata.llm.network import fit_network, fit_temperature
from adstrata.llm.quality_classifier import fit_quality_model, score_quality
from adstrata.llm.word_vectors import RandomIndexingConfig, fit_word_vectors
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_texts,
    write_documents,
)
from tests.support import collect_tuples

SMALL_RANDOM_INDEXING = RandomIndexingConfig(word_rows=1 << 11, form_rows=1 << 8)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_words_with_same_context_get_similar_vectors(spark, cramped):
    texts = [f"the {animal} sleeps" for animal in ("cat", "dog")] + ["one plus two"]
    rows = list(enumerate(texts * 30))
    vectors = fit_word_vectors(documents(spark, rows, 1), SMALL_RANDOM_INDEXING)
    pooled = SMALL_RANDOM_INDEXING.pool(vectors, pa.array(["cat", "dog", "plus"]))
    cat, dog, plus = pooled[:, : SMALL_RANDOM_INDEXING.dimensions]
    assert cat @ dog > cat @ plus + 0.5
    assert np.array_equal(
        vectors, fit_word_vectors(documents(cramped, rows, 4), SMALL_RANDOM_INDEXING)
    )


def test_network_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(6_000, 2))
    x, y = features.T
    true_probs = 1 / (1 + np.exp(2 * (np.abs(x - y) - np.abs(x + y))))
    network = fit_network(
        features[:4_000], (rng.random(6_000) < true_probs)[:4_000].astype(float)
    )
    assert (
        np.abs(network.probabilities(features[4_000:]) - true_probs[4_000:]).mean()
        < 0.04
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.08)


def test_unseen_low_quality_text_scores_low_and_edge_cases_are_scored(cramped):
    def make_text(n: int) -> str:
        return (
            generate_text(n) if n % 4 else generate_text(n).upper().replace(" ", "?? ")
        )

    edge_case_rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 200_000)], start=1_000),
        (None, "x"),
        (1, make_text(1)),
    ]
    docs = documents(
        cramped, [*((n, make_text(n)) for n in range(400)), *edge_case_rows]
    )
    labels = [(n, int(n % 4 > 0)) for n in range(300)] + [
        (None, 1),
        (1, None),
        (2, 0),
        (3, 7),
    ]
    model = fit_quality_model(
        docs, make_labels_df(cramped, labels), 200, SMALL_RANDOM_INDEXING
    )
    scored = collect_tuples(score_quality(docs, model), "doc_id", "score")
    scores = dict(scored)
    assert len(scored) == 400 + len(edge_case_rows) and all(
        0 <= score <= 1 for _, score in scored
    )
    assert all((scores[n] > 0.5) == (n % 4 > 0) for n in range(300, 400))
    assert [scores[1_001], scores[1_002]] == pytest.approx(
        [scores[1_000]] * 2, abs=1e-12
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1), (2, 1), (9, 0)], 0.75)]
)
def test_falls_back_to_smoothed_prior_with_too_few_labels(spark, labels, score):
    docs = documents(spark, [(1, "a b"), (2, None)])
    model = fit_quality_model(
        docs, make_labels_df(spark, labels), space=SMALL_RANDOM_INDEXING
    )
    assert (
        collect_tuples(score_quality(docs, model), "score")
        == [(pytest.approx(score),)] * 2
    )


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    model = fit_quality_model(
        docs, make_labels_df(spark, []), space=SMALL_RANDOM_INDEXING
    )
    assert collect_tuples(score_quality(docs, model)) == []


def test_held_out_accuracy_on_sample_data(spark, data):
    result = collect_by_id(queries.quality_scores(spark, str(data / "sf0.1")))
    assert all(row["held_out"] == is_held_out(doc_id) for doc_id, row in result.items())
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in result.values())
    labels = pq.read_table(data / "sf0.1" / "labels.parquet").to_pylist()
    held_out_labels = [row for row in labels if is_held_out(row["doc_id"])]
    pairs = [(result[row["doc_id"]], row["quality"]) for row in held_out_labels]
    for label in (0, 1):
        assert (
            mean(
                row["predicted"] == label
                for row, true_label in pairs
                if true_label == label
            )
            > 0.9
        )
    assert mean((row["score"] - true_label) ** 2 for row, true_label in pairs) < 0.03


def test_scores_are_independent_of_held_out_labels_and_other_columns(
    spark, data, tmp_path
):
    sf_dir = data / "sf0.001"
    labels = pq.read_table(sf_dir / "labels.parquet").to_pylist()
    flipped = [
        {**row, "quality": row["quality"] ^ is_held_out(row["doc_id"])}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    write_documents(tmp_path, read_sample_texts(sf_dir).items())
    assert flipped != labels
    original, altered = (
        collect_by_id(queries.quality_scores(spark, str(path)))
        for path in (sf_dir, tmp_path)
    )
    assert original == altered
