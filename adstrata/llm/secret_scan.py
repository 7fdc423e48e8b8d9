"""Detect credentials in text using known patterns and statistical randomness tests.

Every long token in a key alphabet is a candidate and is scored by the tests in `randomness`.
Candidates for which the randomness hypothesis is rejected are dropped, and the rest are reported.
Rejection thresholds are computed over the whole corpus with the Benjamini-Hochberg procedure, with
one test family per encoding and length class. This bounds the share of real keys among the
dropped candidates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adstrata.llm.columns import evaluate_once, prefix_sums, text_or_empty
from adstrata.llm.randomness import combined_p_value, infer_encoding
from adstrata.session import checkpoint_to_parquet


@dataclass(frozen=True)
class SecretPattern:
    """A regex for one `kind` of secret. Capture `group` needs at least `min_length` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?"""
        r"""\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)
RANDOM_KIND = "random"

# Evidence against randomness is a Phred score, floor(-10 log10(p)). No test family can need a
# threshold above this cap.
MAX_PHRED_SCORE = 300


def scan_secrets(
    docs: DataFrame,
    patterns: tuple[SecretPattern, ...] = SECRET_PATTERNS,
    min_token_length: int = 20,
    false_discovery_rate: float = 0.02,
) -> DataFrame:
    """Return doc_id and `spans`, an array of (kind, start, end), for every row of `docs`.

    Offsets are zero-based code points, and `end` is exclusive. Spans are sorted by start, then by
    pattern order, with the kind `random` last. A pattern's span covers its full match.
    Spans of the same kind never overlap; spans of different kinds may.

    `false_discovery_rate` applies to tokens shorter than twice `min_token_length`. It halves each
    time the length doubles, since the tests can reject longer ordinary text at a stricter level.

    Null or empty text has no spans. Rows with a duplicate or null doc_id each get their own
    result, and each counts toward the test families.
    """
    text = text_or_empty()
    pattern_spans = [
        _find_pattern_spans(text, pattern, rank)
        for rank, pattern in enumerate(patterns)
    ]
    candidate_spans = _find_candidate_spans(text, min_token_length, rank=len(patterns))
    spans_df = checkpoint_to_parquet(
        docs.select("doc_id", F.concat(*pattern_spans, candidate_spans).alias("spans"))
    )
    thresholds = _compute_fdr_thresholds(spans_df, false_discovery_rate)

    def should_report(span: Column) -> Column:
        threshold = F.try_element_at(thresholds, _test_family_key(span["test"]))
        return F.coalesce(span["test"]["evidence"] < threshold, F.lit(True))

    def select_output_fields(span: Column) -> Column:
        return F.struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        )

    spans = F.transform(
        F.sort_array(F.filter("spans", should_report)), select_output_fields
    )
    return spans_df.select("doc_id", spans.alias("spans"))


def _find_matches(text: Column, regex: str) -> Column:
    """Return the leftmost non-overlapping matches, each with its `end` offset."""

    def add_end_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, regex), 1, F.size(matches))
        offset_deltas = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = F.when(F.size(matches) > 0, prefix_sums(offset_deltas)).otherwise(
            F.array()
        )
        return F.zip_with(
            matches,
            ends,
            lambda match, end: F.struct(match.alias("text"), end.alias("end")),
        )

    return evaluate_once(F.regexp_extract_all(text, F.lit(regex), 0), add_end_offsets)


def _build_span(match: Column, kind: str, rank: int, test_result: Column) -> Column:
    return F.struct(
        (match["end"] - F.length(match["text"])).alias("start"),
        F.lit(rank).alias("rank"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        test_result.cast(
            "struct<encoding: string, length_class: int, evidence: int>"
        ).alias("test"),
    )


def _find_pattern_spans(text: Column, pattern: SecretPattern, rank: int) -> Column:
    def meets_min_length(match: Column) -> Column:
        secret = F.regexp_extract(match["text"], pattern.regex, pattern.group)
        return (
            F.length(secret if pattern.group else match["text"]) >= pattern.min_length
        )

    matches = F.filter(_find_matches(text, pattern.regex), meets_min_length)
    return F.transform(
        matches, lambda match: _build_span(match, pattern.kind, rank, F.lit(None))
    )


def _find_candidate_spans(text: Column, min_length: int, rank: int) -> Column:
    """Return spans for tokens with a recognized encoding, with the randomness result in `test`."""

    def score_token(token: Column) -> Column:
        def score_with_encoding(encoding: Column) -> Column:
            p_value = F.greatest(
                combined_p_value(token, encoding),
                F.lit(_phred_to_p_value(MAX_PHRED_SCORE)),
            )
            length_class = F.length(F.bin(F.floor(F.length(token) / min_length))) - 1
            test_result = F.struct(
                encoding, length_class, F.floor(-10 * F.log10(p_value))
            )
            return F.when(encoding.isNotNull(), test_result)

        return evaluate_once(infer_encoding(token), score_with_encoding)

    tokens = _find_matches(text, f"[A-Za-z0-9+/_-]{{{min_length},}}")
    spans = F.transform(
        tokens,
        lambda match: _build_span(match, RANDOM_KIND, rank, score_token(match["text"])),
    )
    return F.filter(spans, lambda span: span["test"].isNotNull())


def _phred_to_p_value(phred_score: Column | int) -> Column | float:
    return 10 ** (-phred_score / 10)


def _test_family_key(test_result: Column) -> Column:
    return F.concat(
        test_result["encoding"], F.lit(":"), test_result["length_class"].cast("string")
    )


def _compute_fdr_thresholds(spans_df: DataFrame, false_discovery_rate: float) -> Column:
    """Map each test family to the minimum Phred score that rejects a candidate, if there is one.

    Benjamini-Hochberg ranks are computed from a histogram to avoid sorting the candidates. The map
    has at most one entry per encoding and power-of-two length class.
    """
    test_results = spans_df.select(F.explode("spans.test").alias("test")).dropna()
    histogram = (
        test_results.groupBy("test")
        .count()
        .withColumn("family", _test_family_key(F.col("test")))
    )
    family_window = Window.partitionBy("family")
    rank = F.sum("count").over(family_window.orderBy(F.desc("test.evidence")))
    critical_value = (
        false_discovery_rate
        / 2 ** F.col("test.length_class")
        * rank
        / F.sum("count").over(family_window)
    )
    ranked = histogram.withColumn(
        "refuted", _phred_to_p_value(F.col("test.evidence")) <= critical_value
    )
    thresholds = (
        ranked.where("refuted").groupBy("family").agg(F.min("test.evidence")).collect()
    )
    return F.create_map(*(F.lit(value) for row in thresholds for value in row)).cast(
        "map<string, int>"
    )
