"""Estimate a success rate per trial from features and historical performance.

A logistic regression learns the global effect of features such as format or objective. The
residual effect of each campaign and ad is then added as a per-id offset, shrunk towards zero when
data is sparse. The offsets are joined as lookup tables, so the model stays small regardless of the
number of ads, and an unseen id gets no offset.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstrata.functions.metrics import sum_columns, sum_columns_or_zero
from adstrata.operators.joins import join_lookup
from adstrata.session import checkpoint

NUM_HASHED_FEATURES = 2**13
REGULARIZATION = 1e-4
TOLERANCE = 1e-5

# A fit normally converges in tens of iterations, so reaching this limit is treated as an error.
MAX_ITERATIONS = 1_000

# An id's history has the same weight as the global model at this many expected successes.
PRIOR_SUCCESSES = 10.0


class ConvergenceError(RuntimeError):
    """Raised when the regression does not converge to its tolerance."""


def estimate_rates(
    examples: DataFrame,
    feature_cols: Sequence[str],
    group_cols: Sequence[str],
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train on the rows marked `is_training` and return the other rows with a predicted `rate`.

    The `successes` and `trials` columns are only read for training rows. String `feature_cols` are
    categorical and numeric ones continuous; nulls are skipped. `group_cols` are id columns ordered
    from coarse to fine. `baseline` is the overall training rate, or null without training trials.

    Raises `ConvergenceError` if the regression reaches `max_iterations`.
    """
    examples = checkpoint(examples)
    totals = examples.where("is_training").agg(
        *sum_columns_or_zero("successes", "trials")
    )
    successes, trials = totals.first()
    if 0 < successes < trials:
        scored = _fit_predict_log_odds(examples, feature_cols, max_iterations)
    else:
        smoothed_odds = (successes + 1) / (trials - successes + 1)
        scored = examples.withColumn("log_odds", F.lit(math.log(smoothed_odds)))
    group_stats = checkpoint(
        _aggregate_by_group(scored.where("is_training"), group_cols)
    )
    scored = scored.where(~F.col("is_training"))
    for group_col in group_cols:
        offsets = _compute_group_offsets(group_stats, group_col)
        group_stats, scored = (
            _apply_group_offsets(df, offsets, group_col) for df in (group_stats, scored)
        )
    baseline = F.lit(successes / trials if trials else None).cast("double")
    return scored.withColumns({"rate": _rate_from_log_odds(), "baseline": baseline})


def _rate_from_log_odds() -> Column:
    return 1 / (1 + F.exp(-F.col("log_odds")))


def _expected_outcomes() -> tuple[Column, Column]:
    """Return aggregates for a group's expected successes and failures, given its log odds."""
    return F.sum(F.col("trials") * _rate_from_log_odds()), F.sum(
        F.col("trials") * (1 - _rate_from_log_odds())
    )


def _fit_predict_log_odds(
    examples: DataFrame, feature_cols: Sequence[str], max_iterations: int
) -> DataFrame:
    """Add `log_odds`, fitting on one weighted row per label and feature combination, not per trial."""
    outcome_counts = F.array(F.col("trials") - F.col("successes"), "successes")
    weighted_examples = (
        examples.where("is_training")
        .groupBy(*feature_cols)
        .agg(*sum_columns("successes", "trials"))
        .select(*feature_cols, F.posexplode(outcome_counts).alias("label", "weight"))
        .where(F.col("weight") > 0)
    )
    hash_features = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    ).transform
    regression = LogisticRegression(
        weightCol="weight",
        regParam=REGULARIZATION,
        maxIter=max_iterations,
        tol=TOLERANCE,
    )
    model = regression.fit(hash_features(weighted_examples))
    if model.summary.totalIterations >= max_iterations:
        raise ConvergenceError(
            f"The regression has not converged in {max_iterations} iterations"
        )
    predictions = model.transform(hash_features(examples))
    log_odds = vector_to_array("rawPrediction")[1]
    return predictions.select(*examples.columns, log_odds.alias("log_odds"))


def _aggregate_by_group(training_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate training rows at the finest grain, so that all offsets need only one scan."""
    log_odds = F.log(F.try_divide(*_expected_outcomes())).alias("log_odds")
    return training_df.groupBy(*group_cols).agg(
        *sum_columns("successes", "trials"), log_odds
    )


def _compute_group_offsets(group_stats: DataFrame, group_col: str) -> DataFrame:
    observed_outcomes = F.sum("successes"), F.sum(F.col("trials") - F.col("successes"))
    success_log_ratio, failure_log_ratio = (
        F.log((observed + PRIOR_SUCCESSES) / (expected + PRIOR_SUCCESSES))
        for observed, expected in zip(observed_outcomes, _expected_outcomes())
    )
    return group_stats.groupBy(group_col).agg(
        (success_log_ratio - failure_log_ratio).alias("offset")
    )


def _apply_group_offsets(
    df: DataFrame, offsets: DataFrame, group_col: str
) -> DataFrame:
    adjusted_log_odds = F.col("log_odds") + F.coalesce("offset", F.lit(0.0))
    return (
        join_lookup(df, offsets, group_col)
        .withColumn("log_odds", adjusted_log_odds)
        .drop("offset")
    )
