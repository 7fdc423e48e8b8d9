"""Tests that compare approximate aggregates with exact results and evaluate models on holdout dates."""

from __future__ import annotations

import math
from collections import defaultdict
from random import Random

import pandas as pd
import pytest

from adstrata import plain_sql
from adstrata.analytics.breakdowns import (
    QUANTILES,
    approx_active_ads,
    approx_cpc_quantiles,
)
from adstrata.learning.ad_days import click_rate_model, purchase_propensity_model
from adstrata.learning.rates import ConvergenceError, estimate_rates
from adstrata.sources.raw import (
    ENTITY_TABLES,
    INSIGHTS_AD,
    INSIGHTS_BREAKDOWN,
    INSIGHTS_BREAKDOWN_MONTHLY,
)
from tests.support import (
    assert_same_rows,
    make_insight,
    run_sql,
    collect_tuples,
    write_raw,
)


def test_approx_active_ads_is_close_to_exact_count(spark, source):
    rng = Random(37)
    expected_ad_ids = defaultdict(set)
    rows = []
    for segment, size in (("large", 40_000), ("small", 30), (None, 1)):
        for _ in range(size):
            ad_id = str(rng.randrange(size) or "")
            month = rng.choice(("2025-03", "2025-04"))
            keys = {"feed": "age", "segment": segment, "ad_id": ad_id}
            rows.append(make_insight(0, "1", f"{month}-01", impressions="2", **keys))
            expected_ad_ids[segment, month].add(ad_id)
            expected_ad_ids[segment, "all"].add(ad_id)
    rows += [
        make_insight(0, "1", "2025-05-01", feed="age", impressions=i)
        for i in ("0", "x", None)
    ]
    write_raw(source, INSIGHTS_BREAKDOWN_MONTHLY, rows)

    actual = approx_active_ads(spark, source).collect()
    assert {(row.segment, row.period) for row in actual} == set(expected_ad_ids)
    for row in actual:
        assert row.active_ads == pytest.approx(
            len(expected_ad_ids[row.segment, row.period]), rel=0.03
        )
    assert sum(row.impressions for row in actual if row.period == "all") == 2 * 40_031


def test_approx_cpc_quantiles_are_within_rank_error(spark, source):
    rng = Random(41)
    spends = {
        segment: sorted(rng.lognormvariate(0, 1) for _ in range(size))
        for segment, size in (("large", 60_000), ("small", 7), (None, 1))
    }
    rows = [
        make_insight(
            0,
            "1",
            "2025-04-01",
            feed="age",
            segment=segment,
            clicks="2",
            spend=str(spend),
        )
        for segment, values in spends.items()
        for spend in rng.sample(values, len(values))
    ]
    rows += [
        make_insight(0, "1", "2025-04-01", feed="age", clicks=clicks, spend=spend)
        for clicks, spend in (("0", "1"), ("1", "n/a"), (None, "1"))
    ]
    write_raw(source, INSIGHTS_BREAKDOWN, rows)

    actual = approx_cpc_quantiles(spark, source).collect()
    assert {row.segment: row.value_count for row in actual} == {
        s: len(spends[s]) for s in spends
    }
    for row in actual:
        values, size = spends[row.segment], row.value_count
        for name, quantile in QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * size), 1)
            max_rank = min(math.ceil((quantile + 0.005) * size), size)
            assert values[min_rank - 1] / 2 <= row[name] <= values[max_rank - 1] / 2


def test_ctr_model_beats_baseline_on_holdout(spark, data):
    scored = click_rate_model(spark, str(data / "sf0.01")).toArrow().to_pandas()

    def weighted_squared_error(prediction: pd.Series) -> float:
        return (
            scored.impressions * (prediction - scored.clicks / scored.impressions) ** 2
        ).sum()

    assert scored.predicted_ctr.between(0, 1).all()
    assert weighted_squared_error(
        scored.predicted_ctr
    ) <= 0.75 * weighted_squared_error(scored.baseline_ctr)


def test_purchase_model_meets_auc_and_calibration_thresholds_on_holdout(spark, data):
    scored = (
        purchase_propensity_model(spark, str(data / "sf0.01")).toArrow().to_pandas()
    )
    positives = scored.purchased.sum()
    negatives = (~scored.purchased).sum()
    rank_sum = scored.probability.rank()[scored.purchased].sum()
    assert scored.probability.between(0, 1).all()
    assert (rank_sum - positives * (positives + 1) / 2) / (positives * negatives) >= 0.8
    assert scored.probability.mean() == pytest.approx(scored.purchased.mean(), abs=0.1)


def test_ctr_model_scores_every_ad_day_in_edge_case_data(spark, odd_source):
    expected_sql = """
        WITH usable AS (
            SELECT * FROM standing
            WHERE source = 'insights_ad' AND impressions > 0 AND clicks BETWEEN 0 AND impressions
        )
        SELECT ad_id, date, sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
            (SELECT sum(clicks) / sum(impressions) FROM usable WHERE date < '2025-05-20')
                AS baseline_ctr
        FROM usable WHERE date >= '2025-05-20' GROUP BY 1, 2
    """
    scored_df = click_rate_model(spark, odd_source).where(
        "predicted_ctr BETWEEN 0 AND 1"
    )
    actual = scored_df.drop("predicted_ctr").toArrow()
    assert_same_rows(
        actual, run_sql(plain_sql.inline_dependencies(expected_sql), odd_source)
    )


def test_purchase_model_scores_every_ad_day_in_edge_case_data(spark, odd_source):
    expected_sql = """
        SELECT ad_id, date,
            count(*) FILTER (measure = 'actions' AND action_type = 'purchase' AND value > 0) > 0
                AS purchased
        FROM rows_and_elements WHERE source = 'insights_ad' AND date >= '2025-05-20' GROUP BY 1, 2
    """
    scored_df = purchase_propensity_model(spark, odd_source).where(
        "probability BETWEEN 0 AND 1"
    )
    actual = scored_df.drop("probability").toArrow()
    assert_same_rows(
        actual, run_sql(plain_sql.inline_dependencies(expected_sql), odd_source)
    )


def test_rate_estimates_use_training_history_without_label_leakage(spark):
    training = [
        (ad, "x", True, successes, 1_000) for ad, successes in (("a", 10), ("b", 200))
    ]
    scoring = [
        (ad, "x", False, successes, 1_000) for ad in "abc" for successes in (0, 1_000)
    ]
    columns = ["ad", "format", "is_training", "successes", "trials"]
    scored_df = estimate_rates(
        spark.createDataFrame(training + scoring, columns), ["format"], ["ad"]
    )
    rates = sorted(set(collect_tuples(scored_df, "rate", "ad")))
    assert [ad for _, ad in rates] == ["a", "c", "b"]


def test_fit_converges_or_raises_convergence_error(spark):
    rng = Random(43)
    feature_pairs = [(a, b) for a in range(30) for b in range(a, a + 3)]
    true_rates = {
        (a, b): 1 / (1 + math.exp(3 - a / 9 - b / 7)) for a, b in feature_pairs
    }
    examples = [
        (str(a), str(b), "ad", is_training, rate * trials, trials)
        for (a, b), rate in true_rates.items()
        for is_training, trials in ((True, 10 ** rng.randint(3, 4)), (False, 0))
    ]
    df = spark.createDataFrame(
        examples, ["a", "b", "ad", "is_training", "successes", "trials"]
    )
    with pytest.raises(ConvergenceError):
        estimate_rates(df, ["a", "b"], ["ad"], max_iterations=5)
    actual = collect_tuples(estimate_rates(df, ["a", "b"], ["ad"]), "a", "b", "rate")
    assert {(int(a), int(b)): rate for a, b, rate in actual} == pytest.approx(
        true_rates, abs=0.01
    )


def test_ctr_model_scores_rows_without_training_data(spark, source):
    for table in ENTITY_TABLES:
        write_raw(source, table, [])
    write_raw(
        source,
        INSIGHTS_AD,
        [make_insight(0, "1", "2025-06-01", clicks="1", impressions="9")],
    )
    assert collect_tuples(
        click_rate_model(spark, source), "baseline_ctr", "predicted_ctr"
    ) == [(None, 0.5)]
