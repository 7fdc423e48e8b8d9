"""Tests for filtering URLs with host and path rules."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from adstrata.llm import queries, statements
from adstrata.llm.ranges import RangePartitioner
from adstrata.llm.url_filter import join_matching_prefixes, apply_url_rules
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, collect_multiset, run_sql, collect_tuples

EDGE_CASE_URLS = (
    *(
        None,
        "",
        "a.com/x",
        "://",
        "http://",
        "http://com",
        "http://a.com?/x",
        "http://a.com#/x",
    ),
    *(
        "HTTP://A.COM/X",
        "http://É.com/x",
        "http://a.com:80/x",
        "http://u@a.com/x",
        "http://.com/",
    ),
    *(
        "http://a.com./x",
        "x?y://a.com/x://b",
        "http://a.com/x\ny",
        "http://a.com/\U0010ffff",
    ),
    "http://a.com/" + "x" * 200_000,
)


def run_url_filter(spark, pages, rules, **options):
    pages = with_conflicting_columns(
        spark.createDataFrame(pages, "page_id long, url string")
    )
    rules = spark.createDataFrame(rules, "host string, path string, verdict string")
    return apply_url_rules(pages, rules, **options)


def brute_force_url_filter(page_id, url, rules) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return (
        page_id,
        host,
        path,
        *(max(matching_rules)[2:] if matching_rules else (None, "allow")),
    )


def test_nested_rules_match_brute_force(cramped, plan_nodes):
    rng = Random(1)

    def random_host(depth: int) -> str:
        labels = rng.choices(("a", "b", "ab", "a-b"), k=rng.randrange(depth))
        return ".".join([*labels, rng.choice(("com", "co", "net"))])

    def random_path(length: int) -> str:
        return "/" + "".join(rng.choices("xy/é", k=rng.randrange(length)))

    rules = [
        (random_host(3), random_path(4), rng.choice(("allow", "block")))
        for _ in range(150)
    ]
    urls = [*EDGE_CASE_URLS, *["http://a.b.com/xy"] * 700]
    pages = list(
        enumerate(
            urls + [f"https://{random_host(5)}{random_path(6)}?q" for _ in range(1_400)]
        )
    )
    result = run_url_filter(cramped, pages, rules)
    assert collect_multiset(result) == Counter(
        brute_force_url_filter(*page, rules) for page in pages
    )
    assert not re.search(
        "Python|Arrow|Pandas|Join|Broadcast", " ".join(plan_nodes(result))
    )


def test_prefix_join_returns_all_matching_prefixes_in_order(spark):
    prefixes = ("", "a", "abc", "abd", "b")
    prefixes_df = spark.createDataFrame([(k, k) for k in prefixes], ["key", "value"])
    points_df = spark.createDataFrame(
        [(k, k) for k in ("abcd", "ab", "abd", "c")], ["key", "point"]
    )
    assert dict(collect_tuples(join_matching_prefixes(points_df, prefixes_df))) == {
        "abcd": ["", "a", "abc"],
        "ab": ["", "a"],
        "abd": ["", "a", "abd"],
        "c": [""],
    }


def test_hot_key_is_spread_across_range_partitions(spark):
    key = F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string"))
    position = F.concat(key, F.md5(F.col("id").cast("string"))).cast("binary")
    df = spark.range(8_000).select(position.alias("position"))
    partition_sizes = collect_multiset(
        df.select(RangePartitioner.balanced(df).of(F.col("position")))
    )
    assert len(partition_sizes) == 8 and max(partition_sizes.values()) < 2_000


def test_handles_edge_case_rules_and_duplicate_pages(spark):
    rules = [
        ("A.com", None, "allow"),
        ("b.com", "/", "allow"),
        ("b.com", "/", "block"),
        *(
            (None, "/", "allow"),
            ("", "", "allow"),
            ("c.com", "/", None),
            ("c.com", "/", "maybe"),
        ),
    ]
    pages = [
        (1, "x://a.com"),
        (1, "x://a.com"),
        (None, "x://b.com/"),
        (2, "x://c.com/"),
        (3, None),
    ]
    assert collect_multiset(
        run_url_filter(spark, pages, rules, default="block"),
        "page_id",
        "rule",
        "verdict",
    ) == {
        (1, "a.com", "allow"): 2,
        (None, "b.com/", "block"): 1,
        (2, None, "block"): 1,
        (3, None, "block"): 1,
    }


def test_preserves_null_id_pages_that_differ_only_by_query_string(cramped):
    pages = [(None, f"x://a.com/search?q={i}") for i in range(300)]
    result = run_url_filter(
        cramped, pages, [("com", "/", "allow"), ("a.com", "/s", "block")]
    )
    assert collect_multiset(result) == {
        (None, "a.com", "/search", "a.com/s", "block"): 300
    }


@pytest.mark.parametrize("pages", [[], [(1, "x://a/b")]])
def test_handles_empty_tables(spark, pages):
    assert collect_tuples(run_url_filter(spark, pages, [])) == [
        (1, "a", "/b", None, "allow")
    ] * len(pages)


def test_query_matches_reference_sql(spark, data):
    source_dir = data / "sf0.01"
    expected = run_sql(statements.URL_VERDICTS_SQL, source_dir)
    assert_same_rows(queries.url_verdicts(spark, str(source_dir)).toArrow(), expected)
