"""Allow or block URLs by host and path rules, using a sort-merge range join.

Reversing a host's labels makes each of its parent domains a prefix. Keys that share a prefix form
an interval, and these intervals are either nested or disjoint, so a sweep over rules and URLs in
key order can track the active rules on a stack. The first sweep finds each URL's domains that have
rules, and the second finds the longest matching path rule for each of those domains. Rules are
never broadcast, so the rule table can be as large as the URL table.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstrata.llm.ranges import RangePartitioner, cumulative_range_window
from adstrata.session import checkpoint_to_parquet

VERDICTS = ("allow", "block")
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Neither byte occurs in UTF-8, so both sort after any suffix that could extend a key.
END_OF_KEY, END_OF_INTERVAL = b"\xfe", b"\xff"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Assign a verdict to `pages` (page_id, url) using `rules` (host, path, verdict).

    Returns page_id, host, path, rule and verdict. A rule matches its host and all subdomains when
    its path is a prefix of the URL's path. The longest rule takes precedence, with ties broken by
    the longer host. If no rule matches, `rule` is null and the verdict is `default`.

    The host is everything between `://` and the path, including any port, ASCII-lowercased. A URL
    that is null or lacks `://` has an empty host and path. Rows with a duplicate or null page_id
    each get their own result. Rules with no host or an unknown verdict are ignored, and a null rule
    path matches every path. If two rules differ only in their verdict, `block` takes precedence.
    """
    if default not in VERDICTS:
        raise ValueError(
            f"The default verdict must be one of {VERDICTS}, not {default!r}"
        )
    rules = checkpoint_to_parquet(_normalize_rules(rules))
    url = F.coalesce("url", F.lit(""))
    host = _lower_ascii(F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1))
    path = F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2)
    # The row ID keeps duplicate rows distinct in the result and lets a hot URL span several ranges.
    row_id = F.monotonically_increasing_id().alias("number")
    page = F.struct(row_id, "page_id", host.alias("host"), path.alias("path"))
    points = checkpoint_to_parquet(pages.select(page.alias("point")))

    keyed_by_host = points.withColumn("key", _reverse_host_key(F.col("point.host")))
    domains = rules.selectExpr("domain AS key", "domain AS value").distinct()
    domain_matches = checkpoint_to_parquet(
        join_matching_prefixes(keyed_by_host, domains)
    )

    keyed_by_path = domain_matches.select(
        "point", F.explode_outer("stack").alias("domain")
    )
    keyed_by_path = keyed_by_path.select(
        _build_path_key("point.path").alias("key"), "point"
    )
    path_rules = rules.select(
        _build_path_key("path").alias("key"), F.col("ruling").alias("value")
    )
    path_matches = join_matching_prefixes(keyed_by_path, path_rules)

    best_matches = path_matches.groupBy("point").agg(
        F.max(F.try_element_at("stack", F.lit(-1))).alias("best")
    )
    verdict = F.coalesce("best.verdict", F.lit(default))
    return best_matches.select("point.*", "best.rule", verdict.alias("verdict")).drop(
        "number"
    )


def join_matching_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Range-join `points` (key, point) to `prefixes` (key, value), whose keys are unique.

    Returns each `point` with its `stack`: the values of all prefixes of its key, shortest first.
    Each interval is replicated to every range it overlaps, so ranges are swept independently.
    """
    start = F.col("key").cast("binary")
    end = F.concat(start, F.lit(END_OF_INTERVAL))
    salted_key = F.concat(start, F.lit(END_OF_KEY), F.unhex(F.hex(F.xxhash64("point"))))
    point_events = points.select(
        salted_key.alias("position"), F.lit(0).alias("step"), "point"
    )
    partitioner = RangePartitioner.balanced(
        point_events.select("position").union(prefixes.select(start))
    )

    overlapping_ranges = F.explode(
        F.sequence(partitioner.of(start), partitioner.of(end))
    )
    push_and_pop = F.stack(F.lit(2), start, F.lit(1), end, F.lit(-1)).alias(
        "position", "step"
    )
    boundary_events = prefixes.withColumn("range", overlapping_ranges).select(
        "range", "value", push_and_pop
    )
    depth = F.sum("step").over(cumulative_range_window()).cast("int")
    max_depth = (
        boundary_events.withColumn("depth", depth).agg(F.max("depth")).first()[0] or 1
    )

    def get_stack_entry(level: int) -> Column:
        pushed_value = F.when(
            (F.col("step") == 1) & (F.col("depth") == level), F.col("value")
        )
        return F.last(pushed_value, ignorenulls=True).over(cumulative_range_window())

    point_events = point_events.withColumn("range", partitioner.of(F.col("position")))
    events = partitioner.deal(
        boundary_events.unionByName(point_events, allowMissingColumns=True)
    )
    stack = F.slice(
        F.array(*map(get_stack_entry, range(1, max_depth + 1))), 1, F.col("depth")
    )
    with_stack = events.withColumn("depth", depth).withColumn("stack", stack)
    return with_stack.where("step = 0").select("point", "stack")


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Return one row per domain key and path. A greater `ruling` value takes precedence."""
    valid_rules = rules.where((F.col("host") != "") & F.col("verdict").isin(*VERDICTS))
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    deduplicated = valid_rules.groupBy(host.alias("host"), path.alias("path"))
    deduplicated = deduplicated.agg(F.max("verdict").alias("verdict"))
    rule = F.concat("host", "path")
    ranked_rule = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("host_length"),
        rule.alias("rule"),
        "verdict",
    )
    return deduplicated.select(
        _reverse_host_key(F.col("host")).alias("domain"),
        "path",
        ranked_rule.alias("ruling"),
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reverse_host_key(host: Column) -> Column:
    """Convert `www.example.com` to `com.example.www.`; the final dot prevents partial label matches."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _build_path_key(path_col: str) -> Column:
    return F.concat(F.coalesce("domain", F.lit("")), F.lit("/"), path_col)
