"""Restore the content of pages that the crawler skipped after a "304 Not Modified" response.

Such a request produces a WARC revisit record with headers but no body. Its content is taken from
the latest earlier full response for the same URL, provided that their HTTP validators match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adstrata.llm.ranges import RangePartitioner, cumulative_range_window
from adstrata.llm.warc import get_header
from adstrata.operators.joins import broadcast_if_small, join_lookup
from adstrata.session import checkpoint_to_parquet

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
FULL_RESPONSE, NOT_MODIFIED = 200, 304

# WARC header fields that mark a record as containing only part of a body.
PARTIAL_RECORD_FIELDS = ("warc-truncated", "warc-segment-number")

# The headers that a 304 response may update (RFC 9110, 15.4.5). None of them describes the body.
PERMITTED_HEADERS = (
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

_URL_PARTS_PATTERN = r"^([^:/?#]+://[^/?#]*)([^?#]*)\??([^#]*)"


def resolve_revisits(
    records: DataFrame, permitted_headers: tuple[str, ...] = PERMITTED_HEADERS
) -> DataFrame:
    """Resolve every revisit in `records`, which has the schema returned by `read_warc`.

    Returns record_id, url, canonical_url, fetched_at, outcome, response_id, response_fetched_at,
    http_headers and payload. Each revisit is matched to the latest full response fetched strictly
    earlier for the same canonical URL, with ties broken by the highest record_id. A full response
    is intact, has status 200 and is neither truncated nor segmented. Outcomes:

    - `resolved`: the payload and headers come from the response, updated with any permitted
      headers from the revisit. Both columns are null for every other outcome.
    - `unusable`: the revisit is not intact, or has no URL or timestamp.
    - `other_profile`: the profile is not server-not-modified, or it is missing and the status is
      not 304.
    - `no_response`: no matching response exists.
    - `mismatch`: the ETags differ (or the Last-Modified dates, if either ETag is missing), or
      payload digests with the same algorithm and encoding differ. Older responses are not tried.
    - `unverified`: the two records have no comparable validators or digests.

    Duplicate revisits each produce a row, and duplicate responses have no effect. A null payload is
    treated as empty. Records with a null or any other record type are ignored.
    """
    payload = F.coalesce("payload", F.lit(b""))
    payload_key = F.unhex(F.sha2(payload, 256)).alias("payload_key")
    is_revisit = F.col("record_type") == "revisit"
    is_response = (F.col("record_type") == "response") & (
        F.col("status") == FULL_RESPONSE
    )
    is_partial = F.exists(
        "warc_headers",
        lambda header: F.lower(header["name"]).isin(*PARTIAL_RECORD_FIELDS),
    )
    is_usable = F.col("intact") & (F.col("url") != "") & F.isnotnull("fetched_at")
    profile_matches = get_header(F.col("warc_headers"), "WARC-Profile").endswith(
        NOT_MODIFIED_PROFILE
    )
    capture = F.struct(
        "record_id",
        "url",
        canonical_url(F.col("url")).alias("canonical_url"),
        "fetched_at",
        F.coalesce(is_usable, F.lit(False)).alias("usable"),
        F.coalesce(
            profile_matches, F.col("status") == NOT_MODIFIED, F.lit(False)
        ).alias("not_modified"),
        F.coalesce("http_headers", F.array()).alias("headers"),
        get_header(F.col("warc_headers"), "WARC-Payload-Digest").alias("digest"),
        payload_key,
    )
    candidates = records.where(
        is_revisit | (is_response & is_usable & ~is_partial.eqNullSafe(True))
    )
    captures = checkpoint_to_parquet(
        candidates.select(is_revisit.alias("is_revisit"), capture.alias("capture"))
    )
    classified = checkpoint_to_parquet(
        _classify_revisits(_join_latest_response(captures), permitted_headers)
    )

    # Payloads are excluded from the as-of join. Re-read them and join only the referenced ones.
    n_resolved = classified.where("outcome = 'resolved'").count()
    referenced_keys = broadcast_if_small(
        classified.select("payload_key").dropna().distinct(), n_resolved
    )
    payloads = records.where(is_response).select(payload_key, payload.alias("payload"))
    payloads = payloads.dropDuplicates(["payload_key"]).join(
        referenced_keys, "payload_key", "left_semi"
    )
    return join_lookup(classified, payloads, "payload_key").drop("payload_key")


def canonical_url(url: Column) -> Column:
    """Lowercase the scheme and host, drop the default port and fragment, and sort query parameters.

    An empty path becomes `/`. Values that are not URLs with a host are returned unchanged.
    """
    origin, path, query = (
        F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    canonical_origin = F.regexp_replace(
        F.lower(origin), r"^(http://.*):80$|^(https://.*):443$", "$1$2"
    )
    sorted_query = F.array_join(
        F.sort_array(F.array_remove(F.split(query, "&"), "")), "&"
    )
    base_url = F.concat(
        canonical_origin, F.coalesce(F.nullif(path, F.lit("")), F.lit("/"))
    )
    canonical = F.concat_ws("?", base_url, F.nullif(sorted_query, F.lit("")))
    return F.when(origin != "", canonical).otherwise(url)


def _join_latest_response(captures: DataFrame) -> DataFrame:
    """As-of join each `revisit` to its latest earlier `response`, which is null if there is none.

    Captures are scanned in URL and timestamp order. A frequently crawled URL can span many range
    partitions, so each partition is seeded with the last response from the preceding ones.
    """
    capture = F.col("capture")
    sortable_timestamp = F.unix_micros(capture["fetched_at"]).bitwiseXOR(
        F.lit(-(1 << 63))
    )
    position = F.concat_ws(
        "",
        F.sha2(F.coalesce(capture["canonical_url"], F.lit("")), 256),
        F.lpad(F.hex(sortable_timestamp), 16, "0"),
        F.when(F.col("is_revisit"), "0").otherwise("1"),
        capture["record_id"],
        F.lit("\0"),
        F.hex(F.xxhash64(capture)),
    )
    events = captures.withColumn("position", position.cast("binary"))
    partitioner = RangePartitioner.balanced(events)
    events = events.withColumn("range", partitioner.of(F.col("position")))

    responses = events.where("NOT is_revisit").groupBy(
        (F.col("range") + 1).alias("range")
    )
    last_responses = responses.agg(
        F.max(F.struct("position", "is_revisit", "capture")).alias("last")
    )
    range_ids = captures.sparkSession.range(len(partitioner.starts)).selectExpr(
        "int(id) AS range"
    )
    running_latest = F.max("last").over(Window.orderBy("range"))
    carryover = range_ids.join(last_responses, "range", "left").withColumn(
        "last", running_latest
    )
    events = partitioner.deal(
        events.unionByName(carryover.dropna().select("range", "last.*"))
    )

    prev_response = F.last(
        F.when(~F.col("is_revisit"), capture), ignorenulls=True
    ).over(cumulative_range_window())
    same_url = F.col("seen.canonical_url") == capture["canonical_url"]
    response = F.when(same_url & capture["usable"], F.col("seen"))
    revisits = events.withColumn("seen", prev_response).where("is_revisit")
    return revisits.select(capture.alias("revisit"), response.alias("response"))


def _classify_revisits(
    pairs: DataFrame, permitted_headers: tuple[str, ...]
) -> DataFrame:
    is_match = _validators_match(F.col("revisit"), F.col("response"))
    outcome = (
        F.when(~F.col("revisit.usable"), "unusable")
        .when(~F.col("revisit.not_modified"), "other_profile")
        .when(F.isnull("response"), "no_response")
        .when(is_match, "resolved")
        .when(~is_match, "mismatch")
        .otherwise("unverified")
    )
    merged_headers = _merge_headers(
        F.col("response.headers"), F.col("revisit.headers"), permitted_headers
    )
    is_resolved = F.col("outcome") == "resolved"
    return pairs.withColumn("outcome", outcome).select(
        "revisit.record_id",
        "revisit.url",
        "revisit.canonical_url",
        "revisit.fetched_at",
        "outcome",
        F.col("response.record_id").alias("response_id"),
        F.col("response.fetched_at").alias("response_fetched_at"),
        F.when(is_resolved, merged_headers).alias("http_headers"),
        F.when(is_resolved, F.col("response.payload_key")).alias("payload_key"),
    )


def _validators_match(revisit: Column, response: Column) -> Column:
    """Return whether the validators and payload digests match, or null if none are comparable.

    ETags use weak comparison and take precedence over Last-Modified dates.
    """

    def get_etag(capture: Column) -> Column:
        return F.regexp_replace(get_header(capture["headers"], "ETag"), "^W/", "")

    def get_last_modified(capture: Column) -> Column:
        return get_header(capture["headers"], "Last-Modified")

    same_etag = get_etag(revisit) == get_etag(response)
    same_version = F.coalesce(
        same_etag, get_last_modified(revisit) == get_last_modified(response)
    )
    return F.least(same_version, _digests_match(revisit["digest"], response["digest"]))


def _digests_match(*digests: Column) -> Column:
    """Compare two digests; return null unless they share an algorithm and encoding.

    Digests of equal length are assumed to use the same encoding.
    """
    first, second = (F.translate(F.lower(digest), "-=", "") for digest in digests)
    same_algorithm = F.substring_index(first, ":", 1) == F.substring_index(
        second, ":", 1
    )
    return F.when(
        same_algorithm & (F.length(first) == F.length(second)), first == second
    )


def _merge_headers(
    stored: Column, incoming: Column, permitted: tuple[str, ...]
) -> Column:
    def get_name(header: Column) -> Column:
        return F.lower(header["name"])

    updates = F.filter(
        incoming, lambda header: get_name(header).isin([*map(str.lower, permitted)])
    )
    unchanged = F.filter(
        stored,
        lambda old: ~F.exists(updates, lambda new: get_name(new) == get_name(old)),
    )
    return F.concat(unchanged, updates)
