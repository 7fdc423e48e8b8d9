"""Tests for WARC I/O and revisit resolution. All records, including corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from adstrata.llm.revisits import canonical_url, resolve_revisits
from adstrata.llm.warc import read_warc, write_warc
from tests.llm.corpus import collect_by_id, with_conflicting_columns
from tests.support import timestamp_at, collect_multiset, collect_tuples

REVISIT_PROFILE_PREFIX = "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/"


def record(record_type, record_id, url, seconds, block: bytes, *fields: str) -> bytes:
    lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        record_id and f"WARC-Record-ID: {record_id}",
        url and f"WARC-Target-URI: {url}",
        f"WARC-Date: {'soon' if seconds is None else timestamp_at(seconds).isoformat()[:-6] + 'Z'}",
        *fields,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(filter(None, lines)).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_http_record(
    record_type, record_id, url, seconds, status, headers, body=b"", fields=()
) -> bytes:
    block = "\r\n".join([f"HTTP/1.1 {status}", *headers, "", ""]).encode() + body
    return record(
        record_type,
        record_id,
        url,
        seconds,
        block,
        "content-type: application/http",
        *fields,
    )


def response(
    record_id, url, seconds, *headers, body=b"page", status="200 OK", fields=()
) -> bytes:
    return make_http_record(
        "response", record_id, url, seconds, status, headers, body, fields
    )


def revisit(
    record_id,
    url,
    seconds,
    *headers,
    fields=(REVISIT_PROFILE_PREFIX + "server-not-modified",),
) -> bytes:
    return make_http_record(
        "revisit", record_id, url, seconds, "304 Not Modified", headers, fields=fields
    )


@pytest.fixture
def archive(cramped, tmp_path):
    def write_and_read(*records: bytes, **options):
        (tmp_path / "crawl.warc.gz").write_bytes(
            b"".join(map(gzip.compress, records or [b""]))
        )
        return read_warc(cramped, str(tmp_path / "crawl.warc.gz"), **options)

    return write_and_read


def test_round_trip_preserves_arbitrary_payloads(archive, cramped, tmp_path):
    nested = b"\r\n" + response("inner", "http://a/", 0) * 2
    bodies = [
        b"",
        bytes(range(256)),
        nested,
        b"\nWARC/\nWARC/",
        Random(1).randbytes(3_000_000),
    ]
    records_df = archive(
        *(response(n, "http://a/", 0, body=b) for n, b in zip("abcde", bodies))
    )
    assert collect_tuples(records_df, "payload", "intact") == [
        (body, True) for body in bodies
    ]
    write_warc(records_df, str(tmp_path / "copy"))
    round_trip_df = read_warc(cramped, str(tmp_path / "copy"))
    assert collect_tuples(round_trip_df.drop("file")) == collect_tuples(
        records_df.drop("file")
    )


def test_unfolds_headers_and_preserves_order_and_duplicates(archive):
    headers = ("Set-Cookie: a", "X-Long: one\r\n\ttwo", "set-cookie:b:c")
    warcinfo = record("warcinfo", "i", None, None, b"software: made up\r\n\r\n")
    actual = collect_by_id(
        archive(warcinfo, response("r", "<http://a/é>", 1.5, *headers)), "record_id"
    )
    assert [tuple(field.values()) for field in actual["r"]["http_headers"]] == [
        ("Set-Cookie", "a"),
        ("X-Long", "one two"),
        ("set-cookie", "b:c"),
    ]
    assert {
        "url": "http://a/é",
        "fetched_at": timestamp_at(1.5),
        "status": 200,
    }.items() <= actual["r"].items()
    assert [actual["i"][name] for name in ("url", "fetched_at", "status")] == [None] * 3
    assert actual["i"]["payload"] == b"software: made up\r\n\r\n"


def test_flags_corrupt_records_without_affecting_valid_ones(archive):
    valid = response("good", "http://a/", 0)
    too_long = valid.replace(b"page", b"page and more")
    no_length = valid.replace(b"Length", b"Size")
    records_df = archive(b"junk\n", valid, too_long, no_length, valid, valid[:-7])
    assert [intact for (intact,) in collect_tuples(records_df, "intact")] == [
        0,
        1,
        0,
        0,
        1,
        0,
    ]


@pytest.mark.parametrize("declared", [60, 400, 10**6, 10**17])
def test_overstated_content_length_does_not_consume_later_records(archive, declared):
    corrupt = record("resource", "wrong", "http://a/", 0, b"short")
    corrupt = corrupt.replace(b"Length: 5", b"Length: %d" % declared)
    nested = response(
        "nested", "http://a/", 0, body=b"\n" + response("inner", "http://a/", 0)
    )
    records_df = archive(
        corrupt, response("a", "http://a/", 0), corrupt, nested, response("b", None, 0)
    )
    assert collect_tuples(records_df, "record_id", "intact") == [
        (record_id, record_id != "wrong")
        for record_id in ("wrong", "a", "wrong", "nested", "b")
    ]


def test_lookahead_limit_only_affects_payloads_containing_record_delimiter(archive):
    plain = response("plain", "http://a/", 0, body=b"x" * 500)
    with_delimiter = response("tricky", "http://a/", 0, body=b"x\nWARC/" + b"x" * 500)
    records_df = archive(plain, with_delimiter, plain, lookahead_bytes=100)
    assert collect_tuples(records_df, "record_id", "intact") == [
        (record_id, record_id == "plain")
        for record_id in ("plain", "tricky", None, "plain")
    ]


def test_reads_uncompressed_archive_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 3_001)
    bodies = [Random(n).randbytes(n * 7) for n in range(100)]
    responses = (response("r", "http://a/", 0, body=body) for body in bodies)
    (tmp_path / "a.warc").write_bytes(b"".join(responses))
    records_df = read_warc(session, str(tmp_path))
    assert collect_multiset(records_df, "payload", "intact") == Counter(
        (body, True) for body in bodies
    )


def test_canonicalises_urls(spark):
    expected = {
        "HTTP://Example.COM:80?b=1&&a=2#top": "http://example.com/?a=2&b=1",
        "https://example.com:443/Path/?": "https://example.com/Path/",
        "https://example.com:80/": "https://example.com:80/",
        "dns:Example.com": "dns:Example.com",
        None: None,
    }
    urls_df = spark.createDataFrame(list(zip(expected)), "url string")
    assert (
        dict(collect_tuples(urls_df.select("url", canonical_url(F.col("url")))))
        == expected
    )


@pytest.mark.parametrize("field", ["WARC-Truncated: length", "warc-segment-number: 1"])
def test_revisit_resolution_skips_truncated_and_segmented_responses(archive, field):
    records_df = archive(
        response("whole", "http://a/", 0, 'ETag: "1"'),
        response("part", "http://a/", 1, 'ETag: "1"', body=b"pa", fields=[field]),
        revisit("again", "http://a/", 2, 'ETag: "1"'),
    )
    assert collect_tuples(resolve_revisits(records_df), "response_id", "payload") == [
        ("whole", b"page")
    ]


def test_compares_digests_only_with_same_algorithm_and_encoding(archive):
    outcomes = {
        "SHA1:abcd": "resolved",
        "sha-1:ABCD": "resolved",
        "sha1:ABCE": "mismatch",
        "sha1:00ff00": "unverified",
        "md5:ABCD": "unverified",
    }
    stored_response = response(
        "first", "http://a/", 0, fields=["WARC-Payload-Digest: sha1:ABCD"]
    )
    revisits = (
        revisit(d, "http://a/", 1, fields=[f"WARC-Payload-Digest: {d}"])
        for d in outcomes
    )
    resolved_df = resolve_revisits(archive(stored_response, *revisits))
    assert dict(collect_tuples(resolved_df, "record_id", "outcome")) == outcomes


def test_classifies_all_revisit_outcomes(archive):
    etag = 'ETag: "1"'
    last_modified = "Last-Modified: Monday"
    digest_prefix = "WARC-Payload-Digest: sha1:"
    records_df = archive(
        response("old", "http://a/", 0, 'ETag: "0"', last_modified),
        response(
            "a", "http://A:80", 10, etag, last_modified, fields=[digest_prefix + "A"]
        ),
        response("error", "http://a/", 11, 'ETag: "2"', status="500 Error"),
        response("cut", "http://a/", 12, 'ETag: "2"').replace(
            b"page", b"page and more"
        ),
        response("same time", "http://a/", 20, 'ETag: "2"'),
        revisit("weak tag", "http://a/#x", 20, 'etag: W/"1"', "Last-Modified: Friday"),
        revisit("date", "http://a/", 20, last_modified),
        revisit("digest", "http://a/", 20, fields=[digest_prefix + "A"]),
        revisit("old tag", "http://a/", 20, 'ETag: "0"', last_modified),
        revisit("other digest", "http://a/", 20, etag, fields=[digest_prefix + "B"]),
        revisit("bare", "http://a/", 20),
        revisit("too early", "http://a/", 0, etag),
        revisit("elsewhere", "https://a/", 20, etag),
        revisit(
            "by digest",
            "http://a/",
            20,
            etag,
            fields=[REVISIT_PROFILE_PREFIX + "identical-payload-digest"],
        ),
        revisit("no time", "http://a/", None, etag),
        revisit(None, None, 20, etag),
    )
    result = resolve_revisits(with_conflicting_columns(records_df))
    actual = collect_tuples(result, "record_id", "outcome", "response_id", "payload")
    assert {record_id: tuple(rest) for record_id, *rest in actual} == {
        **dict.fromkeys(("weak tag", "date", "digest"), ("resolved", "a", b"page")),
        **dict.fromkeys(("old tag", "other digest"), ("mismatch", "a", None)),
        "bare": ("unverified", "a", None),
        **dict.fromkeys(("too early", "elsewhere"), ("no_response", None, None)),
        "by digest": ("other_profile", "a", None),
        **dict.fromkeys(("no time", None), ("unusable", None, None)),
    }


def test_merges_only_allowed_headers(archive):
    response_headers = (
        "Content-Type: text/html",
        "Vary: a",
        "Vary: b",
        "ETag: 1",
        "Expires: never",
    )
    revisit_headers = (
        "Content-Type: text/plain",
        "Content-Length: 0",
        "vary: c",
        "ETag: 1",
    )
    url = "http://a/"
    records_df = archive(
        response("a", url, 0, *response_headers), revisit("r", url, 1, *revisit_headers)
    )
    ((headers,),) = collect_tuples(resolve_revisits(records_df), "http_headers")
    merged = [f"{field['name']}: {field['value']}" for field in headers]
    assert merged == ["Content-Type: text/html", "Expires: never", "vary: c", "ETag: 1"]


def test_hot_url_with_ties_and_duplicates_matches_brute_force(archive):
    rng = Random(2)
    urls = ["http://hot/"] * 30 + [f"http://{n}/" for n in range(15)]

    def generate_visits(id_prefix: str, count: int) -> list[tuple]:
        # Some timestamps fall before the Unix epoch.
        times = rng.choices(range(-2 * 10**9, 0, 10**8), k=count)
        visits = [
            (f"{id_prefix}{n}", rng.choice(urls), time) for n, time in enumerate(times)
        ]
        return visits + visits[:10]

    responses = [
        visit
        for visit in generate_visits("f", 200)
        if "hot" not in visit[1] or visit[2] < -18e8
    ]
    revisits = generate_visits("r", 2_000)
    records_df = archive(
        *(response(*visit, "ETag: 1", body=visit[0].encode()) for visit in responses),
        *(revisit(*visit, "ETag: 1") for visit in revisits),
    )

    def get_latest_payload(url: str, time: int) -> bytes | None:
        earlier = [
            (t, record_id.encode())
            for record_id, u, t in responses
            if u == url and t < time
        ]
        return max(earlier)[1] if earlier else None

    expected = Counter(
        (record_id, get_latest_payload(url, time)) for record_id, url, time in revisits
    )
    assert (
        collect_multiset(resolve_revisits(records_df), "record_id", "payload")
        == expected
    )


def test_handles_null_columns_and_empty_archives(archive):
    url = "http://a/"
    records_df = archive(
        response("a", url, 0, "ETag: 1"), revisit("r", url, 1, "ETag: 1")
    )
    for null_columns, expected in {
        ("payload", "record_id", "warc_headers"): [("resolved", b"")],
        ("http_headers",): [("unverified", None)],
        ("intact", "status"): [("unusable", None)],
        ("record_type",): [],
    }.items():
        null_exprs = {
            name: F.lit(None).cast(records_df.schema[name].dataType)
            for name in null_columns
        }
        result = resolve_revisits(records_df.withColumns(null_exprs))
        assert collect_tuples(result, "outcome", "payload") == expected
    assert collect_tuples(resolve_revisits(archive())) == []
