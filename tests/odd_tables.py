"""Generators for small raw tables made up mostly of edge cases. All values are synthetic.

IDs are drawn from small pools to produce duplicate keys, orphaned foreign keys and tied snapshots.
"""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date, timedelta
from random import Random

from adstrata.operators.runs import EXTRACTED_AT
from adstrata.sources import raw
from adstrata.sources.raw import EntityTable, InsightTable, RawTable
from tests.support import HOUR, timestamp_at, snapshot

DAY = 24 * HOUR

# Extraction run start offsets, in seconds. One run spans the default backfill cutoff.
RUN_STARTS = (-9 * DAY, -2 * DAY, 5 * DAY, 12 * DAY, 19 * DAY - 60, 26 * DAY, 33 * DAY)

# Fetch offsets within a run, in seconds. The last gap is just long enough to start a new run.
FETCH_OFFSETS = (0, 0, 30, 150.999999, 150.999999, 271.999999)

ACTION_TYPES = (
    *"purchase purchase lead link_click view_content add_to_cart initiate_checkout".split(),
    *("video_view", "Purchase", "lead ", "", "予約", 'a"b\\c', "[x]"),
    *(f"offsite_conversion.custom.{suffix}" for suffix in ("1", "2", "99", "")),
)
METRIC_VALUES = (
    "1",
    "2",
    "7",
    "2.5",
    "-3",
    " 4 ",
    "1e2",
    "0",
    5,
    1.25,
    "",
    "x",
    "NaN",
    None,
    {"a": 1},
)
MALFORMED_ENTRIES = (
    5,
    None,
    "lead",
    [],
    {"value": "9"},
    {"action_type": None},
    {"action_type": ["a"]},
)
EDGE_CASE_ARRAYS = (
    None,
    "",
    "[]",
    "null",
    '{"action_type":"lead","value":"1"}',
    '[{"action_type":"le',
)
NAMES = (
    "North | Sales | Spring",
    "North|Leads||x|y|z",
    "\tSüd\u00a0| Sales\u2003",
    "Broad_18-34_Feed",
    " Broad __x",
    "A test",
    'The "Big" \\ One\n🌿',
    "",
    None,
)
TIMES = (
    "2025-04-03T22:15:00-0700",
    "2025-04-04T01:15:00+02:00",
    "2025-03-01T00:00:00Z",
    "2025-02-30T00:00:00Z",
    "2025-04-03",
    "",
    None,
)
LINKS = (
    "https://shop.example/?utm_campaign=spring+sale%21&utm_campaign=2",
    "https://shop.example/?a={{ad.id}}&utm_campaign={{campaign.name}}#utm_campaign=no",
    "https://shop.example/#?utm_campaign=no",
    "https://shop.example/?UTM_CAMPAIGN=no&xutm_campaign=no&utm_campaign=",
    "https://shop.example/?utm_campaign=100%",
    "https://shop.example/?utm_campaign=%C3%A9t%C3%A9?b=c",
    "https://shop.example/?utm_campaign=%FF",
    7,
)

MISTYPED_DAY = "1025-05-03"
RARE_ACCOUNT = "5"
IDS = tuple("123456")
ACCOUNTS = ("1", "2", "100200300400500", "310000000001009")
FOREIGN_KEYS = (*IDS, *IDS, "01", "99", "x", None)
COUNTS = (
    "3",
    "40",
    "500",
    "6000",
    "7000",
    "0",
    "-1",
    " 12 ",
    "+8",
    "1,204",
    "3.5",
    "",
    None,
)
HASHES = ("h1", "h2", "h3", "h4", "", None)

VALUE_POOLS = {
    "id": (*IDS, *IDS, "01", "x"),
    "ad_id": (*IDS, "1", "1", "01", "99", ""),
    "account_id": (*ACCOUNTS, *ACCOUNTS, "3", "01", " 2", "act_3", "9" * 20, "", None),
    "campaign_id": FOREIGN_KEYS,
    "adset_id": FOREIGN_KEYS,
    "clicks": COUNTS,
    "impressions": COUNTS,
    "reach": COUNTS,
    "spend": (
        "1.5",
        "20",
        "300.25",
        "0",
        "-2",
        " .5 ",
        "1e1",
        "7.",
        "1e999",
        "1d",
        "n/a",
        None,
    ),
    "frequency": ("1.5", "2", "inf", None),
    "segment": ("a", "b", "A", "a ", "", None),
    "publisher_platform": ("feed", "feed", "stories", "", None),
    "tenant": ("alder", "alder", "birch", "ALDER", " birch", "oak", "", None),
    **dict.fromkeys(("name", "campaign_name", "account_name", "body"), NAMES),
    **dict.fromkeys(("updated_time", "created_time", "start_time", "stop_time"), TIMES),
    "effective_status": ("ACTIVE", "PAUSED", None),
    "creative": (
        *(f'{{"id":"{creative_id}"}}' for creative_id in (*IDS, 99)),
        *(
            '{"id":2}',
            '{"origin":{"id":"1"},"id":"3"}',
            '{"id":{"a":1}}',
            '{"id":"1',
            "{}",
            None,
        ),
    ),
    "asset_feed_spec_link_urls": (
        *(
            json.dumps([{"website_url": link}, {"website_url": "second"}])
            for link in LINKS
        ),
        *(
            '[5,{"website_url":"second"}]',
            '{"website_url":"bare"}',
            '[{"website_url":"cut',
            None,
        ),
    ),
    "effective_object_story_id": ("1_2", None),
    "object_type": ("PHOTO", "VIDEO", None),
    "enable_direct_install": (True, True, False, None),
    "image_hash": HASHES,
    "image_url": ("https://media.example/1", None),
    "creatives": (
        '["1"]',
        '["2","2",3]',
        '["4",null,["5"],true,"99"]',
        "[]",
        '["6"',
        '"6"',
        None,
    ),
    "permalink_url": ("https://media.example/a", "https://media.example/b", None),
    "height": (600, 600, None),
    "run_id": (1, 2, None),
    "currency": ("USD", "EUR", "eur", "", None),
    "timezone_name": (
        "Asia/Tokyo",
        "America/Los_Angeles",
        "asia/tokyo",
        "+09:00",
        "No/Town",
        None,
    ),
    **dict.fromkeys(
        ("daily_budget", "lifetime_budget"), ("100", " 7.5", "0", "-1", "x", None)
    ),
}

# Latest snapshots of one ad and its parents, so that at least one hierarchy joins end to end.
COMPLETE_HIERARCHY = {
    "ads": {"name": "Spring", "adset_id": "1", "creative": '{"id":"1"}'},
    "adsets": {"name": "Broad_18-34", "campaign_id": "1"},
    "campaigns": {"name": "North | Sales", "account_id": "100200300400500"},
    "adaccounts": {"name": "Shop", "account_id": "100200300400500"},
}


def _random_action_array(rng: Random) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(EDGE_CASE_ARRAYS)

    def random_entry() -> dict:
        keys = rng.sample(
            ("value", "value", "inline", "7d_click", "1d_view", "other"), 4
        )
        return {
            **{k: rng.choice(METRIC_VALUES) for k in keys},
            "action_type": rng.choice(ACTION_TYPES),
        }

    count = rng.randrange(6)
    entries = [random_entry() for _ in range(count)] + rng.sample(
        MALFORMED_ENTRIES, count // 4
    )
    text = json.dumps(
        rng.sample(entries, len(entries)), ensure_ascii=rng.random() < 0.5
    )
    return rng.choice(
        (*[text] * 8, text + "]", text.replace("purchase", r"purch\u0061se"))
    )


def _pairs(rng: Random) -> str | None:
    pair_pool = ("lead:2", "lead:2.5", " buy: 3 ", "buy:1:9", ":4", "none", "", "x:")
    return ",".join(rng.choices(pair_pool, k=rng.randrange(4))) or rng.choice(
        ("", None)
    )


def _random_row(rng: Random, table: RawTable, run_start: int) -> dict:
    row = {
        name: rng.choice(VALUE_POOLS[name])
        for name in table.columns
        if name in VALUE_POOLS
    }
    row |= {name: "1" for name in table.required if row.get(name) is None}
    return {**row, EXTRACTED_AT: timestamp_at(run_start + rng.choice(FETCH_OFFSETS))}


def _random_date(rng: Random, fetch_date: date, may_be_bad: bool) -> str:
    if may_be_bad and rng.random() < 0.1:
        return rng.choice(
            ("2025-02-30", "n/a", "", "2025-05", "2025-05-01T00", "0000-01-01")
        )
    day = fetch_date - timedelta(days=rng.randrange(10))
    return rng.choice(
        (str(day), str(day), f" {day} ", f"{day.year}-{day.month}-{day.day}")
    )


def generate_insights(
    rng: Random, table: InsightTable, per_run: int = 50
) -> list[dict]:
    """Generate insight rows from overlapping runs, with some duplicates, in random order."""
    rows = []
    for run_index, run_start in enumerate(RUN_STARTS):
        for _ in range(per_run):
            row = _random_row(rng, table, run_start)
            row["feed"] = rng.choice(table.feeds)
            row["date_start"] = _random_date(
                rng, row[EXTRACTED_AT].date(), may_be_bad=run_index % 3 == 1
            )
            for name in (
                "actions",
                "action_values",
                "conversions",
                "conversion_values",
            ):
                has_pairs = row["feed"] == "region" and name.startswith("conversion")
                row[name] = _pairs(rng) if has_pairs else _random_action_array(rng)
            rows.append(row)
    rows[per_run * 2]["date_start"] = MISTYPED_DAY
    rows[0]["account_id"] = rows[-1]["account_id"] = RARE_ACCOUNT
    rows += rng.sample(rows, per_run // 2)
    return rng.sample(rows, len(rows))


def generate_snapshots(
    rng: Random, table: EntityTable, per_run: int = 10
) -> list[dict]:
    """Generate snapshots in random order. About half repeat the previous snapshot of their ID."""
    rows, previous_by_id = [], {}
    for run_start in RUN_STARTS:
        for _ in range(per_run):
            row = _random_row(rng, table, run_start)
            if table.name == "adimages":
                row["id"] = rng.choice(
                    ("1:h1", "2:h1", "1:h2:x", "2:h3", "1:h5", "1:", "h4")
                )
            if row["id"] in previous_by_id and rng.random() < 0.5:
                row = {**previous_by_id[row["id"]], EXTRACTED_AT: row[EXTRACTED_AT]}
            rows.append(row)
            previous_by_id[row["id"]] = row
    if table.name in COMPLETE_HIERARCHY:
        latest_fields = {
            **COMPLETE_HIERARCHY[table.name],
            "updated_time": "2025-06-01T00:00:00Z",
        }
        rows.append(snapshot(RUN_STARTS[-1], "1", **latest_fields))
    return rng.sample(rows, len(rows))


def generate_settings(rng: Random, table: EntityTable) -> list[dict]:
    """Generate settings or budget snapshots. Most periods extend into or past the insight dates."""
    rows = [
        _random_row(rng, table, run_start) for run_start in RUN_STARTS for _ in range(6)
    ]
    for row in rows[::2] + rows[1::4]:
        row["start_time"] = (
            f"2025-0{rng.choice('4456')}-06T{rng.choice(('03', '20'))}:00:00Z"
        )
        row["stop_time"] = f"2025-0{rng.choice('567')}-20T23:30:00-0100"
    return rows


def generate_feed(
    rng: Random, feed: str, *excluded_columns: str
) -> dict[RawTable, list[dict]]:
    """Generate a standalone table for one daily breakdown feed."""
    breakdown_table = raw.INSIGHTS_BREAKDOWN
    columns = [
        name
        for name in breakdown_table.columns
        if name not in ("feed", *excluded_columns)
    ]
    table = RawTable(
        f"feed_{feed}", tuple(raw.rename_segment_column(columns, feed)), required=()
    )
    rows = generate_insights(rng, replace(breakdown_table, feeds=(feed,)), per_run=20)
    return {
        table: [{**row, raw.get_segment_column(feed): row["segment"]} for row in rows]
    }


def generate_raw_tables(seed: int = 1) -> dict[RawTable, list[dict]]:
    """Generate rows for all raw tables."""
    rng = Random(seed)
    return {
        **{table: generate_insights(rng, table) for table in raw.INSIGHT_TABLES},
        **{table: generate_snapshots(rng, table) for table in raw.ENTITY_TABLES},
        **{table: generate_settings(rng, table) for table in raw.SETTING_TABLES},
        **generate_feed(rng, "device", "conversions", "conversion_values"),
        **generate_feed(rng, "region"),
    }
