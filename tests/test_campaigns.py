"""Tests for campaign attribution against a pure-Python reference that pairs every purchase with every touch."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from urllib.parse import unquote_plus

from tallyhouse.plans.activity.campaigns import campaign_attribution
from tests.support import assert_same_rows, write_input_file, collect_rows, run_sql

WEEK = timedelta(days=7)
EVENTS_SQL = """
    SELECT DISTINCT event_id, account_id, event_type, event_time, event_value, page_url FROM activity_log
    WHERE account_id IS NOT NULL AND event_time IS NOT NULL"""


def parse_utm_source(url):
    query_params = (
        param.partition("=")
        for param in (url or "").partition("#")[0].partition("?")[2].split("&")
    )
    return next(
        (
            unquote_plus(value)
            for name, _, value in query_params
            if name == "utm_source" and value
        ),
        None,
    )


def parse_amount(value):
    is_valid = value is not None and abs(value) < 1e10
    return (
        Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP) if is_valid else 0
    )


def reference_attribution(data_dir):
    events = collect_rows(run_sql(EVENTS_SQL, data_dir))
    touches = defaultdict(list)
    credit = defaultdict(Decimal)
    converted_touches = defaultdict(set)
    for event_id, account_id, event_type, event_time, _, url in events:
        if event_type in ("view", "click") and (source := parse_utm_source(url)):
            touches[account_id].append((event_id, event_time, source))
    for _, account_id, event_type, event_time, value, _ in events:
        if event_type == "purchase":
            attributed_touches = [
                (event_id, source)
                for event_id, touch_time, source in touches[account_id]
                if event_time - WEEK <= touch_time <= event_time
            ]
            for event_id, source in attributed_touches:
                credit[source] += Decimal(parse_amount(value)) / len(attributed_touches)
                converted_touches[source].add(event_id)
            if not attributed_touches:
                credit[None] += parse_amount(value)
    n_touches = Counter(
        source for account_touches in touches.values() for *_, source in account_touches
    )
    return [
        (s, n_touches[s], len(converted_touches[s]), float(credit[s]))
        for s in {*n_touches, *credit}
    ]


def test_sample_data_matches_reference(spark, samples):
    data_dir = str(samples / "sf0.01")
    assert_same_rows(
        campaign_attribution(spark, data_dir), reference_attribution(data_dir)
    )


def test_handles_ties_window_boundaries_and_edge_case_urls(
    spark, at_both_sizes, tmp_path
):
    rng = random.Random(1)
    urls = [
        None,
        "/?utm_source=",
        "/?x_utm_source=a",
        "/#?utm_source=a",
        "/?utm_source=a",
        "/?utm_source=%61&q=1",
    ]
    urls += ["/?utm_source=&utm_source=b+c&utm_source=d", "/?q=1&utm_source=100%#top"]
    offsets = [
        timedelta(0),
        timedelta.resolution,
        WEEK / 2,
        WEEK,
        WEEK + timedelta.resolution,
        5 * WEEK,
    ]
    events = [
        {
            "event_id": event_id,
            "account_id": rng.choice([None, 1, 1, rng.randrange(40)]),
            "event_type": rng.choice(
                [None, "view", "click", "purchase", "purchase", "error"]
            ),
            "event_time": rng.choice(
                [None, *(datetime(2024, 3, 10, 2, 30) + offset for offset in offsets)]
            ),
            "event_value": rng.choice(
                [None, float("nan"), 1e300, -1.005, rng.randrange(10_000) / 100]
            ),
            "page_url": rng.choice(urls),
        }
        for event_id in range(600)
    ]
    data_dir = write_input_file(tmp_path, "activity_log", events + events[:50])
    assert_same_rows(
        campaign_attribution(spark, data_dir), reference_attribution(data_dir)
    )
