"""Boundary tests with hand-computed expected results. All IDs and hosts are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from footfall.jobs.located_counts import quarantine_messages
from footfall.jobs.quarantine import read_recovered_views, replay_quarantine
from footfall.plans import archives, demand, period_streams, visitors
from tests.builders import (
    START_TIME,
    make_payload,
    make_envelope,
    make_event,
    make_df,
    message,
    view,
    write_tables,
)
from tests.comparing import collect_multiset

# In seconds: the timestamp resolution, one week, and the offset of the first Monday after START_TIME.
MICROSECOND = 1e-6
WEEK_SECONDS = 7 * 86_400
MONDAY_OFFSET_SECONDS = WEEK_SECONDS - 22 * 3600


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables, returning timestamps as seconds since ``START_TIME``."""

    def run_query(query, **tables) -> Counter:
        result_df = query(spark, write_tables(tmp_path, **tables))
        timestamp_cols = [
            name for name, dtype in result_df.dtypes if dtype == "timestamp"
        ]
        start_micros = int(START_TIME.timestamp()) * 10**6
        return collect_multiset(
            result_df.withColumns(
                {c: (F.unix_micros(c) - start_micros) / 1e6 for c in timestamp_cols}
            )
        )

    return run_query


def topic(*records: tuple) -> list[tuple]:
    return [
        message(offset, seconds, value)
        for offset, (seconds, value) in enumerate(records)
    ]


def test_funnel_orders_events_by_time_then_envelope_then_position(run):
    cart = make_event("addToCart", "p")
    purchase = make_event("purchase", "p")
    history = [
        make_envelope(1, 0, view("p"), cart, purchase, visitorId="in one envelope"),
        make_envelope(2, 0, cart, view("p"), purchase, visitorId="cart first"),
        make_envelope(4, 0, cart, visitorId="tie"),
        make_envelope(3, 0, view("p"), purchase, visitorId="tie"),
        make_envelope(5, MICROSECOND, cart, purchase, visitorId="time beats id"),
        make_envelope(6, 0, view("p"), visitorId="time beats id"),
        make_envelope(7, 0, cart, purchase, visitorId="never viewed"),
    ]
    assert run(visitors.product_funnel, envelope_history=history) == {("p", 4, 3, 2): 1}


def test_attribution_window_is_exactly_seven_days(run):
    purchase = make_event("purchase", "p")
    history = [
        make_envelope(1, 0, visitorId="v1", referer="https://a.example/"),
        make_envelope(
            2,
            WEEK_SECONDS,
            purchase,
            visitorId="v1",
            referer="https://www.tickets.example/",
        ),
        make_envelope(3, WEEK_SECONDS + MICROSECOND, purchase, visitorId="v1"),
        make_envelope(
            4, 0, purchase, purchase, visitorId="v2", referer="https://a.example/"
        ),
        make_envelope(5, 0, visitorId="v2", referer="https://B.example/"),
        make_envelope(6, MICROSECOND, visitorId="v2", referer="https://c.example/"),
    ]
    expected = [("a.example", 1, 1), ("b.example", 2, 1), (None, 1, 1)]
    assert run(visitors.referer_attribution, envelope_history=history) == Counter(
        expected
    )


def test_pages_exactly_thirty_minutes_apart_count_as_transition(run):
    page_views = [
        (2, 0, "list"),
        (1, 0, "home"),
        (3, 1800, "home"),
        (4, 3600 + MICROSECOND, "cart"),
    ]
    history = [
        make_envelope(n, seconds, make_event(None, pageName=page), visitorId="v")
        for n, seconds, page in page_views
    ]
    assert run(visitors.page_transitions, envelope_history=history) == Counter(
        [
            (None, "home", 1, 0.5),
            (None, "cart", 1, 0.5),
            ("home", "list", 1, 0.5),
            ("home", None, 1, 0.5),
            ("list", "home", 1, 1.0),
            ("cart", None, 1, 1.0),
        ]
    )


def test_cohort_week_starts_on_monday_at_midnight(run):
    visits = [
        ("v1", MONDAY_OFFSET_SECONDS - MICROSECOND),
        ("v1", MONDAY_OFFSET_SECONDS),
        ("v2", 0),
        ("v2", MONDAY_OFFSET_SECONDS + WEEK_SECONDS),
        ("v3", MONDAY_OFFSET_SECONDS),
    ]
    history = [
        make_envelope(n, seconds, view("p"), visitorId=visitor_id)
        for n, (visitor_id, seconds) in enumerate(visits)
    ]
    march_cohort = date(2025, 3, 31)
    april_cohort = date(2025, 4, 7)
    assert run(visitors.weekly_retention, envelope_history=history) == Counter(
        [
            (march_cohort, 0, 2, 2, 1.0),
            (march_cohort, 1, 1, 2, 0.5),
            (march_cohort, 2, 1, 2, 0.5),
            (april_cohort, 0, 1, 1, 1.0),
        ]
    )


def test_trending_products_breaks_ties_by_name(run):
    history = [
        make_envelope(
            1, MONDAY_OFFSET_SECONDS - MICROSECOND, *map(view, ["a", "flat", "gone"])
        ),
        make_envelope(
            2, MONDAY_OFFSET_SECONDS, *map(view, ["a", "a", "B", "c", "c", "flat"])
        ),
    ]
    week = date(2025, 4, 7)
    assert run(demand.trending_products, envelope_history=history) == Counter(
        [(week, 1, "c", 2, 0, 2), (week, 2, "B", 1, 0, 1), (week, 3, "a", 2, 1, 1)]
    )


def test_spike_requires_five_views_and_over_three_times_full_hour_baseline(run):
    def make_views_payload(**counts: int) -> bytes:
        return make_payload(*map(view, Counter(counts).elements()))

    messages = topic(
        (0, make_views_payload(over=9, level=10, expired=50)),
        (3600 - MICROSECOND, make_views_payload(no_baseline=20)),
        (3600, make_views_payload(over=5, level=5, few=4)),
        (4200, make_views_payload(expired=5)),
    )
    expected = [(3600, "over", 5, 9), (4200, "expired", 5, 0)]
    assert run(
        period_streams.view_spikes_stream, tracking_messages=messages
    ) == Counter(expected)


def test_deduplicates_messages_within_exactly_ten_minutes_of_any_duplicate(run):
    value = make_payload(view("p"), view("p"))
    messages = topic(
        *[(seconds, value) for seconds in (3000, 3000, 3600, 4200, 4800 + MICROSECOND)]
    )
    result = run(period_streams.deduplicated_counts_stream, tracking_messages=messages)
    assert result == Counter([(0, "7", "Jazz", "p", 2), (3600, "7", "Jazz", "p", 2)])


def test_gap_of_exactly_thirty_minutes_continues_session(run):
    messages = topic(
        (0, make_payload(view("p"), view("p"), view(""), visitorId="v")),
        (0, make_payload(visitorId="v")),
        (1800, make_payload(view("q"), visitorId="v")),
        (3600 + MICROSECOND, make_payload(visitorId="v")),
    )
    result = run(period_streams.visitor_sessions_stream, tracking_messages=messages)
    assert result == Counter(
        [("v", 0, 1800, 3, 4, 2), ("v", 3600.000001, 3600.000001, 1, 0, 0)]
    )


def test_purchase_lookback_is_exactly_one_hour(run):
    view_payload = make_payload(view("p"), visitorId="v")
    purchase = make_event("purchase", "p")
    messages = topic(
        (30 - MICROSECOND, view_payload),
        (30, view_payload),
        (
            3630,
            make_payload(
                purchase, view("p"), make_event("purchase", "q"), visitorId="v"
            ),
        ),
        (3630 + MICROSECOND, view_payload),
    )
    result = run(period_streams.view_to_purchase_stream, tracking_messages=messages * 2)
    assert result == Counter(
        [(0, 2, 0, "v", "p", 3630, 2, 30), (0, 2, 2, "v", "q", 3630, 0, None)]
    )


def test_cart_is_abandoned_after_exactly_thirty_minutes(run):
    def make_events_payload(event_name: str, *products: str) -> bytes:
        return make_payload(
            *[make_event(event_name, product) for product in products], visitorId="v"
        )

    messages = topic(
        (-MICROSECOND, make_events_payload("purchase", "bought before")),
        (
            0,
            make_events_payload(
                "addToCart",
                "at once",
                "just in time",
                "too late",
                "renewed",
                "bought before",
            ),
        ),
        (0, make_events_payload("purchase", "at once")),
        (1800, make_events_payload("purchase", "just in time")),
        (1800 + MICROSECOND, make_events_payload("purchase", "too late")),
        (1800, make_events_payload("addToCart", "renewed")),
        (3600, b"the last message, malformed on purpose"),
    )
    result = run(period_streams.abandoned_carts_stream, tracking_messages=messages)
    assert result == Counter(
        [("v", "too late", 0, 1800), ("v", "bought before", 0, 1800)]
    )


def test_erasure_removes_line_with_injected_second_user_id(run):
    # The second line deliberately injects the erased user's ID after another user's.
    payloads = ['{"userId":"a"}', '{"userId":"a"}],"x":[{"userId":"erase-me"}']
    payloads += [
        '{"userId":"erase-me","visitorId":"d"}',
        '{"visitorId":"d"}',
        "{}",
    ] * 300
    lines = [
        (line_number, "20250217", payload)
        for line_number, payload in enumerate(payloads)
    ]
    requests = [(1, "erase-me", START_TIME)]
    retained = run(
        archives.archive_erasure, archive_lines=lines, erasure_requests=requests
    )
    assert retained == Counter([lines[0], *lines[4::3]])


def test_quarantine_replay_recovers_each_view_once(spark, tmp_path):
    # These messages are intentionally malformed.
    view_json = '{"properties":{"core:productView":1,"products":1.50,"genre":["Jazz"],"genreId":true}}'
    values = [
        f'[5,{{"events":[null,"x",{view_json}],"context":{{"visitorId":"v"}}}}]',
        f'{{"events":{view_json},"context":[]}}',
        f'{{"events":[{view_json}]}}',
        f'[{{"events":[{view_json}]}}',
        f'[{{"events":[{view_json}]}}] x',
        "7",
    ]
    messages = make_df(
        spark, "tracking_messages", topic(*[(0, value.encode()) for value in values])
    )
    quarantine_path, recovered_path, unrecovered_path = (
        str(tmp_path / name) for name in ("in", "out", "rest")
    )
    for batch in ("first", "again"):
        quarantine_messages(messages, quarantine_path, batch)
        replay_quarantine(spark, quarantine_path, recovered_path, unrecovered_path)
    assert collect_multiset(
        read_recovered_views(spark, recovered_path).drop("arrived_at")
    ) == Counter(
        [
            (0, 0, 1, 2, "v", "true", None, "1.50"),
            (0, 1, 0, 0, None, "true", None, "1.50"),
        ]
    )
    unrecovered_rows = (
        spark.read.parquet(unrecovered_path).orderBy("log_offset").collect()
    )
    assert [row.msg_value.decode() for row in unrecovered_rows] == values[3:]
