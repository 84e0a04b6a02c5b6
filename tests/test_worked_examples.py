"""Small test cases with hand-calculated expected results."""

from pytest import approx

from tests.support import at, day, make_df, collect_sorted_rows
from tillcast.models.intermittent import (
    classify_demand_patterns,
    forecast_intermittent_demand,
)
from tillcast.operators.counts import count_daily_events
from tillcast.plans.organic import aggregate_organic_activity
from tillcast.plans.payers import build_view_to_pay_features
from tillcast.reports.feed_delays import summarise_delivery_delays


def make_daily_payments(spark, counts_by_shop: dict[int, dict[int, int]]):
    daily_counts = [
        (shop_id, n, count)
        for shop_id, counts in counts_by_shop.items()
        for n, count in counts.items()
    ]
    return count_daily_events(
        make_df(
            spark,
            "user_pay",
            [
                (shop_id, 1, at(n))
                for shop_id, n, count in daily_counts
                for _ in range(count)
            ],
        )
    )


def test_heavy_account_threshold_is_inclusive_and_applied_per_log(spark):
    payments = [
        (1, 9, at(0)),
        (1, 9, at(1)),
        (1, 2, at(0)),
        (1, 3, at(0)),
        *[(1, None, at(0))] * 4,
    ]
    views = [(1, 9, at(1)), (1, 2, at(1)), (1, 3, at(1))]
    organic_df = aggregate_organic_activity(
        make_df(spark, "user_pay", payments),
        make_df(spark, "user_view", views),
        min_share=0.5,
    )
    assert collect_sorted_rows(organic_df) == [
        (1, day(0), 6, None, 1, 0),
        (1, day(1), None, 3, 1, 0),
    ]


def test_delivery_delays_use_calendar_days_and_deduplicate_events(spark):
    feed_rows = [
        *[(1, at(3, "00:01"), "pay", 1, 7, at(2, "23:59"))] * 2,
        (2, at(3), "pay", 1, 7, at(3, "00:00")),
        (3, at(3), "pay", 2, 7, at(5)),
        (4, at(3), "pay", 1, 7, at(-7)),
        (5, at(3), "view", 1, 7, at(2)),
        (6, at(3), "pay", None, 7, at(3)),
    ]
    assert collect_sorted_rows(
        summarise_delivery_delays(make_df(spark, "event_feed", feed_rows))
    ) == [
        ("pay", 0, 2, 2, 0.5),
        ("pay", 1, 1, 1, 0.75),
        ("pay", 10, 1, 1, 1.0),
        ("view", 1, 1, 1, 1.0),
    ]


def test_classifies_each_demand_pattern(spark):
    counts_by_shop = {
        1: dict.fromkeys(range(18), 2),
        2: {n: 9 if n % 2 else 1 for n in range(18)},
        3: {0: 2, 8: 2, 16: 2},
        4: {0: 1, 16: 9},
        5: {0: 1, 15: 1},
    }
    assert collect_sorted_rows(
        classify_demand_patterns(make_daily_payments(spark, counts_by_shop))
    ) == [
        (1, 18, 1.0, 0.0, "smooth"),
        (2, 18, 1.0, approx(16 / 25), "erratic"),
        (3, 3, 8.0, 0.0, "intermittent"),
        (4, 2, 16.0, approx(16 / 25), "lumpy"),
    ]


def test_zero_demand_days_decay_probability_but_not_demand_size(spark):
    # The demand probability is 1, 0.5, 0.75, 0.375, and the demand size is 4, 4, 3, 3.
    forecast_df = forecast_intermittent_demand(
        make_daily_payments(spark, {1: {0: 4, 2: 2, 4: 50}, 2: {4: 1}}),
        day(3),
        smoothing=0.5,
    )
    assert collect_sorted_rows(forecast_df) == [(1, 0.375, 3.0, 1.125)]


def test_view_attribution_window_spans_exactly_24_hours(spark):
    views_df = make_df(spark, "user_view", [(1, 0, at(0, "10:30"))])
    payment_times = [
        at(0, "10:29"),
        at(0, "10:30"),
        at(0, "12:30"),
        at(1, "10:30"),
        at(1, "10:30:00.000001"),
    ]
    payments_df = make_df(
        spark,
        "user_pay",
        [*((1, 0, time) for time in payment_times), (1, None, at(1, "00:00"))],
    )
    assert collect_sorted_rows(build_view_to_pay_features(payments_df, views_df)) == [
        (1, day(0), 3, 2, 3600.0),
        (1, day(1), 3, 1, 86400.0),
    ]
