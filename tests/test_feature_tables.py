"""Test how history thresholds, date gaps and dimension data issues determine which feature rows are produced."""

from datetime import date, datetime, timezone

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import day, make_events, make_df, make_shop_row, collect_sorted_rows
from tillcast.operators.counts import aggregate_daily_activity, daily_series
from tillcast.operators.eligibility import HistoryRule
from tillcast.operators.lags import MISSING_POLICIES, with_lags
from tillcast.operators.timeline import Timeline
from tillcast.plans.feature_tables import (
    FEATURE_SCHEMA,
    LAG_COLUMNS,
    ORIGINAL_LAG_DAYS,
    build_anchors,
    strict_features,
    zero_filled_features,
)
from tillcast.plans.scoring import scoring_features
from tillcast.sources.readers import read_inputs, read_logs
from tillcast.sources.schemas import conform

ALL_DAYS = set(range(20))
# shop_id -> (payment days, view days, expected anchor days)
STRICT_CASES = {
    1: (ALL_DAYS, ALL_DAYS, [16, 17, 18, 19]),
    2: (range(16), ALL_DAYS, []),
    3: (range(17), ALL_DAYS, [16]),
    4: (ALL_DAYS - {3}, ALL_DAYS, [18, 19]),
    5: (ALL_DAYS, ALL_DAYS - {4}, [19]),
    6: (ALL_DAYS, ALL_DAYS - {19}, [16, 17, 18, 19]),
    7: (ALL_DAYS, [], []),
    8: (ALL_DAYS, ALL_DAYS, []),
    9: (ALL_DAYS, ALL_DAYS, [16, 16, 17, 17, 18, 18, 19, 19]),
    10: (ALL_DAYS - {0, 1}, ALL_DAYS, [18, 19]),
    11: (ALL_DAYS - {19}, ALL_DAYS, [16, 17, 18]),
    12: (ALL_DAYS, ALL_DAYS, [16, 17, 18, 19]),
    None: (ALL_DAYS, ALL_DAYS, []),
}
UNLISTED, LISTED_TWICE, WITHOUT_CITY = 8, 9, 12


def logs(spark, cases):
    payments = [
        event for shop, case in cases.items() for event in make_events(shop, case[0])
    ]
    views = [
        event
        for shop, case in cases.items()
        for event in make_events(shop, case[1], base=101)
    ]
    return make_df(spark, "user_pay", [*payments, (1, 1, None)]), make_df(
        spark, "user_view", views
    )


@pytest.fixture(scope="module")
def strict_inputs(spark):
    shop_ids = [*(shop for shop in STRICT_CASES if shop != UNLISTED), LISTED_TWICE]
    shops = [
        make_shop_row(shop, None if shop == WITHOUT_CITY else "Aston")
        for shop in shop_ids
    ]
    return *logs(spark, STRICT_CASES), make_df(spark, "shop_info", shops)


def test_strict_features_keep_exactly_the_complete_anchors(strict_inputs):
    features_df = strict_features(*strict_inputs)
    assert features_df.schema.toNullable() == FEATURE_SCHEMA
    expected = [
        (shop, str(day(n))) for shop, case in STRICT_CASES.items() for n in case[2]
    ]
    assert collect_sorted_rows(features_df, "shop_id", "date") == expected


def test_lag_columns_match_their_day_offsets(strict_inputs):
    first_row = collect_sorted_rows(strict_features(*strict_inputs))[0]
    assert first_row[:6] == (1, 2024, 3, 2, "Saturday", "2024-03-02")
    assert first_row[6:15] == make_shop_row(1)[1:]
    assert first_row[15:] == (*range(17, 2, -1), *range(116, 102, -1))


def test_original_layout_rotates_lags_six_to_nine(strict_inputs):
    row = (
        strict_features(*strict_inputs, lag_days=ORIGINAL_LAG_DAYS)
        .orderBy("shop_id", "date")
        .first()
    )
    assert [row[f"pay_events_{k}"] for k in range(5, 11)] == [12, 10, 9, 8, 11, 7]
    assert [row[f"view_events_{k}"] for k in range(5, 11)] == [
        112,
        110,
        109,
        108,
        111,
        107,
    ]


def test_zero_filled_features_fill_lags_without_adding_rows(spark):
    cases = {
        21: ([0, 90, 91, 120], []),
        22: ([0, 90, 91, 121], [76, 77, 120]),
        23: ([0, 100, 110], [130]),
        24: ([0, 200], []),
    }
    rows = (
        zero_filled_features(*logs(spark, cases)).orderBy("shop_id", "date").collect()
    )
    assert [
        (r.shop_id, r.date, r.nevents, {c: r[c] for c in LAG_COLUMNS if r[c] != 0})
        for r in rows
    ] == [
        (22, str(day(91)), 92, {"pay_events_1": 91, "view_events_14": 178}),
        (22, str(day(121)), 122, {"view_events_1": 221}),
        (24, str(day(200)), 201, {}),
    ]


def test_strict_rows_equal_zero_filled_rows_with_no_zero_lags(spark, awkward_dir):
    activity = aggregate_daily_activity(*read_logs(spark, awkward_dir))
    rule = HistoryRule(min_span=50, warmup=20)
    complete_df = build_anchors(activity, rule, "zero").filter(
        f"least({', '.join(LAG_COLUMNS)}) > 0"
    )
    assert (
        collect_sorted_rows(build_anchors(activity, rule, "drop"))
        == collect_sorted_rows(complete_df)
        != []
    )


def test_scoring_rows_include_training_rows_for_same_date(spark, sample_dir):
    inputs = read_inputs(spark, sample_dir)
    train_rows = collect_sorted_rows(
        strict_features(*inputs).filter("date = '2024-03-01'").drop("pay_events")
    )
    assert train_rows and set(train_rows) <= set(
        collect_sorted_rows(scoring_features(*inputs, date(2024, 3, 1)))
    )


def test_daily_series_splits_days_at_midnight(spark):
    log = make_df(
        spark,
        "user_pay",
        [
            (1, 1, datetime(2023, 12, 31, 23, 59, 59, 999999)),
            (1, 1, datetime(2024, 1, 1)),
        ],
    )
    assert collect_sorted_rows(daily_series(log)) == [
        (1, 2023, 12, 31, "Sunday", "2023-12-31", 1),
        (1, 2024, 1, 1, "Monday", "2024-01-01", 1),
    ]


def test_timezone_aware_timestamps_use_session_timezone_dates(spark):
    # 04:30 UTC falls on the previous day in New York until daylight saving time starts on 10 March.
    timestamps = [datetime(2024, 3, n, 4, 30, tzinfo=timezone.utc) for n in (9, 10, 11)]
    log = spark.createDataFrame(
        pa.table({"shop_id": [1] * 3, "user_id": [1] * 3, "timestamp": timestamps})
    )
    assert collect_sorted_rows(daily_series(conform(log, "user_pay")), "day") == [
        (8,),
        (9,),
        (11,),
    ]


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(
    cells=st.lists(
        st.sampled_from(["value"] * 5 + ["null", "no row"]), min_size=30, max_size=30
    ),
    offsets=st.permutations([1, 2, 3])
    | st.lists(st.integers(1, 6), min_size=1, max_size=3, unique=True),
    missing=st.sampled_from(MISSING_POLICIES),
)
def test_lags_match_reference_on_sparse_series(spark, cells, offsets, missing):
    series = {
        divmod(n, 15): n + 1 if cell == "value" else None
        for n, cell in enumerate(cells)
        if cell != "no row"
    }
    expected = []
    for (key, step), value in series.items():
        lags = [series.get((key, step - offset)) for offset in offsets]
        if missing != "drop" or None not in lags:
            expected.append(
                (
                    key,
                    step,
                    value,
                    *(lag or 0 if missing == "zero" else lag for lag in lags),
                )
            )

    schema = pa.schema(dict.fromkeys(["key", "step", "n"], pa.int32()))
    table = pa.Table.from_pylist(
        [{"key": k, "step": s, "n": n} for (k, s), n in series.items()], schema
    )
    lagged_df = with_lags(
        spark.createDataFrame(table),
        ["n"],
        offsets,
        missing,
        Timeline(("key",), "step"),
    )
    assert collect_sorted_rows(lagged_df) == expected


@pytest.mark.parametrize(
    "offsets, missing",
    [([], "drop"), ([0, 1], "drop"), ([2, 2], "drop"), ([1], "fill")],
)
def test_with_lags_rejects_invalid_arguments(spark, offsets, missing):
    with pytest.raises(ValueError):
        with_lags(spark.range(1), ["id"], offsets, missing)
