"""Check the ridge models, each of which has a unique solution, against a least-squares reference."""

from collections import Counter
from datetime import date, timedelta
from itertools import combinations, product

import numpy as np
import pytest
from pytest import approx

from tests.awkward import TABLES
from tests.brute_force import (
    daily_counts,
    get_lag_counts,
    predict_log_scale,
    compute_anchor_lags,
    fit_ridge,
    rmse,
)
from tests.support import at, day, get_file_mtimes, make_df, collect_sorted_rows
from tillcast.jobs import nightly
from tillcast.jobs.forecast_monitor import ForecastMonitor
from tillcast.jobs.nightly import NightlyCycle
from tillcast.models.autoregression import per_shop_autoregression
from tillcast.models.fitting import moments_by
from tillcast.models.lag_regression import (
    TEST_FROM,
    lag_depth_selection,
    linear_pay_forecast,
)
from tillcast.models.level_effects import LevelModel, fit_with_levels
from tillcast.models.reconciliation import reconciled_pay_forecast
from tillcast.operators.feed import LateDeliveryError
from tillcast.sources.readers import read_logs, read_table

PAYS = daily_counts(TABLES["user_pay"])
VIEWS = daily_counts(TABLES["user_view"])
ANCHORS = compute_anchor_lags(PAYS, VIEWS, PAYS)


def test_linear_forecast(spark, awkward_dir):
    train_keys = [key for key in ANCHORS if key[1] < TEST_FROM]
    coefficients = fit_ridge(
        [ANCHORS[key] for key in train_keys], [PAYS[key] for key in train_keys]
    )
    expected = [
        (
            *key,
            PAYS[key],
            approx(np.exp(predict_log_scale(coefficients, row)), rel=1e-9),
        )
        for key, row in ANCHORS.items()
        if key[1] >= TEST_FROM
    ]
    assert (
        collect_sorted_rows(linear_pay_forecast(spark, awkward_dir)) == expected != []
    )


def test_lag_depth_selection(spark, awkward_dir):
    expected = []
    months = sorted({anchor.replace(day=1) for _, anchor in ANCHORS})
    for month, depth, uses_views in product(months[1:], (1, 3, 7, 14), (False, True)):
        features = {
            key: row[:depth] + row[14 : 14 + depth * uses_views]
            for key, row in ANCHORS.items()
        }
        train_keys = [key for key in ANCHORS if key[1] < month]
        test_keys = [key for key in ANCHORS if key[1].replace(day=1) == month]
        coefficients = fit_ridge(
            [features[key] for key in train_keys], [PAYS[key] for key in train_keys]
        )
        errors = predict_log_scale(
            coefficients, [features[key] for key in test_keys]
        ) - np.log([PAYS[key] for key in test_keys])
        expected.append(
            (
                month,
                depth,
                uses_views,
                len(train_keys),
                len(test_keys),
                approx(rmse(errors), rel=1e-9),
            )
        )
    assert (
        collect_sorted_rows(lag_depth_selection(spark, awkward_dir)) == expected != []
    )


def test_per_shop_autoregression(spark, awkward_dir):
    expected = []
    for shop in sorted({shop for shop, _ in PAYS}):
        train_keys = [
            key for key in PAYS if key[0] == shop and all(get_lag_counts(PAYS, *key))
        ]
        if len(train_keys) >= 30:
            features = [get_lag_counts(PAYS, *key) for key in train_keys]
            counts = [PAYS[key] for key in train_keys]
            coefficients = fit_ridge(features, counts)
            estimates = [
                *coefficients,
                rmse(predict_log_scale(coefficients, features) - np.log(counts)),
            ]
            expected.append(
                (
                    shop,
                    len(train_keys),
                    *(approx(value, abs=1e-8) for value in estimates),
                )
            )
    assert (
        collect_sorted_rows(per_shop_autoregression(spark, awkward_dir))
        == expected
        != []
    )


def expected_nightly_counts(night: date) -> tuple[Counter, ...]:
    received = [
        event for event in set(TABLES["event_feed"]) if event[1].date() <= night
    ]
    return tuple(
        daily_counts(
            event
            for event in TABLES[f"user_{log_name}"]
            + [event[3:] for event in received if event[2] == log_name]
            if event[2] and event[2].date() <= night
        )
        for log_name in ("pay", "view")
    )


def expected_nightly_forecasts(night: date) -> list[tuple]:
    pays, views = expected_nightly_counts(night)
    train_features = compute_anchor_lags(pays, views, pays)
    coefficients = fit_ridge(
        list(train_features.values()), [pays[key] for key in train_features]
    )
    next_day_features = compute_anchor_lags(
        pays, views, {(shop, night + timedelta(1)) for shop, _ in pays}
    )
    forecasts = {
        shop: np.exp(predict_log_scale(coefficients, row))
        for (shop, _), row in next_day_features.items()
    }
    return [
        (night, shop, approx(forecast, rel=1e-9))
        for shop, forecast in forecasts.items()
    ]


def test_nightly_cycle_resumes_and_reruns_single_partition(
    spark, awkward_dir, tmp_path
):
    def make_cycle():
        return NightlyCycle(spark, str(tmp_path))

    nights = [date(2024, 5, n) for n in (1, 2, 3, 4)]
    feed = read_table(spark, awkward_dir, "event_feed")
    expected = [
        forecast for night in nights for forecast in expected_nightly_forecasts(night)
    ]
    make_cycle().load_logs(*read_logs(spark, awkward_dir))
    assert make_cycle().run_pending(feed, max_nights=1) == nights[:1]
    assert make_cycle().run_pending(feed) == nights[1:]
    assert make_cycle().run_pending(feed) == []
    assert collect_sorted_rows(make_cycle().read()) == expected != []
    assert len(make_cycle().model_of(nights[1]).weights) == 28

    mtimes_before = get_file_mtimes(tmp_path)
    make_cycle().run_night(feed, nights[1])
    changed_files = get_file_mtimes(tmp_path).items() ^ mtimes_before.items()
    assert changed_files and all(
        "run_date=2024-05-02" in path.parts for path, _ in changed_files
    )
    assert collect_sorted_rows(make_cycle().read()) == expected


def test_nightly_cycle_supports_out_of_order_runs_and_point_in_time_scoring(
    spark, awkward_dir, tmp_path
):
    cycle = NightlyCycle(spark, str(tmp_path))
    feed = read_table(spark, awkward_dir, "event_feed")
    nights = [date(2024, 5, n) for n in (1, 2, 3, 4)]
    cycle.load_logs(*read_logs(spark, awkward_dir))
    cycle.run_night(feed, nights[2])
    assert (
        collect_sorted_rows(cycle.read()) == expected_nightly_forecasts(nights[2]) != []
    )
    assert cycle.run_pending(feed) == [*nights[:2], nights[3]]
    forecasts = collect_sorted_rows(cycle.read())
    assert forecasts == [
        forecast for night in nights for forecast in expected_nightly_forecasts(night)
    ]

    expected = []
    for run_date, scored_on in combinations(nights, 2):
        pays, _ = expected_nightly_counts(scored_on)
        pairs = [
            (value, pays[shop, night + timedelta(1)])
            for night, shop, value in forecasts
            if night == run_date
        ]
        predicted, actual = np.array(pairs).T
        metrics = (
            predicted.sum(),
            actual.sum(),
            np.abs(predicted - actual).mean(),
            rmse(predicted - actual),
        )
        expected.append((run_date, scored_on, len(pairs), *map(approx, metrics)))
    monitor = ForecastMonitor(cycle)
    assert monitor.score_pending() == nights and monitor.score_pending() == []
    mtimes_before = get_file_mtimes(tmp_path)
    monitor.score_night(nights[2])
    assert all(
        "scored_on=2024-05-03" in path.parts
        for path, _ in get_file_mtimes(tmp_path).items() ^ mtimes_before.items()
    )
    assert collect_sorted_rows(monitor.read()) == expected


def test_incremental_run_recomputes_only_anchors_near_new_events(
    spark, tmp_path, monkeypatch
):
    log = [
        (shop, 1, at(n))
        for shop in range(20)
        for n in range(-200, 0)
        for _ in range(1 + n * shop % 3)
    ]
    new_events = {1: [(0, 1, at(1))], 2: [(1, 1, at(-100)), (2, 1, at(-400))]}
    feed = [
        (event[0], at(night), "pay", *event)
        for night, batch in new_events.items()
        for event in batch
    ]
    cycle = NightlyCycle(spark, str(tmp_path))
    cycle.load_logs(make_df(spark, "user_pay", log), make_df(spark, "user_view", log))
    cycle.run_pending(make_df(spark, "event_feed", feed), max_nights=1)

    captured_dfs = []
    monkeypatch.setattr(
        nightly,
        "moments_by",
        lambda df, *args: captured_dfs.append(df) or moments_by(df, *args),
    )
    cycle.run_pending(make_df(spark, "event_feed", feed))
    assert 0 < sum(df.count() for df in captured_dfs) <= 2 * 2 * 28
    pays = daily_counts([*log, *new_events[1], *new_events[2]])
    train_features = compute_anchor_lags(pays, daily_counts(log), pays)
    model = cycle.model_of(day(2))
    assert [model.intercept, *model.weights.values()] == approx(
        fit_ridge([*train_features.values()], [*map(pays.get, train_features)])
    )

    for late_day in (2, 0):
        with pytest.raises(LateDeliveryError, match=str(day(late_day))):
            cycle.run_pending(
                make_df(
                    spark, "event_feed", [*feed, (9, at(late_day), "pay", 1, 1, at(0))]
                )
            )


def test_level_effects_round_trip_and_unseen_levels_have_no_effect(spark, tmp_path):
    train_df = spark.range(3000).selectExpr(
        "id % 10 AS x",
        "array('a b', 'null', NULL)[id % 3] AS kind",
        "2 * x + array(-1, 0, 1)[id % 3] AS y",
    )
    fit_with_levels(train_df, "y", ["x"], ["kind"], penalty=0.01).save(
        str(tmp_path / "model")
    )
    model = LevelModel.load(spark, str(tmp_path / "model"))
    test_df = spark.sql(
        "SELECT 5 AS x, posexplode(array('a b', 'null', NULL, 'new')) AS (n, kind)"
    )
    assert [
        value for _, value in collect_sorted_rows(model.apply(test_df), "n", "value")
    ] == approx([9, 10, 11, 10], abs=0.01)


def test_level_effects_fit_high_cardinality_column_with_few_rows_per_level(
    spark, tmp_path
):
    locations = spark.range(5000).selectExpr(
        "id AS location", "id % 7 AS city", "sin(id) + city / 10 AS effect"
    )
    train_df = locations.selectExpr("*", "explode(array(-1, 1)) AS x").selectExpr(
        "*", "effect + 3 * x AS y"
    )
    fit_with_levels(train_df, "y", ["x"], ["city", "location"], penalty=0.001).save(
        str(tmp_path / "model")
    )
    model = LevelModel.load(spark, str(tmp_path / "model"))
    assert collect_sorted_rows(model.levels.groupBy("term").count()) == [
        ("city", 7),
        ("location", 5000),
    ]
    assert model.apply(train_df).selectExpr("max(abs(value - y))").first()[0] < 0.001


def test_reconciled_forecasts_match_weighted_least_squares(spark, awkward_dir):
    last_day = date(2024, 4, 30)
    shops = sorted(
        {shop for shop, pay_date in PAYS if 0 <= (last_day - pay_date).days < 56}
    )
    shop_locations = [
        {row[1:3] for row in TABLES["shop_info"] if row[0] == shop} for shop in shops
    ]
    paths = [
        (*(locations.pop() if len(locations) == 1 else (None, None)), shop)
        for locations, shop in zip(shop_locations, shops)
    ]
    groups = list({path[:depth] for path in paths for depth in range(4)})
    summing_matrix = np.array(
        [[path[: len(group)] == group for path in paths] for group in groups], float
    )
    totals = summing_matrix @ [
        [PAYS[shop, last_day - timedelta(days_ago)] for days_ago in range(56)]
        for shop in shops
    ]
    scale = totals.sum(axis=1) ** -0.5

    expected = {}
    for horizon in range(1, 8):
        base = np.median(totals[:, 7 - horizon :: 7], axis=1)
        reconciled = (
            summing_matrix
            @ np.linalg.lstsq(
                summing_matrix * scale[:, None], base * scale, rcond=None
            )[0]
        )
        for group, values in zip(groups, zip(base, reconciled)):
            expected[
                (
                    len(group),
                    *group,
                    *[None] * (3 - len(group)),
                    last_day + timedelta(horizon),
                )
            ] = values
    rows = collect_sorted_rows(reconciled_pay_forecast(spark, awkward_dir))
    assert len(rows) == len(expected) and any(row[5] != approx(row[6]) for row in rows)
    assert {row[:5]: approx(row[5:], abs=1e-8) for row in rows} == expected
