"""Tests for models with no exact reference output: holdout accuracy, data leakage and edge cases."""

from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pytest import approx

from tests.awkward import TABLES
from tests.brute_force import rmse
from tests.support import (
    assert_results_equal,
    at,
    day,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from tillcast.catalog import QUERIES
from tillcast.models import attribute_model, rhythms
from tillcast.models.intervals import predict_payment_intervals
from tillcast.models.rhythms import cluster_profiles
from tillcast.plans import shared_sql as sql
from tillcast.plans.feature_tables import LAG_COLUMNS, PAY_LAGS
from tillcast.sources.readers import read_inputs

LATER_ANCHORS_SQL = f"WITH {sql.ANCHORS} SELECT * RENAME (d AS anchor_date) FROM anchors WHERE d >= '2024-04-01'"


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def giant_shop_dir(sample_dir, tmp_path):
    """Skew the sample logs by adding a shop with as many events as all other shops combined."""
    output_dir = write_tables(tmp_path)
    for log in ("user_pay", "user_view"):
        skewed_table = run_sql(
            sample_dir,
            f"FROM {log} UNION ALL SELECT * REPLACE (-1 AS shop_id) FROM {log}",
        )
        pq.write_table(skewed_table, tmp_path / f"{log}.parquet")
    return output_dir


def join_ground_truth(
    spark, query_name: str, data_dir: str, truth_sql: str
) -> pd.DataFrame:
    """Join a query's result to the ground truth, asserting a one-to-one match on all shared columns."""
    result = QUERIES[query_name](spark, data_dir).toArrow().to_pandas()
    truth = run_sql(data_dir, truth_sql).to_pandas()
    joined = result.merge(truth, validate="one_to_one")
    assert len(joined) == len(result) == len(truth) > 0
    assert np.isfinite(result.select_dtypes("float")).all(axis=None)
    return joined


def test_attribute_forecast_beats_14_day_mean(spark, data_dir):
    truth_sql = f"{LATER_ANCHORS_SQL} AND shop_id IN (SELECT shop_id FROM shop_info)"
    pdf = join_ground_truth(spark, "attribute_pay_forecast", data_dir, truth_sql)
    assert (pdf.predicted > 0).all()
    if len(pdf) >= 1000:
        baseline = pdf[list(PAY_LAGS)].mean(axis=1)
        assert rmse(np.log(pdf.predicted / pdf.pay_events)) < 0.9 * rmse(
            np.log(baseline / pdf.pay_events)
        )


def test_feature_contributions_reconstruct_forecasts(spark, sample_dir):
    explanations = (
        QUERIES["forecast_explanations"](spark, sample_dir).toArrow().to_pandas()
    )
    forecasts = explanations.groupby(["shop_id", "anchor_date"])
    assert (forecasts.feature.nunique() == 28 + 4 + 9).all()
    reconstructed = forecasts.baseline.first() * np.exp(forecasts.contribution.sum())
    predicted = [
        row[-1]
        for row in collect_sorted_rows(
            QUERIES["attribute_pay_forecast"](spark, sample_dir)
        )
    ]
    assert list(reconstructed) == approx(predicted) and list(
        forecasts.predicted.first()
    ) == approx(predicted)
    assert (
        explanations.contribution.abs()
        .groupby(explanations.feature_kind)
        .sum()
        .idxmax()
        == "lag"
    )


def test_saved_model_is_explained_without_refitting(
    spark, awkward_dir, tmp_path, monkeypatch
):
    model_dir = str(tmp_path / "model")
    features_df = attribute_model.train_full_model(
        read_inputs(spark, awkward_dir), date(2024, 3, 1), model_dir
    )
    monkeypatch.delattr(attribute_model, "fit_with_levels")
    explanations_df = attribute_model.forecast_explanations(
        spark, awkward_dir, model_dir=model_dir
    )
    forecasts = (
        attribute_model.forecast(model_dir, features_df)
        .where("anchor_date >= '2024-04-01'")
        .toArrow()
    )
    assert len(forecasts) > 0
    assert_results_equal(
        explanations_df.where("feature = 'month'").select(forecasts.column_names),
        forecasts,
    )


def test_size_band_interval_shrinkage_decreases_with_more_training_data(spark):
    # The small shop's payments equal its lags. Three much larger shops (0, 5 and 200 training days) double theirs.
    shops_df = spark.sql(
        "SELECT * FROM VALUES (1, 100, 1, 4000), (2, 1e3, 2, 0), (3, 1e4, 2, 5), (4, 1e5, 2, 200)"
    )
    df = shops_df.selectExpr(
        "col1 AS shop_id",
        "col2 * col3 AS pay_events",
        f"explode(sequence(DATE '{day(0)}' - col4, DATE '{day(0)}')) AS event_date",
        *(f"col2 AS {lag}" for lag in LAG_COLUMNS),
    )
    errors_df = predict_payment_intervals(df, day(0)).selectExpr(
        "shop_id", "abs(ln(sqrt(low * high) / pay_events))"
    )
    _, unseen_error, sparse_error, dense_error = (
        error for _, error in collect_sorted_rows(errors_df)
    )
    assert unseen_error > sparse_error > dense_error


def test_repeat_payer_probabilities_beat_base_rate(spark, data_dir):
    truth_sql = """
        SELECT shop_id, user_id, count(*) FILTER (d <= '2024-04-16') AS pay_events,
            max(d) FILTER (d <= '2024-04-16') AS last_pay_date,
            bool_or(d BETWEEN '2024-04-17' AND '2024-04-30') AS paid_again
        FROM (SELECT *, "timestamp"::DATE AS d FROM user_pay WHERE COLUMNS(*) IS NOT NULL)
        GROUP BY ALL HAVING pay_events > 0
    """
    pdf = join_ground_truth(spark, "repeat_payer_forecast", data_dir, truth_sql)
    assert pdf.chance.between(0, 1).all()
    if min(pdf.paid_again.sum(), (~pdf.paid_again).sum()) >= 1000:
        assert np.square(pdf.chance - pdf.paid_again).mean() < 0.9 * pdf.paid_again.var(
            ddof=0
        )


@pytest.mark.parametrize("data", ["large_dir", "awkward_dir", "giant_shop_dir"])
def test_intervals_meet_target_coverage_and_beat_order_statistics(spark, request, data):
    pdf = join_ground_truth(
        spark,
        "pay_forecast_intervals",
        request.getfixturevalue(data),
        LATER_ANCHORS_SQL,
    )
    assert ((pdf.low >= 0) & (pdf.low <= pdf.high)).all()

    def interval_score(low, high):
        return np.mean(
            high
            - low
            + 10 * np.abs(pdf.pay_events - np.clip(pdf.pay_events, low, high))
        )

    if len(pdf) >= 1000:
        sorted_lags = np.sort(pdf[list(PAY_LAGS)])
        assert 0.75 < pdf.pay_events.between(pdf.low, pdf.high).mean() < 0.85
        assert interval_score(pdf.low, pdf.high) < 0.95 * interval_score(
            sorted_lags[:, 1], sorted_lags[:, -2]
        )


def test_fortnight_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    truth_sql = f"""
        WITH {sql.PAY_DAYS}, targets AS (
            SELECT shop_id, unnest(range(1, 15))::INTEGER AS horizon FROM spans
            WHERE first_d < '2024-04-01'
                AND shop_id IN (SELECT shop_id FROM pay WHERE d BETWEEN '2024-04-03' AND '2024-04-16')
        )
        SELECT t.*, DATE '2024-04-16' + horizon AS forecast_date, coalesce(a.n, 0) AS pay_events,
            coalesce(b.n, 0) AS last_week
        FROM targets t
        LEFT JOIN pay a ON a.shop_id = t.shop_id AND a.d = DATE '2024-04-16' + horizon
        LEFT JOIN pay b ON b.shop_id = t.shop_id AND b.d = DATE '2024-04-10' + (horizon - 1) % 7
    """
    pdf = join_ground_truth(spark, "fortnight_pay_forecast", data_dir, truth_sql)
    assert (pdf.predicted >= 0).all()
    if len(pdf) >= 1000:
        actual = np.log1p(pdf.pay_events)
        assert rmse(np.log1p(pdf.predicted) - actual) < 0.85 * rmse(
            np.log1p(pdf.last_week) - actual
        )


def test_dormancy_risk_ranks_dormant_shops_above_active_shops(spark, data_dir):
    truth_sql = f"""
        WITH {sql.PAY_DAYS}
        SELECT shop_id, NOT bool_or(d BETWEEN '2024-04-17' AND '2024-04-30') AS went_dormant FROM pay
        GROUP BY shop_id HAVING min(d) < '2024-03-25' AND bool_or(d BETWEEN '2024-04-03' AND '2024-04-09')
    """
    pdf = join_ground_truth(spark, "shop_dormancy_risk", data_dir, truth_sql)
    assert pdf.risk.between(0, 1).all()
    dormant_risks = pdf.risk[pdf.went_dormant].to_numpy()
    active_risks = pdf.risk[~pdf.went_dormant].to_numpy()
    if len(dormant_risks) >= 50:
        assert np.mean(dormant_risks[:, None] > active_risks) > 0.82


def test_new_shop_demand_beats_geometric_mean(spark, data_dir):
    shops_sql = f"""
        WITH {sql.PAY_DAYS}
        SELECT shop_id, min(d) AS first_pay_date, sum(n) / count(*) AS true_mean
        FROM pay SEMI JOIN shop_info USING (shop_id) GROUP BY shop_id
    """
    pdf = join_ground_truth(
        spark, "new_shop_demand", data_dir, f"{shops_sql} HAVING min(d) >= '2024-02-01'"
    )
    assert (pdf.predicted > 0).all() and list(pdf.mean_daily_pay) == approx(
        list(pdf.true_mean)
    )
    if len(pdf) >= 200:
        log_baseline = np.log(
            run_sql(data_dir, f"{shops_sql} HAVING min(d) < '2024-02-01'")["true_mean"]
        ).mean()
        assert rmse(np.log(pdf.predicted / pdf.true_mean)) < 0.8 * rmse(
            log_baseline - np.log(pdf.true_mean)
        )


def test_rhythm_clusters_are_compact_and_converged(spark, data_dir):
    truth_sql = f"""
        SELECT shop_id, count(*) AS pay_events, [
            {sql.expand_template('avg((isodow("timestamp") = {k})::INTEGER)', range(1, 8))},
            {sql.expand_template('avg((hour("timestamp") = {k})::INTEGER)', range(24))}
        ] AS profile
        FROM user_pay WHERE shop_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY shop_id HAVING count(*) >= 100
    """
    pdf = join_ground_truth(spark, "shop_rhythm_clusters", data_dir, truth_sql)
    profiles = np.stack(pdf.profile)
    cluster_ids = np.unique(pdf.cluster_id)
    assert (
        list(pdf.groupby("cluster_id").shop_id.min()) == list(cluster_ids)
        and len(cluster_ids) == 6
    )
    centroids = np.stack(
        [
            profiles[pdf.cluster_id == cluster_id].mean(axis=0)
            for cluster_id in cluster_ids
        ]
    )
    distances = np.square(profiles[:, None] - centroids).sum(axis=2)
    assigned_distances = distances[
        np.arange(len(pdf)), np.searchsorted(cluster_ids, pdf.cluster_id)
    ]
    assert list(pdf.squared_distance) == approx(list(assigned_distances))
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.98
    if len(pdf) >= 100:
        assert (
            assigned_distances.sum()
            < 0.35 * np.square(profiles - profiles.mean(axis=0)).sum()
        )


@pytest.mark.parametrize("distinct", [1, 4, 6, 7])
def test_cluster_count_matches_distinct_profiles_up_to_k(spark, distinct):
    profiles_df = spark.range(300).selectExpr(
        "id AS shop_id",
        "100L AS pay_events",
        f"array_repeat(0.1D + least(id, {distinct - 1}) / 1e4, 31) AS profile",
    )
    assert cluster_profiles(profiles_df, restarts=1).select(
        "cluster_id"
    ).distinct().count() == min(distinct, 6)


def test_clustering_converges_on_nearly_identical_profiles(spark):
    points = 0.1 + np.random.default_rng(5).normal(scale=1e-5, size=(400, 31))
    table = pa.table(
        {"shop_id": range(400), "pay_events": [100] * 400, "profile": list(points)}
    )
    clustered_df = cluster_profiles(spark.createDataFrame(table), restarts=1)
    _, labels = np.array(collect_sorted_rows(clustered_df, "shop_id", "cluster_id")).T
    cluster_ids = np.unique(labels)
    centroids = np.stack(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    assert (
        np.mean(
            cluster_ids[
                np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
            ]
            == labels
        )
        >= 0.99
    )


def test_kmeans_does_not_stop_early_on_slow_convergence(spark, monkeypatch):
    # With centroids initialized at the dense end of a long tail, the boundary takes dozens of iterations to converge.
    monkeypatch.setattr(rhythms, "_SLOTS", ["only"])
    monkeypatch.setattr(rhythms, "_MAX_MISPLACED", 0)
    history = []
    original_fn = rhythms._misplaced_share
    monkeypatch.setattr(
        rhythms,
        "_misplaced_share",
        lambda *args: history.append(original_fn(*args)) or history[-1],
    )
    points = np.arange(1, 20_001) ** -0.5
    table = pa.table(
        {"shop_id": range(len(points)), "profile": points[:, None].tolist()}
    )
    rhythms._run_kmeans(
        spark.createDataFrame(table).coalesce(1), [[points[-1]], [points[-2]]], k=2
    )
    assert len(history) > 21 and history[-1] == 0


@pytest.mark.parametrize(
    "name, last_known, where, estimates",
    [
        (
            "attribute_pay_forecast",
            date(2024, 3, 31),
            "anchor_date = '2024-04-01'",
            ["predicted"],
        ),
        (
            "pay_forecast_intervals",
            date(2024, 3, 31),
            "anchor_date = '2024-04-01'",
            ["low", "high"],
        ),
        ("fortnight_pay_forecast", date(2024, 4, 16), "true", ["predicted"]),
        ("shop_dormancy_risk", date(2024, 4, 9), "true", ["risk"]),
        ("repeat_payer_forecast", date(2024, 4, 16), "true", ["chance"]),
    ],
)
def test_future_events_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, name, last_known, where, estimates
):
    inflated_logs = {
        log: TABLES[log]
        + 3
        * [event for event in TABLES[log] if event[2] and event[2].date() > last_known]
        for log in ("user_pay", "user_view")
    }
    expected, actual = (
        np.array(
            collect_sorted_rows(
                QUERIES[name](spark, input_dir).where(where), *estimates
            )
        )
        for input_dir in (
            awkward_dir,
            write_tables(tmp_path, **{**TABLES, **inflated_logs}),
        )
    )
    assert expected.size and actual == approx(expected, rel=1e-9)


@pytest.mark.parametrize(
    "name, rows",
    [
        ("linear_pay_forecast", 0),
        ("attribute_pay_forecast", 0),
        ("pay_forecast_intervals", 0),
        ("new_shop_demand", 0),
        ("fortnight_pay_forecast", 14),
        ("shop_dormancy_risk", 1),
    ],
)
def test_models_handle_insufficient_training_history(spark, tmp_path, name, rows):
    recent_events = [(0, 7, at(n)) for n in range(34, 76)]
    input_dir = write_tables(
        tmp_path,
        user_pay=recent_events,
        user_view=recent_events,
        shop_info=TABLES["shop_info"],
    )
    predictions = [row[-1] for row in QUERIES[name](spark, input_dir).collect()]
    assert len(predictions) == rows and np.isfinite(predictions).all()
