"""Test sketch-based estimates against exact counts."""

import numpy as np
import pytest

from tests.support import collect_sorted_rows, run_sql
from tillcast.plans import shared_sql as sql
from tillcast.reports import sketches


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(actual, expected, estimates: int):
    estimated_rows = collect_sorted_rows(actual)
    exact_rows = collect_sorted_rows(expected)
    assert [row[:-estimates] for row in estimated_rows] == [
        row[:-estimates] for row in exact_rows
    ]
    estimated, exact = (
        np.array([row[-estimates:] for row in rows])
        for rows in (estimated_rows, exact_rows)
    )
    assert (np.abs(estimated - exact) <= np.maximum(0.05 * exact, exact > 0)).all()


def test_distinct_payers(spark, data_dir):
    exact_sql = """
        SELECT ['shop_month', 'shop', 'month', 'total'][1 + grouping(shop_id, m)] AS grain, shop_id, m,
            count(*) AS events, count(DISTINCT user_id) AS payers
        FROM (SELECT *, date_trunc('month', "timestamp")::DATE AS m FROM user_pay)
        WHERE COLUMNS(*) IS NOT NULL GROUP BY CUBE (shop_id, m)
    """
    assert_close_counts(
        sketches.approx_distinct_payers(spark, data_dir),
        run_sql(data_dir, exact_sql),
        estimates=1,
    )


def test_trailing_reach(spark, data_dir):
    exact_sql = f"""
        WITH {sql.LOGS}, {sql.PAY_DAYS}
        SELECT shop_id, d, count(DISTINCT user_id) FILTER (log_name = 'pay') AS payers,
            count(DISTINCT user_id) AS reach
        FROM pay LEFT JOIN (SELECT * REPLACE (d + unnest(range(1, 15))::INTEGER AS d) FROM dated)
            USING (shop_id, d)
        GROUP BY shop_id, d
    """
    assert_close_counts(
        sketches.approx_trailing_reach(spark, data_dir),
        run_sql(data_dir, exact_sql),
        estimates=2,
    )


def test_daily_count_quantiles(spark, data_dir):
    exact_sql = f"""
        WITH {sql.PAY_DAYS}
        SELECT category1, dayname(d) AS weekday, list(n) AS counts
        FROM pay JOIN (SELECT DISTINCT shop_id, category1 FROM shop_info) USING (shop_id) GROUP BY ALL
    """
    groups = {
        (g["category1"], g["weekday"]): np.array(g["counts"])
        for g in run_sql(data_dir, exact_sql).to_pylist()
    }
    for row in sketches.approx_daily_count_quantiles(spark, data_dir).collect():
        counts = groups.pop((row.category1, row.DoW))
        assert (row.shop_days, row.max_events) == (len(counts), counts.max())
        for column, quantile in sketches.QUANTILES.items():
            assert row[column] in counts
            assert (
                np.mean(counts < row[column]) - 0.002
                <= quantile
                <= np.mean(counts <= row[column]) + 0.002
            )
    assert not groups


def test_heavy_hitter_accounts(spark, data_dir):
    exact_sql = f"""
        WITH {sql.LOGS}
        SELECT log_name, user_id, count(*) AS n, (sum(n) OVER (PARTITION BY log_name))::BIGINT AS total
        FROM logs WHERE user_id IS NOT NULL GROUP BY log_name, user_id QUALIFY n >= 0.001 * total
    """
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(sketches.approx_heavy_accounts(spark, data_dir))
    }
    assert heavy_hitters
    for log_name, user_id, exact_count, total in collect_sorted_rows(
        run_sql(data_dir, exact_sql)
    ):
        if exact_count >= 0.002 * total or (log_name, user_id) in heavy_hitters:
            estimated_count, reported_total = heavy_hitters.pop((log_name, user_id))
            assert (
                reported_total == total
                and abs(estimated_count - exact_count) <= 0.0005 * total
            )
    assert not heavy_hitters
