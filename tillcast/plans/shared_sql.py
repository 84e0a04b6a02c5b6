"""Common table expressions shared by the DuckDB reference queries.

The reference queries are the ``*_SQL`` constants next to each Spark query. They define the expected result
as simply as possible, mostly with joins where the Spark plans use windows, and the tests compare the two.
"""

from collections.abc import Iterable

from tillcast.sources.schemas import SHOP_ATTRIBUTES

ATTRIBUTES = ", ".join(SHOP_ATTRIBUTES)
LAG_DAYS = range(1, 15)

# The five calendar columns derived from the date column d.
CALENDAR = """year(d)::INTEGER AS year, month(d)::INTEGER AS month, day(d)::INTEGER AS day,
    dayname(d) AS DoW, strftime(d, '%Y-%m-%d') AS date"""


def expand_template(template: str, values: Iterable[int] = LAG_DAYS) -> str:
    """Format ``template`` with each value as ``{k}`` and join the results with commas."""
    return ", ".join(template.format(k=k) for k in values)


LAGS = f"{expand_template('pay_events_{k}')}, {expand_template('view_events_{k}')}"

LOGS = """logs AS (
    SELECT 'pay' AS log_name, * FROM user_pay UNION ALL SELECT 'view', * FROM user_view
), dated AS (
    SELECT *, "timestamp"::DATE AS d FROM logs WHERE shop_id IS NOT NULL AND "timestamp" IS NOT NULL
), daily AS (
    SELECT log_name, shop_id, d, count(*) AS n FROM dated GROUP BY ALL
)"""

PAY_DAYS = """pay AS (
    SELECT shop_id, "timestamp"::DATE AS d, count(*) AS n
    FROM user_pay WHERE shop_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL
), spans AS (
    SELECT shop_id, min(d) AS first_d, max(d) AS last_d, count(*) AS pay_days FROM pay GROUP BY shop_id
)"""

# Zero-filled daily counts from each shop's first payment day through its last.
FILLED_DAYS = f"""{PAY_DAYS}, filled AS (
    SELECT shop_id, d, coalesce(n, 0) AS n, first_d, last_d
    FROM (SELECT *, first_d + unnest(range(last_d - first_d + 1))::INTEGER AS d FROM spans)
    LEFT JOIN pay USING (shop_id, d)
)"""

# Every payment day with its 28 lag columns, and the subset that qualifies as anchors.
ANCHORS = f"""{LOGS}, {PAY_DAYS}, lagged AS (
    SELECT a.shop_id, a.d, a.n AS pay_events, s.first_d, s.last_d,
        count(*) FILTER (log_name = 'pay') AS pay_days_before,
        count(*) FILTER (log_name = 'view') AS view_days_before,
        {expand_template("coalesce(max(h.n) FILTER (log_name = 'pay' AND a.d - h.d = {k}), 0) AS pay_events_{k}")},
        {expand_template("coalesce(max(h.n) FILTER (log_name = 'view' AND a.d - h.d = {k}), 0) AS view_events_{k}")}
    FROM pay a JOIN spans s USING (shop_id)
    LEFT JOIN daily h ON h.shop_id = a.shop_id AND h.d BETWEEN a.d - 14 AND a.d - 1
    GROUP BY a.shop_id, a.d, a.n, s.first_d, s.last_d
), anchors AS (
    SELECT * FROM lagged WHERE d - first_d > 15 AND pay_days_before = 14 AND view_days_before = 14
)"""
