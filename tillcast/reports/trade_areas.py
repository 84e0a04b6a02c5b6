"""Trade areas: groups of shops linked by customer transitions, which can be pooled for forecasting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import hour_number
from tillcast.operators.components import symmetrize_edges, connected_components
from tillcast.operators.sequences import with_previous_value
from tillcast.operators.skew import busy_keys, skew_join
from tillcast.sources.readers import read_payments
from tillcast.sources.writers import materialize


def find_trade_areas(
    payments: DataFrame, min_movers: int = 3, max_payers_per_mover: int = 50
) -> DataFrame:
    """Return each shop's degree and the id (minimum shop id) and size of its connected component.

    Two shops share an edge when at least ``min_movers`` accounts ("movers") made consecutive payments at
    the two shops, and neither shop has more than ``max_payers_per_mover`` distinct payers per mover.
    """
    valid = payments.filter(
        "shop_id IS NOT NULL AND user_id IS NOT NULL AND timestamp IS NOT NULL"
    )
    payer_counts = materialize(
        valid.groupBy("shop_id").agg(F.count_distinct("user_id").alias("payers")),
        "payers",
    )
    edges = materialize(
        _count_movers_by_shop_pair(valid)
        .filter(F.col("movers") >= min_movers)
        .join(payer_counts.toDF("a", "payers_a"), "a")
        .join(payer_counts.toDF("b", "payers_b"), "b")
        .filter(
            F.col("movers") * max_payers_per_mover >= F.greatest("payers_a", "payers_b")
        )
        .select("a", "b"),
        "shop-links",
    )
    components = materialize(connected_components(edges), "area-members")
    areas = components.groupBy("component").agg(
        F.min("node").alias("area_id"), F.count("*").alias("area_shops")
    )
    degrees = symmetrize_edges(edges).groupBy("node").agg(F.count("*").alias("links"))
    connected_shops = skew_join(components, areas, "component", "area_shops").join(
        degrees, "node"
    )
    return payer_counts.join(
        connected_shops.withColumnRenamed("node", "shop_id"), "shop_id", "left"
    ).selectExpr(
        "shop_id",
        "coalesce(area_id, shop_id) AS area_id",
        "coalesce(area_shops, 1) AS area_shops",
        "coalesce(links, 0) AS links",
    )


def _count_movers_by_shop_pair(payments: DataFrame) -> DataFrame:
    """For each pair of shops ``a < b``, count the distinct accounts with a transition in either direction.

    Most accounts are sorted with a single shuffle. Only hot keys are deduplicated and bucketed by hour.
    """
    visits = payments.select("user_id", "timestamp", "shop_id")
    hot_keys = busy_keys(payments, "user_id")
    bucketed_visits = (
        visits.join(hot_keys, "user_id", "left_semi")
        .distinct()
        .withColumn("hour", hour_number())
    )
    visits = visits.join(hot_keys, "user_id", "left_anti").unionByName(
        bucketed_visits, allowMissingColumns=True
    )
    transitions = with_previous_value(
        visits, "user_id", "hour", ["timestamp", "shop_id"], "shop_id"
    )
    return (
        transitions.filter("previous <> shop_id")
        .groupBy(
            F.least("previous", "shop_id").alias("a"),
            F.greatest("previous", "shop_id").alias("b"),
        )
        .agg(F.count_distinct("user_id").alias("movers"))
    )


def shop_trade_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each shop to a trade area based on customer transitions between shops."""
    return find_trade_areas(read_payments(spark, data_dir))


SHOP_TRADE_AREAS_SQL = """
WITH RECURSIVE known AS (
    SELECT *, lag(shop_id) OVER (PARTITION BY user_id ORDER BY "timestamp", shop_id) AS previous
    FROM user_pay WHERE shop_id IS NOT NULL AND user_id IS NOT NULL AND "timestamp" IS NOT NULL
), payers AS (
    SELECT shop_id, count(DISTINCT user_id) AS n FROM known GROUP BY shop_id
), movers AS (
    SELECT a, b, count(*) AS n FROM (
        SELECT shop_id AS a, previous AS b, user_id FROM known
        UNION SELECT previous, shop_id, user_id FROM known
    ) WHERE a <> b GROUP BY a, b
), linked AS (
    SELECT a, b FROM movers m JOIN payers pa ON pa.shop_id = a JOIN payers pb ON pb.shop_id = b
    WHERE m.n >= 3 AND m.n * 50 >= pa.n AND m.n * 50 >= pb.n
), reached(shop_id, other) AS (
    SELECT shop_id, shop_id FROM payers UNION SELECT shop_id, b FROM reached JOIN linked ON a = other
)
SELECT shop_id, min(other) AS area_id, count(*) AS area_shops,
    (SELECT count(*) FROM linked WHERE a = shop_id) AS links
FROM reached GROUP BY shop_id
"""
