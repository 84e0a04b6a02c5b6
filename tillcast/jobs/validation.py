"""Validate the input tables for rows that the feature job would silently drop or duplicate."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.concurrency import map_concurrently
from tillcast.operators.dimension import get_group_memberships
from tillcast.operators.skew import broadcast_hot_keys, skew_join
from tillcast.plans import shared_sql as sql
from tillcast.sources.folders import scratch_folder
from tillcast.sources.readers import INPUT_TABLES, read_custom_tables
from tillcast.sources.writers import check_paths_absent, materialize, write_table


def validate_inputs(
    spark: SparkSession,
    input_dir: str,
    rejects_dir: str,
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write each input's invalid rows and their ``finding`` to ``rejects_dir/<table>`` and return a report.

    A missing column or an unsupported type raises ``SchemaError`` before anything is written. The report
    has one row per table and finding, with counts of rows, distinct rows and shops. ``file_names`` overrides
    the default file name, ``<table>.parquet``. Shop ids may be integers or strings.
    """
    tables = dict(zip(INPUT_TABLES, read_custom_tables(spark, input_dir, file_names)))
    check_paths_absent(spark, rejects_dir)

    def validate_table(table: str) -> DataFrame:
        shops = tables["shop_info"]
        findings, rejects = (
            _validate_shops(shops)
            if table == "shop_info"
            else validate_log(tables[table], shops)
        )
        write_table(
            rejects.select(*tables[table].columns, "finding"), f"{rejects_dir}/{table}"
        )
        return findings.withColumn("table_name", F.lit(table))

    all_findings = reduce(
        DataFrame.unionByName, map_concurrently(spark, validate_table, tables)
    )
    return all_findings.groupBy("table_name", "finding").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_distinct_rows").alias("n_distinct_rows"),
        F.count("shop_id").alias("n_shops"),
    )


def validate_log(log: DataFrame, shops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a log's row counts per shop and ``finding``, and its invalid rows.

    Rows with a null shop or timestamp are selected by a scan filter. The rest are joined only to the unlisted
    shop ids, which Spark broadcasts if there are few enough. In case that join needs a shuffle, hot keys among
    the listed shops are dropped first to avoid skew.
    """
    listed = get_group_memberships(shops).withColumn("is_listed", F.lit(True))
    has_null = F.col("shop_id").isNull() | F.col("timestamp").isNull()
    null_finding = F.nvl2("shop_id", F.lit("null_timestamp"), F.lit("null_shop"))
    finding = (
        F.when(F.col("has_null"), null_finding)
        .when(F.col("is_listed"), "ok")
        .otherwise("unlisted_shop")
    )
    findings = _store_findings(
        _sizes(log, has_null.alias("has_null")).join(listed, "shop_id", "left"), finding
    )

    listed_hot_keys = broadcast_hot_keys(
        findings.filter("finding = 'ok'"), "shop_id", "n_rows"
    )
    candidates = log.filter(~has_null).join(listed_hot_keys, "shop_id", "left_anti")
    unlisted_rows = candidates.join(
        findings.filter("finding = 'unlisted_shop'"), "shop_id", "left_semi"
    )
    null_rows = log.filter(has_null).withColumn("finding", null_finding)
    return findings, null_rows.unionByName(
        unlisted_rows.withColumn("finding", F.lit("unlisted_shop"))
    )


def _validate_shops(shops: DataFrame) -> tuple[DataFrame, DataFrame]:
    finding = (
        F.when(F.col("shop_id").isNull(), "null_shop")
        .when(F.col("n_distinct_rows") > 1, "conflicting_shop")
        .when(F.col("n_rows") > 1, "repeated_shop")
        .otherwise("ok")
    )
    findings = _store_findings(_sizes(shops), finding)
    duplicate_rows = skew_join(
        shops, findings.filter("finding <> 'ok'"), "shop_id", "n_rows"
    )
    null_id_rows = shops.filter("shop_id IS NULL").withColumn(
        "finding", F.lit("null_shop")
    )
    return findings, null_id_rows.unionByName(
        duplicate_rows.select(null_id_rows.columns)
    )


def _sizes(df: DataFrame, *groups: Column) -> DataFrame:
    """Count total and distinct rows, grouped by shop and any additional ``groups``."""
    counts = df.groupBy(df.columns).count()
    return counts.groupBy("shop_id", *groups).agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_distinct_rows")
    )


def _store_findings(counts: DataFrame, finding: Column) -> DataFrame:
    findings = counts.select(
        "shop_id", "n_rows", "n_distinct_rows", finding.alias("finding")
    )
    return materialize(findings, "findings", partition_by=["finding"])


def input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each input's valid rows and those missing a shop id, a timestamp or a unique shop record."""
    return validate_inputs(spark, data_dir, scratch_folder(spark, "rejected-rows"))


INPUT_VALIDATION_SQL = f"""
WITH {sql.LOGS}, listings AS (
    SELECT shop_id, count(*) AS n, count(DISTINCT ({sql.ATTRIBUTES})) AS kinds FROM shop_info GROUP BY shop_id
)
SELECT 'user_' || log_name AS table_name,
    CASE WHEN shop_id IS NULL THEN 'null_shop' WHEN "timestamp" IS NULL THEN 'null_timestamp'
        WHEN n IS NULL THEN 'unlisted_shop' ELSE 'ok' END AS finding,
    count(*) AS n_rows, count(DISTINCT (shop_id, user_id, "timestamp")) AS n_distinct_rows,
    count(DISTINCT shop_id) AS n_shops
FROM logs LEFT JOIN listings USING (shop_id) GROUP BY 1, 2
UNION ALL
SELECT 'shop_info',
    CASE WHEN shop_id IS NULL THEN 'null_shop' WHEN kinds > 1 THEN 'conflicting_shop'
        WHEN n > 1 THEN 'repeated_shop' ELSE 'ok' END,
    sum(n)::BIGINT, sum(kinds)::BIGINT, count(shop_id)
FROM listings GROUP BY 1, 2
"""
