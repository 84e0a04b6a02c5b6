"""Audit an exported feature table against recomputed counts to find mislabelled lag columns and stale values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.counts import SERIES, aggregate_activity, union_logs
from tillcast.operators.feed import get_distinct_valid_events
from tillcast.operators.lags import lag_names, with_lags
from tillcast.plans import feature_tables
from tillcast.plans import shared_sql as sql
from tillcast.plans.feature_tables import COUNT_COLUMNS, LAG_DAYS, LAG_DEPTH
from tillcast.sources.folders import scratch_folder
from tillcast.sources.readers import read_logs, read_table
from tillcast.sources.schemas import SchemaError
from tillcast.sources.writers import check_paths_absent, materialize, write_table

_LAGS = (0, *LAG_DAYS)
# The lag implied by each column name in COUNT_COLUMNS.
_EXPECTED_LAGS = [*_LAGS, *LAG_DAYS]


def audit_features(
    features_df: DataFrame, activity_df: DataFrame, stale_dir: str
) -> DataFrame:
    """Compare each count column of a feature table with the recomputed counts in ``activity_df``.

    ``activity_df`` has the schema returned by ``aggregate_daily_activity``.

    The report has one row per column: the table's row count (``n_rows``), the mismatch count at the lag implied
    by the column name (``wrong_rows``), and the lag from 0 to 14 with the fewest mismatches (``best_lag``). Ties
    prefer the expected lag, then the smallest. A column is mislabelled if its best lag is not the expected one.
    Values that mismatch even at the best lag are stale, and are written with their recomputed counts to
    ``stale_dir``, which must not already exist.

    All feature table variants are supported, and the table is not modified. Nulls always count as mismatches.
    """
    spark, features_df = features_df.sparkSession, features_df.withColumnRenamed(
        "nevents", "pay_events"
    )
    if missing_columns := [
        name
        for name in ("shop_id", "date", *COUNT_COLUMNS)
        if name not in features_df.columns
    ]:
        raise SchemaError(f"the feature table lacks {', '.join(missing_columns)}")
    check_paths_absent(spark, stale_dir)
    values_df = _join_recounts(features_df, activity_df)
    report_df = materialize(_build_audit_report(values_df), "audit-report")

    best_lags = [
        lag for _, lag in sorted(report_df.select("position", "best_lag").collect())
    ]
    stale_df = values_df.withColumn(
        "recount", F.col("recounts")[_lookup_by_position(best_lags)]
    ).filter("NOT value <=> recount")
    column_name = _lookup_by_position(list(COUNT_COLUMNS)).alias("column_name")
    write_table(
        stale_df.select("shop_id", "event_date", column_name, "value", "recount"),
        stale_dir,
    )
    return report_df.select(
        column_name, "n_rows", "wrong_rows", "best_lag", "best_lag_wrong_rows"
    )


def _lookup_by_position(values: list) -> Column:
    return F.lit(values)[F.col("position")]


def _join_recounts(features_df: DataFrame, activity_df: DataFrame) -> DataFrame:
    """Unpivot the count columns to ``position`` and ``value``, with the matching log's ``recounts`` at every lag."""
    counts = F.array(*(F.col(name).try_cast("long") for name in COUNT_COLUMNS)).alias(
        "counts"
    )
    counts_df = features_df.select(
        "shop_id", F.col("date").try_cast("date").alias("event_date"), counts
    )
    # Include dates that appear only in the feature table so their lags are computed too.
    daily_df = activity_df.unionByName(
        counts_df.select("shop_id", "event_date").dropna(), allowMissingColumns=True
    )
    daily_df = daily_df.groupBy("shop_id", "event_date").agg(
        *(F.sum(name).alias(name) for name in SERIES)
    )
    lagged_df = counts_df.join(
        with_lags(daily_df, SERIES, LAG_DAYS, "null"), ["shop_id", "event_date"], "left"
    )
    recount_arrays = (
        F.array(name, *lag_names([name], LAG_DAYS)).alias(name) for name in SERIES
    )
    comparison_df = lagged_df.fillna(0, [*SERIES, *lag_names(SERIES, LAG_DAYS)]).select(
        *counts_df.columns, *recount_arrays
    )
    values_df = materialize(comparison_df, "audit-rows").select(
        "*", F.posexplode("counts").alias("position", "value")
    )
    return values_df.withColumn(
        "recounts", F.expr(f"IF(position <= {LAG_DEPTH}, pay_events, view_events)")
    )


def _build_audit_report(values_df: DataFrame) -> DataFrame:
    mismatches_by_lag = F.array(
        *(F.expr(f"count_if(NOT value <=> recounts[{lag}])") for lag in _LAGS)
    )
    stats_df = values_df.groupBy("position").agg(
        F.count("*").alias("n_rows"), mismatches_by_lag.alias("wrong")
    )
    positions_df = values_df.sparkSession.range(
        len(COUNT_COLUMNS), numPartitions=1
    ).selectExpr("int(id) AS position")
    mismatches = F.coalesce("wrong", F.lit([0] * len(_LAGS)))
    expected_lag = _lookup_by_position(_EXPECTED_LAGS)
    min_mismatches = F.array_min(mismatches)
    best_lag = F.when(
        mismatches[expected_lag] == min_mismatches, expected_lag
    ).otherwise(F.array_position(mismatches, min_mismatches) - 1)
    return positions_df.join(stats_df, "position", "left").select(
        "position",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        mismatches[expected_lag].alias("wrong_rows"),
        best_lag.cast("int").alias("best_lag"),
        min_mismatches.alias("best_lag_wrong_rows"),
    )


def recompute_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the ``aggregate_daily_activity`` counts from both logs and the deduplicated feed."""
    logs_df = union_logs(*read_logs(spark, data_dir))
    feed_df = get_distinct_valid_events(read_table(spark, data_dir, "event_feed"))
    return aggregate_activity(
        logs_df.unionByName(feed_df, allowMissingColumns=True), "event_date"
    )


def feature_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns of the original feature table layout that are mislabelled or stale relative to the feed."""
    features_df = materialize(
        feature_tables.feature_projection(spark, data_dir), "features"
    )
    return audit_features(
        features_df,
        recompute_activity(spark, data_dir),
        scratch_folder(spark, "stale-values"),
    )


FEATURE_TABLE_AUDIT_SQL = f"""
WITH audited AS ({feature_tables.FEATURE_PROJECTION_SQL}), {sql.LOGS}, recount AS (
    SELECT log_name, shop_id, "timestamp"::DATE AS d, count(*) AS n
    FROM (FROM logs UNION ALL BY NAME SELECT DISTINCT * FROM event_feed) GROUP BY ALL
), cells AS (
    SELECT column_name, split_part(column_name, '_', 1) AS log_name, shop_id, lag, date::DATE - lag::INTEGER AS d, value
    FROM (FROM audited UNPIVOT (value FOR column_name IN ({", ".join(COUNT_COLUMNS)}))), range(15) lags(lag)
), tried AS (
    SELECT column_name, lag, lag = coalesce(try_cast(split_part(column_name, '_', 3) AS INTEGER), 0) AS is_named,
        count(value) AS n_rows, count(*) FILTER (value <> coalesce(n, 0)) AS wrong
    FROM (FROM unnest({list(COUNT_COLUMNS)}) names(column_name), range(15) lags(lag))
    LEFT JOIN (FROM cells LEFT JOIN recount USING (log_name, shop_id, d)) USING (column_name, lag)
    GROUP BY column_name, lag
)
SELECT column_name, max(n_rows) AS n_rows, max(wrong) FILTER (is_named) AS wrong_rows,
    first(lag ORDER BY wrong, NOT is_named, lag)::INTEGER AS best_lag, min(wrong) AS best_lag_wrong_rows
FROM tried GROUP BY column_name
"""
