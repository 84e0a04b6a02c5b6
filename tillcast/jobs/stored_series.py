"""Jobs that store the logs partitioned by calendar month or aggregated into daily series."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.operators.caching import cached
from tillcast.operators.counts import (
    LOG_NAMES,
    SERIES,
    daily_series,
    union_logs,
    with_calendar_columns,
)
from tillcast.plans import shared_sql as sql
from tillcast.plans.daily_counts import (
    DAILY_PAY_COUNTS_SQL,
    DAILY_VIEW_COUNTS_SQL,
    daily_pay_counts,
)
from tillcast.plans.feature_tables import get_first_rows
from tillcast.sources.folders import SUCCESS_MARKER, exists, find, scratch_folder
from tillcast.sources.readers import (
    INPUT_TABLES,
    empty_table,
    read_logs,
    read_custom_tables,
)
from tillcast.sources.writers import write_table


def store_calendar_logs(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Store every event with its calendar columns, partitioned by log name, year and month.

    There is no shuffle: each task partitions its own rows, so a high-volume month is written by many tasks.
    Events with a null timestamp go to Spark's default partition.
    """
    events = with_calendar_columns(union_logs(*read_logs(spark, input_dir)))
    output = events.select(
        "log_name", "shop_id", "user_id", "month", "day", "year", "DoW", "date"
    )
    return write_table(output, output_dir, partition_by=["log_name", "year", "month"])


def store_daily_series(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Store the daily payment and view series, partitioned by log name."""
    logs = read_custom_tables(
        spark, input_dir, file_names, INPUT_TABLES[:2], without=["user_id"]
    )
    return write_table(
        union_logs(*map(daily_series, logs)), output_dir, partition_by=["log_name"]
    )


def read_daily_series(spark: SparkSession, series_dir: str) -> DataFrame:
    """Read the output of ``store_daily_series``. Empty logs produce a success marker but no data files."""
    if find(spark, series_dir, "log_name=*"):
        return spark.read.parquet(series_dir)
    if not exists(spark, f"{series_dir}/{SUCCESS_MARKER}") or find(
        spark, series_dir, "[^_.]*"
    ):
        raise FileNotFoundError(f"no daily series were found at {series_dir}")
    return empty_table(
        spark,
        StructType.fromDDL(
            "log_name string, shop_id void, date string, nevents bigint"
        ),
    )


def activity_from_series(series: DataFrame) -> DataFrame:
    """Pivot daily series to the ``aggregate_daily_activity`` schema, to build features without reading the logs."""
    valid_series = series.filter("shop_id IS NOT NULL AND date IS NOT NULL")
    by_shop_date = valid_series.groupBy(
        "shop_id", F.to_date("date").alias("event_date")
    )
    return by_shop_date.agg(
        *(
            F.sum(F.when(F.col("log_name") == log_name, F.col("nevents"))).alias(
                count_col
            )
            for log_name, count_col in zip(LOG_NAMES, SERIES)
        )
    )


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all payments and views with calendar columns, partitioned by month, and read them back."""
    return store_calendar_logs(spark, data_dir, scratch_folder(spark, "calendar-logs"))


def daily_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate both logs to counts per shop and day, store the result and read it back."""
    return store_daily_series(spark, data_dir, scratch_folder(spark, "daily-series"))


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily payment series as Parquet and read it back."""
    return write_table(
        daily_pay_counts(spark, data_dir), scratch_folder(spark, "daily-pay"), "parquet"
    )


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily payment series as CSV with a header and read it back."""
    return write_table(
        daily_pay_counts(spark, data_dir), scratch_folder(spark, "daily-pay"), "csv"
    )


def cache_daily_counts(
    spark: SparkSession, data_dir: str, partitions: int | None = None
) -> DataFrame:
    """Cache the daily payment series, then preview and store it, scanning the log only once.

    The cache keeps the shuffle partitioning unless ``partitions`` sets a maximum partition count.
    """
    with cached(daily_pay_counts(spark, data_dir), max_partitions=partitions) as series:
        get_first_rows(series).show()
        return write_table(series, scratch_folder(spark, "daily-pay"))


CALENDAR_COLUMNS_SQL = f"""
WITH {sql.LOGS}
SELECT log_name, shop_id, user_id, month, day, year, DoW, date
FROM (SELECT *, {sql.CALENDAR} FROM (SELECT *, "timestamp"::DATE AS d FROM logs))
"""

DAILY_SERIES_JOB_SQL = f"""
SELECT 'pay' AS log_name, * FROM ({DAILY_PAY_COUNTS_SQL})
UNION ALL SELECT 'view', * FROM ({DAILY_VIEW_COUNTS_SQL})
"""

SINK_PARQUET_SQL = SINK_CSV_SQL = CACHE_DAILY_COUNTS_SQL = DAILY_PAY_COUNTS_SQL
