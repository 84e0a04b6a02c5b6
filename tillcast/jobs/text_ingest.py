"""Convert a payment export with string timestamps into the typed log used by downstream jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.time_text import parse_timestamp
from tillcast.sources.folders import scratch_folder
from tillcast.sources.readers import read_table, table_path
from tillcast.sources.schemas import SCHEMAS
from tillcast.sources.writers import check_paths_absent, materialize, write_table


def parse_export(export: DataFrame) -> DataFrame:
    """Parse ``timestamp`` and add a ``status`` to every row, keeping malformed values in ``bad_text``."""
    raw_timestamp = F.col("text")
    parsed = export.withColumnRenamed("timestamp", "text").withColumn(
        "timestamp", parse_timestamp(raw_timestamp)
    )
    status = (
        F.when(F.col("timestamp").isNotNull(), "ok")
        .when(F.trim(raw_timestamp) != "", "malformed")
        .otherwise("missing")
    )
    bad_text = F.when(F.col("status") == "malformed", raw_timestamp)
    return (
        parsed.withColumn("status", status)
        .withColumn("bad_text", bad_text)
        .drop("text")
    )


def ingest_export(export: DataFrame, log_path: str, rejects_dir: str) -> DataFrame:
    """Write all rows as a gzip payment log, copy malformed rows to ``rejects_dir`` and return the parsed export.

    Rows that fail to parse stay in the log with a null timestamp. The export is read and parsed once.
    """
    check_paths_absent(export.sparkSession, log_path, rejects_dir)
    parsed = materialize(parse_export(export), "parsed-export")
    write_table(parsed.to(SCHEMAS["user_pay"]), log_path, compression="gzip")
    write_table(
        parsed.filter("status = 'malformed'").select("shop_id", "user_id", "bad_text"),
        rejects_dir,
    )
    return parsed


def text_time_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ``pay_export`` and return each row with its timestamp status: ok, missing or malformed."""
    output_dir = scratch_folder(spark, "ingest")
    export = read_table(spark, data_dir, "pay_export")
    return ingest_export(
        export, table_path(output_dir, "user_pay"), f"{output_dir}/malformed"
    )


TEXT_TIME_INGEST_SQL = r"""
WITH parsed AS (
    SELECT shop_id, user_id, "timestamp" AS original, trim("timestamp", ' ') AS stripped,
        CASE WHEN regexp_full_match(stripped, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?')
            AND stripped[1:4] > '0000' AND stripped[12:13] < '24' AND stripped[18:19] < '60'
        THEN try_cast(stripped AS TIMESTAMP) END AS t
    FROM pay_export
)
SELECT shop_id, user_id, t AS "timestamp",
    CASE WHEN t IS NOT NULL THEN 'ok' WHEN coalesce(stripped, '') = '' THEN 'missing' ELSE 'malformed' END
        AS status,
    CASE WHEN status = 'malformed' THEN original END AS bad_text
FROM parsed
"""
