"""Input table scans and row counts, for inspecting a data directory as the jobs read it."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources.readers import INPUT_TABLES, read_inputs, read_table


def scan_parquet(
    spark: SparkSession, data_dir: str, table: str = "user_pay"
) -> DataFrame:
    """Read an input table (the payment log by default) with its declared schema."""
    return read_table(spark, data_dir, table)


def load_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the schemas of the three input tables and return their row counts."""
    counts = [
        df.selectExpr(f"'{table}' AS table_name", "count(*) AS n_rows")
        for table, df in zip(INPUT_TABLES, read_inputs(spark, data_dir))
    ]
    return reduce(DataFrame.unionByName, counts)


SCAN_PARQUET_SQL = 'SELECT shop_id, user_id, "timestamp" FROM user_pay'

LOAD_INPUTS_SQL = """
SELECT 'user_pay' AS table_name, count(*) AS n_rows FROM user_pay
UNION ALL SELECT 'user_view', count(*) FROM user_view
UNION ALL SELECT 'shop_info', count(*) FROM shop_info
"""
