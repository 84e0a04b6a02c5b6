"""Readers for the input tables, each stored under a data directory as a ``<table>.parquet`` file or directory."""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.sources.schemas import conform, normalise_shop_id_types

INPUT_TABLES = ("user_pay", "user_view", "shop_info")


class Inputs(NamedTuple):
    """The three input tables used to build the feature table."""

    payments: DataFrame
    views: DataFrame
    shops: DataFrame


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins and unions with it."""
    return spark.range(1).limit(0).select().to(schema)


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_conformed_parquet(
    spark: SparkSession,
    path: str,
    table: str,
    without: Collection[str] = (),
    as_stored: Collection[str] = (),
) -> DataFrame:
    """Read Parquet with any compression codec and ``conform`` it to the declared schema of ``table``.

    The source schema is validated first because Spark would fill a missing column with nulls.
    """
    try:
        raw_df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"{table} was not found at {path}") from None
        raise
    return conform(raw_df, table, without, as_stored)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return read_conformed_parquet(spark, table_path(data_dir, table), table)


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payment log."""
    return read_table(spark, data_dir, "user_pay")


def read_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shop dimension."""
    return read_table(spark, data_dir, "shop_info")


def read_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the payment and view logs."""
    return read_payments(spark, data_dir), read_table(spark, data_dir, "user_view")


def read_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Read the payment log, view log and shop dimension."""
    return Inputs(*read_logs(spark, data_dir), read_shops(spark, data_dir))


def read_custom_tables(
    spark: SparkSession,
    data_dir: str,
    file_names: Mapping[str, str] | None = None,
    tables: Sequence[str] = INPUT_TABLES,
    without: Collection[str] = (),
    as_stored: Collection[str] = (),
) -> list[DataFrame]:
    """Read tables that may have string shop IDs. ``file_names`` overrides the default ``<table>.parquet`` names."""
    paths = {table: f"{data_dir}/{name}" for table, name in (file_names or {}).items()}
    uncast_columns = ["shop_id", *as_stored]
    return normalise_shop_id_types(
        {
            table: read_conformed_parquet(
                spark,
                paths.get(table, table_path(data_dir, table)),
                table,
                without,
                uncast_columns,
            )
            for table in tables
        }
    )
