"""Main batch job that builds a feature table from payment, view and shop files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillcast.jobs.stored_series import (
    activity_from_series,
    read_daily_series,
    store_daily_series,
)
from tillcast.operators.counts import aggregate_daily_activity
from tillcast.plans import feature_tables
from tillcast.sources.csv_files import read_in_splits
from tillcast.sources.folders import scratch_folder
from tillcast.sources.readers import (
    INPUT_TABLES,
    read_conformed_parquet,
    read_custom_tables,
    table_path,
)
from tillcast.sources.schemas import SHOP_ATTRIBUTES, normalise_shop_id_types
from tillcast.sources.writers import check_format, write_table

VARIANTS = ("original", "strict", "zero_filled")


def export_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    file_format: str = "parquet",
    *,
    variant: str = "original",
    file_names: Mapping[str, str] | None = None,
    **write_options: int | bool | None,
) -> DataFrame:
    """Read the input tables and export features, forwarding ``write_options`` to ``write_features``.

    ``file_names`` overrides the default ``<table>.parquet`` file names in ``input_dir``. Shop ids
    may be integers or strings, and shop attributes keep their source types.
    """
    tables = INPUT_TABLES[:2] if variant == "zero_filled" else INPUT_TABLES
    payments, views, *shops = read_custom_tables(
        spark, input_dir, file_names, tables, ["user_id"], SHOP_ATTRIBUTES
    )
    return write_features(
        output_dir,
        file_format,
        variant,
        aggregate_daily_activity(payments, views),
        *shops,
        **write_options,
    )


def export_from_series(
    spark: SparkSession,
    series_dir: str,
    shops_path: str,
    output_dir: str,
    file_format: str = "parquet",
    *,
    variant: str = "strict",
    num_files: int | None = None,
    parallel: bool = True,
) -> DataFrame:
    """Export features from the output of ``store_daily_series``, without reading the raw logs.

    Each task writes its own file unless ``num_files`` or ``parallel=False`` limits the file count.
    """
    shops = read_conformed_parquet(
        spark, shops_path, "shop_info", as_stored=["shop_id", *SHOP_ATTRIBUTES]
    )
    series, shops = normalise_shop_id_types(
        {"series": read_daily_series(spark, series_dir), "shop_info": shops}
    )
    activity = activity_from_series(series)
    return write_features(
        output_dir,
        file_format,
        variant,
        activity,
        shops,
        num_files=num_files,
        parallel=parallel,
    )


def write_features(
    output_dir: str,
    file_format: str,
    variant: str,
    activity: DataFrame,
    shops: DataFrame | None = None,
    *,
    num_files: int | None = None,
    parallel: bool = False,
) -> DataFrame:
    """Build, write and return one of the ``VARIANTS`` from ``aggregate_daily_activity`` output.

    Fails before writing if the format is unknown or ``output_dir`` already exists. Unless ``num_files`` is
    set, the 44-column variants are written to a single part file regardless of size. With ``parallel``, and
    for the zero-filled variant, each task writes its own file. A ten-row preview is printed from the written
    files, so the table is computed only once.
    """
    check_format(file_format)
    if variant not in VARIANTS:
        raise ValueError(
            f"variant must be one of {', '.join(VARIANTS)}, not {variant!r}"
        )
    if variant == "zero_filled":
        features = feature_tables.zero_filled_features_from_activity(activity)
        parallel = True
    else:
        lag_days = (
            feature_tables.ORIGINAL_LAG_DAYS
            if variant == "original"
            else feature_tables.LAG_DAYS
        )
        features = feature_tables.strict_features_from_activity(
            activity, shops, lag_days=lag_days
        )
    num_files = num_files or (None if parallel else 1)
    written = write_table(features, output_dir, file_format, num_files=num_files)
    written.show(feature_tables.PREVIEW_ROWS)
    if file_format == "csv" and num_files:
        return read_in_splits(written.sparkSession, output_dir, written.schema)
    return written


def feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the 44-column feature table in its original layout as Parquet, and read it back."""
    return export_features(spark, data_dir, scratch_folder(spark, "features"))


def feature_job_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the 44-column table in its original layout as CSV, and read it back; empty strings become null."""
    return export_features(spark, data_dir, scratch_folder(spark, "features"), "csv")


def feature_job_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the 35-column zero-filled feature table as Parquet, and read it back."""
    return export_features(
        spark, data_dir, scratch_folder(spark, "features"), variant="zero_filled"
    )


def feature_job_from_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily series, export the strict feature table from the stored series, and read it back."""
    series_dir = scratch_folder(spark, "daily-series")
    store_daily_series(spark, data_dir, series_dir)
    return export_from_series(
        spark,
        series_dir,
        table_path(data_dir, "shop_info"),
        scratch_folder(spark, "features"),
    )


FEATURE_JOB_FROM_SERIES_SQL = feature_tables.FEATURE_TABLE_STRICT_SQL

FEATURE_JOB_SQL = feature_tables.FEATURE_PROJECTION_SQL

FEATURE_JOB_CSV_SQL = f"""
SELECT * REPLACE (
    nullif(city_name, '') AS city_name, nullif(category1, '') AS category1,
    nullif(category2, '') AS category2, nullif(category3, '') AS category3
) FROM ({FEATURE_JOB_SQL})
"""

FEATURE_JOB_ZERO_FILLED_SQL = feature_tables.FEATURE_TABLE_ZERO_FILLED_SQL
