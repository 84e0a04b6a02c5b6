"""Parquet and CSV writers. Existing data is never overwritten or deleted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources.csv_files import CSV_DIALECT
from tillcast.sources.folders import exists, scratch_folder

FORMATS = ("parquet", "csv")
MODES = ("error", "append", "ignore")

# Tables detect committed writes by the success marker, so enable it regardless of the cluster default.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


def check_format(file_format: str) -> None:
    """Raise ``ValueError`` unless ``file_format`` is one of ``FORMATS``."""
    if file_format not in FORMATS:
        raise ValueError(
            f"format must be one of {', '.join(FORMATS)}, not {file_format!r}"
        )


def check_paths_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast with ``FileExistsError`` if any path exists; Spark only reports this after running the shuffles."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"{path} already exists")


def write_table(
    frame: DataFrame,
    path: str,
    file_format: str = "parquet",
    *,
    mode: str = "error",
    num_files: int | None = None,
    partition_by: Sequence[str] = (),
    **options: str | int,
) -> DataFrame:
    """Write ``frame`` to the directory ``path`` and return a DataFrame backed by the stored files.

    Without ``num_files``, each task writes its own file. Requesting multiple files adds a shuffle. A single
    file must be written by one task, so the result is first staged in parallel in the scratch directory as
    compressed Parquet, which is much smaller than shuffle data. The final task then only copies the rows.
    """
    spark = frame.sparkSession
    check_format(file_format)
    if mode not in MODES:
        raise ValueError(f"mode must be one of {', '.join(MODES)}, not {mode!r}")
    if mode == "error":
        check_paths_absent(spark, path)
    dialect = CSV_DIALECT if file_format == "csv" else {}
    output_df = frame
    if num_files == 1:
        output_df = write_table(
            frame, scratch_folder(spark, "finished-rows"), compression="zstd"
        ).coalesce(1)
    elif num_files is not None:
        output_df = frame.repartition(num_files)
    output_df.write.save(
        path,
        file_format,
        mode,
        list(partition_by),
        **_SUCCESS_MARKER_OPTIONS,
        **dialect,
        **options,
    )
    stored_df = spark.read.load(path, file_format, frame.schema, **dialect)
    return stored_df.select(frame.columns) if partition_by else stored_df


def read_output_table(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a table written by ``write_table`` in an earlier run. All CSV columns are read as strings."""
    check_format(file_format)
    return spark.read.load(
        path, file_format, **(CSV_DIALECT if file_format == "csv" else {})
    )


def materialize(
    frame: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write an intermediate result to the shared scratch directory and read it back.

    This truncates the lineage, survives executor loss and gives the planner accurate size statistics.
    """
    return write_table(
        frame, scratch_folder(frame.sparkSession, purpose), partition_by=partition_by
    )
