"""Parquet streaming sources for live ingestion and for replaying stored tables."""

from collections.abc import Sequence
from math import ceil
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.sources.folders import (
    find,
    is_file,
    scratch_folder,
    set_increasing_mtimes,
)
from tillcast.sources.readers import read_conformed_parquet, table_path
from tillcast.sources.schemas import SCHEMAS, SchemaError, conforming_columns
from tillcast.sources.writers import write_table

FILES_PER_BATCH = 100
REPLAY_BATCHES = 3
SOURCE_FILE = "source_file"


def stream_table(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream existing and new files under ``folder`` with the schema of ``table`` plus a ``SOURCE_FILE`` column.

    Files are read in place, using the schema of the existing files or the declared schema if there are none.
    """
    schema, needs_partition_discovery = _infer_read_schema(spark, folder, table)
    # By default, Spark ignores files modified more than a week before the newest file.
    options = {"maxFileAge": "36500d", "maxFilesPerTrigger": files_per_batch}
    stream_df = (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=not needs_partition_discovery, **options)
        .parquet(folder)
    )
    return stream_df.select(
        *conforming_columns(schema, table),
        F.col("_metadata.file_path").alias(SOURCE_FILE),
    )


def check_files(batch_df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``SchemaError`` if any source file in the batch is missing one of ``columns``.

    Spark reads missing columns as null, so only files with an all-null column are inspected.
    """
    counts_df = batch_df.groupBy(SOURCE_FILE).agg(
        F.array(*map(F.count, columns)).alias("filled")
    )
    for uri, non_null_counts in counts_df.filter(
        F.array_contains("filled", 0)
    ).collect():
        path = unquote(uri)
        source_columns = {
            name.lower() for name in batch_df.sparkSession.read.parquet(path).columns
        }
        source_columns |= {
            segment.partition("=")[0].lower()
            for segment in path.split("/")
            if "=" in segment
        }
        if missing := [
            name
            for name, count in zip(columns, non_null_counts)
            if not count and name not in source_columns
        ]:
            raise SchemaError(
                f"{path} lacks {', '.join(missing)}; correct the file and start the stream again"
            )


def split_file_for_replay(
    spark: SparkSession, path: str, table: str, min_files: int
) -> str:
    """Copy a file to a new scratch directory as at least ``min_files`` files that stream in the original order."""
    replay_dir = scratch_folder(spark, f"replay-{table}")
    df = read_conformed_parquet(spark, path, table)
    write_table(df, replay_dir, maxRecordsPerFile=ceil(df.count() / min_files))
    set_increasing_mtimes(
        spark, replay_dir, sorted(name for (name,) in find(spark, replay_dir, "part-*"))
    )
    return replay_dir


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Replay a stored table as a stream to bootstrap a job from historical data.

    Directories are streamed in place. Spark cannot stream a single-file table, so it is split by
    ``split_file_for_replay`` and arrives in ``REPLAY_BATCHES`` batches, or more if limited by ``files_per_batch``.
    """
    path = table_path(data_dir, table)
    if is_file(spark, path):
        path = split_file_for_replay(spark, path, table, 2 * REPLAY_BATCHES)
        files_per_batch = min(
            files_per_batch, ceil(len(find(spark, path, "part-*")) / REPLAY_BATCHES)
        )
    return stream_table(spark, path, table, files_per_batch)


def _infer_read_schema(
    spark: SparkSession, folder: str, table: str
) -> tuple[StructType, bool]:
    """Return the read schema and whether any declared column requires partition discovery."""
    try:
        file_schema = spark.read.parquet(folder, recursiveFileLookup=True).schema
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"{table} was not found at {folder}") from None
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return SCHEMAS[table], False
        raise
    if {name.lower() for name in file_schema.names} >= set(SCHEMAS[table].names):
        return file_schema, False
    return spark.read.parquet(folder).schema, True
