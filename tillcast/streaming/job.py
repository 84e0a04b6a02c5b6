"""Base class for streaming jobs: query setup, checkpointing and exactly-once micro-batch processing.

These jobs accept arbitrarily late events, so a watermark could never evict state from a state store. They
keep state in Parquet tables sorted by zone instead, and each micro-batch shuffles only the affected rows.
"""

from abc import ABC, abstractmethod

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillcast.concurrency import map_concurrently
from tillcast.operators.counts import union_logs
from tillcast.sources.batch_tables import AppendTable
from tillcast.sources.folders import exists, scratch_folder
from tillcast.sources.schemas import SCHEMAS, SchemaError
from tillcast.streaming.files import (
    FILES_PER_BATCH,
    SOURCE_FILE,
    check_files,
    replay_table,
)

LOG_TABLES = ("user_pay", "user_view")


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in ``folder``.

    On restart, Spark retries the uncommitted micro-batch with the same batch ID and rows. Tables skip
    batches they have already committed, so each event is counted exactly once wherever the job was interrupted.
    """

    #: The tables read as streams. ``LOG_TABLES`` are unioned into one stream with a ``log_name`` column.
    sources: tuple[str, ...]
    #: The required columns; all others are pruned from the scan.
    columns: tuple[str, ...]
    #: The output table, which each batch updates last.
    table: AppendTable

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._schema_error: SchemaError | None = None

    @classmethod
    def open(cls, spark: SparkSession, folder: str, data_dir: str) -> "StreamJob":
        """Open the job in ``folder``, loading any required static tables from ``data_dir``."""
        return cls(spark, folder)

    @classmethod
    def replay(
        cls, spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Replay the source tables in ``data_dir`` through a new job in the shared scratch directory."""
        job = cls.open(spark, scratch_folder(spark, cls.__name__), data_dir)
        streams = map_concurrently(
            spark,
            lambda table: replay_table(spark, data_dir, table, files_per_batch),
            cls.sources,
        )
        return job.catch_up(*streams)

    @abstractmethod
    def absorb(self, batch: str, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the job's tables."""

    def read(self) -> DataFrame:
        """Read the result as of the last committed batch."""
        return self.table.read()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with one stream per source, resuming from the checkpoint if it exists.

        ``every`` is the trigger interval, such as "5 minutes". Without it, the query processes the available
        data and stops. If a file is missing a required column, the query fails before writing any of that batch.
        """
        checkpoint_dir = f"{self.folder}/checkpoint"
        if self.table.batches and not exists(self.spark, checkpoint_dir):
            raise FileNotFoundError(
                f"{checkpoint_dir} is missing, so new batches would be taken for stored ones"
            )
        if len(streams) != len(self.sources):
            raise ValueError(
                f"expected one stream for each of {', '.join(self.sources)}"
            )
        stream_df = union_logs(*streams) if self.sources == LOG_TABLES else streams[0]
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            stream_df.select(*self.columns, *({SOURCE_FILE} & set(stream_df.columns)))
            .writeStream.foreachBatch(self._check_and_absorb)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame, every: str | None = None) -> DataFrame:
        """Call ``start``, await termination and return the result. Raise ``SchemaError`` if a file fails validation."""
        self._schema_error = None
        try:
            self.start(*streams, every=every).awaitTermination()
        except StreamingQueryException:
            if self._schema_error:
                raise self._schema_error from None
            raise
        return self.read()

    def _check_and_absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if SOURCE_FILE in batch_df.columns:
            try:
                check_files(
                    batch_df,
                    [
                        name
                        for name in self.columns
                        if name in SCHEMAS[self.sources[0]].names
                    ],
                )
            except SchemaError as error:
                # Spark propagates only the error text from foreachBatch, so save the exception to re-raise it.
                self._schema_error = error
                raise
        self.absorb(str(batch_id), batch_df.drop(SOURCE_FILE))
