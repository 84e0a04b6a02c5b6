"""Append daily feed deliveries to the raw logs and compact the resulting small files."""

import math
import uuid
from datetime import date
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.operators.counts import LOG_NAMES, union_logs
from tillcast.operators.feed import (
    count_events_per_delivery,
    get_pending_deliveries,
    with_received_date,
)
from tillcast.plans import shared_sql as sql
from tillcast.sources.batch_tables import TotalsTable
from tillcast.sources.folders import find, scratch_folder
from tillcast.sources.readers import empty_table, read_logs, read_table
from tillcast.sources.schemas import SCHEMAS
from tillcast.sources.writers import materialize, write_table

TARGET_BYTES = 256 << 20

_EVENT_COLUMNS = SCHEMAS["user_pay"].names
_PARTITION_COLUMNS = ["log_name", "year", "month"]
_SCHEMA = "log_name string, shop_id bigint, user_id bigint, timestamp timestamp_ntz, year int, month int, step string"
_FILES_SCHEMA = "log_name string, year int, month int, file string, bytes long, rows long, sized_for long, in_use long"


class LogStore:
    """Both logs as gzip Parquet in ``logs/log_name=.../year=.../month=...``, with a manifest of active files.

    Each step writes to its own subdirectories and commits by updating the manifest atomically, so an
    interrupted step cannot lose or duplicate rows. Replaced files are not deleted; read the logs through
    this class, and use a retention policy to clean up ``unused_files``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._root = f"{folder}/logs"
        self._list = TotalsTable(
            spark, f"{folder}/files", _FILES_SCHEMA, {"in_use": "sum"}
        )

    def load_logs(self, payments: DataFrame, views: DataFrame) -> None:
        """Store both logs without shuffling them. No-op if they are already loaded."""
        if "logs" not in self._list.batches:
            self._list.apply(
                "logs", self._write(_with_year_month(union_logs(payments, views)))
            )

    def add_feed(self, feed: DataFrame, max_batches: int | None = None) -> list[date]:
        """Append pending daily deliveries, oldest first, and return their dates.

        Payment and view events are added once per ``feed_id``, even if the shop or timestamp is null.
        Deliveries must be complete: new events for an already stored date raise ``LateDeliveryError``.
        """
        feed = feed.filter(F.col("log_name").isin(*LOG_NAMES))
        batches = get_pending_deliveries(
            count_events_per_delivery(feed), self._list.batches
        )
        days = list(batches)[:max_batches]
        pending = (
            with_received_date(feed)
            .filter(F.col("received_date").isin(days))
            .distinct()
        )
        pending = materialize(pending, "feed-events", partition_by=["received_date"])
        for day in days:
            self._list.apply(
                batches[day],
                self._write(
                    _with_year_month(pending.filter(F.col("received_date") == day))
                ),
            )
        return days

    def compact(self, target_bytes: int = TARGET_BYTES) -> DataFrame:
        """Compact each partition's files under half of ``target_bytes`` into files of up to about ``target_bytes``.

        A partition is skipped if it has only one small file, or if all its small files were already compacted
        with the same target size. Returns file and row counts per partition, before and after compaction.
        """
        files_before = self.files()
        small_files = files_before.filter(2 * F.col("bytes") < target_bytes)
        partition_stats = small_files.groupBy(_PARTITION_COLUMNS).agg(
            F.sum("bytes").alias("bytes"),
            (
                (F.count("*") > 1)
                & ~F.bool_and(F.col("sized_for").eqNullSafe(target_bytes))
            ).alias("is_due"),
        )
        to_compact = partition_stats.filter("is_due").toArrow()
        if len(to_compact):
            file_counts = [
                math.ceil(size / target_bytes)
                for size in to_compact["bytes"].to_pylist()
            ]
            offsets = list(accumulate(file_counts, initial=0))
            plan = (
                to_compact.select(_PARTITION_COLUMNS)
                .append_column("files", pa.array(file_counts))
                .append_column("first", [offsets[:-1]])
            )
            # The plan has one row per log and month, so it is small enough to broadcast.
            plan = F.broadcast(
                _with_partition_key(self.spark.createDataFrame(plan)).drop(
                    *_PARTITION_COLUMNS
                )
            )
            replaced_files = (
                _with_partition_key(small_files)
                .join(plan, "folder", "left_semi")
                .drop("folder")
            )
            # Hash on row position rather than content so that duplicate rows do not cause skew.
            position_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
            events = _with_partition_key(
                self._scan(replaced_files).withColumn("place", position_hash)
            ).join(plan, "folder")
            repartitioned = events.repartitionById(
                offsets[-1], F.expr("int(first + pmod(place, files))")
            )
            changes = self._write(repartitioned, target_bytes).unionByName(
                replaced_files.withColumn("in_use", F.lit(-1))
            )
            self._list.apply(f"compaction-{len(self._list.batches)}", changes)
        return _build_partition_report(files_before, self.files())

    def files(self) -> DataFrame:
        """Return each active ``file`` with its partition columns, ``bytes`` and ``rows``."""
        return self._list.read().filter("in_use > 0")

    def read(self) -> DataFrame:
        """Return all events with their log name, year and month partition columns."""
        return self._scan(self.files()).select(
            "log_name", *_EVENT_COLUMNS, "year", "month"
        )

    def logs(self) -> list[DataFrame]:
        """Return the payment and view logs in the input schema of the feature tables."""
        events = self.read()
        return [
            events.filter(F.col("log_name") == name).select(_EVENT_COLUMNS)
            for name in LOG_NAMES
        ]

    def unused_files(self) -> list[str]:
        """List the files replaced by compaction or orphaned by an interrupted step."""
        stored_files = {
            "/".join(path_parts)
            for path_parts in find(self.spark, self._root, "log_name=*/*/*/*/*.parquet")
        }
        return sorted(
            f"{self._root}/{name}"
            for name in stored_files.difference(_collect_file_names(self.files()))
        )

    def _scan(self, files: DataFrame) -> DataFrame:
        return self._open(_collect_file_names(files))

    def _open(self, relative_paths: list[str]) -> DataFrame:
        if not relative_paths:
            return empty_table(self.spark, StructType.fromDDL(_SCHEMA))
        reader = self.spark.read.schema(_SCHEMA).option("basePath", self._root)
        return reader.parquet(*(f"{self._root}/{path}" for path in relative_paths))

    def _write(self, events: DataFrame, target_bytes: int | None = None) -> DataFrame:
        """Write events to new files and return the manifest entries needed to commit them."""
        step_id = f"s{uuid.uuid4().hex}"
        output = events.select(
            *_EVENT_COLUMNS, *_PARTITION_COLUMNS, F.lit(step_id).alias("step")
        )
        output.write.parquet(
            self._root, "append", [*_PARTITION_COLUMNS, "step"], "gzip"
        )
        step_dirs = [
            "/".join(path_parts)
            for path_parts in find(
                self.spark, self._root, f"log_name=*/*/*/step={step_id}"
            )
        ]
        if not step_dirs:
            return empty_table(self.spark, self._list.schema)
        relative_path = F.substring_index(
            "_metadata.file_path", "/", -len(_PARTITION_COLUMNS) - 2
        ).alias("file")
        files = self._open(step_dirs).groupBy(
            *_PARTITION_COLUMNS,
            relative_path,
            F.col("_metadata.file_size").alias("bytes"),
        )
        return files.agg(
            F.count("*").alias("rows"),
            F.lit(target_bytes).alias("sized_for"),
            F.lit(1).alias("in_use"),
        )


def _with_year_month(events: DataFrame) -> DataFrame:
    event_date = F.col("timestamp").cast("date")
    return events.withColumns(
        {"year": F.year(event_date), "month": F.month(event_date)}
    )


def _with_partition_key(df: DataFrame) -> DataFrame:
    """Add a null-safe join key, so partitions of events with a null timestamp also match."""
    return df.withColumn("folder", F.concat_ws("/", *_PARTITION_COLUMNS))


def _collect_file_names(files: DataFrame) -> list[str]:
    return files.select("file").toArrow()["file"].to_pylist()


def _build_partition_report(
    files_before: DataFrame, files_after: DataFrame
) -> DataFrame:
    snapshots = files_before.withColumn("moment", F.lit("before")).unionByName(
        files_after.withColumn("moment", F.lit("after"))
    )
    agg_templates = (
        "count_if(moment = '{0}') AS files_{0}",
        "sum(IF(moment = '{0}', rows, 0)) AS rows_{0}",
    )
    return snapshots.groupBy(_PARTITION_COLUMNS).agg(
        *(
            F.expr(template.format(label))
            for label in ("before", "after")
            for template in agg_templates
        )
    )


def log_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logs, append the feed in daily batches, compact small files and return the stored events."""
    store = LogStore(spark, scratch_folder(spark, "log-store"))
    store.load_logs(*read_logs(spark, data_dir))
    store.add_feed(read_table(spark, data_dir, "event_feed"))
    write_table(store.compact(), scratch_folder(spark, "compaction-report")).orderBy(
        _PARTITION_COLUMNS
    ).show()
    return store.read()


LOG_COMPACTION_JOB_SQL = f"""
WITH {sql.LOGS}
SELECT log_name, shop_id, user_id, "timestamp", year("timestamp")::INTEGER AS year, month("timestamp")::INTEGER AS month
FROM (FROM logs UNION ALL BY NAME SELECT DISTINCT * FROM event_feed WHERE log_name IN ('pay', 'view'))
"""
