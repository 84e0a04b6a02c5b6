"""Parquet tables written incrementally in named batches, each applied exactly once.

Each batch is written to a new directory, ``version=<number>/batch=<name>``, and is committed once Spark
writes its success marker. Write cost therefore depends only on the batch size, an interrupted write
leaves the table unchanged, and a retried batch is detected by name. The three classes differ in how
they merge rows from multiple batches on read.

A table supports one writer at a time, and readers see a snapshot taken when they open it. Files are
never deleted: ``unused_files`` lists those that a retention policy can safely remove.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tillcast.operators.sizing import with_join_hint
from tillcast.sources.folders import SUCCESS_MARKER, find
from tillcast.sources.readers import empty_table
from tillcast.sources.writers import write_table

COMPACT_EVERY = 10
_COMPACTED = "compacted-from-"
# A Parquet page is the smallest unit a scan can skip, so small pages improve data skipping.
_SMALL_PAGES = {"parquet.page.row.count.limit": 1000}
_FOLDER_COLUMNS = [
    StructField("version", IntegerType()),
    StructField("batch", StringType()),
]


class _BatchFolder(NamedTuple):
    version: int
    batch: str


class AppendTable:
    """An append-only table containing the rows of all committed batches.

    Files are sorted by ``sort_by`` so that filters on those columns can skip most historical data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        *,
        sort_by: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self._sort_by = tuple(sort_by)
        self._partition_by = tuple(partition_by)
        self._started = self._list("version=*/batch=*")
        self._finished = self._list(f"version=*/batch=*/{SUCCESS_MARKER}")

    @property
    def batches(self) -> list[str]:
        """The names of the committed batches, oldest first."""
        return [
            folder.batch
            for folder in self._finished
            if not folder.batch.startswith(_COMPACTED)
        ]

    def apply(self, batch: str, df: DataFrame) -> DataFrame:
        """Write ``df`` unless a batch with this name is already committed, and return the stored batch."""
        if not re.fullmatch(r"[\w.-]+", batch, re.ASCII) or batch.startswith(
            _COMPACTED
        ):
            raise ValueError(
                f"{batch!r} cannot name a batch; use letters, digits, '.', '_' and '-'"
            )
        if batch not in self.batches:
            self._write(batch, df.select(self.schema.names).to(self.schema))
            self._compact_if_due()
        return self.read_batch(batch)

    def read_batch(self, batch: str) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._scan(
            [folder for folder in self._finished if folder.batch == batch]
        ).drop("version")

    def read(
        self,
        where: Column | None = None,
        *,
        among: DataFrame | None = None,
        screen: Callable[[DataFrame], DataFrame] | None = None,
        before: str | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding the batch named ``before``.

        ``where`` is applied before batches are merged so that it is pushed down to the scan. It must not
        match an older row for a key while rejecting a newer one; predicates on key columns are always safe.
        ``among`` contains a subset of the key columns and is semi-joined before the merge. ``screen`` is
        an additional pre-merge filter function, subject to the same constraint as ``where``.
        """
        return self._read(self._live(before), where, among, screen)

    def compact(self, num_latest: int | None = None) -> None:
        """Compact the last ``num_latest`` directories (default: all) into one, preserving the table's rows."""
        folders = self._live()[-num_latest:] if num_latest else self._live()
        if len(folders) > 1:
            rebalanced_df = self._read(folders).hint(
                "rebalance", *self._partition_by, *self._sort_by
            )
            self._write(f"{_COMPACTED}{folders[0].version}", rebalanced_df)

    def unused_files(self) -> list[str]:
        """List the data files no longer needed to read the table or retry its latest batch.

        Directories and their success markers must be retained because they serve as the commit log.
        """
        latest_batch = self.batches[-1] if self.batches else None
        required_folders = {
            *self._live(),
            *self._live(before=latest_batch),
            *(f for f in self._finished if f.batch == latest_batch),
        }
        unused_df = self._scan(
            [folder for folder in self._started if folder not in required_folders]
        )
        return [unquote(uri) for uri in unused_df.inputFiles()]

    def _combine(self, df: DataFrame, folders: list[_BatchFolder]) -> DataFrame:
        return df

    def _compact_if_due(self) -> None:
        # Tiered compaction: merge ten batches into one directory, ten of those into one, and so on.
        # Both the number of directories to read and write amplification grow only logarithmically.
        batch_count = len(self.batches)
        while batch_count % COMPACT_EVERY == 0:
            self.compact(COMPACT_EVERY)
            batch_count //= COMPACT_EVERY

    def _live(self, before: str | None = None) -> list[_BatchFolder]:
        active_folders = []
        for folder in self._finished:
            if folder.batch == before:
                break
            if folder.batch.startswith(_COMPACTED):
                first_compacted_version = int(folder.batch.removeprefix(_COMPACTED))
                active_folders = [
                    f for f in active_folders if f.version < first_compacted_version
                ]
            active_folders.append(folder)
        return active_folders

    def _read(
        self,
        folders: list[_BatchFolder],
        where: Column | None = None,
        among: DataFrame | None = None,
        screen: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        df = self._scan(folders)
        if where is not None:
            df = df.filter(where)
        if screen is not None:
            df = screen(df)
        if among is not None:
            df = df.join(among, among.columns, "left_semi")
        if len(folders) > 1:
            df = self._combine(df, folders)
        return df.to(self.schema)

    def _scan(self, folders: list[_BatchFolder]) -> DataFrame:
        schema = StructType([*self.schema, *_FOLDER_COLUMNS])
        if not folders:
            return empty_table(self.spark, schema).drop("batch")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._location, folders)).drop("batch")

    def _write(self, batch: str, df: DataFrame) -> None:
        folder = _BatchFolder(
            self._started[-1].version + 1 if self._started else 1, batch
        )
        self._started.append(folder)
        if self._sort_by:
            df = df.sortWithinPartitions(*self._partition_by, *self._sort_by)
        options = _SMALL_PAGES if self._sort_by else {}
        write_table(
            df, self._location(folder), partition_by=self._partition_by, **options
        )
        self._finished.append(folder)

    def _list(self, pattern: str) -> list[_BatchFolder]:
        return sorted(
            _BatchFolder(
                int(segments[0].removeprefix("version=")),
                segments[1].removeprefix("batch="),
            )
            for segments in find(self.spark, self.path, pattern)
        )

    def _location(self, folder: _BatchFolder) -> str:
        return f"{self.path}/version={folder.version}/batch={folder.batch}"


class TotalsTable(AppendTable):
    """A table of running aggregates with one row per key. Each batch must have at most one row per key.

    ``totals`` maps each value column to ``sum``, ``min`` or ``max``. The other columns form the grouping key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        totals: Mapping[str, str],
        *,
        sort_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, sort_by=sort_by)
        self._totals = dict(totals)

    def increments(self, *, before: str | None = None) -> DataFrame:
        """Read the unmerged partial aggregates, avoiding a shuffle for callers that aggregate anyway."""
        return self._scan(self._live(before)).drop("version")

    def _combine(self, df: DataFrame, folders: list[_BatchFolder]) -> DataFrame:
        key_columns = [name for name in self.schema.names if name not in self._totals]
        return df.groupBy(key_columns).agg(
            *(
                F.expr(f"{agg_func}({name}) AS {name}")
                for name, agg_func in self._totals.items()
            )
        )


class UpsertTable(AppendTable):
    """A table in which a batch's rows replace all earlier rows with the same non-null key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str],
        *,
        sort_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, sort_by=sort_by)
        self._key = list(key)

    def _combine(self, df: DataFrame, folders: list[_BatchFolder]) -> DataFrame:
        # The oldest version is usually by far the largest and supersedes no rows. Excluding its keys
        # lets Spark broadcast the remaining keys while that set is small.
        updates_df = df.filter(F.col("version") > folders[0].version)
        latest_versions_df = updates_df.groupBy(self._key).agg(
            F.max("version").alias("newest_version")
        )
        latest_versions_df = with_join_hint(
            latest_versions_df, self._scan(folders[1:]).count()
        )
        is_current = F.col("version") == F.coalesce("newest_version", "version")
        # Rows in the latest version are always current, so they can skip the shuffle.
        is_latest = F.col("version") == folders[-1].version
        retained_df = (
            df.filter(~is_latest)
            .join(latest_versions_df, self._key, "left")
            .filter(is_current)
        )
        return retained_df.drop("newest_version").unionByName(df.filter(is_latest))
