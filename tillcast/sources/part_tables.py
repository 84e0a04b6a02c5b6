"""Parquet tables written one partition at a time (for example, by month) across multiple runs.

Each partition is stored in ``<column>=<value>/.../run_no=<number>``. Spark's success marker in that
directory commits the write, and readers use the latest committed run of each partition. Rewriting a
partition, whether committed or partially written, therefore replaces it entirely without affecting
other partitions. A table supports one writer at a time, and files are never deleted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from tillcast.sources.folders import SUCCESS_MARKER, find
from tillcast.sources.readers import empty_table
from tillcast.sources.writers import write_table


class PartitionedTable:
    """A table partitioned by ``partition_columns``. Opening the table starts a new run."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_columns: Sequence[str],
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._part_columns = tuple(partition_columns)
        run_glob = self._folder(["*"] * len(partition_columns), "*")
        self.run_no = 1 + max((run_no for _, run_no in self._list(run_glob)), default=0)
        self._finished = dict(self._list(f"{run_glob}/{SUCCESS_MARKER}"))

    @property
    def parts(self) -> list[tuple[str, ...]]:
        """The committed partitions as tuples of strings, sorted lexicographically."""
        return sorted(self._finished)

    def is_finished(self, *partition: object) -> bool:
        """Return whether any run has committed the partition."""
        return _stringify_partition(partition) in self._finished

    def write(self, df: DataFrame, *partition: object) -> None:
        """Replace the contents of a partition with ``df``. Each partition can be written once per run."""
        write_table(
            df.drop(*self._part_columns),
            f"{self.path}/{self._folder(partition, self.run_no)}",
        )
        self._finished[_stringify_partition(partition)] = self.run_no

    def read(self) -> DataFrame:
        """Read all committed partitions, including the ``run_no`` that wrote each row."""
        schema = StructType(
            [*self.schema.toNullable(), StructField("run_no", IntegerType())]
        )
        if not self._finished:
            return empty_table(self.spark, schema)
        paths = [
            f"{self.path}/{self._folder(partition, run_no)}"
            for partition, run_no in self._finished.items()
        ]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .to(schema)
        )

    def _folder(self, partition: Sequence[object], run_no: object) -> str:
        return "/".join(
            map("{}={}".format, (*self._part_columns, "run_no"), (*partition, run_no))
        )

    def _list(self, pattern: str) -> list[tuple[tuple[str, ...], int]]:
        runs = []
        for segments in find(self.spark, self.path, pattern):
            *partition, run_no = (
                segment.partition("=")[2]
                for segment in segments
                if segment != SUCCESS_MARKER
            )
            runs.append((tuple(partition), int(run_no)))
        return sorted(runs)


def _stringify_partition(partition: Sequence[object]) -> tuple[str, ...]:
    return tuple(map(str, partition))
