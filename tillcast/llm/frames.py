"""Helpers for adding operator results to an input DataFrame while preserving its other columns."""

import uuid
from collections.abc import Callable, Iterable

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.sources.folders import scratch_folder
from tillcast.sources.writers import materialize, write_table

ROW_KEY = ("id_hash", "content_hash")
_PARTITIONS_PER_NARROW_FILE = 32


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def valid_utf8_or_empty(name: str) -> Column:
    """Apply ``text_or_empty`` and replace invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(name))


def row_key(id_col: str, *content: Column) -> list[Column]:
    """Build the ``ROW_KEY`` columns used to join findings back to the input rows.

    Findings depend only on the content, so rows with a null or duplicate id still get the right ones.
    Including the id avoids skew by spreading large groups of duplicates across tasks.
    """
    return [
        F.xxhash64(id_col).alias(ROW_KEY[0]),
        F.xxhash64(*content).alias(ROW_KEY[1]),
    ]


def spare_name(purpose: str) -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"{purpose}_{uuid.uuid4().hex[:12]}"


def with_struct_fields(df: DataFrame, result: Column) -> DataFrame:
    """Add each field of the struct ``result`` as a column, replacing any column of that name."""
    name = spare_name("result")
    df = df.withColumn(name, result)
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def hint_shuffle_hash(table: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow table that grows with the corpus and so must never be broadcast.

    Spark builds a hash table per partition, which also avoids sorting the texts on the other side of the join.
    """
    return table.hint("shuffle_hash")


def join_and_apply_findings(
    df: DataFrame,
    key: list[Column],
    findings: DataFrame,
    apply_findings: Callable[[DataFrame, Column], DataFrame],
    are_few: bool = False,
) -> DataFrame:
    """Left-join ``findings`` (``ROW_KEY`` and ``found``, one row per key) to ``df`` and call ``apply_findings``.

    ``apply_findings`` receives the joined DataFrame and its ``found`` column, which is null for unmatched rows.
    Set ``are_few`` to use a broadcast join, after checking that the findings are small enough.
    """
    id_hash, content_hash, found_col = map(spare_name, (*ROW_KEY, "found"))
    findings = findings.select(*ROW_KEY, "found").toDF(id_hash, content_hash, found_col)
    findings = F.broadcast(findings) if are_few else hint_shuffle_hash(findings)
    joined = df.withColumns({id_hash: key[0], content_hash: key[1]}).join(
        findings, [id_hash, content_hash], "left"
    )
    return apply_findings(joined, F.col(found_col)).drop(
        id_hash, content_hash, found_col
    )


def scan_broadcast_blocks(
    spark: SparkSession,
    blocks: Iterable[object],
    scan: Callable[[Broadcast], DataFrame],
    purpose: str,
) -> DataFrame:
    """Broadcast each of one or more size-bounded ``blocks``, run ``scan`` on it, and return the combined results.

    Each block's results are written and its broadcast is destroyed before the next block is built. Only one
    block is held in memory at a time, and completed blocks are not recomputed after an executor failure.
    """
    output_dir = scratch_folder(spark, purpose)
    for block in blocks:
        broadcast_block = spark.sparkContext.broadcast(block)
        try:
            results = write_table(scan(broadcast_block), output_dir, mode="append")
        finally:
            broadcast_block.destroy()
    return results


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize_narrow(table: DataFrame, purpose: str) -> DataFrame:
    """Repartition and materialize a narrow table. Shuffle partitions sized for text would produce tiny files."""
    n_files = (
        1 + get_shuffle_partitions(table.sparkSession) // _PARTITIONS_PER_NARROW_FILE
    )
    return materialize(table.repartition(n_files), purpose)
