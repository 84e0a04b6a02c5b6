"""The library's CSV dialect and a parallel reader for large multiline CSV files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# RFC 4180 quoting without whitespace trimming, so every non-empty string round-trips.
_FIELD_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_DIALECT = {**_FIELD_OPTIONS, "header": True, "lineSep": "\n", "multiLine": True}

_SPLIT_KEY = ["file", "split_start"]
# ``from_csv`` treats U+FFFF as a line separator, so escape it while parsing.
_ESCAPES = (("\ufffe", "\ufffe0"), ("\uffff", "\ufffe1"))


def read_in_splits(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``CSV_DIALECT`` files in parallel by input split, even when values contain newlines.

    Spark's built-in reader processes each multiline CSV file in a single task.
    """
    record = F.col("record")
    for unescaped, escaped in _ESCAPES:
        record = F.replace(record, F.lit(unescaped), F.lit(escaped))
    parsed_df = _read_records(spark, path).select(
        F.from_csv(record, schema.toDDL(), _FIELD_OPTIONS).alias("row")
    )
    columns = []
    for field in schema:
        value = F.col("row")[field.name]
        if isinstance(field.dataType, StringType):
            for unescaped, escaped in reversed(_ESCAPES):
                value = F.replace(value, F.lit(escaped), F.lit(unescaped))
        columns.append(value.alias(field.name))
    return parsed_df.select(columns)


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw text of each CSV record into a ``record`` column, excluding headers.

    Only the first and last lines of a multiline record contain an odd number of quotes. A running count
    of these boundary lines within each file therefore identifies the lines that form one record.
    """
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_name AS file",
        "_metadata.file_block_start AS split_start",
        "_metadata.file_block_length AS split_bytes",
        "monotonically_increasing_id() AS position",
        "value",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS is_border""",
    )
    splits_df = lines_df.groupBy(*_SPLIT_KEY, "split_bytes").agg(
        F.sum("is_border").alias("own")
    )
    boundary_offset = F.sum("own").over(
        Window.partitionBy("file").orderBy("split_start")
    ) - F.col("own")
    with_offsets_df = lines_df.join(
        F.broadcast(splits_df.withColumn("before", boundary_offset)),
        [*_SPLIT_KEY, "split_bytes"],
        "left",
    )

    split_window = (
        Window.partitionBy(_SPLIT_KEY)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    boundary_offset = F.coalesce(
        "before",
        F.raise_error(f"{path} was split differently in two scans; read it again"),
    )
    numbered_df = with_offsets_df.withColumns(
        {
            "borders": boundary_offset + F.sum("is_border").over(split_window),
            "is_header": (F.row_number().over(split_window) == 1)
            & (F.col("split_start") == 0),
        }
    )
    is_single_line = F.expr("is_border = 0 AND borders % 2 = 0")
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("split_start", "position", "value"))
    )
    multiline_df = (
        numbered_df.filter(~is_single_line)
        .groupBy("file", F.expr("(borders + 1) DIV 2"))
        .agg(
            F.array_join(sorted_lines["value"], "\n").alias("record"),
            F.bool_or("is_header").alias("is_header"),
        )
    )
    single_line_df = numbered_df.filter(is_single_line).selectExpr(
        "value AS record", "is_header"
    )
    return single_line_df.union(multiline_df.select(single_line_df.columns)).filter(
        "NOT is_header"
    )
