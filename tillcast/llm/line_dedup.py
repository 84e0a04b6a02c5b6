"""Line-level deduplication of per-site boilerplate, such as menus, banners and footers.

Uses only built-in Spark functions. Lines are hashed and pre-aggregated map-side, then shuffled by site and line,
so even a site with a third of all pages is spread over all tasks. Site sizes and boilerplate lines are looked up
with skew-aware joins, so hot keys (large sites and frequent lines) do not overload a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.frames import (
    ROW_KEY,
    materialize_narrow,
    row_key,
    spare_name,
    text_or_empty,
    join_and_apply_findings,
)
from tillcast.operators.skew import SkewJoiner

_TRIM_CHARS = " \t\r"


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def drop_boilerplate(
    docs: DataFrame,
    host: str | Column = "source",
    max_ratio: float = 0.02,
    min_pages: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove lines that appear on more than ``max_ratio`` of a host's pages.

    A line must also appear on at least ``min_pages`` pages, so small sites do not lose all their content. Lines at
    exactly ``max_ratio`` are kept. Text is split on line feeds, and lines are compared after trimming spaces, tabs
    and carriage returns. Each line counts at most once per page, and blank lines are always kept.

    Every row counts as a page, including duplicates and rows without text. Null hosts are treated as one site.
    Adds ``n_lines`` (0 for null or empty text) and ``n_dropped``. Null text stays null.
    """
    host = (F.col(host) if isinstance(host, str) else host).cast("string")
    site_hash = F.xxhash64(host, host.isNull())
    text = text_or_empty(text_col)
    join_key = row_key(id_col, site_hash, text)
    pages = docs.select(
        *join_key, site_hash.alias("site"), _split_lines(text).alias("lines")
    )

    boilerplate = materialize_narrow(
        _find_boilerplate_lines(pages, max_ratio, min_pages), "boilerplate-lines"
    )
    lines = pages.select(
        *ROW_KEY, "site", F.posexplode("lines").alias("position", "line")
    )
    matches = SkewJoiner(boilerplate).join(
        lines.withColumn("line", _line_hash(F.col("line"))), boilerplate, ROW_KEY
    )
    positions = matches.groupBy(*ROW_KEY).agg(F.collect_set("position").alias("found"))
    positions = materialize_narrow(positions, "dropped-lines")
    return join_and_apply_findings(
        docs,
        join_key,
        positions,
        lambda df, indices: _remove_lines(df, text_col, indices),
    )


def _split_lines(text: Column) -> Column:
    return F.when(text != "", F.split(text, "\n")).otherwise(F.array())


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(_TRIM_CHARS)))


def _find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the ``site`` hash, ``line`` hash and page ``count`` of each boilerplate line."""
    site_sizes = materialize_narrow(
        pages.groupBy("site").agg(F.count("*").alias("site_pages")), "site-pages"
    )
    lines = pages.select(
        "site",
        F.explode_outer(F.array_distinct(F.transform("lines", _line_hash))).alias(
            "line"
        ),
    )
    line_counts = (
        lines.filter(F.col("line") != _line_hash(F.lit("")))
        .groupBy("site", "line")
        .count()
    )
    candidates = SkewJoiner(site_sizes).join(
        line_counts.filter(F.col("count") >= min_pages), site_sizes, ["line"]
    )
    return candidates.filter(F.col("count") / F.col("site_pages") > max_ratio).select(
        "site", "line", "count"
    )


def _remove_lines(df: DataFrame, text_col: str, drop_positions: Column) -> DataFrame:
    temp_col = spare_name("lines")
    lines = F.col(temp_col)
    keep_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), drop_positions
    )
    cleaned_text = F.array_join(
        F.transform(keep_positions, lambda position: lines[position]), "\n"
    )
    output_cols = {
        text_col: F.when(drop_positions.isNull(), F.col(text_col)).otherwise(
            cleaned_text
        ),
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.coalesce(F.array_size(drop_positions), F.lit(0)).cast("long"),
    }
    return (
        df.withColumn(temp_col, _split_lines(text_or_empty(text_col)))
        .withColumns(output_cols)
        .drop(temp_col)
    )
