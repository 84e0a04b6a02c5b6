"""Helpers for building small test inputs and comparing results."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillcast.sources.schemas import SCHEMAS

# Series that start on this date cross a leap day and the start of daylight saving time.
BASE_DATE = date(2024, 2, 15)


def day(day_offset: int) -> date:
    return BASE_DATE + timedelta(day_offset)


def at(day_offset: int, time_of_day: str = "12:00") -> datetime:
    return datetime.combine(day(day_offset), time.fromisoformat(time_of_day))


def make_events(
    shop_id: int | None, day_offsets: Iterable[int], base: int = 1
) -> list[tuple]:
    """Generate ``base + n`` events for each day ``n``, so distinct daily counts expose incorrect lag offsets."""
    return [(shop_id, 1, at(n)) for n in day_offsets for _ in range(base + n)]


def make_shop_row(
    shop_id: int | None, city: str | None = "Aston", location_id: int | None = 1
) -> tuple:
    return (shop_id, city, location_id, 9.5, 3, 12, 1, "food", "bakery", None)


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = to_arrow_schema(SCHEMAS[table_name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write each input table to ``folder`` as Parquet and return the directory path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, ())),
            folder / f"{table_name}.parquet",
            compression="gzip",
        )
    return str(folder)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return pa.table(conn.sql(statement))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls last."""
    table = _to_arrow_table(result)
    return [
        tuple(row.values())
        for row in _sort_table(table.select(columns or table.column_names)).to_pylist()
    ]


def assert_results_equal(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual = _to_arrow_table(result)
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in expected.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                1e-9,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), field.name


def get_file_mtimes(folder: Path | str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the number of rows written by each shuffle."""
    return _get_metric_values(df, "Exchange", "shuffleRecordsWritten")


def get_scan_row_counts(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the number of rows read by each Parquet scan."""
    return _get_metric_values(df, "Scan parquet", "numOutputRows")


def _get_metric_values(df: DataFrame, operator_prefix: str, metric: str) -> list[int]:
    df.toArrow()
    values = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        if name.startswith(operator_prefix):
            values.append(node.metrics().apply(metric).value())
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        stack += map(children.apply, range(children.size()))
    return values


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
