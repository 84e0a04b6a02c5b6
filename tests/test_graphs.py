"""Test the connected components and period-partitioned ``lag`` operators used to build trade areas."""

import random

import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tillcast.operators.components import connected_components
from tillcast.operators.sequences import with_previous_value


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(300)] + [(-1, -n) for n in range(2, 200)]
    edges += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(90)]
    expected = []
    for edge in edges:
        overlapping = [
            component for component in expected if not component.isdisjoint(edge)
        ]
        expected = [
            component for component in expected if component.isdisjoint(edge)
        ] + [set(edge).union(*overlapping)]

    components = connected_components(
        spark.createDataFrame(pa.table(list(zip(*edges)), names=["a", "b"]))
    )
    actual = components.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(map(sorted, expected))


def test_with_previous_value_matches_window_lag(spark):
    df = (
        spark.range(2000)
        .filter("hash(id) % 3 = 0")
        .selectExpr("id % 5 AS key", "id", "id DIV 40 AS period")
    )
    expected_df = df.withColumn(
        "previous", F.lag("id").over(Window.partitionBy("key").orderBy("id"))
    )
    assert collect_sorted_rows(
        with_previous_value(df, "key", "period", ["id"], "id")
    ) == collect_sorted_rows(expected_df)
