"""Tests for lookup joins with skewed join keys."""

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, settings
from tillcast.operators import skew
from tillcast.operators.skew import SkewJoiner

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}
NUM_ROWS = 9000


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third with key 0, a third with key -1 (not in the lookup), and a few with null keys."""
    return spark.range(NUM_ROWS).selectExpr(
        "id", "CASE WHEN id % 3 < 2 THEN -(id % 3) WHEN id > 20 THEN id END AS key"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, NUM_ROWS, 2).selectExpr(
        "id AS key", "nullif(id % 7, 1) AS value"
    )


def max_partition_fraction(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("most_keys", [1, 10])
def test_skew_join_matches_regular_join_for_any_hot_key_limit(
    rows, lookup, monkeypatch, how, most_keys
):
    monkeypatch.setattr(skew, "HOT_KEYS", most_keys)
    joined_df = SkewJoiner(rows.groupBy("key").count()).join(rows, lookup, ["id"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        rows.join(lookup, "key", how).select("id", "key", "value")
    )


def test_skew_join_distributes_matched_and_unmatched_hot_keys(spark, rows, lookup):
    with settings(spark, LARGE_DATA_CONF):
        assert max_partition_fraction(rows.join(lookup, "key", "left")) > 1 / 3
        assert (
            max_partition_fraction(
                SkewJoiner(rows.groupBy("key").count()).join(
                    rows, lookup, ["id"], "left"
                )
            )
            < 1 / 6
        )


def test_salting_preserves_join_result_and_limits_group_size(rows, lookup, monkeypatch):
    monkeypatch.setattr(skew, "HOT_ROWS", 100)
    salted_df, replicated_lookup_df = SkewJoiner(rows.groupBy("key").count()).salted(
        rows, lookup, ["id"]
    )
    joined_df = salted_df.join(replicated_lookup_df, ["key", "salt"])
    assert collect_sorted_rows(joined_df.drop("salt")) == collect_sorted_rows(
        rows.join(lookup, "key")
    )
    assert joined_df.groupBy("key", "salt").count().agg(F.max("count")).first()[0] < 200


def test_skew_join_rejects_unsupported_join_type(rows, lookup):
    with pytest.raises(ValueError, match="inner or left"):
        SkewJoiner(rows.groupBy("key").count()).join(rows, lookup, ["id"], "right")
