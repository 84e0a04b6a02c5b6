import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import collect_rows, read_parquet_rows
from tillcast.llm import queries
from tillcast.llm.permutation_index import InvertedIndex, build_index, load_index


def make_embeddings_df(spark, ids, vectors):
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns)).selectExpr(
        "*", "0 AS id", "0 AS vector", "0 AS score"
    )


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(0)
    query, *rows = (rng.permutation(12)[:5].tolist() for _ in range(50))

    def get_rank(pivot, permutation):
        return permutation.index(pivot) if pivot in permutation else 5

    expected = [
        sum(abs(get_rank(pivot, query) - get_rank(pivot, row)) for pivot in range(12))
        for row in rows
    ]
    assert (
        InvertedIndex(np.array(rows), 12).footrule(np.array(query)).tolist() == expected
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_against_brute_force(spark, sample_root, scale):
    embeddings = sorted(
        read_parquet_rows(str(sample_root / scale), "embeddings"),
        key=lambda row: row["vec_id"],
    )
    ids = [row["vec_id"] for row in embeddings]
    vectors = np.array([row["embedding"] for row in embeddings])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = vectors @ vectors.T - 3 * np.eye(len(ids))
    ground_truth = {
        (query_id, ids[i])
        for query_id, row in zip(ids, similarities)
        if query_id % 50 == 0
        for i in np.argsort(-row)[:5]
    }

    results = sorted(
        queries.nearest_neighbours(spark, str(sample_root / scale)).collect()
    )
    assert [row[:2] for row in results] == [
        (query_id, rank)
        for query_id in ids
        if query_id % 50 == 0
        for rank in range(1, 6)
    ]
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.93 * len(ground_truth)
    assert results == sorted(results, key=lambda row: (row.query_id, -row.score))
    for row in results:
        assert row.score == pytest.approx(
            similarities[ids.index(row.query_id), ids.index(row.vec_id)], abs=1e-12
        )


def test_results_are_independent_of_partitioning_and_query_block_size(spark):
    embeddings_df = make_embeddings_df(
        spark, range(600), np.random.default_rng(0).normal(size=(600, 16)).tolist()
    )
    queries_df = embeddings_df.filter("vec_id < 30")
    single_partition_index, multi_partition_index = (
        build_index(embeddings_df.repartition(n), pivots=200, length=8) for n in (1, 5)
    )
    assert sorted(single_partition_index.search(queries_df, k=1).collect()) == sorted(
        multi_partition_index.search(queries_df, k=1, block_bytes=2000).collect()
    )
    assert 0.7 < single_partition_index.recall(queries_df, k=1) <= 1


def test_search_handles_ties_invalid_vectors_and_few_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    vectors = [
        [1.0, 0.0],
        [1e300, 0.0],
        [1e-300],
        [-2.0, 0.0],
        [-2.0, 0.0],
        [1.0, 0.0],
        *invalid_vectors,
    ]
    embeddings_df = make_embeddings_df(
        spark, [0, 9, 4, 2, 2, None, *range(10, 16)], vectors
    )
    results = sorted(
        map(tuple, build_index(embeddings_df).search(embeddings_df).collect())
    )
    assert results[:4] == [
        (0, 1, 4, 1.0),
        (0, 2, 9, 1.0),
        (0, 3, 2, -1.0),
        (0, 4, 2, -1.0),
    ]
    assert results[4:7] == [(2, 1, 0, -1.0), (2, 2, 4, -1.0), (2, 3, 9, -1.0)]
    assert {row[0] for row in results} == {0, 2, 4, 9}


@pytest.mark.parametrize("count", [0, 300])
def test_loaded_index_matches_built_index(spark, tmp_path, count):
    embeddings_df = make_embeddings_df(
        spark, range(count), np.random.default_rng(1).normal(size=(count, 8)).tolist()
    )
    index_dir = str(tmp_path / "index")
    queries_df = embeddings_df.filter("vec_id < 10")
    built_index = build_index(embeddings_df, pivots=100, length=8, folder=index_dir)
    loaded_index = load_index(spark, index_dir)
    assert (
        np.array_equal(loaded_index.pivots, built_index.pivots)
        and loaded_index.length == built_index.length
    )
    assert sorted(loaded_index.search(queries_df, k=1).collect()) == sorted(
        built_index.search(queries_df, k=1).collect()
    )
    with pytest.raises(FileExistsError):
        build_index(embeddings_df, folder=index_dir)


def test_empty_index_returns_no_results(spark):
    empty_df = make_embeddings_df(spark, [], [])
    index = build_index(empty_df)
    assert (
        collect_rows(index.search(empty_df))
        == collect_rows(index.search(make_embeddings_df(spark, [1], [[1.0]])))
        == []
    )
