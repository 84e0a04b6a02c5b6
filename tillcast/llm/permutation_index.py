"""Approximate nearest neighbour search by cosine with a permutation index (Amato and Savino, InfoScale 2008).

Each vector is represented by a ranked list of its nearest pivots, since similar vectors rank the pivots similarly.
Each batch of the stored index is inverted into one posting list per pivot. A query reads only the lists of its own
nearest pivots, accumulates Spearman's footrule distance from them, and reranks the closest rows by exact cosine.

Queries are broadcast to the index one bounded block at a time. Only the results are shuffled, never the index.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.llm.arrays import sizes_to_offsets, sizes_to_run_ids, concat_ranges
from tillcast.llm.batches import flatten_lists, list_array, map_batches
from tillcast.llm.frames import scan_broadcast_blocks
from tillcast.sources.folders import scratch_folder
from tillcast.sources.writers import check_paths_absent, materialize, write_table

_ROWS_PER_BATCH = 1024
# Minimum number of pivot rows that a query reranks per requested neighbour, however small the index is.
_MIN_RERANKED_PER_NEIGHBOUR = 25


class InvertedIndex:
    """Maps each pivot to the rows that list it among their nearest pivots, along with its rank in each row."""

    def __init__(self, permutations: np.ndarray, pivots: int):
        self._count, self._length = permutations.shape
        self._row, rank = np.divmod(
            np.argsort(permutations.ravel(), kind="stable"), self._length
        )
        self._rank = rank.astype(np.int16)
        self._sizes = np.bincount(permutations.ravel(), minlength=pivots)
        self._starts = sizes_to_offsets(self._sizes)

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return each row's footrule distance to a query. A pivot missing from a list ranks just past its end."""
        length = self._length
        sizes = self._sizes[permutation]
        postings = concat_ranges(self._starts[permutation], sizes)
        overlap_weights = 2 * (
            length - np.maximum(self._rank[postings], sizes_to_run_ids(sizes))
        )
        return length * (length + 1) - np.bincount(
            self._row[postings], overlap_weights, self._count
        )


@dataclass(frozen=True)
class PermutationIndex:
    """Holds the ``pivots`` and the stored ``rows``: ``id``, ``vector`` and the ``length`` nearest pivots in rank order."""

    rows: DataFrame
    pivots: np.ndarray
    length: int

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        rerank_share: float = 0.15,
        block_bytes: int = 32 << 20,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, neighbour id and ``score``.

        The score is the cosine similarity in double precision, with ties broken by the smaller id. Rows with the
        query's own id are excluded. If fewer than ``k`` rows remain, all are returned. Queries that are invalid
        for indexing return no rows, and if several queries share an id, the smallest vector is used.

        Each query reranks about ``rerank_share`` of the index, and 1 makes the search exact. The footrule
        distance threshold for this fraction is estimated from the pivots, so the result does not depend on how
        the rows are partitioned.
        """
        if k < 1 or not 0 < rerank_share <= 1:
            raise ValueError(
                "k must be positive, and rerank_share above 0 and at most 1"
            )
        num_candidates = max(
            math.ceil(rerank_share * len(self.pivots)), _MIN_RERANKED_PER_NEIGHBOUR * k
        )
        valid_queries = (
            _filter_valid_vectors(queries, id_col, vector_col)
            .groupBy("id")
            .agg(F.min("vector").alias("vector"))
        )
        valid_queries = valid_queries.withColumn(
            "id", F.col("id").cast(self.rows.schema["id"].dataType)
        )
        valid_queries = _with_permutations(valid_queries, self.pivots, self.length)
        valid_queries = materialize(
            self._with_reach(valid_queries, num_candidates), "vector-queries"
        )
        blocks = self._query_blocks(valid_queries, k, block_bytes)
        neighbours = scan_broadcast_blocks(
            self.rows.sparkSession, blocks, partial(self._nearest, k), "nearest-rows"
        )
        return neighbours.withColumnRenamed("id", id_col)

    def recall(
        self, queries: DataFrame, k: int = 5, rerank_share: float = 0.15, **columns: str
    ) -> float:
        """Return the recall@k of ``search`` against an exact search, for tuning ``rerank_share``."""
        exact = materialize(
            self.search(queries, k, 1.0, **columns).drop("rank", "score"),
            "exact-neighbours",
        )
        approximate = self.search(queries, k, rerank_share, **columns).drop(
            "rank", "score"
        )
        num_exact = exact.count()
        return exact.intersectAll(approximate).count() / num_exact if num_exact else 1.0

    def _with_reach(self, queries: DataFrame, num_candidates: int) -> DataFrame:
        """Add ``reach``, each query's footrule distance threshold that covers ``num_candidates`` of the pivot rows."""
        num_pivots = len(self.pivots)
        if num_candidates >= num_pivots:
            return queries.withColumn("reach", F.lit(math.inf))
        pivot_index = InvertedIndex(
            _find_nearest_pivots(self.pivots, self.pivots, self.length), num_pivots
        )

        @F.arrow_udf("double")
        def estimate_threshold(permutations: pa.Array) -> pa.Array:
            distances = (
                pivot_index.footrule(permutation.values.to_numpy())
                for permutation in permutations
            )
            return pa.array(
                [
                    np.partition(row, num_candidates)[num_candidates]
                    for row in distances
                ],
                pa.float64(),
            )

        return queries.withColumn("reach", estimate_threshold("permutation"))

    def _query_blocks(
        self, queries: DataFrame, k: int, block_bytes: int
    ) -> Iterator["_QueryBlock"]:
        """Lazily collect the queries in blocks of about ``block_bytes``."""
        num_queries, max_dimensions = queries.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        dimensions = max(self.pivots.shape[1], max_dimensions or 0)
        num_blocks = max(
            1, math.ceil(8 * num_queries * (dimensions + self.length) / block_bytes)
        )
        for block_id in range(num_blocks):
            block = queries.filter(
                F.pmod(F.xxhash64("id"), F.lit(num_blocks)) == block_id
            ).toArrow()
            ids, vectors, permutations, thresholds = (
                column.combine_chunks() for column in block.columns
            )
            permutations = flatten_lists(permutations)[0].reshape(len(ids), self.length)
            yield _QueryBlock(
                ids,
                _to_scaled_matrix(vectors, dimensions),
                permutations,
                thresholds.to_numpy(),
                len(self.pivots),
                k,
            )

    def _nearest(self, k: int, block: Broadcast) -> DataFrame:
        id_type = self.rows.schema["id"].dataType.simpleString()
        schema = f"query_id {id_type}, id {id_type}, score double"
        candidates = map_batches(
            self.rows, lambda batches: map(block.value.nearest_in, batches), schema
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        )
        return candidates.select("query_id", rank.alias("rank"), "id", "score").filter(
            F.col("rank") <= k
        )


@dataclass(frozen=True)
class _QueryBlock:
    ids: pa.Array
    vectors: np.ndarray
    permutations: np.ndarray
    reaches: np.ndarray
    pivots: int
    k: int

    def nearest_in(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return each query's top ``k`` among the index rows in ``batch`` that are within its distance threshold."""
        batch = batch.sort_by("id")
        inverted_index = InvertedIndex(
            flatten_lists(batch["permutation"])[0].reshape(len(batch), -1), self.pivots
        )
        vectors = _to_scaled_matrix(batch["vector"], self.vectors.shape[1])
        norms = np.linalg.norm(vectors, axis=1)
        query_norms = np.linalg.norm(self.vectors, axis=1)
        self_match_idx = pc.fill_null(pc.index_in(batch["id"], self.ids), -1).to_numpy()

        top_rows = np.full((len(self.ids), self.k), -1)
        top_scores = np.zeros((len(self.ids), self.k))
        for query_idx, vector in enumerate(self.vectors):
            within_threshold = (
                inverted_index.footrule(self.permutations[query_idx])
                <= self.reaches[query_idx]
            )
            candidates = np.flatnonzero(
                within_threshold & (self_match_idx != query_idx)
            )
            # Unlike a BLAS product, einsum gives identical vectors exactly equal scores.
            scores = np.einsum("ij,j->i", vectors[candidates], vector) / (
                norms[candidates] * query_norms[query_idx]
            )
            top_k = np.argsort(-scores, kind="stable")[: self.k]
            top_rows[query_idx, : len(top_k)], top_scores[query_idx, : len(top_k)] = (
                candidates[top_k],
                scores[top_k],
            )
        has_match = top_rows >= 0
        query_ids = self.ids.take(np.nonzero(has_match)[0])
        ids = batch["id"].take(top_rows[has_match])
        return pa.record_batch(
            {"query_id": query_ids, "id": ids, "score": top_scores[has_match]}
        )


def build_index(
    vectors: DataFrame,
    pivots: int = 1024,
    length: int = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    folder: str | None = None,
) -> PermutationIndex:
    """Index every row by its ``length`` nearest pivots, using a sample of at most ``pivots`` distinct vectors.

    A row is skipped if its id is null, or its vector is null, zero or has a null or non-finite component.
    Shorter vectors are zero-padded. Duplicate rows are all indexed, and other columns are ignored.

    The index is written to ``folder``, which must not exist yet, for ``load_index``. The default is a scratch folder.
    """
    if not 1 <= length <= pivots < 2**15:
        raise ValueError("length must be 1 to pivots, and pivots below 32,768")
    spark = vectors.sparkSession
    folder = folder or scratch_folder(spark, "permutation-index")
    check_paths_absent(spark, folder)
    valid_vectors = _filter_valid_vectors(vectors, id_col, vector_col)
    dimensions = valid_vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    pivot_matrix = _sample_pivots(valid_vectors, pivots, dimensions)
    length = min(length, len(pivot_matrix))
    index_rows = write_table(
        _with_permutations(valid_vectors, pivot_matrix, length), f"{folder}/rows"
    )
    metadata = spark.createDataFrame(
        [(pivot_matrix.tolist(), length)], "pivots array<array<double>>, length int"
    )
    write_table(metadata, f"{folder}/pivots", num_files=1)
    return PermutationIndex(index_rows, pivot_matrix, length)


def load_index(spark: SparkSession, folder: str) -> PermutationIndex:
    """Load an index written by ``build_index``. The pivots are written last, so an incomplete index fails to load."""
    pivots, length = spark.read.parquet(f"{folder}/pivots").first()
    pivot_matrix = np.array(pivots) if pivots else np.empty((0, 0))
    return PermutationIndex(spark.read.parquet(f"{folder}/rows"), pivot_matrix, length)


def _with_permutations(df: DataFrame, pivots: np.ndarray, length: int) -> DataFrame:
    pivots_bc = df.sparkSession.sparkContext.broadcast(pivots)

    def add_permutations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = _find_nearest_pivots(
                _to_scaled_matrix(batch["vector"], pivots_bc.value.shape[1]),
                pivots_bc.value,
                length,
            )
            yield batch.append_column(
                "permutation",
                list_array(nearest.ravel(), np.arange(len(batch) + 1) * length),
            )

    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in [*df.dtypes, ("permutation", "array<smallint>")]
    )
    return map_batches(df, add_permutations, schema)


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    df = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    return df.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _sample_pivots(df: DataFrame, num_pivots: int, dimensions: int) -> np.ndarray:
    """Sample the distinct vectors with the lowest hashes. Only hashes are shuffled to find them."""
    hashed = df.select(F.xxhash64("vector").alias("hash"), "vector")
    max_hash = (
        hashed.select("hash")
        .distinct()
        .orderBy("hash")
        .limit(num_pivots)
        .agg(F.max("hash"))
        .first()[0]
    )
    sample = (
        hashed.filter(F.col("hash") <= F.lit(max_hash))
        .dropDuplicates(["hash"])
        .toArrow()
        .sort_by("hash")
    )
    return _to_scaled_matrix(sample["vector"].combine_chunks(), dimensions)


def _to_scaled_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Stack the vectors as rows, scaling each by a power of two to keep squares in range without changing cosines."""
    values, sizes = flatten_lists(vectors)
    matrix = np.zeros((len(sizes), max(dimensions, sizes.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, initial=0, keepdims=True))[1]
    )


def _find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, length: int
) -> np.ndarray:
    unit_pivots = (pivots / np.linalg.norm(pivots, axis=1, keepdims=True)).T
    nearest = np.empty((len(vectors), length), np.int16)
    for start, end in pairwise(
        range(0, len(vectors) + _ROWS_PER_BATCH, _ROWS_PER_BATCH)
    ):
        nearest[start:end] = np.argsort(
            -(vectors[start:end, : len(unit_pivots)] @ unit_pivots), axis=1
        )[:, :length]
    return nearest
