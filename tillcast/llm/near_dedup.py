"""Near-duplicate clustering with circulant MinHash, LSH banding and exact verification, without enumerating pairs.

1. Texts with the same words collapse into one node, so exact duplicates add no further cost.
2. Nodes that match on a band share a bucket, whose leader is its smallest node. All buckets with the same
   leader form a neighbourhood, so two nodes that match on twenty bands are still compared only once or twice.
3. Each neighbourhood is verified on full shingle sets in cells of bounded size. A cell emits one edge per
   node, which is enough to connect the matches it found.
4. If a neighbourhood spans several cells and still has multiple components, the nodes outside its largest
   component are prefiltered against all other nodes, block by block, using small bitmaps with no false
   negatives. Only the texts that pass are verified again.

No candidate pair is skipped unless it is already connected. Runtime is linear in the size of a near-duplicate
cluster, and superlinear only for large groups of texts that share bands without being similar enough to match.
Joins on digest, band, leader and component spread the rows of skewed keys across all tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.arrays import find_run_starts
from tillcast.llm.batches import group_batches_by_key, map_batches, make_text_udf
from tillcast.llm.frames import (
    ROW_KEY,
    hint_shuffle_hash,
    materialize_narrow,
    row_key,
    spare_name,
    text_or_empty,
)
from tillcast.llm.minhash import SKETCH_TYPE, Similarity, label_connected_components
from tillcast.operators.components import symmetrize_edges, connected_components
from tillcast.operators.skew import SkewJoiner
from tillcast.sources.writers import materialize

_NODE_BYTES = 4096
_CELLS_PER_BLOCK, _MAX_BLOCK_NODES = 8, 1024
_EDGES_PER_BATCH = 10_000


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    cell_nodes: int = 128,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` flag for each input row.

    A component contains all rows transitively connected by similar texts, and is identified by its smallest id.
    ``kept`` flags the row with that id. Null ids sort last, and if different texts share that id, only one is
    kept. Rows with the same id and text get the same result. A text with no words never matches another.

    ``cell_nodes`` is the number of texts of up to 4 KB that a task compares at once. It does not affect the result.
    """
    flagged = _flag_rows_to_keep(docs, similarity, cell_nodes, id_col, text_col)
    return flagged.select(
        F.col("id").alias(id_col), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    cell_nodes: int = 128,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups`` with all their columns, deduplicated on id and text."""
    key_cols = [spare_name(name) for name in ROW_KEY]
    rank_col = spare_name("rank")
    duplicates = (
        _flag_rows_to_keep(docs, similarity, cell_nodes, id_col, text_col)
        .filter("NOT kept")
        .select(*ROW_KEY)
        .toDF(*key_cols)
    )
    row_hash = F.xxhash64(F.struct("*").cast("string"))
    keyed = docs.withColumns(
        {
            **dict(zip(key_cols, row_key(id_col, text_or_empty(text_col)))),
            rank_col: row_hash,
        }
    )
    # Spark applies this limit of one row per key both before and after the shuffle.
    ranked = keyed.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*key_cols).orderBy(rank_col))
    )
    return (
        ranked.filter(F.col(rank_col) == 1)
        .join(hint_shuffle_hash(duplicates), key_cols, "left_anti")
        .drop(*key_cols, rank_col)
    )


def _flag_rows_to_keep(
    docs: DataFrame, similarity: Similarity, cell_nodes: int, id_col: str, text_col: str
) -> DataFrame:
    text = text_or_empty(text_col)
    keyed_docs = docs.select(
        F.col(id_col).alias("id"),
        *row_key(id_col, text),
        text.cast("binary").alias("text"),
    )
    sketch_udf = make_text_udf(docs.sparkSession, similarity.sketch, SKETCH_TYPE)
    # The field order sets the deduplication priority: the row with the smallest struct is kept.
    row_struct = F.struct(
        F.isnull("id").alias("no_id"),
        "id",
        *ROW_KEY,
        F.monotonically_increasing_id().alias("node"),
        F.greatest(F.octet_length("text") / _NODE_BYTES, F.lit(1.0)).alias("load"),
    )
    sketched = keyed_docs.select(
        row_struct.alias("row"), sketch_udf("text").alias("sketch")
    )
    sketches = materialize(sketched.select("row", "sketch.*"), "minhash-sketches")

    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    nodes = by_digest.agg(
        F.min("row").alias("row"),
        F.count("*").alias("copies"),
        F.first("bands").alias("bands"),
    )
    nodes = materialize(nodes.withColumn("node", F.col("row.node")), "minhash-nodes")
    components = _find_verified_components(
        _build_neighbourhoods(nodes), keyed_docs, similarity, cell_nodes
    )

    canonical_rows = _select_canonical_rows(nodes, components)
    canonical = F.coalesce("first", "row")
    joined = SkewJoiner(nodes.select("digest", "copies")).join(
        sketches, canonical_rows, ["row.node"], "left"
    )
    return joined.select(
        "row.*",
        "n_shingles",
        canonical["id"].alias("component_id"),
        (
            canonical["id"].eqNullSafe(F.col("row.id"))
            & (canonical["content_hash"] == F.col("row.content_hash"))
        ).alias("kept"),
    )


def _select_canonical_rows(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each ``digest`` with exact or near duplicates to its cluster's canonical row, ``first``."""
    members = nodes.join(components, "node", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    members = members.select(
        "digest", "row", F.coalesce("component", "node").alias("component")
    )
    clusters = members.groupBy("component").agg(
        F.min("row").alias("first"), F.count("*").alias("nodes")
    )
    clusters = materialize_narrow(clusters, "minhash-firsts")
    return (
        SkewJoiner(clusters.select("component", "nodes"))
        .join(members, clusters, ["digest"])
        .select("digest", "first")
    )


def _build_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Pair each ``leader`` with every ``node`` in its buckets, including itself, and add the node's ``load`` and key."""
    bands = nodes.select("node", F.explode("bands").alias("band"))
    buckets = bands.groupBy("band").agg(
        F.min("node").alias("leader"), F.count("*").alias("nodes")
    )
    leaders = materialize_narrow(buckets.filter("nodes > 1"), "minhash-buckets")
    with_leader = SkewJoiner(leaders.select("band", "nodes")).join(
        bands, hint_shuffle_hash(leaders), ["node"]
    )
    members = with_leader.select("leader", "node").distinct()
    node_attrs = nodes.select("node", "row.load", *(f"row.{name}" for name in ROW_KEY))
    return materialize_narrow(
        members.join(node_attrs, "node"), "minhash-neighbourhoods"
    )


def _find_verified_components(
    members: DataFrame, docs: DataFrame, similarity: Similarity, cell_nodes: int
) -> DataFrame:
    """Return the ``component`` of every ``node`` that has a verified edge."""
    node_keys = members.select("node", *ROW_KEY).distinct()
    texts = (
        docs.join(hint_shuffle_hash(node_keys), list(ROW_KEY))
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    texts = materialize(texts, "minhash-texts")

    num_cells = F.ceil(F.sum("load") / cell_nodes).alias("cells")
    sizes = members.groupBy("leader").agg(num_cells, F.count("*").alias("nodes"))
    oversized = materialize_narrow(sizes.filter("cells > 1"), "minhash-split")
    leader_joiner = SkewJoiner(oversized.select("leader", "nodes"))
    non_leaders = leader_joiner.join(
        members.filter("node <> leader"), oversized, ["node"], "left"
    )
    non_leaders = non_leaders.select(
        "leader", _assign_block(F.coalesce("cells", F.lit(1))).alias("cell"), "node"
    )
    # Replicate the leader to every cell, which nearly always connects the cells of a duplicate cluster.
    assignments = non_leaders.union(
        non_leaders.select("leader", "cell")
        .distinct()
        .withColumn("node", F.col("leader"))
    )
    assignments = assignments.select(
        F.xxhash64("leader", "cell").alias("cell"), "node", F.col("node").alias("label")
    )
    components = _find_connected_components(
        _verify(
            assignments,
            oversized.selectExpr("leader AS node", "cells"),
            texts,
            similarity,
        )
    )
    if oversized.isEmpty():
        return components

    labelled = leader_joiner.join(members, oversized, ["node"]).join(
        components, "node", "left"
    )
    labelled = labelled.select(
        "leader", "node", "load", F.coalesce("component", "node").alias("label")
    )
    plans = _plan_blocks(labelled, min(_CELLS_PER_BLOCK * cell_nodes, _MAX_BLOCK_NODES))
    if plans.isEmpty():
        return components
    candidates = _prefilter_candidates(
        _build_block_pairs(leader_joiner.join(labelled, plans, ["node"])),
        texts,
        similarity,
        cell_nodes,
    )
    if candidates.isEmpty():
        return components
    return _find_connected_components(
        _verify(
            candidates, candidates.groupBy("node").count(), texts, similarity
        ).union(components)
    )


def _plan_blocks(members: DataFrame, block_nodes: int) -> DataFrame:
    """Find each multi-component neighbourhood's ``largest`` component and the block counts inside and outside it."""
    sizes = members.groupBy("leader", "label").count()
    plans = sizes.groupBy("leader").agg(
        F.max_by("label", "count").alias("largest"),
        F.ceil(F.max("count") / block_nodes).alias("inner_blocks"),
        F.ceil((F.sum("count") - F.max("count")) / block_nodes).alias("outer_blocks"),
    )
    return materialize_narrow(plans.filter("outer_blocks > 0"), "minhash-blocks")


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Build cells that pair each block outside a neighbourhood's largest component with every other block."""
    in_largest = F.col("label") == F.col("largest")
    num_outer = F.col("outer_blocks")
    num_inner = F.col("inner_blocks")
    own_block = F.when(in_largest, num_outer + _assign_block(num_inner)).otherwise(
        _assign_block(num_outer)
    )
    other_block = F.explode(
        F.sequence(
            F.lit(0), F.when(in_largest, num_outer).otherwise(num_outer + num_inner) - 1
        )
    )
    pairs = members.select(
        "leader",
        "node",
        "label",
        "load",
        own_block.alias("own"),
        other_block.alias("other"),
    )
    cell = F.xxhash64("leader", F.sort_array(F.array("own", "other"))).alias("cell")
    return pairs.filter("own <> other").select(cell, "node", "label", "load")


def _prefilter_candidates(
    assignments: DataFrame, texts: DataFrame, similarity: Similarity, cell_nodes: int
) -> DataFrame:
    """Split large cells into small ones for ``_verify``, keeping only nodes that may match a node with another label."""

    def prefilter_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in group_batches_by_key(batches, "cell"):
            labels = cell["label"].to_numpy()
            pair_mask = similarity.may_link(
                cell["n_shingles"].to_numpy(), cell["parity"]
            ) & (labels[:, None] != labels)
            candidate_idx = np.flatnonzero(pair_mask.any(axis=1))
            chunk_starts = find_run_starts(
                np.cumsum(cell["load"].to_numpy()[candidate_idx]) // cell_nodes
            )
            row_idx, other_chunk = np.nonzero(
                np.logical_or.reduceat(
                    pair_mask[np.ix_(candidate_idx, candidate_idx)],
                    chunk_starts,
                    axis=1,
                )
            )
            chunk = np.searchsorted(chunk_starts, row_idx, "right") - 1
            rows = cell.select(["cell", "node", "label"]).take(candidate_idx[row_idx])
            yield rows.append_column(
                "pair",
                pa.array(
                    np.minimum(chunk, other_chunk) * len(chunk_starts)
                    + np.maximum(chunk, other_chunk)
                ),
            )

    parity_udf = make_text_udf(
        assignments.sparkSession, similarity.parities, "n_shingles long, parity binary"
    )
    bitmaps = texts.join(hint_shuffle_hash(assignments), "node", "left_semi").select(
        "node", parity_udf("text").alias("bitmap")
    )
    cells = assignments.join(bitmaps.select("node", "bitmap.*"), "node")
    sorted_cells = cells.repartition("cell").sortWithinPartitions("cell", "node")
    candidates = map_batches(
        sorted_cells, prefilter_cells, "cell long, node long, label long, pair long"
    )
    return materialize_narrow(
        candidates.withColumn("cell", F.xxhash64("cell", "pair")).drop("pair"),
        "minhash-suspects",
    )


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("leader", "node"), num_blocks)


def _verify(
    assignments: DataFrame,
    cell_counts: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Return edges ``(a, b)`` that connect the labels of all similar nodes within each ``cell``.

    ``cell_counts`` identifies nodes that appear in many cells, so the join to their texts can be salted across tasks.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = set()
        for cell in group_batches_by_key(batches, "cell"):
            labels = cell["label"].to_numpy()
            root_labels = labels[
                label_connected_components(similarity.links(cell["text"]))
            ]
            edges.update(
                (a, b) for a, b in zip(labels.tolist(), root_labels.tolist()) if a != b
            )
            if len(edges) >= _EDGES_PER_BATCH:
                yield _make_edge_batch(edges)
                edges = set()
        yield _make_edge_batch(edges)

    assignments, texts = SkewJoiner(cell_counts).salted(assignments, texts, ["cell"])
    cells = texts.join(hint_shuffle_hash(assignments), ["node", "salt"]).select(
        "cell", "label", "text"
    )
    sorted_cells = cells.repartition("cell").sortWithinPartitions("cell", "label")
    return materialize_narrow(
        map_batches(sorted_cells, find_edges, "a long, b long"), "minhash-links"
    )


def _make_edge_batch(edges: set[tuple[int, int]]) -> pa.RecordBatch:
    a, b = np.array(sorted(edges), np.int64).reshape(-1, 2).T
    return pa.record_batch({"a": a, "b": b})


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Compute connected components. Most are star graphs centred on their smallest node and resolve in one step."""
    centre = F.min(F.least("node", "neighbour")).alias("centre")
    stars = (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(centre, F.count("*").alias("degree"))
    )
    stars = materialize_narrow(stars, "minhash-centres")
    centres = stars.select("node", "centre")
    degrees = stars.select("node", "degree")
    cross_edges = SkewJoiner(degrees.toDF("a", "degree")).join(
        edges, centres.toDF("a", "from"), ["b"]
    )
    cross_edges = (
        SkewJoiner(degrees.toDF("b", "degree"))
        .join(cross_edges, centres.toDF("b", "to"), ["a"])
        .select("from", "to")
    )
    cross_edges = materialize_narrow(
        cross_edges.toDF("a", "b").filter("a <> b").distinct(), "minhash-bridges"
    )
    if cross_edges.isEmpty():
        return centres.toDF("node", "component")
    centre_components = connected_components(cross_edges, materialize_narrow).toDF(
        "centre", "component"
    )
    joined = SkewJoiner(degrees.toDF("centre", "degree")).join(
        centres, centre_components, ["node"], "left"
    )
    joined = joined.select("node", F.coalesce("component", "centre").alias("component"))
    return materialize_narrow(joined, "minhash-groups")
