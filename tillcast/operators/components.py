"""Connected components of a graph represented as an edge list.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). It needs a logarithmic number of iterations even on a long chain, and it uses only
``min`` aggregates and equi-joins, so a high-degree node does not overload a single task.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.sources.writers import materialize


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each edge ``(a, b)`` into two ``(node, neighbour)`` rows, one per direction."""
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")


def connected_components(
    edges: DataFrame, checkpoint: Callable[[DataFrame, str], DataFrame] = materialize
) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with a ``component``, identified by one of its members.

    Each iteration maps every node to the id with the lowest hash among itself and its neighbours. The
    edges between different representatives form the next, smaller graph. ``checkpoint`` materializes each
    iteration in the shared scratch directory.
    """
    mappings = []
    for seed in count():
        candidates = symmetrize_edges(edges).select(
            "node", F.explode(F.array("node", "neighbour")).alias("id")
        )
        mapping = candidates.groupBy("node").agg(
            F.min_by("id", F.xxhash64(F.lit(seed), "id")).alias("component")
        )
        mappings.append(checkpoint(mapping, "component-moves"))
        edges = checkpoint(_contract_edges(edges, mappings[-1]), "component-edges")
        if edges.isEmpty():
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "final")
        components = mapping.join(final_labels, "component", "left").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
        mapping.toDF("b", "new_b"), "b"
    )
    cross_edges = relabelled.filter("new_a <> new_b")
    return cross_edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()
