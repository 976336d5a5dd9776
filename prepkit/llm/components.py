"""Connected components of an edge table, without gathering it anywhere.

Alternates the large-star and small-star steps of Kiveris et al. (2014,
"Connected Components in MapReduce and Beyond"): every step points nodes at the
smallest node they can see, and after O(log^2 n) steps each component is a star
around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.session import checkpoint_root, free_shuffle_files


def _point_to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """One star step on edges (a, b) with a > b.

    The large star sends a node's larger neighbours to its smallest neighbour;
    the small star does so with the smaller ones and the node itself.
    """
    if larger_only:
        seen = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        seen = edges
    smallest = seen.groupBy("a").agg(F.min("b").alias("m")) \
        .select("a", F.least("a", "m").alias("m"))
    if larger_only:
        moved = edges.select(F.col("b").alias("a"), F.col("a").alias("node")) \
            .join(smallest, "a").select("node", "m")
    else:
        moved = edges.join(smallest, "a").select(F.col("b").alias("node"), "m") \
            .unionByName(smallest.select(F.col("a").alias("node"), "m"))
    return moved.where("node > m").select(F.col("node").alias("a"), F.col("m").alias("b")).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, root) for every node of an edge, root being its component's smallest node.

    Self-loops and edges with a NULL end are ignored; an empty edge table gives
    no rows.  Each round is checkpointed to the shared checkpoint folder, so the
    plan stays short and a lost executor costs one round at most.
    """
    checkpoint_root(edges.sparkSession)
    state = edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"),
                         (F.col(left) != F.col(right)).alias("apart")) \
        .where("apart").select("a", "b").distinct().checkpoint()
    before = None
    while True:
        state = _point_to_smallest(_point_to_smallest(state, True), False).checkpoint()
        # Two equal digests in a row: the step no longer changes the edge set.
        digest = state.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                           F.bit_xor(F.xxhash64("b", "a"))).first()
        if digest == before:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root")) \
                .unionByName(state.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = digest
        free_shuffle_files(edges.sparkSession)
