"""Connected components of an undirected graph held as a DataFrame of edges.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) turn every component into a
star around its smallest node in O(log n) rounds, however long its chains.
Each round is two aggregations and two joins over the edge list; a node of
very high degree is one hot key in those joins, which adaptive execution
splits, and the per-node minimum combines map-side. Every round's edges are
checkpointed to the shared checkpoint folder, so lineage stays short and a
lost executor only repeats the current round.

Edges are kept as (src, dst) with src > dst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswalk.session import checkpoint_dir


def _oriented(edges: DataFrame) -> DataFrame:
    """(src, dst) with src > dst, self-loops and repeats removed."""
    return (
        edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def _neighbours(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    )


def large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node of u's closed neighbourhood."""
    n = _neighbours(edges)
    m = n.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _oriented(n.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("src"), F.col("m").alias("dst")))


def small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    n = _neighbours(edges).where(F.col("v") < F.col("u"))
    m = n.groupBy("u").agg(F.min("v").alias("m"))
    spokes = n.join(m, "u").select(F.col("v").alias("src"), F.col("m").alias("dst"))
    own = m.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    return _oriented(spokes.unionByName(own))


def _same(a: DataFrame, b: DataFrame) -> bool:
    """Whether two de-duplicated edge sets are equal, with one full outer join (one shuffle)."""
    left = a.withColumn("_in_a", F.lit(True))
    right = b.withColumn("_in_b", F.lit(True))
    diff = left.join(right, ["src", "dst"], "full_outer").where(F.col("_in_a").isNull() | F.col("_in_b").isNull())
    return diff.isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame, node_col: str = "id") -> DataFrame:
    """(node_col, component) for every node, component = the smallest node id connected to it.

    ``nodes`` has one column ``node_col``; ``edges`` has ``src`` and ``dst``
    (any orientation). A node without edges is its own component.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    current = _oriented(edges).checkpoint(eager=True)
    while True:  # ends after a number of rounds that follows the logarithm of the longest chain
        nxt = small_star(large_star(current)).checkpoint(eager=True)
        if _same(nxt, current):
            break
        current = nxt
    # At convergence every component is a star: each non-root node has one edge, to its root.
    roots = current.groupBy("src").agg(F.min("dst").alias("component"))
    return nodes.join(roots, nodes[node_col] == roots["src"], "left").select(
        nodes[node_col], F.coalesce(roots["component"], nodes[node_col]).alias("component")
    )
