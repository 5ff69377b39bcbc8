"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.session import materialize


def _with_least(links: DataFrame) -> DataFrame:
    """Add ``least``: for each ``a``, the smallest of itself and the ``b`` it links to."""
    least = links.groupBy("a").agg(F.min("b").alias("_b")).select(
        "a", F.least("a", "_b").alias("least"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Root of every linked node: ``(node, root)``, the root being the component's smallest node.

    A root is listed too, as its own.

    ``links`` has two columns ``a`` and ``b`` of one orderable type; direction,
    repeats and self-links don't matter.  Nodes without a link to another node
    are absent from the result, so no links give no rows.

    Stars are contracted in turns: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours likewise, until nothing changes.
    That takes a number of turns that grows with the logarithm of the nodes.
    Each turn is a grouped minimum, which combines before the shuffle, and a
    join, whose hot keys Spark can split; it ends in a checkpoint.
    """
    edges = materialize(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            _with_least(both).where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        )
        small = _with_least(large)
        edges = materialize(
            small.where(F.col("b") != F.col("least"))
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(small.select("a", F.col("least").alias("b")))
            .distinct()
        )
        before, state = state, edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            own = edges.select(F.col("b").alias("a"), "b").distinct()  # no edge leads from a root to itself
            return edges.union(own).select(F.col("a").alias("node"), F.col("b").alias("root"))
