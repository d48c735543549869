"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) of every node in edges (a, b); root is one node of its component.

    Each pass hangs every node on its smallest neighbour and keeps the edges
    between what remains. With node numbers in no order along the edges, a
    constant share of the nodes goes in each pass, so that few are needed. The
    passes are then followed back. No edges or components go to the driver.
    """
    live = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    live = live.checkpoint()
    passes = []
    while not live.isEmpty():
        both = live.unionByName(live.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hung = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("up"))
        hung = hung.select("node", F.least("node", "up").alias("up")).checkpoint()
        passes.append(hung)
        ups = [hung.select(F.col("node").alias(c), F.col("up").alias(f"up_{c}")) for c in ("a", "b")]
        live = (live.join(ups[0], "a").join(ups[1], "b").where("up_a <> up_b")
                .select(F.least("up_a", "up_b").alias("a"), F.greatest("up_a", "up_b").alias("b"))
                .distinct().checkpoint())
    if not passes:
        return edges.select(F.col("a").alias("node"), F.col("a").alias("root")).limit(0)
    roots = passes[-1].withColumnRenamed("up", "root")
    for hung in reversed(passes[:-1]):
        later = roots.select(F.col("node").alias("up"), "root")
        roots = hung.join(later, "up", "left").select("node", F.coalesce("root", "up").alias("root")).checkpoint()
    return roots
