"""Connected components of a graph held in a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.session import materialize, remove_path, scratch_path


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges (a, b)`` with the smallest node it can reach.

    Returns ``(node, root)``, one row per node that has an edge to another node.
    Edges with a NULL end and loops are ignored; an empty table gives an empty one.

    Alternates the large-star and small-star steps of Kiveris et al. (2014),
    which need a number of passes that grows with the logarithm of the graph.
    Each pass is written to the shared folder, so that lost executors cost one
    pass, and each node's smallest neighbour is a table of its own, so that
    adaptive execution can split the join of a node with very many neighbours.
    """
    spark = edges.sparkSession
    made: list[str] = []

    def store(df: DataFrame) -> DataFrame:
        made.append(scratch_path(spark, "components"))
        return materialize(df, made[-1])

    def star(links: DataFrame, large: bool) -> DataFrame:
        """Tie the neighbours of each node ``a`` to the smallest of them and ``a``."""
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
        least = store(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")))
        tied = both.join(least, "a")
        if large:
            out = tied.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        else:
            out = tied.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
                least.select("a", F.col("root").alias("b"))
            )
        return store(out.where("a <> b").distinct())

    def mark(links: DataFrame):
        return links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = store(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before, now = None, mark(links)
    while now[0] and now != before:
        old = list(made)
        links = star(star(links, large=True), large=False)
        before, now = now, mark(links)
        for path in old:
            remove_path(spark, path)
            made.remove(path)
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select(F.col("b").alias("node"), F.col("b").alias("root"))
    )
