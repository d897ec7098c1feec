"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.sources.store import cut_lineage


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a long, b long); linked nodes share a root.

    Each turn, every node joins the neighbour that ranks first in an order
    that is dealt anew each turn, and links between joined nodes vanish. This
    shrinks any graph, long chains too, by a constant share a turn. A node
    with many neighbours takes a partial minimum only, never a list.
    """
    links = cut_lineage(_tidy(links))
    roots, turn = None, 0
    while not links.isEmpty():
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = cut_lineage(both.groupBy("a").agg(F.min(_rank("b", turn)).alias("best"))
                             .select(F.col("a").alias("node"), F.least(F.col("best"), _rank("a", turn))["to"].alias("to")))
        roots = joined.withColumnRenamed("to", "root") if roots is None else (
            roots.join(joined.withColumnRenamed("node", "root"), "root", "left")
            .select("node", F.coalesce("to", "root").alias("root")))
        links = cut_lineage(_tidy(
            links.join(joined.select(F.col("node").alias("a"), F.col("to").alias("new_a")), "a")
            .join(joined.select(F.col("node").alias("b"), F.col("to").alias("new_b")), "b")
            .select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))))
        turn += 1
    return roots if roots is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _rank(node: str, turn: int) -> Column:
    return F.struct(F.xxhash64(F.col(node), F.lit(turn)).alias("rank"), F.col(node).alias("to"))


def _tidy(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
