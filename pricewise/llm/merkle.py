"""A manifest that proves which records a dataset holds, group by group.

Every record is a leaf. Neighbouring leaves of a group are hashed together,
then their hashes, until one is left for the group, and likewise for the groups
until one is left for the dataset. A record with the hashes of its siblings on
each level (its path) is enough to compute that last hash again, so a single
record can be checked without the others.

The children of a parent are spread into one column a slot. All columns joined
and hashed are the parent; all but the own slot are the siblings. Several
levels are done in one block of neighbouring leaves, so that a tree of any
size takes a few shuffles, and no task needs a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.operators.order_stats import ranked
from pricewise.sources.store import cut_lineage

_LEVELS = 6
_PATH = "array<struct<before: string, after: string>>"


def record_digest(*values: Column) -> Column:
    """SHA-256 of the values: `-` for null, else the length in UTF-8 bytes, a colon and the value."""
    parts = [F.col(v).cast("string") if isinstance(v, str) else v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(p), F.lit(":"), p), F.lit("-")) for p in parts]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The last hash, computed from a leaf and its siblings on each level."""
    return F.aggregate(path, leaf, lambda done, level: F.sha2(F.concat(level["before"], done, level["after"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on the path, level by level, from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _block(nodes: DataFrame, fanout: int) -> DataFrame:
    """`nodes` (tree, place, count, digest) with their path through one block, its hash `top` and number `block`.

    `count` is the number of nodes of the tree. A tree with one node left stays as it is.
    """
    rows = (nodes.withColumn("block", F.expr(f"place div {fanout ** _LEVELS}")).repartition("tree", "block")
            .withColumn("top", F.col("digest")).withColumn("left", F.col("count")))
    for level in range(_LEVELS):
        parent = F.expr(f"place div {fanout ** (level + 1)}")
        own = F.expr(f"place div {fanout ** level} % {fanout}")
        family = Window.partitionBy("tree", "block", "parent")
        rows = rows.withColumn("parent", parent).withColumn("own", own)
        rows = rows.select("*", *[F.coalesce(F.max(F.when(F.col("own") == slot, F.col("top"))).over(family), F.lit("")).alias(f"slot{slot}")
                                  for slot in range(fanout)])
        slots = [F.col(f"slot{slot}") for slot in range(fanout)]

        def joined(where: Column) -> Column:
            return F.concat(*[F.when(where(slot), column).otherwise("") for slot, column in enumerate(slots)])

        grows = F.col("left") > 1
        rows = (rows.withColumn(f"level{level}", F.when(grows, F.struct(
                    joined(lambda slot: F.col("own") > slot).alias("before"), joined(lambda slot: F.col("own") < slot).alias("after"))))
                .withColumn("top", F.when(grows, F.sha2(F.concat(*slots), 256)).otherwise(F.col("top")))
                .withColumn("left", F.expr(f"(left + {fanout - 1}) div {fanout}"))
                .drop("parent", "own", *[f"slot{slot}" for slot in range(fanout)]))
    levels = [f"level{level}" for level in range(_LEVELS)]
    return rows.withColumn("path", F.array_compact(F.array(*levels))).drop(*levels, "digest", "count")


def paths(leaves: DataFrame, fanout: int = 3) -> DataFrame:
    """`leaves` (tree, place, count, digest, ...) with `path` and the tree's last hash `root` instead of place, count and digest.

    Places count from 0 without gaps; `count` is the number of leaves in the tree.
    """
    stories, nodes = [], leaves
    most = leaves.agg(F.max("count")).first()[0] or 0
    while not stories or most > 1:
        stories.append(cut_lineage(_block(nodes, fanout)))
        nodes = (stories[-1].where(F.col("place") % fanout ** _LEVELS == 0)
                 .select("tree", F.col("block").alias("place"), F.col("left").alias("count"), F.col("top").alias("digest")))
        most = -(-most // fanout ** _LEVELS)
    found = stories.pop().withColumnRenamed("top", "root")
    while stories:
        above = found.select("tree", F.col("place").alias("block"), F.col("path").alias("rest"), "root")
        found = stories.pop().join(above, ["tree", "block"]).withColumn("path", F.concat("path", "rest")).drop("rest", "top")
    return found.drop("place", "block", "left")


def manifest(docs: DataFrame, digest: str = "digest", doc_id: str = "doc_id", group: str = "source", fanout: int = 3) -> DataFrame:
    """(doc, leaf, subroot, root, path, carried) for each row of `docs`.

    `digest` names the column with the record's own hash (`record_digest`). Leaves
    ascend by id within their group, groups by the bytes of their name, nulls first
    in both; rows that share an id are ordered by their hash. A leaf alone in its
    group is the subroot. `carried` is a struct of the other columns, so keep
    texts out of `docs`. An empty table has no rows and no root.
    """
    others = [c for c in docs.columns if c not in (digest, doc_id, group)]
    kept = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.lit(None).cast("string")
    rows = cut_lineage(docs.select(F.col(doc_id).alias("doc"), F.col(group).alias("name"), F.col(digest).alias("digest"),
                                   kept.alias("carried")))
    groups = cut_lineage(ranked(rows.groupBy("name").agg(F.count(F.lit(1)).alias("count"))
                                .withColumn("given", F.col("name").isNotNull()), [], ["given", "name"])
                         .select(F.col("rank").alias("tree"), "name", "count"))
    numbered = rows.join(groups, rows["name"].eqNullSafe(groups["name"])).select(
        "tree", "count", "doc", F.col("doc").isNotNull().alias("given"), "digest", "carried")
    placed = cut_lineage(ranked(numbered, ["tree"], ["given", "doc", "digest"])
                         .withColumn("place", F.col("rank") - 1).withColumn("leaf", F.col("digest")).drop("rank", "given"))
    inner = cut_lineage(paths(placed, fanout))
    subroots = inner.groupBy("tree").agg(F.first("root").alias("digest")).select(
        F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), "digest", F.col("tree").alias("group"))
    outer = paths(subroots.withColumn("count", F.lit(groups.count())), fanout)
    outer = cut_lineage(outer.select(F.col("group").alias("tree"), F.col("root").alias("whole"), F.col("path").alias("rest")))
    return inner.join(outer, "tree").select(
        "doc", "leaf", F.col("root").alias("subroot"), F.col("whole").alias("root"),
        F.concat("path", "rest").cast(_PATH).alias("path"), "carried")
