"""Mixing sources to target weights by entropy balancing.

Each document gets a rate, the expected number of its copies. Of all rates
that give every source its target number of words and stay between 0 and a
limit, entropy balancing takes those nearest to 1 in relative entropy. They
are an exponential tilt, min(limit, exp(x * size)), with one x for each source
that solves a convex dual problem; Newton steps find all x at once.

Documents of one source and size share a rate, so all of this runs on the
counts of documents by source and size. A source of w words has fewer than
sqrt(2 w) different sizes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pricewise.sources.store import cut_lineage

_GROUP = 50_000


def word_count(text: Column) -> Column:
    """Number of runs without space, tab, line feed, vertical tab, form feed or carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weight: Column, share: float, limit: float) -> DataFrame:
    """`sizes` (source, source_size) with `target` words for each source.

    `share` of all words is dealt out by `weight`. A source takes at most
    `limit` times its own words; what it leaves is dealt to the others by
    weight, until none is above. `sizes` has one row a source.
    """
    weighted = sizes.withColumn("weight", weight).withColumn("most", limit * F.col("source_size"))
    # By ascending most / weight, the sources that reach their limit come first.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    left = share * total - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    each = weighted.withColumn("each", left / F.sum("weight").over(rest))
    full = F.col("each") * F.col("weight") >= F.col("most")
    # `each` is right for the first source below its limit, and falls after it.
    level = F.max(F.when(~full, F.col("each"))).over(Window.partitionBy())
    return each.withColumn("level", level).select("source", "source_size", F.when(
        F.col("level").isNull(), F.col("most")).otherwise(
        F.least("most", F.col("level") * F.col("weight"))).alias("target"))


def tilts(counts: DataFrame, targets: DataFrame, limit: float, steps: int = 60, close: float = 1e-6) -> DataFrame:
    """(source, x) such that the rates min(limit, exp(x * size)) give each source its target.

    One aggregation over `counts` (source, size, n) is a Newton step for every
    source. A step that leaves the interval known to hold x halves it instead.
    Sizes are divided by the source's mean size, which keeps x near 1.
    """
    state = cut_lineage(
        counts.groupBy("source").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
        .join(targets.select(F.col("source").alias("s"), "target", "source_size"), F.col("source").eqNullSafe(F.col("s")))
        .where("target > 0").drop("s")
        .select("source", "mean", "target", "source_size", F.lit(-1e3).alias("low"), F.lit(1e3).alias("high"),
                F.lit(0.0).alias("x"), (F.col("target") >= limit * F.col("source_size") * (1 - close)).alias("done")))
    for _ in range(steps):
        if state.where("not done").isEmpty():
            break
        size = F.col("size") / F.col("mean")
        tilt = F.exp(F.least(F.lit(50.0), F.col("x") * size))
        taken, slope = F.least(F.lit(limit), tilt), F.when(tilt < limit, tilt * size).otherwise(0.0)
        words = F.col("size") * F.col("n")
        sums = (counts.withColumnRenamed("source", "s").join(state.where("not done"), F.col("source").eqNullSafe(F.col("s")))
                .groupBy("source").agg((F.sum(words * taken) - F.first("target")).alias("over"),
                                       F.sum(words * slope).alias("slope")).withColumnRenamed("source", "s"))
        low = F.when(F.col("over") < 0, F.col("x")).otherwise(F.col("low"))
        high = F.when(F.col("over") > 0, F.col("x")).otherwise(F.col("high"))
        newton = F.col("x") - F.col("over") / F.col("slope")
        state = cut_lineage(
            state.join(sums, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
            .withColumns({"low": low, "high": high})
            .select("source", "mean", "target", "source_size", "low", "high",
                    F.when(F.col("done") | F.col("over").isNull() | (F.abs("over") <= close * F.col("target")), F.col("x"))
                    .when((F.col("slope") > 0) & (newton > F.col("low")) & (newton < F.col("high")), newton)
                    .otherwise((F.col("low") + F.col("high")) / 2).alias("x"),
                    (F.col("done") | F.coalesce(F.abs("over") <= close * F.col("target"), F.lit(True))
                     | (F.col("high") - F.col("low") < 1e-12)).alias("done")))
    full = F.col("target") >= limit * F.col("source_size") * (1 - close)
    return state.select("source", F.when(full, F.lit(float("inf"))).otherwise(F.col("x") / F.col("mean")).alias("x"))


def copies_by_size(counts: DataFrame, limit: int) -> DataFrame:
    """(source, size, n, rate) with the whole number `copies` of all n documents together.

    From the largest size down, each size takes the number that brings the
    words taken so far nearest to the sum of the rates, so the error of one size
    is made good by the next, and what remains is about half the smallest size.
    """
    def rounded(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size", ascending=False)
        owed, copies = 0.0, []
        for size, n, rate in zip(rows["size"].tolist(), rows["n"].tolist(), rows["rate"].tolist()):
            owed += size * n * rate
            take = min(limit * n, max(0, round(owed / size))) if size else n
            owed -= take * size
            copies.append(take)
        return rows.assign(copies=np.array(copies, np.int64))

    return counts.groupBy("source").applyInPandas(rounded, StructType([*counts.schema, StructField("copies", LongType())]))


def mix(docs: DataFrame, weight: Column, share: float = 1.5, limit: int = 2,
        doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """(doc, body, source, size, source_size, target, copies) for each row of `docs`.

    size is the number of words of the text (0 if null), body a hash of the
    text, target the words that the mix takes from the source, and copies how
    often it takes the document, at most `limit`. weight is an expression over
    `place`, the rank of the source from 0 (by code point, null last), and
    `source`. The same rows give the same copies in any order. Texts without
    words are taken once. Equal rows may differ in copies.
    """
    base = cut_lineage(docs.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("body"),
                                   F.col(source).alias("source"), word_count(F.col(text)).alias("size")))
    counts = cut_lineage(base.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")))
    sizes = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    ranked = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    targets = cut_lineage(source_targets(ranked, weight, share, limit))
    x = tilts(counts, targets, limit)
    rate = F.when(F.col("x").isNull(), 0.0).when(F.col("size") == 0, 1.0).otherwise(
        F.least(F.lit(float(limit)), F.exp(F.col("x") * F.col("size"))))
    rated = counts.join(x.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left")
    classes = copies_by_size(rated.select("source", "size", "n", rate.alias("rate")), limit)
    classes = cut_lineage(classes.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
                          .select(F.col("source").alias("s"), F.col("size").alias("z"), "n", "copies", "source_size", "target"))
    order = F.xxhash64("doc", "body")
    # Large classes are dealt out in groups, each of which takes its share of the copies.
    group = F.pmod(F.xxhash64("doc", F.lit(1)), F.ceil(F.col("n") / _GROUP))
    held = base.join(classes, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z"))).withColumn("part", group)
    part = Window.partitionBy("source", "size", "part")
    extra = F.round(F.col("copies") % F.col("n") / F.col("n") * F.count(F.lit(1)).over(part))
    more = F.row_number().over(part.orderBy(order, "doc", "body")) <= extra
    return held.select("doc", "body", "source", "size", "source_size", "target",
                       (F.floor(F.col("copies") / F.col("n")) + more.cast("long")).alias("copies"))


def repeating_weights(weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> Column:
    """Weights that repeat over the sources in their order."""
    return F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
