"""Exact ranks and percentiles of groups of any size.

A window over a group sorts it in one task, which fails when one product or
the whole market is the group. `ranked` sorts all rows by range instead: each
range partition numbers its rows in order, from which the rank follows with the
number of the group's rows in earlier partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.sources.store import cut_lineage

_PART, _PLACE, _SHIFT = "_range_part", "_place_in_parts", "_place_to_rank"


def ceil_rank(n: Column, num: int, den: int) -> Column:
    """ceil(n * num / den) in integer arithmetic, at least 1."""
    n = n.cast("long")
    return F.greatest(F.lit(1).cast("long"),
                      F.floor((n * F.lit(num) + F.lit(den - 1)) / F.lit(den)).cast("long"))


def ranked(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """`rows` with `rank`, the place from 1 in the row's group by ascending `order`, nulls last.

    Group columns must not be null. Rows that are equal in `order` get
    neighbouring ranks in any order.
    """
    by = [*[F.col(c).asc() for c in group], *[F.col(c).asc_nulls_last() for c in order]]
    parts = cut_lineage(rows.repartitionByRange(*by).sortWithinPartitions(*by)
                        .withColumns({_PART: F.spark_partition_id(), _PLACE: F.monotonically_increasing_id()}))
    earlier = Window.partitionBy(*group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # Few rows, stored so that they are broadcast and the ranked rows aren't shuffled again.
    starts = cut_lineage(parts.groupBy(*group, _PART).agg(F.count(F.lit(1)).alias("_n"), F.min(_PLACE).alias("_first")).select(
        *group, _PART, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + 1 - F.col("_first")).alias(_SHIFT)))
    return (parts.join(starts, [*group, _PART])
            .withColumn("rank", F.col(_PLACE) + F.col(_SHIFT)).drop(_PART, _PLACE, _SHIFT))


def discrete_percentiles(rows: DataFrame, value: str, probs: dict[str, tuple[int, int]]) -> DataFrame:
    """One row: the non-null value at rank ceil(p * n) for each named p = num / den; nulls without rows."""
    places = ranked(rows.select(value).where(F.col(value).isNotNull()), [], [value])
    count = places.agg(F.count(F.lit(1)).alias("_n"))
    return places.crossJoin(F.broadcast(count)).agg(*[
        F.max(F.when(F.col("rank") == ceil_rank(F.col("_n"), *p), F.col(value))).alias(name)
        for name, p in probs.items()])
