"""Ranks and percentiles against a plain sort."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from pricewise.operators.order_stats import ceil_rank, discrete_percentiles, ranked


def _rows():
    rng = random.Random(7)
    out = []
    # A hot group, a small one, a single row and a pair; odd rows include null ids and repeats.
    for g, n in [("hot", 3000), ("small", 37), ("one", 1), ("two", 2)]:
        for _ in range(n):
            oid = None if rng.random() < 0.02 else f"o{rng.randint(1, 900):04d}"
            out.append((g, float(rng.randint(1, 40)) / 4, oid))
    return out


def test_ranks_match_sorting_when_a_group_spans_partitions(spark):
    data = _rows()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = ranked(spark.createDataFrame(data, "g string, price double, oid string"), ["g"], ["price", "oid"]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for group in ("hot", "small", "one", "two"):
        want = sorted(((p, o is None, o or "") for g, p, o in data if g == group))
        got = sorted((r["rank"], r.price, r.oid is None, r.oid or "") for r in found if r.g == group)
        assert got == [(i, *row) for i, row in enumerate(want, 1)]


def test_ranked_rows_are_shuffled_once(spark):
    found = ranked(spark.createDataFrame(_rows(), "g string, price double, oid string"), ["g"], ["price", "oid"])
    assert "hashpartitioning" not in found._jdf.queryExecution().toString()


@pytest.mark.parametrize("values", [[3.0, 1.0, None, 2.0, 2.0, 9.0], [5.0], [None], []])
def test_percentiles_take_the_value_at_the_rank_rounded_up(spark, values):
    row = discrete_percentiles(spark.createDataFrame([(v,) for v in values], "v double"), "v",
                               {"low": (25, 100), "high": (75, 100)}).collect()
    real = sorted(v for v in values if v is not None)
    want = tuple(real[math.ceil(len(real) * p) - 1] if real else None for p in (0.25, 0.75))
    assert [tuple(r) for r in row] == [want]


def test_rank_is_exact_integer_arithmetic(spark):
    df = spark.createDataFrame([(300,), (20,), (1,)], "n long")
    assert [r[0] for r in df.select(ceil_rank(F.col("n"), 5, 100)).collect()] == [15, 1, 1]
