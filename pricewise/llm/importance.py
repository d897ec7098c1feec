"""Quality selection by importance resampling.

Two models tell how likely hashed words and word pairs are: one of a target
set of good texts, one of the raw corpus. Their ratio says how much more a text
belongs to the target than to the corpus. A sample drawn without replacement
in proportion to that ratio is what has the largest log ratios after adding
Gumbel noise.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.sources.store import cut_lineage

_TOKENS = re.compile(r"\w+|[^\w\s]+")
_MAX_REMEMBERED = 300_000


@dataclass(frozen=True)
class Resampling:
    """buckets: of hashed words and pairs. share: of the documents to draw.

    target_rows bounds the labelled documents that the target model is made
    from, taken by hash of their ids. The raw model counts all documents.
    weight_words is the length in words and pairs that a text's mean log ratio
    is scaled to, so that long texts don't outweigh all others.
    """

    buckets: int = 10_000
    share: float = 0.85
    target_rows: int = 50_000
    weight_words: float = 100.0
    seed: int = 0


class _Grams(dict):
    """Buckets of the words and neighbouring pairs of a text."""

    def __missing__(self, word: str) -> int:
        self[word] = code = xxhash.xxh64_intdigest(word)
        return code

    def of(self, text: str | None, buckets: int) -> np.ndarray:
        if len(self) > _MAX_REMEMBERED:
            self.clear()
        words = _TOKENS.findall((text or "").lower())
        codes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        pairs = codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:]
        return (np.concatenate((codes, pairs ^ pairs >> np.uint64(32))) % np.uint64(buckets)).astype(np.int64)


def log_ratios(docs: DataFrame, targets: DataFrame, rule: Resampling = Resampling(),
               doc_id: str = "doc_id", text: str = "text") -> np.ndarray:
    """Log of the target model over the raw model for each bucket, from one pass over `docs`.

    `targets` has the ids of good documents in its column doc_id. Without any,
    all ratios are 0. Each bucket counts one more than was seen.
    """
    chosen = (targets.select(F.col(doc_id).alias("good")).where("good is not null").distinct()
              .orderBy(F.xxhash64("good"), "good").limit(rule.target_rows))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, seen = _Grams(), np.zeros((2, rule.buckets), np.int64)
        for batch in batches:
            for content, good in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = np.bincount(grams.of(content, rule.buckets), minlength=rule.buckets)
                seen[0] += found
                if good:
                    seen[1] += found
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(rule.buckets)), *map(pa.array, seen)], ["bucket", "raw", "target"])

    read = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("content"))
    counts = (read.join(F.broadcast(chosen), F.col("doc") == F.col("good"), "left")
              .select("content", F.col("good").isNotNull().alias("good"))
              .mapInArrow(count, "bucket long, raw long, target long")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))).toPandas().sort_values("bucket")
    if not counts["target"].sum():
        return np.zeros(rule.buckets)
    raw, target = (counts[c].to_numpy() + 1.0 for c in ("raw", "target"))
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def log_weight(text: Column, ratios: np.ndarray, rule: Resampling = Resampling()) -> Column:
    """Mean log ratio of a text's words and pairs, times `weight_words`; 0 for a text without words."""
    @F.arrow_udf("double")
    def measure(column: pa.Array) -> pa.Array:
        grams = _Grams()
        found = (grams.of(content, rule.buckets) for content in column.to_pylist())
        return pa.array([float(ratios[g].mean()) * rule.weight_words if len(g) else 0.0 for g in found], pa.float64())

    return measure(text)


def nth_largest(rows: DataFrame, key: str, count: int) -> int:
    """The `count`-th largest value of a column of longs from 0 up.

    Each turn counts the rows by the next 16 bits, among those that share all
    bits found so far, so the driver sees 65,536 counts at most.
    """
    found = 0
    for shift in (48, 32, 16, 0):
        shared = rows.where(F.shiftright(key, shift + 16) == found) if shift < 48 else rows
        counts = (shared.groupBy(F.shiftright(key, shift).alias("part")).count().toPandas()
                  .sort_values("part", ascending=False))
        reached = counts["count"].cumsum().to_numpy()
        at = int(np.searchsorted(reached, count))
        count -= int(reached[at - 1]) if at else 0
        found = int(counts["part"].iloc[at])
    return found


def resample(docs: DataFrame, targets: DataFrame, rule: Resampling = Resampling(),
             doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, log_weight, rank, kept) for each row; kept marks the share that is drawn.

    rank is the log weight with its noise, on a scale of whole numbers; the
    largest are drawn. The noise comes from the id and text, so reruns
    agree, and equal rows go the same way: with ties at the limit, all of them
    are drawn. A text without words has the weight of an average one.
    """
    weight = log_weight(F.col(text), log_ratios(docs, targets, rule, doc_id, text), rule)
    even = (F.shiftrightunsigned(F.xxhash64(doc_id, text, F.lit(rule.seed)), 11) + 0.5) / 2.0**53
    noise = -F.log(-F.log(even))
    scored = cut_lineage(docs.select(F.col(doc_id).alias("doc"), weight.alias("log_weight"), noise.alias("noise"))
                         .select("doc", "log_weight",
                                 (F.round((F.col("log_weight") + F.col("noise")) * 1e9).cast("long") + (1 << 61)).alias("rank")))
    count = round(rule.share * scored.count())
    least = nth_largest(scored, "rank", count) if count else 1 << 62
    return scored.withColumn("kept", F.col("rank") >= least)
