"""Finding benchmark passages in training documents, also with words replaced.

A spaced seed is a mask over neighbouring words that hashes some and ignores
the rest, so that a replaced word under an ignored place changes nothing.
Seeds of the benchmark are joined with those of the documents. Each hit lines
a benchmark item up with a document, and the words around it decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.presence import Presence
from pricewise.llm.words import WordCodes, texts
from pricewise.sources.store import cut_lineage


@dataclass(frozen=True)
class Overlap:
    """What counts as a leaked passage.

    seeds: masks, 1 for a word that is hashed and 0 for one that is ignored.
    Wherever the replaced words stand, one of these fits between them in every
    overlap of 10 to 19 words, and each longer overlap holds such a one.
    min_words, min_share: length of the overlap in words, and the share of
    them that must agree.
    """

    seeds: tuple[str, ...] = ("1111011", "11011011", "1110111",
                              "111111", "1110001011", "1101000111")
    min_words: int = 10
    min_share: float = 0.8

    @property
    def reach(self) -> int:
        """Words that are kept on each side of a hit."""
        return 256


def seed_hashes(codes: np.ndarray, seed: str) -> np.ndarray:
    """Hash of the words under the 1s of `seed`, for each place where it fits."""
    n = max(0, len(codes) - len(seed) + 1)
    total = np.full(n, len(seed), np.uint64)
    for k, kept in enumerate(seed):
        if kept == "1":
            total = (total ^ codes[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(29)
    return total


def best_overlap(document: np.ndarray, item: np.ndarray, shift: int, min_share: float) -> tuple[int, int, int]:
    """(start in the document, words, equal words) of the longest overlap.

    `shift` is the place in the document of the item's first word. Of all runs
    in which at least `min_share` of the words agree, the longest counts.
    """
    first, last = max(0, -shift), min(len(item), len(document) - shift)
    if last <= first:
        return 0, 0, 0
    equal = document[first + shift:last + shift] == item[first:last]
    # A run is good if the sum of (equal - min_share) over it isn't negative.
    total = np.concatenate(([0.0], np.cumsum(equal - min_share))) + 1e-9 * np.arange(last - first + 1)
    lowest = np.minimum.accumulate(total)
    starts = np.searchsorted(-lowest, -total, side="left")
    end = int(np.argmax(np.arange(len(total)) - starts))
    start = int(starts[end])
    return first + shift + start, end - start, int(equal[start:end].sum())


def leaked_passages(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    item_id: str = "item_id", item_text: str = "text", rule: Overlap = Overlap()) -> DataFrame:
    """(doc, body, item, start, words, equal_words): the longest overlap of each document and item.

    body is a hash of the document's text; start counts its words that have a
    letter or digit, and so do the lengths. Words are compared without case
    and outer punctuation. Null and empty texts have no overlaps; items with
    fewer than `min_words` such words can't leak. Repeated rows and ids give
    one row for each different text.
    """
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordCodes()
        for batch in batches:
            rows = []
            for item, content in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                codes, _ = memory.of(content)
                if len(codes) >= rule.min_words:
                    hashes = [seed_hashes(codes, seed) for seed in rule.seeds]
                    rows.append((item, codes.view(np.int64), np.concatenate(hashes).view(np.int64),
                                 np.concatenate([np.arange(len(h)) for h in hashes])))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(
                (pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64())))],
                ["item", "codes", "hashes", "places"])

    items = cut_lineage(benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("content"))
                        .mapInArrow(coded, "item string, codes array<long>, hashes array<long>, places array<long>"))
    seeds = items.select("item", F.explode(F.arrays_zip("hashes", "places")).alias("seed")).select(
        "item", F.col("seed.hashes").alias("hash"), F.col("seed.places").alias("item_place")).distinct()
    known = Presence(seeds, "hash")

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordCodes()
        for batch in batches:
            rows = []
            for doc, content in enumerate(texts(batch.column(2))):
                codes, _ = memory.of(content)
                hashes = [seed_hashes(codes, seed) for seed in rule.seeds]
                hits = [np.flatnonzero(known.may_hold(h)) for h in hashes]
                places = np.concatenate(hits)
                if not len(places):
                    continue
                order = np.argsort(places, kind="stable")
                found = np.concatenate([h[x] for h, x in zip(hashes, hits)])[order].view(np.int64)
                places = places[order]
                for part in np.split(np.arange(len(places)), np.flatnonzero(np.diff(places) > 2 * rule.reach) + 1):
                    start = max(0, int(places[part[0]]) - rule.reach)
                    rows.append((doc, start, codes[start:int(places[part[-1]]) + rule.reach].view(np.int64),
                                 found[part], places[part]))
            ids = pa.array([r[0] for r in rows], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(ids), batch.column(1).take(ids)] + [pa.array([r[k] for r in rows], t) for k, t in (
                    (1, pa.int64()), (2, pa.list_(pa.int64())), (3, pa.list_(pa.int64())), (4, pa.list_(pa.int64())))],
                ["doc", "body", "start", "codes", "hashes", "places"])

    read = docs.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("body"), F.col(text).alias("content"))
    kind = read.schema["doc"].dataType.simpleString()
    parts = cut_lineage(read.mapInArrow(scanned, f"doc {kind}, body long, start long, codes array<long>, "
                                                 "hashes array<long>, places array<long>")).distinct()
    lined_up = (parts.select("doc", "body", "start", F.explode(F.arrays_zip("hashes", "places")).alias("hit"))
                .select("doc", "body", "start", F.col("hit.hashes").alias("hash"), F.col("hit.places").alias("place"))
                .join(seeds, "hash")
                .select("doc", "body", "start", "item", (F.col("place") - F.col("item_place")).alias("shift")).distinct())

    @F.arrow_udf("start long, words long, equal_words long")
    def compare(codes: pa.Array, start: pa.Array, item: pa.Array, shift: pa.Array) -> pa.Array:
        rows = []
        for document, at, other, place in zip(codes, start.to_pylist(), item, shift.to_pylist()):
            found = best_overlap(document.values.to_numpy(), other.values.to_numpy(), place - at, rule.min_share)
            rows.append({"start": found[0] + at, "words": found[1], "equal_words": found[2]})
        return pa.array(rows, pa.struct([("start", pa.int64()), ("words", pa.int64()), ("equal_words", pa.int64())]))

    same = (F.col("l.doc").eqNullSafe(F.col("p.doc")) & F.col("l.body").eqNullSafe(F.col("p.body"))
            & (F.col("l.start") == F.col("p.start")))
    found = (lined_up.alias("l").join(parts.alias("p"), same)
             .join(items.select(F.col("item").alias("of"), F.col("codes").alias("item_codes")), F.col("l.item") == F.col("of"))
             .select("l.doc", "l.body", "l.item", compare("p.codes", "p.start", "item_codes", "l.shift").alias("found")))
    best = F.max_by("found", F.struct("found.words", "found.equal_words", -F.col("found.start"))).alias("found")
    return (found.where(F.col("found.words") >= rule.min_words).groupBy("doc", "body", "item").agg(best)
            .select("doc", "body", F.col("item").cast(benchmark.schema[item_id].dataType).alias("item"), "found.*"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      rule: Overlap = Overlap()) -> DataFrame:
    """`docs` without the documents that hold a passage of the benchmark."""
    leaks = leaked_passages(docs, benchmark, doc_id, text, rule=rule).select("doc", "body").distinct()
    return docs.alias("left").join(leaks.alias("right"), F.col(f"left.{doc_id}").eqNullSafe(F.col("right.doc"))
                                   & F.xxhash64(f"left.{text}").eqNullSafe(F.col("right.body")), "left_anti")
