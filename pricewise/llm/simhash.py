"""Near duplicates by SimHash fingerprints and a Gray-ordered index.

Fingerprints are split into blocks. Two that differ in at most d bits agree in
all but d blocks, so every choice of the other blocks is one way to meet:
fingerprints that agree there form a shard, and each linked pair meets in at
least one. Inside the shards, `linked` builds the index: fingerprints sorted
by Gray rank lie next to similar ones, each upper node holds the bits that all
fingerprints below share, and two nodes whose shared bits already differ too
often are left out with all that is below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.llm.components import component_roots
from pricewise.llm.words import texts
from pricewise.sources.store import cut_lineage

_FAN = 8
_ROWS = 100_000
_PAIRS = 1 << 20


def text_fingerprint(text: bytes, shingle: int, seed: int = 42) -> int:
    """Majority of the hash bits of all shingles, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, seed)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    total, counts = len(words) - shingle + 1, np.zeros(64, np.int64)
    for at in range(0, total, 65_536):
        spans = zip(starts[at:min(total, at + 65_536)].tolist(), ends[at + shingle - 1:at + shingle - 1 + 65_536].tolist())
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[s:e], seed) for s, e in spans), np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total).view(np.uint64)[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The 64-bit fingerprint of a text column, as a long with the same bits."""

    @F.arrow_udf("long")
    def measure(column: pa.Array) -> pa.Array:
        found = np.fromiter((text_fingerprint(t, shingle) for t in texts(column)), np.uint64, len(column))
        return pa.array(found.view(np.int64))

    return measure(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each 64-bit code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def linked(shard: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (places of both ends) that join all fingerprints of a shard within `distance` bits.

    The index is joined with itself from the top. Each shard's linked
    fingerprints come out as a star around one of them, so their number
    stays below that of the fingerprints.
    """
    order = np.lexsort((gray_rank(prints), shard))
    shard, prints = shard[order], prints[order]
    levels = [(shard, shard, prints, prints)]
    while len(levels[-1][0]) > _FAN:
        low, high, both, any_ = levels[-1]
        cuts = np.arange(0, len(low), _FAN)
        levels.append((low[cuts], np.maximum.reduceat(high, cuts),
                       np.bitwise_and.reduceat(both, cuts), np.bitwise_or.reduceat(any_, cuts)))
    star = np.arange(len(prints))
    top = np.arange(len(levels[-1][0]))
    a, b = (x.ravel() for x in np.meshgrid(top, top))
    todo = [(len(levels) - 1, a[a <= b], b[a <= b])]
    while todo:
        level, a, b = todo.pop()
        low, high, both, any_ = levels[level]
        # Bits that are the same throughout each node, and differ between the two.
        differ = (both[a] & ~any_[b]) | (both[b] & ~any_[a])
        near = (low[b] <= high[a]) & (low[a] <= high[b]) & (np.bitwise_count(differ) <= distance)
        a, b = a[near], b[near]
        if level == 0:
            star = _joined(star, a[a != b], b[a != b])
            continue
        below = len(levels[level - 1][0])
        for at in range(0, len(a), _PAIRS // _FAN**2):
            x, y = a[at:at + _PAIRS // _FAN**2, None], b[at:at + _PAIRS // _FAN**2, None]
            child = np.arange(_FAN**2)
            x, y = (x * _FAN + child // _FAN).ravel(), (y * _FAN + child % _FAN).ravel()
            real = (x <= y) & (y < below)
            todo.append((level - 1, x[real], y[real]))
    ends = np.flatnonzero(star != np.arange(len(star)))
    return order[ends], order[star[ends]]


def _joined(star: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """`star` (the smallest place that each place is joined to) after adding links."""
    while len(a):
        x, y = star[a], star[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(star, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(further := star[star], star):
            star = further
    return star


def block_masks(distance: int) -> list[int]:
    """Masks of 64-bit codes; codes that differ in at most `distance` bits agree under one of them."""
    n = distance + 4
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(n)]
    return [sum(chosen) for chosen in combinations(blocks, n - distance)]


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join all distinct codes `print` within `distance` bits.

    With a distance of 2, a shard fixes at least 42 of the 64 bits, so it
    can't hold more than 4 million codes, and far fewer in practice.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in block_masks(distance)]
    keyed = prints.select("print", F.posexplode(F.array(*[
        F.col("print").bitwiseAND(F.lit(m).cast("long")) for m in masks])).alias("mask", "bits")).select(
        "print", F.xxhash64("mask", "bits").alias("shard"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 2

        def found(rows: list[np.ndarray]) -> pa.RecordBatch:
            alone = np.ones(len(rows[0]) + 1, bool)
            alone[1:-1] = rows[0][1:] != rows[0][:-1]
            some = ~(alone[1:] & alone[:-1])
            codes = rows[1][some]
            a, b = linked(rows[0][some], codes.view(np.uint64), distance) if len(codes) else ([], [])
            return pa.RecordBatch.from_arrays([pa.array(codes[a], pa.int64()), pa.array(codes[b], pa.int64())], ["a", "b"])

        for batch in batches:
            held = [np.concatenate((h, batch.column(n).to_numpy())) for h, n in zip(held, ("shard", "print"))]
            if len(held[0]) >= _ROWS and held[0][0] != held[0][-1]:
                cut = np.searchsorted(held[0], held[0][-1])
                yield found([h[:cut] for h in held])
                held = [h[cut:] for h in held]
        if len(held[0]):
            yield found(held)

    return (keyed.repartition("shard").sortWithinPartitions("shard")
            .mapInArrow(search, "a long, b long"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle: int = 3, distance: int = 2) -> DataFrame:
    """(doc, body, fingerprint, root, component) for each row of `docs`.

    body is a hash of the text, root names the group of linked rows. Documents whose fingerprints differ in at most
    `distance` bits are linked, and component is the smallest id that links
    lead to, its own included. Texts without words have the fingerprint 0 and
    are linked like any other. Rows with equal fingerprints are one node of
    the graph, so a text that repeats a million times costs one comparison.
    Null ids rank last; a component is null if all its ids are.
    """
    base = cut_lineage(docs.select(
        F.col(doc_id).alias("doc"), F.xxhash64(text).alias("body"), fingerprint(F.col(text), shingle).alias("print")))
    nodes = cut_lineage(base.groupBy("print").agg(F.min("doc").alias("first")))
    roots = component_roots(near_links(nodes, distance)).withColumnRenamed("node", "print")
    rooted = nodes.join(roots, "print", "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component"))
    named = cut_lineage(rooted.join(smallest, "root").select("print", "root", "component"))
    return base.join(named, "print").select("doc", "body", F.col("print").alias("fingerprint"), "root", "component")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     shingle: int = 3, distance: int = 2) -> DataFrame:
    """`docs` with one row of each group of near duplicates: the one with the smallest id.

    Of rows that share that id, the one with the smallest text hash stays; of
    equal rows, one.
    """
    found = near_duplicates(docs, doc_id, text, shingle, distance)
    keep = found.groupBy("root").agg(F.min(F.struct(F.col("doc").isNull(), "doc", "body")).alias("keep"))
    keep = keep.select("keep.doc", "keep.body")
    number = "row number within equal rows"
    kept = (docs.alias("left").join(keep.alias("right"), F.col(f"left.{doc_id}").eqNullSafe(F.col("right.doc"))
                                    & F.xxhash64(f"left.{text}").eqNullSafe(F.col("right.body")), "left_semi"))
    same = Window.partitionBy(doc_id, F.xxhash64(text)).orderBy(doc_id)
    return kept.withColumn(number, F.row_number().over(same)).where(F.col(number) == 1).drop(number)
