"""Removing long byte strings that occur elsewhere too.

Every string of `length` bytes that starts at least twice is removed wherever it
stands. All these strings can't be compared one by one, so they are first
grouped: each string belongs to the smallest hash among its shorter pieces,
and neighbouring strings mostly share that piece and form a unit. Equal
strings always belong to equal pieces. A piece that occurs once settles its
unit as unique, and equal units that occur several times are repeated as a
whole. What remains lies around the ends of repeated passages, and only there
are strings counted by their own hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.words import texts
from pricewise.sources.store import cut_lineage

_BLOCK = 1 << 18
_BASE = 0x5851F42D4C957F2D
_VALUES = np.random.default_rng(1).integers(0, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, 2 * _BLOCK), _powers(pow(_BASE, -1, 2**64), 2 * _BLOCK)


class Hashes:
    """Hashes of any substring of a block of bytes, from one running sum."""

    def __init__(self, block: bytes):
        values = _VALUES[np.frombuffer(block, np.uint8)] * _UP[:len(block)]
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Hash of the bytes from each start to its end; slices mean all places in them."""
        mixed = (self.sums[ends] - self.sums[starts]) * _DOWN[starts]
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
        return mixed ^ mixed >> np.uint64(29)


def blocks(text: bytes, length: int) -> Iterator[tuple[int, bytes]]:
    """(place, bytes) of blocks such that each string of `length` bytes starts in one, whole."""
    for at in range(0, len(text) - length + 1, _BLOCK):
        yield at, text[at:at + _BLOCK + length - 1]


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each `width` neighbours."""
    n = len(values) - width + 1
    rows = -(-len(values) // width)
    padded = np.full(rows * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    table = padded.reshape(rows, width)
    before = np.minimum.accumulate(table, axis=1).ravel()
    after = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[width - 1:width - 1 + n])


def units(text: bytes, length: int, piece: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(piece, unit, first, last) of each block's units, as arrays.

    first and last are the starts of a unit's first and last string, which
    share the place of their least piece (the leftmost of equal ones). So no
    string occurs twice in one unit. A piece as long as the strings is the
    whole unit, whose own hash is then 0.
    """
    for at, block in blocks(text, length):
        hashes = Hashes(block)
        count = len(block) - piece + 1
        pieces = hashes.of(slice(0, count), slice(piece, piece + count))
        placed = pieces & ~np.uint64((1 << 20) - 1) | np.arange(count, dtype=np.uint64)
        least = sliding_least(placed, length - piece + 1)
        first = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
        last = np.concatenate((first[1:], [len(least)])) - 1
        place = (least[first] & np.uint64((1 << 20) - 1)).astype(np.int64)
        if piece == length:
            yield pieces[place], np.zeros(len(first), np.uint64), first + at, last + at
        else:
            yield pieces[place], hashes.of(first, last + length) ^ (last - first).astype(np.uint64), first + at, last + at


def merged(ranges: list[dict], more: int = 0) -> list[tuple[int, int]]:
    """Ranges (first, last) as sorted half-open spans that end `more` later; touching ones become one."""
    out: list[list[int]] = []
    for first, last in sorted((r["first"], r["last"] + 1 + more) for r in ranges or ()):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return [(a, b) for a, b in out]


def _unit_rows(docs: DataFrame, length: int, piece: int) -> DataFrame:
    """(doc, body, piece, unit, first, last) of the strings that start in the ranges `open`; null means all."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, (content, ranges) in enumerate(zip(texts(batch.column(2)), batch.column(3).to_pylist())):
                spans = [(0, len(content))] if ranges is None else merged(ranges)
                for start, end in spans:
                    for made in units(content[start:end + length - 1], length, piece):
                        rows.append(np.full(len(made[0]), row))
                        found.append((made[0].view(np.int64), made[1].view(np.int64), made[2] + start, made[3] + start))
            if rows:
                rows = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), *(pa.array(np.concatenate(x)) for x in zip(*found))],
                    ["doc", "body", "piece", "unit", "first", "last"])

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.select("doc", "body", "content", "open").mapInArrow(
        cut, f"doc {kind}, body long, piece long, unit long, first long, last long")


def _ranges(rows: DataFrame) -> DataFrame:
    """(doc, body, sure, open) from units: ranges of repeated strings, and those to look at more closely.

    Of equal units, one stands for all from here on. What is known of the
    pieces is stored before it is joined, so that a passage which stands in a
    third of all documents is split over many tasks.
    """
    rows = cut_lineage(rows)
    again = cut_lineage(rows.groupBy("piece").count().where("count > 1").select("piece"))
    some = cut_lineage(rows.join(again, "piece"))
    place = F.struct("doc", "body", "first")
    kinds = some.groupBy("piece", "unit").agg(F.count(F.lit(1)).alias("times"), F.min(place).alias("one"))
    unlike = kinds.groupBy("piece").count().where("count > 1").select("piece", F.lit(True).alias("unlike"))
    span = F.struct("first", "last")
    known = cut_lineage(kinds.join(unlike, "piece", "left").where("times > 1 or unlike"))
    return (some.join(known, ["piece", "unit"])
            .groupBy("doc", "body").agg(
                F.collect_set(F.when(F.col("times") > 1, span)).alias("sure"),
                F.collect_set(F.when(F.col("unlike") & place.eqNullSafe(F.col("one")), span)).alias("open")))


def drop_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 400,
                 keep_as: Callable[[Column], Column] = lambda kept: kept) -> DataFrame:
    """(doc, n_bytes, removed, kept) for each row of `docs`.

    removed has the spans (start, end) of bytes that lie in a string of
    `length` bytes which starts anywhere else too, in the same text or another. kept has
    the other bytes, joined; `keep_as` may turn them into something
    smaller, such as a digest, before they are stored. A null text counts as
    empty. Equal rows repeat each other.
    """
    @F.arrow_udf("removed array<struct<start long, end long>>, kept binary")
    def without(content: pa.Array, sure: pa.Array) -> pa.Array:
        rows = []
        for body, ranges in zip(texts(content), sure.to_pylist()):
            spans = merged(ranges, length - 1)
            starts, ends = [0, *(b for _, b in spans)], [*(a for a, _ in spans), len(body)]
            rows.append({"removed": [{"start": a, "end": b} for a, b in spans],
                         "kept": b"".join(body[a:b] for a, b in zip(starts, ends))})
        return pa.array(rows, pa.struct([("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                                         ("kept", pa.binary())]))

    def finished(rows: DataFrame) -> DataFrame:
        return (rows.withColumn("rest", without("content", "sure"))
                .select("doc", F.octet_length("content").cast("long").alias("n_bytes"), F.col("rest.removed").alias("removed"),
                        keep_as(F.col("rest.kept")).alias("kept")))

    def with_ranges(rows: DataFrame, ranges: DataFrame) -> DataFrame:
        ranges = ranges.select(F.col("doc").alias("d"), F.col("body").alias("b"), "sure", "open")
        return rows.join(ranges, F.col("doc").eqNullSafe(F.col("d")) & (F.col("body") == F.col("b")), "left").drop("d", "b")

    everywhere = F.expr("cast(null as array<struct<first: long, last: long>>)")
    content = F.coalesce(F.col(text), F.lit(""))
    read = docs.select(F.col(doc_id).alias("doc"), F.xxhash64(content).alias("body"), content.alias("content"))
    first = with_ranges(read, _ranges(_unit_rows(read.withColumn("open", everywhere), length, length // 2)))
    settled = F.coalesce(F.size("open"), F.lit(0)) == 0
    done = cut_lineage(finished(first.where(settled)))
    rest = cut_lineage(first.where(~settled))
    found = rest.select("doc", "body", "sure")
    looked_at = rest
    for piece in (length * 9 // 10, length):
        ranges = cut_lineage(_ranges(_unit_rows(looked_at, length, piece)))
        found = found.unionAll(ranges.select("doc", "body", "sure"))
        looked_at = with_ranges(rest.drop("sure", "open"), ranges).where(F.size("open") > 0)
    all_found = found.groupBy("doc", "body").agg(F.flatten(F.collect_list("sure")).alias("sure"), F.lit(None).alias("open"))
    return done.unionAll(finished(with_ranges(rest.drop("sure", "open"), all_found)))
