"""Near duplicates by HyperMinHash: documents whose sets of word runs overlap.

The hashes of a document's word runs are dealt into buckets. Each bucket keeps
its least hash in 16 bits: how many leading zeros it has, and the bits that
follow. Neighbouring registers are joined into bands, and documents that agree
in a band are candidates. The share of equal registers, less those that agree
by chance, estimates the similarity; candidates that come near the limit are
compared in full.

Documents that agree in a band aren't all compared with one another. A few
pivots are compared with the others, and only where nothing links them yet, so
a group of like documents costs about one comparison each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from pricewise.llm.components import component_roots
from pricewise.llm.words import texts
from pricewise.sources.store import cut_lineage

_BUCKETS = 256
_MANTISSA = 10
_MIX = np.uint64(0x9E3779B97F4A7C15)
_HASHES_A_BATCH = 1 << 20
_MAX_REMEMBERED = 300_000
#: The first pivots of a group; each later round takes this many times more.
_PIVOTS = 16


class WordHashes(dict):
    """64-bit hashes of words, remembered while there are few."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found


def run_hashes(text: bytes, words: int, memory: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct runs of `words` words, A-Z in lower case; of all words if there are fewer."""
    if len(memory) > _MAX_REMEMBERED:
        memory.clear()
    found = text.lower().split()
    if not found:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(memory.__getitem__, found), np.uint64, len(found))
    length = min(words, len(codes))
    total = np.full(len(codes) - length + 1, length, np.uint64)
    for k in range(length):
        total = (total ^ codes[k:k + len(total)]) * _MIX
        total ^= total >> np.uint64(29)
    return np.unique(total * _MIX ^ total >> np.uint64(32))


def registers(hashes: np.ndarray) -> np.ndarray:
    """One 16-bit register a bucket of the sorted hashes: leading zeros and the next bits of the least hash; 0 if empty."""
    starts = np.searchsorted(hashes, np.arange(_BUCKETS, dtype=np.uint64) << np.uint64(56))
    filled = np.append(starts[1:], len(hashes)) > starts
    part, power = np.frexp((hashes[starts[filled]] & np.uint64((1 << 56) - 1)).astype(np.float64))
    found = np.zeros(_BUCKETS, ">u2")
    found[filled] = (57 - power << _MANTISSA) + np.maximum(0, (part - 0.5) * (2 << _MANTISSA)).astype(np.int64)
    return found


def last_bits(prints: np.ndarray) -> np.ndarray:
    """The last bit of each register, as longs."""
    return np.packbits((prints & 1).astype(np.uint8)).view(np.int64)


def few_bits_differ(a: Column, b: Column, size_a: Column, size_b: Column, similarity: float) -> Column:
    """Whether the last bits allow two sets to be alike.

    Each hash that only one set has changes one register at most. Of large
    sets, about half the registers that change flip their bit; the limit lies
    five standard deviations above that.
    """
    differ = sum((F.bit_count(F.element_at(a, n).bitwiseXOR(F.element_at(b, n))) for n in range(1, _BUCKETS // 64 + 1)), F.lit(0))
    flipped = (1 - similarity) / 2
    most = _BUCKETS * flipped + 5 * (_BUCKETS * flipped * (1 - flipped)) ** 0.5
    return differ <= F.least(F.lit(most), (1 - similarity) / similarity * F.least(size_a, size_b) + 1e-6)


def chance_equal(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of registers, of those that aren't empty in both, that agree although sets of these sizes share nothing."""
    edges = np.append(2.0 ** -np.arange(57), 0)[:, None]
    levels = [np.exp(-edges[1:] * n / _BUCKETS) - np.exp(-edges[:-1] * n / _BUCKETS) for n in (a, b)]
    filled = -np.expm1(-(a + b) / _BUCKETS)
    return (levels[0] * levels[1]).sum(axis=0) / (1 << _MANTISSA) / filled


@F.arrow_udf(BooleanType())
def may_be_alike(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array, similarity: pa.Array) -> pa.Array:
    """Whether the estimated similarity isn't five standard deviations or more below the limit."""
    one, two = (np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(-1, _BUCKETS) for x in (a, b))
    filled = ((one | two) != 0).sum(axis=1)
    equal = ((one == two) & (one != 0)).sum(axis=1) / filled
    chance = chance_equal(size_a.to_numpy().astype(float), size_b.to_numpy().astype(float))
    limit = similarity.to_numpy()
    return pa.array((equal - chance) / (1 - chance) >= limit - 5 * np.sqrt(limit * (1 - limit) / filled))


def band_count(level: int, similarity: float) -> int:
    """Bands for sets of 2**level to 2**(level + 1) hashes; the last level is for all larger ones too.

    Linked sets of this size differ in few hashes, each of which spoils one
    band at most, so one band more is enough. With fewer than 8 bands, the one
    left might be empty. Of large sets with a similarity of 0.85, two pairs in
    a thousand million share none of the 42.
    """
    differing = int((1 - similarity) / similarity * 2 ** (level + 1))
    return min(42, max(8, differing + 1))


def band_keys(size: Column, prints: Column, similarity: float) -> Column:
    """Array of keys; sets that are alike share one. Sets between two levels have those of both."""
    last = int(np.log2(_BUCKETS))

    def level(n: Column) -> Column:
        return F.least(F.lit(last), F.floor(F.log2(n + 0.0001))).cast("int")

    def of_level(at: Column) -> Column:
        count = F.element_at(F.array(*[F.lit(band_count(n, similarity)) for n in range(last + 1)]), at + 1)
        width = F.floor(F.lit(2 * _BUCKETS) / count / 2).cast("int") * 2

        def key(band: Column) -> Column:
            held = F.substring(prints, band * width + 1, width)
            return F.when(held != F.substring(F.lit(bytes(2 * _BUCKETS)), F.lit(1), width), F.xxhash64(at, band, held))
        return F.transform(F.sequence(F.lit(0), count - 1), key)

    levels = F.array_distinct(F.array(level(size), F.greatest(F.lit(0), level(size * similarity))))
    return F.array_compact(F.flatten(F.transform(levels, of_level)))


def described(docs: DataFrame, words: int) -> DataFrame:
    """(doc, content, size, body, prints, bits) of `docs` (doc, content, text); body is equal for equal sets."""
    kind = docs.schema["doc"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordHashes()
        for batch in batches:
            found = []
            for text in texts(batch.column(2)):
                hashes = run_hashes(text, words, memory)
                prints = registers(hashes)
                found.append((len(hashes), xxhash.xxh3_128_digest(hashes), prints.tobytes(), last_bits(prints)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)] + [
                pa.array([f[n] for f in found], kind) for n, kind in enumerate((pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())))],
                ["doc", "content", "size", "body", "prints", "bits"])

    return docs.mapInArrow(read, f"doc {kind}, content long, size long, body binary, prints binary, bits array<long>")


def whole_sets(docs: DataFrame, words: int) -> DataFrame:
    """(row, hashes) of `docs` (row, text)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordHashes()
        for batch in batches:
            start, held, found = 0, 0, []
            for row, text in enumerate(texts(batch.column(1)), 1):
                found.append(run_hashes(text, words, memory))
                held += len(found[-1])
                if held > _HASHES_A_BATCH or row == batch.num_rows:
                    ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).slice(start, row - start),
                        pa.ListArray.from_arrays(ends, np.concatenate(found).view(np.int64))], ["row", "hashes"])
                    start, held, found = row, 0, []

    return docs.mapInArrow(read, "row long, hashes array<long>")


def shared_sizes(sets: DataFrame) -> DataFrame:
    """(row, shared) of `sets` (row, hashes): how many hashes of each set stand in another one too.

    No two sets have more in common than the lesser of these numbers. Copies
    that were changed in different places are told apart by it without being
    compared.
    """
    alone = (sets.select("row", F.explode("hashes").alias("hash")).groupBy("hash")
             .agg(F.min("row").alias("row"), F.max("row").alias("last")).where("row = last")
             .groupBy("row").agg(F.count(F.lit(1)).alias("alone")))
    return sets.select("row", F.size("hashes").alias("size")).join(alone, "row", "left").select(
        "row", (F.col("size") - F.coalesce("alone", F.lit(0))).alias("shared"))


def _with_both(pairs: DataFrame, of: DataFrame) -> DataFrame:
    """`pairs` (a, b) with the columns of `of` (row, ...) for both ends."""
    for end in ("a", "b"):
        pairs = pairs.join(of.select(*[F.col(c).alias(end if c == "row" else f"{c}_{end}") for c in of.columns]), end)
    return pairs


def _moved(rows: DataFrame, joined: DataFrame) -> DataFrame:
    """`rows` with each root replaced by the one that it has joined in `joined` (node, root), if any."""
    to = joined.select(F.col("node").alias("root"), F.col("root").alias("joined"))
    return rows.join(to, "root", "left").withColumn("root", F.coalesce("joined", "root")).drop("joined")


def similar_groups(kinds: DataFrame, texts_of: Callable[[DataFrame], DataFrame], words: int, similarity: float) -> DataFrame:
    """(node, root) for rows of `kinds` (row, size, prints, bits) that links join, directly or over others.

    `texts_of` gives (row, text) for a table of rows. In each round, some
    members of every band are pivots and are compared with those that no links
    join them to yet. Then they leave the band, which is done once all others
    are joined. Later rounds take more pivots, and link the groups that earlier
    ones joined, so that few new links take little work.
    """
    members = kinds.select("row", "size", "bits", F.explode(band_keys(F.col("size"), F.col("prints"), similarity)).alias("key"),
                           F.col("row").alias("root"))
    percent = F.lit(round(100 * similarity))
    pivots, rounds = 1, []
    while True:
        order = F.xxhash64("row", F.lit(pivots))
        groups = cut_lineage(members.groupBy("key").agg(
            F.count(F.lit(1)).alias("n"), F.min(order).alias("least"), F.min("root").alias("low"), F.max("root").alias("high"))
            .where("low < high").select("key", "n", "least"))
        if groups.isEmpty():
            break
        chosen = (order == F.col("least")) | (order / 2.0 ** 64 + 0.5 < (pivots - 1) / F.col("n"))
        members = cut_lineage(members.join(groups, "key").withColumn("pivot", chosen).drop("n", "least"))
        if not rounds:
            held = cut_lineage(members.select("row").distinct())
            prints = cut_lineage(kinds.join(held, "row").select("row", "size", "prints"))
            sets = cut_lineage(whole_sets(texts_of(held), words))
            members = cut_lineage(members.join(shared_sizes(sets), "row").where(100 * F.col("shared") >= percent * F.col("size")))
        others = members.select("key", *[F.col(c).alias(f"other_{c}") for c in ("row", "size", "shared", "bits", "root")])
        most = F.least("shared", "other_shared")
        sizes = 100 * most >= percent * (F.col("size") + F.col("other_size") - most)
        ends = F.struct("row", "root"), F.struct(F.col("other_row").alias("row"), F.col("other_root").alias("root"))
        pairs = cut_lineage(members.where("pivot").join(others, "key").where(sizes & (F.col("root") != F.col("other_root")) & few_bits_differ(
            F.col("bits"), F.col("other_bits"), F.col("size"), F.col("other_size"), similarity))
                            .select(F.least(*ends).alias("one"), F.greatest(*ends).alias("other")).distinct()
                            .select(*[F.col(f"{end}.{c}").alias(name) for end, names in (("one", ("a", "root_a")), ("other", ("b", "root_b")))
                                      for c, name in zip(("row", "root"), names)]))
        near = cut_lineage(_with_both(pairs, prints).where(
            may_be_alike("prints_a", "prints_b", "size_a", "size_b", F.lit(similarity))).select("a", "b", "root_a", "root_b"))
        both = F.size(F.array_intersect("hashes_a", "hashes_b"))
        links = _with_both(near, sets).where(
            100 * both >= percent * (F.size("hashes_a") + F.size("hashes_b") - both)).select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
        rounds.append(cut_lineage(component_roots(links)))
        members = cut_lineage(_moved(members.where("not pivot").drop("pivot"), rounds[-1]))
        pivots *= _PIVOTS
    roots = kinds.select(F.col("row").alias("node"), F.col("row").alias("root"))
    for joined in rounds:
        roots = _moved(roots, joined)
    return roots


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5,
                      similarity: float = 0.85) -> DataFrame:
    """(doc, size, component) for each row of `docs`.

    Documents are linked if their sets of distinct runs of `words` words overlap
    by `similarity` (in whole percent) of both sets together, or more. size is the
    size of the set, and component the smallest id that links lead to, its own
    included. A document with fewer words has all of them as its only run;
    one without words is linked with nothing. Equal sets are compared once.
    Null ids rank last; a component is null if all its ids are.
    """
    read = docs.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("content"), F.col(text).alias("text"))
    base = cut_lineage(described(read, words))
    kinds = cut_lineage(base.where("size > 0").groupBy("body").agg(
        F.min("doc").alias("first"), F.min(F.struct("doc", "content")).alias("one"), F.first("size").alias("size"),
        F.first("prints").alias("prints"), F.first("bits").alias("bits")).withColumn("row", F.monotonically_increasing_id()))

    def texts_of(rows: DataFrame) -> DataFrame:
        wanted = cut_lineage(kinds.join(rows, "row").select("row", F.col("one.doc").alias("d"), F.col("one.content").alias("c")))
        return read.join(wanted, F.col("doc").eqNullSafe(F.col("d")) & (F.col("content") == F.col("c"))).select("row", "text")

    roots = similar_groups(kinds.select("row", "size", "prints", "bits"), texts_of, words, similarity)
    rooted = cut_lineage(kinds.join(roots.withColumnRenamed("node", "row"), "row", "left").select(
        "body", "first", F.coalesce("root", "row").alias("root")))
    named = cut_lineage(rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component")), "root").select("body", "component"))
    return base.select("doc", "size", "body").join(named, "body", "left").select(
        "doc", "size", F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("doc")).alias("component"))
