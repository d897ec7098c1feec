"""The tree of prefixes that conversations share, and what storing each prefix once would save.

Every sequence of first turns is a node. Turns get numbers from a dictionary,
and conversations, as sequences of numbers, are sorted by range. Each range is
put into a ternary search tree, middle one first, which keeps the tree
balanced. Nodes that no other range can share are finished there. The others are
prefixes of a range's first or last conversation; they are merged with those of
neighbouring ranges, in groups of ranges, until one group is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricewise.sources.store import cut_lineage

#: Neighbouring ranges that are merged in one task.
_RANGES = 64
_NO_CONVERSATION = 2**63 - 1
_SUMS = ("least", "convs", "children", "leaves", "saved")


def _longs(*names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.int64()) for name in names]


_LONGS, _KEY = pa.list_(pa.int64()), pa.binary()
_ROWS = pa.schema([
    ("node", pa.struct([*_longs("depth", "parent", *_SUMS), ("ends", pa.string()), ("key", _KEY), ("parent_key", _KEY)])),
    ("ended", pa.struct([("key", _KEY), ("first", pa.int64()), ("ids", _LONGS)])),
    ("edge", pa.struct([("part", pa.int64()), ("place", pa.int64()), ("turns", _LONGS), ("sizes", _LONGS), ("skip", pa.int64()),
                        ("sums", pa.list_(_LONGS))]))])


@dataclass
class Run:
    """A sequence of turns, with sums for its nodes from depth `skip` on.

    `ids` are the conversations that end with it. An edge is a sequence whose nodes other ranges may share.
    """

    turns: list[int]
    sizes: list[int]
    skip: int
    sums: list[list[int]]
    ids: list[int] = field(default_factory=list)
    edge: bool = False


@dataclass(slots=True)
class Node:
    """A prefix: its last turn, the search tree of the turns that follow (`next`), and sums over finished children."""

    turn: int
    size: int
    above: Node | None
    depth: int
    low: Node | None = None
    next: Node | None = None
    high: Node | None = None
    least: int = _NO_CONVERSATION
    convs: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ids: list[int] = field(default_factory=list)
    key: bytes | None = None
    open: bool = False

    def add(self, least: int, convs: int, children: int, leaves: int, saved: int) -> None:
        self.least = min(self.least, least)
        self.convs += convs
        self.children += children
        self.leaves += leaves
        self.saved += saved

    def sums(self) -> list[int]:
        return [self.least, self.convs, self.children, self.leaves, self.saved]


def middle_first(count: int) -> Iterator[int]:
    """0 to count - 1, the middle of each stretch before its halves."""
    stretches = [(0, count)]
    for start, end in stretches:
        if start < end:
            middle = (start + end) // 2
            yield middle
            stretches += [(start, middle), (middle + 1, end)]


class PrefixTree:
    """Ternary search tree over the turns of sorted runs."""

    def __init__(self, runs: list[Run]):
        self.nodes = [Node(0, 0, None, 0)]
        self.first = self.last = self.nodes
        for n in middle_first(len(runs)):
            path = self._path(runs[n])
            self.first = path if n == 0 else self.first
            self.last = path if n == len(runs) - 1 else self.last
            if runs[n].edge:
                self._name(path)
            for node, sums in zip(path[runs[n].skip:], runs[n].sums):
                node.add(*sums)
            path[-1].ids += runs[n].ids

    def _path(self, run: Run) -> list[Node]:
        """The nodes of the run from the root on; missing ones are made."""
        path = [self.nodes[0]]
        for turn, size in zip(run.turns, run.sizes):
            above, node, side = path[-1], path[-1].next, "next"
            holder = above
            while node is not None and node.turn != turn:
                holder, side = node, "low" if turn < node.turn else "high"
                node = getattr(node, side)
            if node is None:
                node = Node(turn, size, above, above.depth + 1)
                setattr(holder, side, node)
                self.nodes.append(node)
            path.append(node)
        return path

    @staticmethod
    def _name(path: list[Node]) -> None:
        """Give nodes that several ranges may hold a key that is the same in all of them."""
        digest = hashlib.blake2b(digest_size=16)
        for node in path:
            digest.update(node.turn.to_bytes(8, "little"))
            node.key = digest.digest()

    def finish(self, whole: bool) -> list[Run]:
        """Sum up all nodes from the leaves to the root, but for those on the edges, which are returned.

        `whole` says that there are no other ranges, so that nothing stays open.
        """
        if not whole:
            for path in (self.first, self.last):
                self._name(path)
                for node in path:
                    node.open = True
        for node in reversed(self.nodes):
            if not node.open:
                node.leaves = node.leaves if node.children else 1
                node.saved += (node.convs - 1) * node.size
                if node.above is not None:
                    node.above.add(node.least, node.convs, 1, node.leaves, node.saved)
        if whole:
            return []
        common = sum(a is b for a, b in zip(self.first, self.last))
        return [Run([n.turn for n in path[1:]], [n.size for n in path[1:]], skip, [n.sums() for n in path[skip:]], edge=True)
                for path, skip in ((self.first, 0), (self.last, common)) if skip < len(path)]

    def rows(self) -> pa.RecordBatch:
        """The finished nodes, and the ids of conversations that end at nodes with a key."""
        found = []
        for node in self.nodes:
            above = node.above
            if node.key and node.ids:
                found.append({"ended": {"key": node.key, "first": node.ids[0], "ids": node.ids}})
            if not node.open:
                known = above is not None and not above.open
                found.append({"node": {
                    "depth": node.depth, "parent": above.least if known else None, **dict(zip(_SUMS, node.sums())),
                    "ends": None if node.key else hashlib.sha256(",".join(map(str, node.ids)).encode()).hexdigest(),
                    "key": node.key, "parent_key": above.key if above is not None and not known else None}})
        return pa.RecordBatch.from_pylist(found, _ROWS)


def _edge_rows(part: int, edges: list[Run]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"edge": {
        "part": part, "place": place, "turns": e.turns, "sizes": e.sizes, "skip": e.skip, "sums": e.sums}}
        for place, e in enumerate(edges)], _ROWS)


def _search_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of sorted conversations (part, turns, sizes, conv), one range a task."""
    edges, part = [], 0
    for batch in batches:
        rows = zip(*(batch.column(n).to_pylist() for n in (1, 2, 3)))
        runs = []
        for turns, same in groupby(rows, key=lambda row: row[0]):
            same = list(same)
            ids = [row[2] for row in same]
            runs.append(Run(turns, same[0][1], len(turns), [[ids[0], len(ids), 0, 0, 0]], ids))
        if runs:
            part = batch.column(0)[0].as_py()
            tree = PrefixTree(edges + runs)
            edges = tree.finish(whole=False)
            yield tree.rows()
    yield _edge_rows(part, edges)


def _merge_edges(whole: bool):
    """Edges of neighbouring ranges, sorted by group, part and place, to the edges of each group."""
    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = ((row["group"], row["edge"]) for batch in batches for row in batch.to_pylist())
        for group, rows in groupby(edges, key=lambda row: row[0]):
            tree = PrefixTree([Run(e["turns"], e["sizes"], e["skip"], e["sums"], edge=True) for _, e in rows])
            rest = tree.finish(whole)
            yield tree.rows()
            yield _edge_rows(group, rest)
    return merge


def _hash_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 a key over its lists of ids (key, ids), in their order; holds one list at a time."""
    lists = ((row["key"], row["ids"]) for batch in batches for row in batch.to_pylist())
    for key, parts in groupby(lists, key=lambda row: row[0]):
        digest, comma = hashlib.sha256(), ""
        for _, ids in parts:
            digest.update((comma + ",".join(map(str, ids))).encode())
            comma = ","
        yield pa.RecordBatch.from_pylist([{"key": key, "digest": digest.hexdigest()}])


def sequences(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
              role: str = "role", text: str = "text") -> DataFrame:
    """(conv, turns, sizes): each conversation as dictionary numbers of its turns, with the bytes of their texts."""
    def filled(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(""))

    coded = cut_lineage(turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv"), F.col(turn).alias("turn"), F.octet_length(filled(text)).cast("long").alias("size"),
        F.unhex(F.sha2(F.concat_ws(":", F.octet_length(filled(role)), filled(role), filled(text)), 256)).alias("said")))
    dictionary = cut_lineage(coded.select("said").distinct().withColumn("number", F.monotonically_increasing_id()))
    turn_rows = coded.join(dictionary, "said").select("conv", F.struct("turn", "said", "number", "size").alias("turn"))
    if conversations is not None:
        ids = conversations.where(F.col(conv_id).isNotNull()).select(F.col(conv_id).cast("long").alias("conv"))
        turn_rows = turn_rows.unionByName(ids.distinct(), allowMissingColumns=True)
    listed = turn_rows.groupBy("conv").agg(F.sort_array(F.collect_list("turn")).alias("turn"))
    return listed.select("conv", F.col("turn.number").alias("turns"), F.col("turn.size").alias("sizes"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text", ranges: int | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one (the root) on.

    conv: the smallest id of the conversations that start with it; depth: its
    turns; parent: `conv` of the sequence without the last turn; convs: how many
    start with it; children: sequences that are one turn longer; leaves: those
    below it, or itself, that no conversation continues; saved: bytes of text
    that storing each turn below and at it once would save; ends: SHA-256 of the
    ids of conversations that end here, ascending, joined by commas.

    Turns are alike if role and text are; null ones are empty. They are
    ordered by `turn`, nulls first, and ties by a hash of role and text.
    Equal rows are turns of their own. Rows without a conversation id are left
    out. `conversations` may name ids without any turn. Without
    conversations there are no nodes. A conversation must fit into a task as a
    list of numbers, without its texts. `ranges` sets the number of ranges.
    """
    found = cut_lineage(sequences(turns, conversations, conv_id, turn, role, text))
    order = [F.col("turns"), F.col("conv")]
    ranged = found.repartitionByRange(ranges, *order) if ranges else found.repartitionByRange(*order)
    schema = from_arrow_schema(_ROWS)
    rows = cut_lineage(ranged.sortWithinPartitions(*order).select(
        F.spark_partition_id().cast("long").alias("part"), "turns", "sizes", "conv").mapInArrow(_search_ranges, schema))
    edges, nodes = rows.select("edge").where("edge is not null"), rows.select("node", "ended").where("edge is null")
    parts = (edges.agg(F.max("edge.part")).first()[0] or 0) + 1
    while parts:
        grouped = edges.select(F.expr(f"edge.part div {_RANGES}").alias("group"), "edge").repartition("group")
        whole = parts <= _RANGES
        merged = cut_lineage(grouped.sortWithinPartitions("group", "edge.part", "edge.place").mapInArrow(_merge_edges(whole), schema))
        edges = merged.select("edge").where("edge is not null")
        nodes = nodes.unionByName(merged.select("node", "ended").where("edge is null"))
        parts = 0 if whole else -(-parts // _RANGES)
    hashed = (nodes.where("ended is not null").select("ended.*").repartition("key").sortWithinPartitions("key", "first")
              .select("key", "ids").mapInArrow(_hash_ids, "key binary, digest string"))
    done = nodes.where("node is not null").select("node.*")
    named = cut_lineage(done.where("key is not null").select("key", "least").join(hashed, "key", "left"))
    above = named.select(F.col("key").alias("parent_key"), F.col("least").alias("merged_parent"))
    return (done.join(named.select("key", "digest"), "key", "left").join(above, "parent_key", "left").select(
        F.col("least").alias("conv"), "depth", F.coalesce("parent", "merged_parent").alias("parent"), "convs", "children",
        "leaves", "saved", F.coalesce("ends", "digest", F.sha2(F.lit(""), 256)).alias("ends")))
