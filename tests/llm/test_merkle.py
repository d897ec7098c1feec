"""Manifests against trees that are hashed node by node."""

import hashlib
import random

import pytest

from pyspark.sql import functions as F

from pricewise.llm.merkle import folded, manifest, path_digest, record_digest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes, fanout):
    """The last hash, and each node's siblings from the bottom up."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + fanout] for i in range(0, len(nodes), fanout)]
        for leaf, place in enumerate(at):
            run = runs[place // fanout]
            siblings[leaf] += run[:place % fanout] + run[place % fanout + 1:]
            at[leaf] = place // fanout
        nodes = [sha(*run) for run in runs]
    return nodes[0], siblings


def plain(rows, fanout):
    groups = {}
    for doc, name, digest in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(name, []).append((doc, digest))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = [plain_tree([d for _, d in groups[n]], fanout) for n in names]
    root, outer = plain_tree([t[0] for t in trees], fanout)
    return sorted((str(doc), digest, tree[0], root, sha(*inner, *above)) for name, tree, above in zip(names, trees, outer)
                  for (doc, digest), inner in zip(groups[name], tree[1]))


@pytest.mark.parametrize("fanout", [2, 3])
def test_equals_a_tree_hashed_node_by_node(spark, fanout):
    rng = random.Random(4)
    names = [None, "", "a", "B", "é", "z", "\U0001f600", "\uffee", "one"]
    rows = [(i, rng.choice(names[:-1]), sha(str(i))) for i in rng.sample(range(10_000), 300)]
    rows += [(i, "hot", sha(str(i))) for i in range(10_000, 10_900)] + [
        (5, "one", sha("x")), (None, "hot", sha("y")), (None, "hot", sha("w")), (10_000, "hot", sha("10000"))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, digest string").repartition(7)
    found = manifest(docs, fanout=fanout).withColumn("again", folded(F.col("leaf"), F.col("path"))).withColumn("proof", path_digest(F.col("path")))
    found = found.collect()
    assert sorted((str(r.doc), r.leaf, r.subroot, r.root, r.proof) for r in found) == plain(rows, fanout)
    assert all(r.again == r.root for r in found)


def test_record_digests(spark):
    rows = [(1, "é\n", None), (None, "", "x")]
    found = spark.createDataFrame(rows, "a long, b string, c string").select(record_digest("a", "b", "c").alias("d")).collect()
    assert [r.d for r in found] == [sha("1:1", "3:é\n", "-"), sha("-", "0:", "1:x")]


def test_one_row_clashing_columns_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", sha("1"), "r", 9)], "doc_id long, source string, digest string, root string, place int")
    row = manifest(docs).first()
    assert row.root == row.subroot == row.leaf == sha("1") and row.path == [] and (row.carried.root, row.carried.place) == ("r", 9)
    assert manifest(docs.limit(0)).count() == 0
