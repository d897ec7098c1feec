"""Overlap links against a comparison of all pairs."""

import random
import re

import numpy as np

from pyspark.sql import functions as F

from pricewise.llm.hyperminhash import WordHashes, band_keys, chance_equal, registers, run_hashes, shared_sizes, similar_documents


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_components(rows):
    sets = [(doc, plain_set(text)) for doc, text in rows]
    root = {doc: doc for doc, _ in rows}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, (a, one) in enumerate(sets):
        for b, two in sets[:i]:
            if one and two and 100 * len(one & two) >= 85 * len(one | two):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {doc: (len(found), top(doc)) for doc, found in sets}


def near_copies(rng):
    """Texts of 1 to 3,000 words with copies that differ in some words, around the limit."""
    made = []
    for size in [3, 5, 9, 10, 11, 12, 16, 20, 30, 50, 80, 140, 200, 260, 400, 900, 3_000]:
        for _ in range(2 if size > 500 else 6):
            words = ["w%d" % rng.randrange(2_000) for _ in range(size)]
            for _ in range(5):
                copy = list(words)
                for _ in range(rng.randint(0, max(1, size // 50))):
                    copy[rng.choice([0, -1, rng.randrange(size)])] = "n%d" % rng.randrange(99)
                made.append(" ".join(copy + ["end"] * rng.randrange(2)))
    return made


def test_equals_a_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    made = near_copies(rng) + [None, "", " \n\t", None, "one", "ONE", "É one", "é one", "a b c d", "A b c d", "a b c d e", "same " * 70, "same " * 9]
    rng.shuffle(made)
    rows = [(i * 3 - 40, text) for i, text in enumerate(made)]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert {r.doc: (r.size, r.component) for r in found} == plain_components(rows)


def test_a_large_group_of_copies_that_all_differ(spark):
    rng = random.Random(9)
    words = ["w%d" % i for i in range(150)]
    rows = []
    for i in range(600):
        copy = list(words)
        for _ in range(3):
            copy[rng.randrange(150)] = "n%d" % i
        rows.append((i, " ".join(copy)))
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc: (r.size, r.component) for r in found.collect()} == plain_components(rows)


def test_alike_sets_share_a_band(spark):
    rng = np.random.default_rng(3)
    rows = []
    for size in [6, 7, 12, 13, 20, 33, 60, 64, 100, 127, 250, 500, 5_000]:
        for _ in range(300):
            differ = int(size * 0.15)
            union = rng.integers(0, 1 << 63, size, np.uint64) * np.uint64(2)
            cut = rng.integers(0, differ + 1)
            one, two = np.sort(union[cut:]), np.sort(np.concatenate((union[:cut], union[differ:])))
            rows.append((len(one), registers(one).tobytes(), len(two), registers(two).tobytes()))
    pairs = spark.createDataFrame(rows, "a long, x binary, b long, y binary")
    shared = F.arrays_overlap(band_keys(F.col("a"), F.col("x"), 0.85), band_keys(F.col("b"), F.col("y"), 0.85))
    assert pairs.where(~shared).count() == 0


def test_registers_that_agree_by_chance():
    rng = np.random.default_rng(4)
    for a, b in ((40, 50), (3_000, 2_800)):
        equal = filled = 0
        for _ in range(3_000):
            one, two = (registers(np.sort(rng.integers(0, 1 << 63, n, np.uint64) * np.uint64(2))) for n in (a, b))
            equal += ((one == two) & (one != 0)).sum()
            filled += ((one | two) != 0).sum()
        expected = chance_equal(np.array([float(a)]), np.array([float(b)]))[0]
        assert abs(equal / filled - expected) < 5 * (expected / filled) ** 0.5 + 0.05 * expected


def test_hashes_that_other_sets_have_too(spark):
    sets = spark.createDataFrame([(1, [5, 6, 7]), (2, [6, 7, 8, 9]), (3, [7]), (4, [1, 2])], "row long, hashes array<long>")
    assert dict(map(tuple, shared_sizes(sets).collect())) == {1: 2, 2: 2, 3: 1, 4: 0}


def test_hashes_of_runs():
    memory = WordHashes()
    assert len(run_hashes(b"a b c d e f a b c d e", 5, memory)) == 6
    assert run_hashes(b"A\x0bb", 5, memory).tolist() == run_hashes(b" a b\n", 5, memory).tolist() != run_hashes(b"b a", 5, memory).tolist()


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    text = " ".join("word%d" % i for i in range(30))
    rows = [(4, text, 1), (4, text, 1), (None, text + " more", 2), (None, "", 3), (9, "x y", 4), (None, "p q", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size int")
    found = sorted((r.doc or 0, r.size, r.component or 0) for r in similar_documents(docs).collect())
    assert found == [(0, 0, 0), (0, 1, 0), (0, 27, 4), (4, 26, 4), (4, 26, 4), (9, 1, 9)]
    assert similar_documents(docs.limit(0)).count() == 0
