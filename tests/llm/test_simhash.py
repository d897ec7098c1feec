"""Fingerprints, links and components against plain versions."""

import random
import re

import numpy as np
import xxhash

from pricewise.llm.components import component_roots
from pricewise.llm.simhash import keep_one_of_each, linked, near_duplicates, text_fingerprint


def plain_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_roots(nodes, links):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


def near(codes):
    codes = sorted(codes)
    return [(a, b) for i, a in enumerate(codes) for b in codes[i + 1:] if (a ^ b).bit_count() <= 2]


def test_fingerprints():
    rng = random.Random(1)
    for text in [None, "", "One", "one two", "A b C", "Éa b\x0bc d\xa0e", " ".join(rng.choices("abcdefgh", k=70_000))]:
        assert text_fingerprint((text or "").encode(), 3) == plain_print(text)


def test_the_index_joins_what_a_full_comparison_joins():
    rng = random.Random(2)
    for size, free in ((1, 8), (9, 4), (600, 64), (700, 12), (900, 16)):
        base = rng.getrandbits(64)
        codes = list({base ^ sum(rng.getrandbits(1) << (b * 64 // free) for b in range(free)) for _ in range(size)})
        a, b = linked(np.zeros(len(codes), np.int64), np.array(codes, np.uint64), 2)
        assert len(a) < len(codes)
        assert plain_roots(codes, [(codes[i], codes[j]) for i, j in zip(a, b)]) == plain_roots(codes, near(codes))


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 150)] + [(7, 7), (201, 200), (200, 201)]
    found = {r.node: r.root for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    groups = {}
    for node, root in found.items():
        groups.setdefault(root, set()).add(node)
    assert sorted(map(sorted, groups.values())) == [list(range(61)), list(range(100, 150)), [200, 201]]


def rows():
    rng = random.Random(3)
    made = []
    for group in range(12):
        words = rng.choices(["w%d" % i for i in range(500)], k=300)
        for _ in range(8):
            copy = list(words)
            copy[rng.randrange(300)] = "other"
            made.append(" ".join(copy))
    made += [None, "", " \n", "one", "ONE", "two words"]
    rng.shuffle(made)
    return [(i * 3, t) for i, t in enumerate(made)]


def test_components_of_documents(spark):
    data = rows()
    prints = {i: plain_print(t) for i, t in data}
    first = {}
    for i in sorted(prints):
        first.setdefault(prints[i], i)
    roots = plain_roots(first.values(), [sorted((first[a], first[b])) for a, b in near(first)])
    found = near_duplicates(spark.createDataFrame(data, "doc_id long, text string")).collect()
    assert {r.doc: (r.fingerprint % 2**64, r.component) for r in found} == {
        i: (p, roots[first[p]]) for i, p in prints.items()}


def test_one_row_of_each_group_stays(spark):
    data = [(5, "the same text here", "a"), (5, "the same text here", "a"), (2, "the same text here", "b"),
            (2, "the same text here", "b"), (9, "something else entirely", "c"), (None, "without an id at all", "d"),
            (None, "another one without an id", "e")]
    docs = spark.createDataFrame(data, "doc_id long, text string, body string")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.body for r in kept.collect()) == ["b", "c", "d", "e"]
    assert keep_one_of_each(docs.limit(0)).count() == 0
