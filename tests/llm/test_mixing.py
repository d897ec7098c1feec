"""Targets by repeated resharing, and mixes that meet them."""

import random

import pytest

from pricewise.llm.mixing import mix, repeating_weights


def plain_targets(sizes, share=1.5, limit=2):
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, free, left = dict.fromkeys(names, 0.0), set(names), share * sum(sizes.values())
    while free and left > 1e-9:
        total, given = sum(weight[s] for s in free), left
        left = 0.0
        for s in list(free):
            target[s] += given * weight[s] / total
            if target[s] >= limit * sizes[s]:
                left += target[s] - limit * sizes[s]
                target[s] = limit * sizes[s]
                free.remove(s)
    return target


def rows(seed, sources):
    rng = random.Random(seed)
    return [(i, "word " * int(rng.lognormvariate(3, 1.5)), rng.choice(sources)) for i in range(1_500)]


@pytest.mark.parametrize("sources", [["a", "b", "c", "d", "É", None], ["a"] * 9 + ["b", "c"], ["only"]])
def test_a_mix_meets_its_targets(spark, sources):
    data = rows(len(sources), sources) + [(9_000, None, "a"), (9_001, "", "empty"), (9_001, "", "empty"),
                                          (None, "three words here", "a"), (9_002, "long " * 30_000, "b")]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string")
    found = mix(docs, repeating_weights()).collect()
    assert len(found) == len(data)
    sizes, taken, largest = {}, {}, {}
    for r in found:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        largest[r.source] = max(largest.get(r.source, 0), r.size)
        assert 0 <= r.copies <= 2
    wanted = plain_targets(sizes)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(wanted[r.source], rel=1e-9)
    for source, target in wanted.items():
        # Whole copies of a document that outweighs the rest of its source can't come nearer.
        alone = largest[source] > sizes[source] / 2
        assert taken[source] == pytest.approx(target, rel=0.002, abs=largest[source] / 2 if alone else 3)


def test_reruns_and_other_orders_agree(spark):
    docs = spark.createDataFrame(rows(4, ["a", "b", "c"]), "doc_id long, text string, source string")
    once = {(r.doc, r.copies) for r in mix(docs, repeating_weights()).collect()}
    again = {(r.doc, r.copies) for r in mix(docs.repartition(5, "text"), repeating_weights()).collect()}
    assert once == again


def test_an_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 7, 8)], "doc_id long, text string, source string, size long, n long")
    assert [r.copies for r in mix(docs, repeating_weights()).collect()] in ([1], [2])
    assert mix(docs.limit(0), repeating_weights()).count() == 0
