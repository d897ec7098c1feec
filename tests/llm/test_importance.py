"""Held-out accuracy of the weights, and the exact size of the sample."""

import random

from pricewise.llm.importance import Resampling, nth_largest, resample

RNG = random.Random(9)
GOOD = ["".join(RNG.choices("abcdefghijk", k=RNG.randint(2, 8))) for _ in range(400)]


def text(good):
    return " ".join(w if good else w + RNG.choice(["##", "&&"]) for w in RNG.choices(GOOD, k=RNG.randint(20, 400)))


def test_bad_texts_that_were_never_labelled_are_left_out(spark):
    rows = [(i, text(i % 5 > 0)) for i in range(1_000)] + [(2_000, None), (2_001, ""), (None, text(True)), (7, rows_7 := text(True)), (7, rows_7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as kept", "2 as good")
    labels = spark.createDataFrame([(i,) for i in range(200) if i % 5] + [(None,)], "doc_id long")
    found = resample(docs, labels, Resampling(share=0.8)).collect()
    assert len(found) == len(rows) and sum(r.kept for r in found) == round(0.8 * len(rows))
    held_out = [r for r in found if r.doc is not None and 200 <= r.doc < 1_000]
    right = sum(r.kept == (r.doc % 5 > 0) for r in held_out) / len(held_out)
    assert right > 0.97
    assert resample(docs.limit(0), labels).count() == 0
    assert {r.log_weight for r in resample(docs, labels.limit(0)).collect()} == {0.0}


def test_nth_largest(spark):
    values = [RNG.getrandbits(62) >> RNG.choice([0, 20, 50, 61]) for _ in range(500)]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    for n in (1, 7, 499, 500):
        assert nth_largest(rows, "v", n) == sorted(values, reverse=True)[n - 1]
