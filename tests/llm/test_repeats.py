"""Repeated byte strings against a plain count of all of them."""

import random
from collections import Counter

from pricewise.llm.repeats import _ranges, drop_repeats


def plain(texts, length):
    bodies = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + length] for b in bodies for i in range(len(b) - length + 1))
    out = []
    for b in bodies:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        out.append((len(b), sum(gone), bytes(x for x, g in zip(b, gone) if not g), bytes(gone).replace(b"\0", b" ").split().__len__()))
    return out


def prose(rng, n):
    return "".join(rng.choices("abcdefghijkl é\n", k=n))


def test_equals_a_plain_count(spark):
    rng = random.Random(12)
    passages = [prose(rng, n) for n in (38, 39, 40, 41, 60, 90, 300, 700)]
    texts = []
    for _ in range(150):
        parts = [rng.choice(passages) if rng.random() < .5 else prose(rng, rng.randint(0, 200)) for _ in range(rng.randint(0, 6))]
        text = "".join(parts)
        if text and rng.random() < .5:
            at = rng.randrange(len(text))
            text = text[:at] + "#" + text[at + 1:]
        texts.append(text)
    texts += ["a" * 39, "ab" * 300, "b" * 41, "xyz" * 20, None, "", texts[0], texts[1], texts[1]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, body string")
    found = {r.doc: (r.n_bytes, sum(s.end - s.start for s in r.removed), bytes(r.kept), len(r.removed))
             for r in drop_repeats(docs, length=40).collect()}
    assert [found[i] for i in range(len(texts))] == plain(texts, 40)


def test_long_texts_equal_rows_and_null_ids(spark):
    rng = random.Random(13)
    shared, own = prose(rng, 1_000).replace("é", "e"), prose(rng, 400_000)
    rows = [(1, own + shared), (2, shared[:399] + "!" + prose(rng, 500)), (3, "@" + shared[100:600]), (None, prose(rng, 900)),
            (5, "equal rows " * 60), (5, "equal rows " * 60)]
    found = drop_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = {r.doc: bytes(r.kept).decode(errors="replace") for r in found}
    assert len(found) == 6 and kept[5] == "" and kept[3] == "@" and kept[None] == rows[3][1] and kept[2] == rows[1][1]
    # Bytes 100 to 600 of the passage stand in document 3 too.
    assert kept[1] == own + shared[:100] + shared[600:]


def test_an_empty_table(spark):
    assert drop_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_hot_passage_is_split_over_tasks(spark, splits_hot_keys):
    units = spark.range(200_000, numPartitions=8).selectExpr(
        "id as doc", "xxhash64(id) as body", "if(id % 10 < 8, 0, id % 9000) as piece", "id % 2 as unit", "0L as first", "id % 9 as last")
    assert splits_hot_keys(_ranges(units))
