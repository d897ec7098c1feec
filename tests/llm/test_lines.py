"""Shared lines against a plain version."""

import random
from collections import defaultdict

from pricewise.llm.lines import drop_shared_lines

LOWER = {i: i + 32 for i in range(65, 91)}


def plain(rows):
    def key(line):
        return line.strip(" \t\n\v\f\r").translate(LOWER)

    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(doc)
    out = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 3 or max(holders[key(x)]) == doc]
        out[doc] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_equals_a_plain_version(spark):
    rng = random.Random(5)
    pool = ["a line that is long enough %d" % i for i in range(12)] + [
        "short", "", "  ÉCOLE ça va très bien merci  ", "école ça va très bien merci", "twenty code points!!",
        "nineteen points !!!", " a line that is long enough 1"]
    rows = [(i, "\n".join(
        (x.upper() if rng.random() < .3 else x) + rng.choice(["", "\t", " \r"]) for x in rng.choices(pool, k=rng.randint(0, 9))))
        for i in range(60)] + [(60, None), (61, ""), (62, "\n\n"), (63, "\n".join(pool * 300))]
    found = drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.text or "", r.n_lines, r.n_dropped) for r in found.collect()} == plain(rows)


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    line = "this line is held by many documents"
    rows = [(7, line, 1, "x"), (7, line, 2, "y"), (3, line, 3, "z"), (None, line + "\nown", 4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines long, key string")
    found = sorted(((r.doc_id or 0, r.text, r.n_lines, r.n_dropped, r.key or "") for r in drop_shared_lines(docs).collect()))
    assert found == [(0, "own", 2, 1, ""), (3, "", 1, 1, "z"), (7, line, 1, 0, "x"), (7, line, 1, 0, "y")]


def test_an_empty_table(spark):
    assert drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_hot_line_is_split_over_tasks(spark, splits_hot_keys):
    docs = spark.range(200_000, numPartitions=8).selectExpr(
        "id as doc_id", "if(id % 10 < 8, 'the line that most of them share', concat('a line of eight documents: ', id % 7000)) as text")
    assert splits_hot_keys(drop_shared_lines(docs))
