"""Leaked benchmark passages, whole and with replaced words."""

import itertools
import random

from pricewise.llm.decontamination import Overlap, drop_contaminated, leaked_passages

RNG = random.Random(11)
WORDS = ["".join(RNG.choices("abcdefghijklmnop", k=RNG.randint(2, 9))) for _ in range(3_000)]


def words(n):
    return RNG.choices(WORDS, k=n)


ITEMS = [(i, words(RNG.randint(14, 60))) for i in range(40)]


def leak(change=lambda w: w, item=None):
    item = item or RNG.choice(ITEMS)
    return item[0], words(RNG.randint(0, 900)) + change(list(item[1])) + words(RNG.randint(0, 900))


def every_fifth(w):
    return ["other" if i % 5 == 4 else x for i, x in enumerate(w)]


def any_fifth(w):
    changed = RNG.sample(range(len(w)), len(w) // 5)
    return ["other" if i in changed else x for i, x in enumerate(w)]


def shouted(w):
    return [x.upper() + "!!" for x in w]


def tables(spark, made):
    docs = [(i, " ".join(text)) for i, (_, text) in enumerate(made)] + [(900, None), (901, ""), (902, "| # |")]
    return (spark.createDataFrame(docs, "doc_id long, text string"),
            spark.createDataFrame([(i, " ".join(w)) for i, w in ITEMS] + [(500, None), (501, "too short")], "item_id long, text string"))


def test_a_seed_fits_between_replaced_words_wherever_they_stand():
    rule = Overlap()
    for n in range(rule.min_words, 2 * rule.min_words):
        fits = [{at + k for k, kept in enumerate(seed) if kept == "1"} for seed in rule.seeds for at in range(n - len(seed) + 1)]
        for changed in itertools.combinations(range(n), n // 5):
            assert any(fit.isdisjoint(changed) for fit in fits), (n, changed)


def test_words_replaced_at_random_places(spark):
    short = [(i, words(15)) for i in range(200)]
    docs = spark.createDataFrame([(i, " ".join(words(40) + any_fifth(w) + words(40))) for i, w in short], "doc_id long, text string")
    items = spark.createDataFrame([(i, " ".join(w)) for i, w in short], "item_id long, text string")
    # Words replaced at an end leave a shorter overlap, which counts too.
    assert {(r.doc, r.item) for r in leaked_passages(docs, items).collect()} == {(i, i) for i, _ in short}


def test_leaks_are_found_and_clean_documents_are_not(spark):
    made = [leak() for _ in range(30)] + [leak(every_fifth) for _ in range(30)] + [leak(shouted) for _ in range(10)]
    clean = [(None, words(500)) for _ in range(50)]
    # Six words in a row are shared by chance, not leaked.
    clean += [(None, words(100) + RNG.choice(ITEMS)[1][3:9] + words(100)) for _ in range(20)]
    docs, items = tables(spark, made + clean)
    found = leaked_passages(docs, items).collect()
    assert {(r.doc, r.item) for r in found} == {(i, item) for i, (item, _) in enumerate(made)}
    for r in found[:40]:
        assert r.equal_words >= 0.8 * r.words and r.words >= 10
    kept = {r.doc_id for r in drop_contaminated(docs, items).collect()}
    assert kept == set(range(len(made), len(made) + len(clean))) | {900, 901, 902}


def test_long_texts_repeated_rows_and_null_ids(spark):
    item = ITEMS[0]
    long = words(60_000) + item[1] + words(60_000) + item[1]
    rows = [(1, " ".join(long), 0), (1, " ".join(long), 0), (None, " ".join(item[1]), 1), (2, "clean text", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long")
    items = tables(spark, [])[1]
    assert sorted((r.doc or 0, r.item, r.words) for r in leaked_passages(docs, items).collect()) == [
        (0, 0, len(item[1])), (1, 0, len(item[1]))]
    assert [tuple(r) for r in drop_contaminated(docs, items).collect()] == [(2, "clean text", 2)]


def test_empty_tables(spark):
    docs, items = tables(spark, [leak()])
    assert leaked_passages(docs.limit(0), items).count() == 0
    assert leaked_passages(docs, items.limit(0)).count() == 0
    assert drop_contaminated(docs, items.limit(0)).count() == docs.count()
