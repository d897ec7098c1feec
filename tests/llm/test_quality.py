"""Word statistics against a plain count, and the compression bands."""

import random

from pricewise.llm.compression import Bands, quality, repeated_words


def plain_repeats(words):
    places = {}
    for i in range(len(words) - 4):
        places.setdefault(tuple(words[i:i + 5]), []).append(i)
    return len({i + k for at in places.values() if len(at) > 1 for i in at for k in range(5)})


def test_repeated_words_equal_a_plain_count():
    rng = random.Random(1)
    for size in (0, 4, 5, 6, 30, 400):
        for kinds in (1, 2, 30):
            words = [b"w%d" % rng.randrange(kinds) for _ in range(size)]
            assert repeated_words(words) == plain_repeats(words)


def test_many_distinct_words_do_not_overflow():
    words = [b"%d" % i for i in range(9_000)] + [b"%d" % i for i in range(7)]
    assert repeated_words(words) == plain_repeats(words) == 14


def test_measures_and_verdicts(spark):
    rng = random.Random(2)
    prose = " ".join("".join(rng.choices("etaoinshr", k=rng.randint(2, 8))) for _ in range(600))
    noise = " ".join("".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(40)) for _ in range(20))
    rows = [(1, None), (2, ""), (3, "a b\n\n#a | é\xa0b\na b\n \n"), (4, prose), (5, "word " * 5000),
            (6, noise), (7, prose), (8, " \n" * 50)]
    found = {r.doc_id: r.q for r in spark.createDataFrame(rows, "doc_id long, text string")
             .select("doc_id", quality("text").alias("q")).collect()}
    assert found[1] == found[2] and found[1].n_words == 0 and found[1].base_failed and not found[1].kept
    odd = found[3]
    assert (odd.n_words, odd.word_chars, odd.n_symbols, odd.n_dup_lines, odd.n_repeat_words) == (7, 10, 2, 1, 0)
    assert found[4].kept and found[4] == found[7] and not found[4].base_failed
    assert found[5].base_failed and found[5].ratio > 100
    assert not found[8].kept and found[8].n_dup_lines == 0


def test_bands_reject_repetition_and_noise_that_word_counts_miss(spark):
    rng = random.Random(3)
    noise = " ".join(chr(rng.randrange(0x4E00, 0x9FFF)) * 1 + "".join(
        chr(rng.randrange(33, 0x7FFF)) for _ in range(60)) for _ in range(60))
    phrases = " ".join(f"{i} the same old phrase" for i in range(2_000))
    found = [r.q for r in spark.createDataFrame([(noise,), (phrases,)], "text string")
             .select(quality("text", Bands(limits=((1_000, 1.9, 4.0),))).alias("q")).collect()]
    assert [(q.base_failed, q.kept) for q in found] == [(False, False), (False, False)]


def test_prose_does_not_hide_a_part_that_is_junk(spark):
    # Made-up prose; the junk stands for encoded files and stuck keys.
    rng = random.Random(6)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(900)]
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"

    def prose(n):
        return " ".join(rng.choices(words, k=n))[:n]

    rows = [(prose(4_200) + junk(3_800), False) for junk in (lambda n: "".join(rng.choices(letters, k=n)), lambda n: "a" * n)
            for _ in range(10)]
    rows += [(prose(20_000) + "".join(rng.choices(letters, k=16_000)), False) for _ in range(5)]
    rows += [(prose(n), True) for n in (3_000, 4_300, 8_000, 36_000) for _ in range(5)]
    found = spark.createDataFrame(rows, "text string, good boolean").select("good", quality("text")["kept"].alias("kept")).collect()
    assert all(r.kept == r.good for r in found)


def test_an_empty_table(spark):
    assert spark.createDataFrame([], "text string").select(quality("text")).count() == 0
