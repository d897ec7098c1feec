"""Spans of secrets against Python's regular expressions. All secrets are made up for the test."""

import hashlib
import itertools
import random
import re
import string
import time

from pyspark.sql import functions as F

from pricewise.llm.secrets import find_secrets, free_of, running, span_list

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def plain(text):
    out = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    out += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    out += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return ",".join(x[2] for x in sorted(out))


def test_known_forms(spark):
    rng = random.Random(4)
    pieces = ["password=hunter2hunter2", "TOKEN : 'abc", "token:secret:longvalue12", "api_key=\"", "apikey= 0123456789abcdef0123456789abcdef",
              "AKIA", "AKIAABCDEFGHIJKL", "AKIAAKIAABCDEFGHIJK", "é𝒳", "\n", " ", "deadbeef" * 4, "deadbeef" * 3, "secret", "=", "12345678"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(200)] + ["x " * 40_000 + pieces[0], ""]
    docs = spark.createDataFrame([*enumerate(texts), (900, None)], "doc_id long, text string")
    found = {r.doc: r.spans for r in find_secrets(docs).select("doc", span_list("known").alias("spans")).collect()}
    assert found == {i: plain(t) for i, t in enumerate(texts)} | {900: ""}


def test_random_strings_are_found_and_ordered_ones_are_not(spark):
    rng = random.Random(5)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = ["".join(rng.choices(letters, k=40)) + "7b" for _ in range(100)]
    plain = ["aaaaaaaaaaaaaaaaaaaaaaaa1", "the-annual-report-of-the-board-2023", "0123456789012345678901234567890a",
             "images/products/shoes/leather/brown/2019"] * 25
    docs = spark.createDataFrame([(i, f"see {t} here") for i, t in enumerate(keys + plain)], "doc_id long, text string")
    found = {r.doc: [(s.start, s.end) for s in r.random] for r in find_secrets(docs).collect()}
    assert sum(found[i] == [(4, 46)] for i in range(100)) >= 90
    assert not any(found[i] for i in range(100, 200))


def test_random_strings_of_every_alphabet(spark):
    rng = random.Random(7)
    lower, upper, digits = string.ascii_lowercase, string.ascii_uppercase, string.digits
    alphabets = [lower + digits, upper + digits, lower + "234567", upper + "234567", lower, upper, lower + upper, digits,
                 lower + upper + digits, lower + upper + digits + "+/"]
    rows = [(len(alphabets) * i + k, "".join(rng.choices(letters, k=size)))
            for i, size in enumerate((20, 40, 64, 100) * 25) for k, letters in enumerate(alphabets)]
    found = {r.doc for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.random or r.known}
    for k in range(len(alphabets)):
        assert sum(doc % len(alphabets) == k for doc in found) >= 90, alphabets[k]


def test_long_words_and_round_numbers_are_not_random(spark):
    words = ["donaudampfschifffahrtsgesellschaft", "geschwindigkeitsbegrenzung", "electroencephalograph", "counterrevolutionary",
             "uncharacteristically", "internationalization", "krankenversicherungskarte", "10000000000000000000000"]
    docs = spark.createDataFrame([*enumerate(words)], "doc_id long, text string")
    assert not [words[r.doc] for r in find_secrets(docs).collect() if r.random]


def test_an_empty_table(spark):
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_running_sums_and_free_spans(spark):
    rng = random.Random(3)
    rows = [([rng.randrange(9) for _ in range(n)],) for n in (0, 1, 2, 3, 7, 8, 100)]
    found = spark.createDataFrame(rows, "v array<int>").select("v", running(F.col("v"), lambda a, b: a + b, 0).alias("s")).collect()
    assert all(r.s == list(itertools.accumulate(r.v)) for r in found)
    for _ in range(5):
        cuts = sorted(rng.sample(range(300), 80))
        one = [(a, b) for a, b in zip(cuts, cuts[1:]) if rng.random() < .4]
        two = [(a, a + rng.randrange(1, 9)) for a in sorted(rng.sample(range(300), 20))]
        row = spark.createDataFrame([(one, two)], "a array<struct<start: int, end: int>>, b array<struct<start: int, end: int>>")
        free = row.select(free_of(F.col("a"), F.col("b")).alias("f")).first().f
        assert [(x.start, x.end) for x in free] == [(a, b) for a, b in one if not any(a < d and c < b for c, d in two)]


def test_time_grows_with_the_number_of_matches(spark):
    # Made-up checksums.
    def seconds(count):
        text = "\n".join(hashlib.sha256(str(i).encode()).hexdigest() for i in range(count))
        docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
        start = time.monotonic()
        row = find_secrets(docs).select(F.size("known").alias("n"), F.element_at("known", -1)["end"].alias("end"), F.size("random").alias("r")).first()
        assert tuple(row) == (count, len(text), 0)
        return time.monotonic() - start

    seconds(100)
    few, many = seconds(4_000), seconds(16_000)
    assert many < 6 * few
