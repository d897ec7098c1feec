r"""Secrets in texts: known forms, and strings that pass tests of randomness.

Long strings of letters and digits are held against the alphabet that they
seem to be written in. Four tests ask whether its characters are used evenly
(chi-squared), whether low and high ones change places as often as chance has
it (runs), whether neighbours are related (serial correlation), and whether
letters are preferred that are common in words. Keys and tokens pass; names,
paths, long words and round numbers don't.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.sources.store import cut_lineage

#: Known forms in the order in which spans at one place are listed: name, pattern, measured group, least length.
FORMS = (
    ("assign", r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: Alphabets by the pattern of the strings written in them; the first that fits counts.
ALPHABETS = (
    (r"^[0-9]+$", "0123456789"),
    (r"^[0-9a-f]+$", "0123456789abcdef"),
    (r"^[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^[a-z]+$", "abcdefghijklmnopqrstuvwxyz"),
    (r"^[A-Z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (r"^[a-z2-7]+$", "abcdefghijklmnopqrstuvwxyz234567"),
    (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"^[a-z0-9]+$", "abcdefghijklmnopqrstuvwxyz0123456789"),
    (r"^[A-Z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"),
    (r"^[A-Za-z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    (r"^[A-Za-z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"),
    (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
_FAR = 2**31 - 1
#: Letters from common to rare, over some European languages.
COMMON = "eainstrolduchmgpbfvkwzyqjx"


@dataclass(frozen=True)
class Randomness:
    """Strings of `least` characters or more are tested.

    Of the strings that are found not to be random, a share of `false_share`
    at most may be random after all. Strings are judged among those of about
    their length, since tests of short strings say less.
    """

    least: int = 20
    false_share: float = 0.05
    lengths: tuple[int, ...] = (24, 32, 48, 64, 128)


def running(values: Column, combine: Callable[[Column, Column], Column], neutral: int) -> Column:
    """Each integer of the array combined with all before it.

    Pass k combines those that lie 2**k apart, so the work grows with n * log(n), not with its square.
    """
    passes = F.filter(F.array(*[F.lit(1 << n) for n in range(31)]), lambda step: step < F.size(values))
    return F.aggregate(passes, values, lambda done, step: F.zip_with(done, F.concat(
        F.array_repeat(F.lit(neutral), step), F.slice(done, F.lit(1), F.size(done) - step)), combine))


def spans(text: Column, pattern: str, group: int, least: int) -> Column:
    """Array of (start, end, match) in code points, of the matches whose group is long enough."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(both: Column) -> Column:
        """End of each match: the lengths of all matches up to it and of what stands between them."""
        before = F.slice(both["between"], F.lit(1), F.size(both["found"]))
        lengths = F.zip_with(before, both["found"], lambda a, b: F.char_length(a) + F.char_length(b))
        ends = F.transform(F.array(lengths), lambda n: running(n, lambda a, b: a + b, 0))[0]
        return F.zip_with(both["found"], ends, lambda match, end: F.struct(
            (end - F.char_length(match)).alias("start"), end.alias("end"), match.alias("match")))

    both = F.transform(F.array(found), lambda f: F.when(F.size(f) > 0, placed(
        F.struct(f.alias("found"), F.split(text, pattern).alias("between")))))[0]
    return F.coalesce(F.filter(both, lambda s: F.char_length(F.regexp_extract(s["match"], pattern, group)) >= least), F.expr(
        "cast(array() as array<struct<start: int, end: int, match: string>>)"))


def free_of(found: Column, taken: Column) -> Column:
    """The spans (start, end) in `found` that overlap none in `taken`, by start."""
    def placed(x: Column, own: bool) -> Column:
        return F.struct(x["start"].alias("start"), x["end"].alias("end"), F.lit(own).alias("own"))

    def kept(both: Column) -> Column:
        """A span is free if those taken before it end, and those after it start, outside."""
        last_end = running(F.transform(both, lambda x: F.when(x["own"], F.lit(0)).otherwise(x["end"])), lambda a, b: F.greatest(a, b), 0)
        starts = F.transform(F.reverse(both), lambda x: F.when(x["own"], F.lit(_FAR)).otherwise(x["start"]))
        next_start = F.reverse(running(starts, lambda a, b: F.least(a, b), _FAR))
        return F.filter(F.arrays_zip(both.alias("span"), last_end.alias("before"), next_start.alias("after")), lambda x: (
            x["span"]["own"] & (x["before"] <= x["span"]["start"]) & (x["after"] >= x["span"]["end"])))

    both = F.sort_array(F.concat(F.transform(found, lambda x: placed(x, True)), F.transform(taken, lambda x: placed(x, False))))
    return F.transform(F.transform(F.array(both), kept)[0], lambda x: x["span"])


def tail(z: Column) -> Column:
    """Share of the normal distribution above z, by a logistic curve (off by 0.00015 at most)."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 0.07056 * z * z * z + 1.5976 * z)))


def not_random(string: Column) -> Column:
    """Probability that a random string looks as uneven or ordered as this one."""
    def with_alphabet(x: Column) -> Column:
        chosen = F.coalesce(*[F.when(x.rlike(pattern), F.lit(letters)) for pattern, letters in ALPHABETS[:-1]],
                            F.lit(ALPHABETS[-1][1]))
        return F.transform(F.array(F.struct(chosen.alias("letters"), F.split(F.translate(x, "-_", "+/"), "").alias("chars"))), coded)[0]

    def coded(x: Column) -> Column:
        codes = F.transform(x["chars"], lambda c: F.position(c, x["letters"]) - 1)
        return F.transform(F.array(F.struct(x["chars"].alias("chars"), codes.alias("codes"), F.char_length(x["letters"]).cast("double").alias("k"))), tested)[0]

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda done, v: done + v)

    def tested(x: Column) -> Column:
        codes, k, n = x["codes"], x["k"], F.size(x["codes"]).cast("double")
        squares = total(F.transform(F.array_distinct(codes), lambda c: F.pow(n - F.size(F.array_remove(codes, c)), F.lit(2.0))))
        chi = F.greatest(k / n * squares - n, F.lit(0.0))
        spread = 2 / (9 * (k - 1))
        uneven = (F.pow(chi / (k - 1), F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread)
        pairs = F.arrays_zip(F.slice(codes, F.lit(1), F.size(codes) - 1).alias("a"), F.slice(codes, F.lit(2), F.size(codes) - 1).alias("b"))
        high = total(F.transform(codes, lambda c: (c >= k / 2).cast("double")))
        changes = total(F.transform(pairs, lambda p: ((p["a"] >= k / 2) != (p["b"] >= k / 2)).cast("double")))
        expected = 2 * high * (n - high) / n
        runs = F.when(expected <= 1, F.lit(9.0)).otherwise(
            F.abs(changes - expected) / F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(1e-9))))
        middle, variance = (k - 1) / 2, (k * k - 1) / 12
        serial = F.abs(total(F.transform(pairs, lambda p: (p["a"] - middle) * (p["b"] - middle)))) / (variance * F.sqrt(n - 1))
        ranks = F.filter(F.transform(x["chars"], lambda c: F.position(F.lower(c), F.lit(COMMON))), lambda rank: rank > 0)
        # Alphabets of fewer letters hold the first ones only, which says nothing about words.
        wordy = F.when((k >= len(COMMON)) & (F.size(ranks) > 0), total(F.transform(ranks, lambda rank: (len(COMMON) + 1) / 2 - rank))
                       / F.sqrt(F.size(ranks) * (len(COMMON) ** 2 - 1) / 12)).otherwise(F.lit(0.0))
        return F.least(F.lit(1.0), 4 * F.least(tail(uneven), 2 * tail(runs), 2 * tail(serial), tail(F.greatest(wordy, F.lit(0.0)))))

    return F.transform(F.array(string), with_alphabet)[0]


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rule: Randomness = Randomness()) -> DataFrame:
    """(doc, known, random) for each row: arrays of (start, place, kind, end), by start.

    known holds the matches of FORMS, random the other strings that pass as
    random. Places count code points, the end is exclusive. Null and empty
    texts have none. Equal rows have equal results.
    """
    none = F.expr("cast(array() as array<struct<start: int, place: int, kind: string, end: int>>)")

    def listed(found: Column, place: int, kind: str) -> Column:
        return F.transform(found, lambda s: F.struct(
            s["start"].alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"), s["end"].alias("end")))

    content = F.coalesce(F.col(text), F.lit(""))
    known = F.concat(*[listed(spans(content, pattern, group, least), place, kind)
                       for place, (kind, pattern, group, least) in enumerate(FORMS)])
    strings = spans(content, f"[A-Za-z0-9+/_-]{{{rule.least},}}", 0, rule.least)
    tested = F.transform(strings, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"),
        sum(((F.char_length(s["match"]) >= n).cast("int") for n in rule.lengths), F.lit(0)).alias("length"),
        # In steps of a twentieth of a power of ten, rounded up.
        F.greatest(F.lit(-400), F.ceil(20 * F.log10(not_random(s["match"])))).cast("int").alias("chance")))
    scanned = cut_lineage(docs.select(F.col(doc_id).alias("doc"), F.sort_array(known).alias("known"), tested.alias("strings")))
    counts = scanned.select(F.explode("strings").alias("s")).groupBy("s.length", "s.chance").count()
    # Benjamini and Hochberg: the largest chance that is at most its rank's share of false_share.
    ranked = counts.selectExpr("length", "chance", "sum(count) over (partition by length order by chance) as rank",
                               "sum(count) over (partition by length) as total")
    limits = dict(ranked.where(F.pow(F.lit(10.0), F.col("chance") / 20) <= rule.false_share * F.col("rank") / F.col("total"))
                  .groupBy("length").agg(F.max("chance")).collect())
    limit = F.array(*[F.lit(limits.get(n, -401)) for n in range(len(rule.lengths) + 1)])
    random = free_of(F.filter("strings", lambda s: s["chance"] > F.element_at(limit, s["length"] + 1)), F.col("known"))
    return scanned.select("doc", F.coalesce("known", none).alias("known"), listed(random, len(FORMS), "random").alias("random"))


def span_list(found: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
