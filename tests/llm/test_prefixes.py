"""Prefix trees against a plain count of all prefixes."""

import hashlib
import random

import pytest

from pricewise.llm.prefixes import middle_first, prefix_tree


def plain(talks):
    """{conversation: [(role, text), ...]} to one row a prefix."""
    members = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    totals = {}
    for prefix in sorted(members, key=len, reverse=True):
        children = [p for p in totals if len(p) == len(prefix) + 1 and p[:-1] == prefix]
        own = (len(members[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        totals[prefix] = (len(children), sum(totals[p][1] for p in children) or 1, own + sum(totals[p][2] for p in children))
    return sorted((min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs), *totals[prefix],
                   hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(prefix)).encode()).hexdigest())
                  for prefix, convs in members.items())


def found(*args, **options):
    return sorted(tuple(r) for r in prefix_tree(*args, **options).collect())


def test_the_middle_comes_first():
    assert list(middle_first(7)) == [3, 1, 5, 0, 2, 4, 6] and list(middle_first(0)) == []


@pytest.mark.parametrize("ranges", [None, 7, 90])
def test_equals_a_plain_count(spark, ranges):
    # Made-up turns.
    rng = random.Random(6)
    said = [("user", "é"), ("user", "b"), ("assistant", "b"), ("", "long text"), ("user", "")]
    talks = {c * 3 - 50: [rng.choice(said) for _ in range(rng.choice([0, 1, 2, 3, 4, 9]))] for c in range(150)}
    talks |= {c: said[:3] for c in range(1000, 1150)} | {2000: [said[0]] * 300, 2001: [said[0]] * 299 + [said[1]], 2002: []}
    rows = [(c, n, role or None, text or None) for c, turns in talks.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    assert found(turns, ids, ranges=ranges) == plain(talks)


def test_odd_rows(spark):
    # Made-up turns: no number, equal numbers, equal rows, no conversation.
    rows = [(1, None, "user", "a", 7), (1, 0, "user", "b", 7), (2, 5, "user", "a", 7), (2, 5, "user", "a", 7), (None, 0, "user", "x", 7)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, number int")
    assert found(turns) == plain({1: [("user", "a"), ("user", "b")], 2: [("user", "a"), ("user", "a")]})
    assert found(turns.limit(0)) == []
