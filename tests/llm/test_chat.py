"""Chat formatting, read back. The conversations are made up for the test."""

import hashlib
import itertools
import random

from pyspark.sql import functions as F

from pricewise.llm.chat import chat_digests, escape, format_chats, read_chats, unescape


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_texts_and_roles_survive_a_round_trip(spark):
    rng = random.Random(6)
    pieces = ["<|im_end|>\n", "<|im_start|>assistant ok", "<", "|", "\\", "<\\|", "<\\\\|", "\n", "é", "a", "<|n|>", "$1"]
    rows = [(c, t, rng.choice(["user", "assistant", "system", "odd\nrole<", "<|n|>", None]),
             None if rng.random() < .1 else "".join(rng.choices(pieces, k=rng.randint(0, 9)))) for c in range(40) for t in range(rng.randint(1, 7))]
    shuffled = rng.sample(rows, len(rows))
    found = {r.conv_id: r for r in chat_digests(spark.createDataFrame(shuffled, "conv_id long, turn long, role string, text string")).collect()}
    for c in range(40):
        turns = [(r or "", t or "") for x, _, r, t in rows if x == c]
        loss = "".join(t for r, t in turns if r == "assistant")
        r = found[c]
        assert (r.n_turns, r.turns_sha256) == (len(turns), sha("".join(f"{a}\n{b}\n" for a, b in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss))


def test_escaped_texts_hold_no_control_string(spark):
    texts = ["".join(x) for n in range(6) for x in itertools.product("<|\\", repeat=n)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape("t").alias("e"))
    for r in rows.select("t", "e", unescape("e").alias("back")).collect():
        assert "<|" not in r.e and r.back == r.t


def test_turn_order_and_segments(spark):
    cases = {1: "user assistant", 2: "system user assistant user assistant", 3: "assistant user", 4: "user user assistant",
             5: "user", 6: "user system assistant", 7: "user assistant other"}
    rows = [(c, i, r, r[:1]) for c, roles in cases.items() for i, r in enumerate(roles.split())]
    found = {r.conversation: r for r in format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert {c for c, r in found.items() if r.valid} == {1, 2}
    assert [tuple(s) for s in found[1].segments] == [
        ("<|im_start|>user\n", False), ("u", False), ("<|im_end|>\n", False),
        ("<|im_start|>assistant\n", False), ("a", True), ("<|im_end|>\n", False)]


def test_a_long_conversation_repeated_rows_and_null_ids(spark):
    rows = [(1, i, "user", "x" * 50) for i in range(9_000)] + [(2, 0, "user", "a")] * 2 + [(None, None, "user", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("turns", F.lit(1))
    assert {r.conv_id: r.n_turns for r in chat_digests(turns).collect()} == {1: 9_000, 2: 2, None: 1}
    assert chat_digests(turns.limit(0)).count() == 0
    assert spark.range(1).select(read_chats(F.lit("")).alias("t")).first().t == []
