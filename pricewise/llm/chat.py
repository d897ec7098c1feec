r"""Chat formatting from a declarative template.

Conversations become text segments, each of which either counts for the loss
or doesn't. Control strings inside texts are escaped: a `<`, any backslashes
and a `|` get one more backslash, so no text can hold `<|`, and taking one
backslash away restores it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Marks around a turn, the roles that count for the loss, and the turn order.

    A turn is written as start, role, line feed, text, end. Marks begin with
    `<|`. `follows` is the state machine: the state is the last role ("" at the
    start) and gives the roles that may come next; a conversation is valid if
    all its turns may, and its last role is in `last`.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    line_feed: str = "<|n|>"
    loss: tuple[str, ...] = ("assistant",)
    last: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


def escape(text: Column) -> Column:
    """The text without any `<|`."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """What `escape` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def valid_order(roles: Column, template: Template) -> Column:
    """Whether the state machine accepts an array of roles."""
    steps = [F.lit(x) for state, after in template.follows.items() for role in after for x in (f"{state}\n{role}", role)]
    state = F.aggregate(roles, F.lit(""), lambda state, role: F.coalesce(
        F.try_element_at(F.create_map(*steps), F.concat(state, F.lit("\n"), role)), F.lit("\n")))
    return state.isin(*template.last)


def format_chats(turns: DataFrame, template: Template = Template(), conversation: str = "conv_id",
                 turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conversation, valid, segments) with segments an array of (text, loss).

    Turns are put in the order of `turn`, null first; equal ones by role, then
    text. Null texts and roles are empty. Invalid conversations are formatted
    too; `valid` lets the caller drop them. Equal rows are turns of their own.
    A null conversation id is a conversation like any other.
    """
    said = F.coalesce(F.col(text), F.lit(""))
    speaker = F.coalesce(F.col(role), F.lit(""))
    head = F.concat(F.lit(template.start), F.replace(escape(speaker), F.lit("\n"), F.lit(template.line_feed)), F.lit("\n"))
    segments = F.array(*[F.struct(content.alias("text"), loss.alias("loss")) for content, loss in (
        (head, F.lit(False)), (escape(said), speaker.isin(*template.loss)), (F.lit(template.end), F.lit(False)))])
    ordered = F.sort_array(F.collect_list(F.struct(
        F.col(turn).alias("turn"), speaker.alias("role"), segments.alias("segments"))))
    return (turns.groupBy(F.col(conversation).alias("conversation")).agg(ordered.alias("turns"))
            .select("conversation", valid_order(F.col("turns.role"), template).alias("valid"),
                    F.flatten("turns.segments").alias("segments")))


def read_chats(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring_index(F.substr(part, F.char_length(role) + 2), template.end, 1)
        return F.struct(unescape(F.replace(role, F.lit(template.line_feed), F.lit("\n"))).alias("role"),
                        unescape(text).alias("text"))

    parts = F.split(formatted, re.escape(template.start))
    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def chat_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """What each formatted conversation holds, read back from the output.

    The turns come from the joined text, the loss text from the segments that
    count for the loss.
    """
    done = format_chats(turns, template).select(
        "conversation", "valid", F.array_join("segments.text", "").alias("formatted"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("loss"))
    read = done.withColumn("turns", read_chats(F.col("formatted"), template))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("conversation").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"), F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), F.char_length("formatted").cast("long").alias("formatted_chars"), "valid")
