"""Turns conversations into training examples, one per reply.

Every assistant turn becomes an example of its own: all turns before it are
context, and only its text is trained on. A template marks the turns. Control
strings that occur inside texts are escaped, so nothing a user writes can end
a turn, and reading an example back gives the exact texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """The marks around a turn, and other strings with a meaning to a model.

    A turn reads ``start`` role ``middle`` text ``end``. Inside roles and
    texts a backslash goes after the first character of each control string;
    one already written that way gets one more, so escaping can be undone.
    """

    start: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    others: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        firsts = {c[:1] for c in self.controls}
        if "" in firsts or any(c in control[1:] or "\\" in control for control in self.controls for c in firsts):
            raise ValueError("control strings must not be empty, hold a backslash or repeat a first character")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.start, self.middle, self.end, *self.others)

    def _first_characters(self, backslashes: str) -> str:
        return "|".join(f"{re.escape(c[0])}(?={backslashes}{re.escape(c[1:])})" for c in self.controls)

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, f"({self._first_characters(r'\\*')})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"({self._first_characters(r'\\+')})\\", "$1")


def expand_replies(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One example per assistant turn, with all turns before it as context.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. A
    conversation's rows are ordered by turn (null last), then role and text; a
    repeated row is a turn of its own, and a null role or text counts as empty.
    A conversation that doesn't end in a reply gives one more example, all of
    it context, so that no turn is lost.

    Returns conv_id, example (from 0), last (whether it holds the whole
    conversation), text, and the trained part of text: trained_from (from 0)
    and trained_chars, 0 where nothing is trained on. An example is one row,
    so a conversation has to fit into one.
    """
    def empty(name: str) -> Column:
        return F.coalesce(name, F.lit("")).alias(name)

    conversations = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("turn").isNull().alias("unplaced"), "turn", empty("role"), empty("text")))).alias("turns"))
    marked = conversations.select("conv_id", F.transform("turns", lambda t: F.struct(
        (t["role"] == "assistant").alias("reply"), template.escape(t["text"]).alias("text"),
        F.concat(F.lit(template.start), template.escape(t["role"]), F.lit(template.middle)).alias("head"))).alias("turns"))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (
        (i == F.size("turns")) | F.element_at("turns", i)["reply"]))
    examples = marked.select("conv_id", "turns", F.posexplode(ends).alias("example", "end"))
    target = F.element_at("turns", F.col("end"))
    text = F.array_join(F.transform(F.slice("turns", 1, F.col("end")), lambda t: F.concat(
        t["head"], t["text"], F.lit(template.end))), "")
    trained = F.when(target["reply"], F.length(target["text"])).otherwise(0)
    return (examples.select("conv_id", "example", (F.col("end") == F.size("turns")).alias("last"),
                            text.alias("text"), trained.alias("trained_chars"))
            .select("conv_id", "example", "last", "text",
                    (F.length("text") - len(template.end) - F.col("trained_chars")).alias("trained_from"),
                    "trained_chars"))


def read_conversations(examples: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """The conversations that examples were made from, read back from their texts.

    Returns conv_id, turns (role and text of each), trained (all text under the
    loss mask, joined in order) and formatted_chars (the length of all examples).
    """
    trained = template.unescape(F.substring("text", F.col("trained_from") + 1, F.col("trained_chars")))
    whole = (examples.withColumn("trained", trained).groupBy("conv_id")
             .agg(F.max(F.when(F.col("last"), F.col("text"))).alias("text"),
                  F.array_sort(F.collect_list(F.struct("example", "trained"))).alias("parts"),
                  F.sum(F.length("text")).alias("formatted_chars")))

    def turn(marked: Column) -> Column:
        cut = F.split(marked, re.escape(template.middle))
        return F.struct(template.unescape(cut[0]).alias("role"), template.unescape(
            F.left(cut[1], F.length(cut[1]) - len(template.end))).alias("text"))

    marked = F.slice(F.split("text", re.escape(template.start)), 2, F.length("text"))
    return whole.select("conv_id", F.transform(marked, turn).alias("turns"),
                        F.array_join("parts.trained", "").alias("trained"), "formatted_chars")
