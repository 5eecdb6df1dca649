"""Chat conversations as training text with a loss mask, with DataFrame operations only.

A declarative template says how turns are marked, which role may follow which, and whose text is learned. A
finite-state machine over the roles checks the order of turns. Each conversation becomes a list of segments,
each with its loss flag; joined, they are the training text. Control strings inside roles and texts are
escaped, so a text can never open or close a turn, and the conversation can be read back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``before_role`` role ``before_text`` text ``after_text``.

    ``follows`` maps each role ("" at the start) to the roles that may come next. The text of the roles in
    ``learned`` counts for the loss. The three control strings must differ, and none may end as one begins.
    """

    before_role: str = "<|turn|>"
    before_text: str = "<|text|>"
    after_text: str = "<|end|>"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def _inside(self, backslashes: str, rest: str = "") -> str:
        """Matches backslashes after the first character of a control string whose remainder follows."""
        return "|".join(rf"(?<={re.escape(c[0])}){backslashes}(?={rest}{re.escape(c[1:])})"
                        for c in (self.before_role, self.before_text, self.after_text))

    def escape(self, text: Column) -> Column:
        """One more backslash after the first character of whatever is, or looks like an escaped, control string."""
        return F.regexp_replace(text, self._inside(r"\\*"), r"\\$0")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._inside(r"\\", r"\\*"), "")


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: conv_id, segments (text, loss), formatted, order_valid.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are ordered by number (null
    first), then role and text; repeated rows are repeated turns. A null role or text counts as empty. A
    conversation whose roles come in no allowed order is formatted as well, with order_valid false. A null
    conv_id is a conversation like any other.
    """
    filled = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    grouped = turns.select("conv_id", F.struct("turn", *filled).alias("one")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("one")).alias("turns"))

    def segments(turn: Column) -> Column:
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        opening = F.concat(F.lit(template.before_role), template.escape(turn["role"]), F.lit(template.before_text))
        return F.array(part(opening, F.lit(False)), part(template.escape(turn["text"]), turn["role"].isin(*template.learned)),
                       part(F.lit(template.after_text), F.lit(False)))

    allowed = F.array(*[F.array(F.lit(a), F.lit(b)) for a, following in template.follows.items() for b in following])
    move = lambda state, turn: F.when(F.array_contains(allowed, F.array(state, turn["role"])), turn["role"])
    return (
        grouped.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
                       F.aggregate("turns", F.lit(""), move).isNotNull().alias("order_valid"))
        .select("conv_id", "segments", F.array_join(F.col("segments.text"), "").alias("formatted"), "order_valid"))


def read_back(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``formatted`` with turns (role, text) and learned_text, recovered from ``formatted`` and the loss mask alone."""
    written = F.split("formatted", re.escape(template.after_text))

    def turn(text: Column) -> Column:
        halves = F.split(text, re.escape(template.before_text))
        role = F.substring(halves[0], len(template.before_role) + 1, 2**31 - 1)
        return F.struct(template.unescape(role).alias("role"), template.unescape(halves[1]).alias("text"))

    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"]))
    return formatted.select("*", F.transform(F.slice(written, 1, F.size(written) - 1), turn).alias("turns"),
                            F.array_join(learned, "").alias("learned_text"))


def digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What a reader of the training text finds, as counts and SHA-256 digests per conversation: conv_id,
    n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars, order_valid. They tell whether a stored
    corpus still holds the conversations that were put in."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(formatted, template).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learned_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned_text").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "order_valid")
