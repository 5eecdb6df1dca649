"""Repair of conversations: faulty turns are found, and the cheapest edits that restore the order of speakers.

A sound conversation is empty, or an optional system turn and then pairs of user and assistant. Turns are kept,
given another role, deleted or inserted, each at a price. The cheapest way on from a turn depends only on who spoke
before it: a vector of four costs. Less their minimum, only a few such vectors exist. So the step over a whole
block of turns is computed once for every block and vector, and a conversation is read backward, one lookup a block.
To find the edits, each block is expanded again from the vector behind it and walked forward, taking the first
letter among equally cheap edits.

The order of turns, their faults and all texts stay in DataFrames; Python sees one digit a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.work import WorkTables

_BLANKS = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Who spoke last: nobody, system, user or assistant. A conversation may end where nobody or the assistant did.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: Whom an inserted turn, or one with a new role, makes the next speaker.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
#: A turn is a digit: three times its role's initial (s, u, a, other) plus its fault (none, truncated, to delete).
_DIGITS = "0123456789ab"
#: A place in a block before the first turn.
_PAD = 12
_BLOCK = 4


def _kept(symbol: int, state: int) -> int | None:
    """Who spoke last after a kept turn, or None where it may not follow."""
    after = symbol // 3 + 1
    return after if (state, after) in {(_START, _SYSTEM), *enumerate(_NEXT)} else None


def _choices(symbol: int | None, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits possible at a turn, by letter: (letter, cost, who spoke last then). None: all turns are read."""
    late = TRUNCATED if symbol is not None and symbol % 3 == 1 else 0
    if symbol is not None:
        yield "D", DELETE, state
    yield "I", INSERT, _NEXT[state]
    if symbol is not None and symbol % 3 != 2:
        if (after := _kept(symbol, state)) is not None:
            yield "K", late, after
        yield "R", REROLE + late, _NEXT[state]


def _before(symbol: int | None, after: tuple[int, ...]) -> tuple[int, ...]:
    """The cheapest costs to the end before a turn, by who spoke last, from those after it."""
    here = [min((cost + after[to] for edit, cost, to in _choices(symbol, state) if edit != "I"), default=after[state]) for state in range(4)]
    for _ in range(4):
        here = [min(cost, INSERT + here[_NEXT[state]]) for state, cost in enumerate(here)]
    return tuple(here)


class RepairTables:
    """Steps over every block of four turns from every vector of costs, and repair by them."""

    def __init__(self):
        far = 99
        end = _before(None, (0, far, far, 0))
        self.vectors, steps = [end], []
        for vector in self.vectors:
            row = []
            for symbol in range(_PAD):
                costs = _before(symbol, vector)
                least = min(costs)
                normal = tuple(c - least for c in costs)
                if normal not in self.vectors:
                    self.vectors.append(normal)
                row.append((self.vectors.index(normal), least))
            steps.append([*row, (len(steps), 0)])
        self.step = np.array(steps)
        # A block's last turn comes first when it is read backward; each pass puts one more turn before it.
        to, cost = self.step[:, :, 0], self.step[:, :, 1]
        for _ in range(_BLOCK - 1):
            longer = self.step[to]
            to, cost = longer[..., 0], cost[..., None] + longer[..., 1]
            to, cost = (np.swapaxes(x, 1, 2).reshape(len(self.vectors), -1) for x in (to, cost))
        self.to, self.cost = to, cost
        self.walked = lru_cache(maxsize=1 << 18)(self._walk)

    def _walk(self, block: int, vector: int, state: int) -> tuple[str, int]:
        """The edits of a block, given the vector behind it and who spoke before it, and who spoke last then."""
        symbols = [block // 13 ** i % 13 for i in reversed(range(_BLOCK))]
        behind = [vector]
        for symbol in reversed(symbols):
            behind.append(self.step[behind[-1], symbol, 0])
        edits = []
        for i, symbol in enumerate(symbols):
            if symbol == _PAD:
                continue
            after, here = (self.vectors[behind[_BLOCK - i - d]] for d in (1, 0))
            least = self.step[behind[_BLOCK - i - 1], symbol, 1]
            edit = ""
            while edit in ("", "I"):
                edit, state = next(
                    (edit, to) for edit, cost, to in _choices(symbol, state)
                    if here[state] + least == cost + (here[to] + least if edit == "I" else after[to]))
                edits.append(edit)
        return "".join(edits), state

    def repair(self, symbols: str) -> tuple[int, str]:
        """Cost and letters of the cheapest edits for a conversation's digits; the first in ASCII order of several."""
        symbols = "c" * (-len(symbols) % _BLOCK) + symbols
        blocks = [int(symbols[i:i + _BLOCK], 13) for i in range(0, len(symbols), _BLOCK)]
        behind, total = [0], 0
        for block in reversed(blocks):
            total += int(self.cost[behind[-1], block])
            behind.append(int(self.to[behind[-1], block]))
        total += self.vectors[behind[-1]][_START]
        state, edits = _START, []
        for block, vector in zip(blocks, reversed(behind[:-1])):
            letters, state = self.walked(block, vector, state)
            edits.append(letters)
        while state not in (_START, _ASSISTANT):
            edits.append("I")
            state = _NEXT[state]
        return total, "".join(edits)


@lru_cache(maxsize=1)
def tables() -> RepairTables:
    """The tables, computed once in each Python worker."""
    return RepairTables()


def illegal_pairs(symbols: str) -> int:
    """Neighbours other than system and user, user and assistant, assistant and user."""
    initials = [int(s, 13) // 3 for s in symbols]
    return sum(pair not in {(0, 1), (1, 2), (2, 1)} for pair in zip(initials, initials[1:]))


class RepairedConversations:
    """``turns`` (conv_id, turn, role, text) and what was done to them, in tables of the shared work folder.

    Turns are ordered by turn, nulls first; those that share one by role and text. A null role or text counts as one
    space. A text is blank without a character other than ASCII white space; a turn is a duplicate if its conversation has
    its role and text before; a text is truncated if it doesn't end in ``.``, ``!`` or ``?``. Only a turn's first
    fault counts. Blank and duplicate turns are deleted, and truncated ones cost extra if they stay. Conversations
    without an id are one; other columns are ignored; an empty table has no conversations.
    """

    def __init__(self, turns: DataFrame):
        self.work = WorkTables(turns.sparkSession, "conversation-repair")
        given = lambda name: F.coalesce(F.col(name), F.lit(" "))
        self.turns = self.work.save(turns.select("conv_id", "turn", given("role").alias("role"), given("text").alias("text"))
                                    .withColumn("row", F.monotonically_increasing_id()))
        self.audits = self.work.save(self._audited(self._faults()))

    def _faults(self) -> DataFrame:
        """A row for each turn, without its text: conv_id, place, row, turn, new_turn, fault."""
        bare = F.rtrim("text", F.lit(_BLANKS))
        order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "start", "same", "row")
        copies = Window.partitionBy("conv_id", "same").orderBy("place")
        return (self.turns.select(
                    "conv_id", "turn", "role", "row", F.left("text", F.lit(100)).alias("start"),
                    F.sha2(F.concat("role", F.lit("\0"), "text"), 256).alias("same"), (bare == "").alias("blank"),
                    (~F.right(bare, F.lit(1)).isin(".", "!", "?")).alias("open"))
                .withColumn("place", F.row_number().over(order))
                .withColumn("new_turn", F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order)))
                .withColumn("copy", F.row_number().over(copies) > 1)
                .select("conv_id", "place", "row", "turn", "new_turn", "role", F.when(F.col("blank"), "blank")
                        .when(F.col("copy"), "duplicate").when(F.col("open"), "truncated").alias("fault")))

    def _audited(self, faults: DataFrame) -> DataFrame:
        initial = F.coalesce(F.nullif(F.instr(F.lit("sua"), F.left("role", F.lit(1))), F.lit(0)), F.lit(4)) - 1
        initial = F.when(F.col("role") == "", 3).otherwise(initial)
        fault = F.when(F.col("fault").isNull(), 0).when(F.col("fault") == "truncated", 1).otherwise(2)
        digit = F.substr(F.lit(_DIGITS), initial * 3 + fault + 1, F.lit(1))
        count = lambda name: F.count_if(F.coalesce(F.col("fault") == name, F.lit(False))).alias(name)
        gathered = (faults.groupBy("conv_id").agg(
                        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
                        *map(count, ("blank", "duplicate", "truncated")),
                        F.sort_array(F.collect_list(F.struct("place", digit.alias("digit"), "row"))).alias("in_order"))
                    .select("conv_id", "gaps", "blank", "duplicate", "truncated",
                            F.array_join("in_order.digit", "").alias("digits"), F.col("in_order.row").alias("rows")))

        def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                repaired = [tables().repair(digits) for digits in batch["digits"]]
                yield batch.assign(illegal=[illegal_pairs(digits) for digits in batch["digits"]],
                                   cost=[cost for cost, _ in repaired], audit=[letters for _, letters in repaired])

        types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in gathered.schema)
        return gathered.mapInPandas(audit, f"{types}, illegal long, cost long, audit string")

    def report(self) -> DataFrame:
        """One row per conversation: conv_id, gaps in its turn numbers, turns that are blank, duplicate and truncated,
        illegal neighbours, cost, and audit: the edits in order (Keep, Rerole, Delete, Insert)."""
        return self.audits.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    def repaired(self) -> DataFrame:
        """The turns of the sound conversations: conv_id, place (from 0), role, text, edit (K, R or I)."""

        columns = ["conv_id", "place", "row", "new_role", "edit"]

        def turns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                out = []
                for conv, digits, rows, letters in zip(batch["conv_id"], batch["digits"], batch["rows"], batch["audit"]):
                    state, read, place = _START, 0, 0
                    for edit in letters:
                        if edit == "K":
                            state = int(digits[read], 13) // 3 + 1
                        elif edit != "D":
                            state = _NEXT[state]
                        if edit != "D":
                            out.append((conv, place, None if edit == "I" else rows[read], None if edit == "K" else _NAMES[state], edit))
                            place += 1
                        read += edit != "I"
                made = pd.DataFrame(out, columns=columns)
                yield made.astype({"conv_id": batch["conv_id"].dtype, "place": "int64", "row": "Int64"})

        kind = self.turns.schema["conv_id"].dataType.simpleString()
        edits = (self.audits.select("conv_id", "digits", "rows", "audit")
                 .mapInPandas(turns, f"conv_id {kind}, place long, row long, new_role string, edit string"))
        texts = self.turns.select("row", "role", "text")
        return edits.join(texts, "row", "left").select(
            "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit")

    def digests(self) -> DataFrame:
        """conv_id and sha256 of every repaired conversation with turns: its lines ``role:text``. Lines stream past the
        hash in order, so no conversation is held whole."""

        def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            conv, digest = None, None
            for batch in batches:
                done = []
                for own, place, line in zip(batch["conv_id"], batch["place"], batch["line"]):
                    if place == 0:
                        if digest:
                            done.append((conv, digest.hexdigest()))
                        conv, digest = own, hashlib.sha256(line.encode())
                    else:
                        digest.update(b"\n" + line.encode())
                yield pd.DataFrame(done, columns=["conv_id", "sha256"])
            if digest:
                yield pd.DataFrame([(conv, digest.hexdigest())], columns=["conv_id", "sha256"])

        kind = self.turns.schema["conv_id"].dataType.simpleString()
        lines = self.repaired().select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
        return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInPandas(hashed, f"conv_id {kind}, sha256 string")
