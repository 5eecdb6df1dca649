"""Mixing of sources to target weights, with DataFrame operations only.

Documents belong to the leaves of a tree of domains, languages and sources. A token budget flows down the
tree by weight. A node that has too few tokens for its share takes what it has, and its siblings share the
rest; only what all of them can't use goes back to the level above. Each leaf then reads its documents in
epochs, each in its own seeded order, up to its budget: whole epochs first, then of the next each document that
still fits.

What a leaf reads of that order is a few stretches, each with a largest size, so that choosing documents is a
comparison, and no text is moved and no leaf is gathered or sorted.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tideline.llm.work import WorkTables, free_name

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixTarget:
    """What to mix. ``weights`` has weights by name for each level ("domain", "lang", "source"). The names
    without one share the weight of the key None, however many they are; without that key each weighs ``other``. ``share`` is the budget as a share of all tokens, ``epochs`` how often a
    document may be read at most."""

    weights: dict[str, dict[str | None, float]] = field(default_factory=dict)
    other: float = 1.0
    share: float = 1.0
    epochs: int = 4
    seed: int = 0

    def weight(self, level: str, family: WindowSpec) -> Column:
        """The weight of a name among its siblings, the rows of ``family``."""
        weights = dict(self.weights.get(level, {}))
        together = weights.pop(None, None)
        named = F.coalesce(*[F.when(F.col(level) == name, float(w)) for name, w in weights.items()], F.lit(None).cast("double"))
        unnamed = F.lit(self.other) if together is None else F.lit(float(together)) / F.sum(named.isNull().cast("int")).over(family)
        return F.coalesce(named, unnamed)


def count_words(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")).cast("long")


def _shared(nodes: DataFrame, parent: tuple[str, ...], name: str, target: MixTarget) -> DataFrame:
    """``nodes`` (parent columns, name, supply, budget of the parent) with ``budget`` now their own: in
    proportion to weight, but no more than the supply."""
    family = Window.partitionBy(*parent, "budget")
    nodes = nodes.withColumn("weight", target.weight(name, family)).where("weight > 0")
    order = family.orderBy(F.col("supply") / F.col("weight"), name)
    taken = F.coalesce(F.sum("supply").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    waiting = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    nodes = nodes.withColumn("level", (F.col("budget") - taken) / waiting)
    short = F.col("supply") <= F.col("weight") * F.col("level")
    level = F.max(F.when(~short, F.col("level"))).over(family)
    own = F.when(short, F.col("supply")).otherwise(F.least("supply", F.col("weight") * level))
    return nodes.withColumn("own", own).drop("budget", "level", "weight").withColumnRenamed("own", "budget")


def leaf_budgets(leaves: DataFrame, target: MixTarget) -> DataFrame:
    """domain, lang, source, tokens, budget for each row of ``leaves`` (domain, lang, source, tokens)."""
    supply = F.sum(F.col("tokens") * F.lit(float(target.epochs))).alias("supply")
    budget = leaves.agg((F.sum("tokens") * F.lit(target.share)).alias("budget"))
    nodes = leaves.groupBy("domain").agg(supply).join(F.broadcast(budget))
    for depth in (1, 2, 3):
        nodes = _shared(nodes, LEVELS[:depth - 1], LEVELS[depth - 1], target)
        if depth < 3:
            below = leaves.groupBy(*LEVELS[:depth + 1]).agg(supply)
            nodes = below.join(nodes.drop("supply"), list(LEVELS[:depth]))
    return leaves.join(nodes.select(*LEVELS, F.round("budget").cast("long").alias("budget")), list(LEVELS))


def _stretches(placed: DataFrame, left: DataFrame, work: WorkTables) -> DataFrame:
    """What each leaf reads of ``placed`` (leaf, tokens, place) for its budget in ``left`` (leaf, rest): rows of leaf,
    rest, after, until. Between these two places (null: no end), it reads the documents of up to ``rest`` tokens.

    A stretch ends at a document that no longer fits. The next one spends what is left on smaller documents.
    """
    left, found = left.withColumn("after", F.lit(None).cast("long")), []
    while not found or not left.isEmpty():
        placed = work.save(placed.join(left, list(LEVELS)).where("tokens <= rest and (after is null or place > after)")
                           .select(*LEVELS, "tokens", "place", "rest").withColumn("slot", F.shiftright("place", 50)))
        slots = placed.groupBy(*LEVELS, "slot", "rest").agg(F.sum("tokens").alias("tokens"))
        before = F.coalesce(F.sum("tokens").over(
            Window.partitionBy(*LEVELS).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        last = (slots.withColumn("before", before).where("before <= rest and before + tokens > rest")
                .select(*LEVELS, "slot", "before"))
        upto = F.col("before") + F.sum("tokens").over(Window.partitionBy(*LEVELS).orderBy("place"))
        ends = (placed.join(last, [*LEVELS, "slot"]).withColumn("upto", upto).groupBy(*LEVELS)
                .agg(F.min(F.when(F.col("upto") > F.col("rest"), F.col("place"))).alias("until"),
                     F.coalesce(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("upto"))), F.min("before")).alias("spent")))
        found.append(work.save(left.join(ends, list(LEVELS), "left")))
        left = found[-1].where("spent < rest").select(*LEVELS, (F.col("rest") - F.col("spent")).alias("rest"), F.col("until").alias("after"))
        placed = placed.select(*LEVELS, "tokens", "place")
    return reduce(DataFrame.unionByName, found).select(*LEVELS, "rest", "after", "until")


def mix(docs: DataFrame, domain: Column, target: MixTarget = MixTarget(), tokens: Column | None = None,
        times_col: str = "times_read") -> DataFrame:
    """``docs`` without the rows that the mix leaves out, with the column ``times_col`` (from 1 to epochs), in place of
    one that has its name.

    ``docs`` needs doc_id, text, lang and source; null languages and sources are leaves of their own name
    ``unknown``. ``tokens`` measures a document (default: its words). Rows with the same doc_id and
    size are read equally often. No leaf exceeds its budget, or leaves a document out that would still fit. An empty
    table stays empty.
    """
    work = WorkTables(docs.sparkSession, "mix")
    named = [F.coalesce(c.cast("string"), F.lit("unknown")).alias(n) for c, n in zip((domain, F.col("lang"), F.col("source")), LEVELS)]
    size = count_words(F.col("text")) if tokens is None else tokens
    sizes = work.save(docs.select("doc_id", *named, size.alias("tokens")))
    leaves = work.save(sizes.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")).where("tokens > 0"))
    whole = F.floor(F.col("budget") / F.col("tokens"))
    budgets = work.save(leaf_budgets(leaves, target).select(
        *LEVELS, whole.alias("whole"), (F.col("budget") - whole * F.col("tokens")).alias("rest")))

    placed = sizes.join(budgets.where("rest > 0"), list(LEVELS)).select(
        *LEVELS, "tokens", F.xxhash64(F.lit(target.seed), "whole", "doc_id").alias("place"))
    stretches = (_stretches(placed, budgets.where("rest > 0").select(*LEVELS, "rest"), work)
                 .groupBy(*LEVELS).agg(F.collect_list(F.struct("after", "until", "rest")).alias("stretches")))
    own = free_name(docs, "rule")
    rule = work.save(budgets.join(stretches, list(LEVELS), "left").select(F.struct(*LEVELS, "whole", "stretches").alias(own)))
    of = lambda name: F.col(f"{own}.{name}")

    names = (F.coalesce(c.cast("string"), F.lit("unknown")) for c in (domain, F.col("lang"), F.col("source")))
    leaf = [c.eqNullSafe(of(n)) for c, n in zip(names, LEVELS)]
    place = F.xxhash64(F.lit(target.seed), of("whole"), "doc_id")
    holds = lambda s: (s["after"].isNull() | (place > s["after"])) & (s["until"].isNull() | (place < s["until"]))
    most = F.get(F.filter(of("stretches"), holds), F.lit(0))["rest"]
    in_stretch = F.coalesce(most.isNotNull() & (size <= most), F.lit(False))
    return (docs.join(rule, leaf[0] & leaf[1] & leaf[2]).withColumn(times_col, (of("whole") + in_stretch.cast("int")).cast("int"))
            .where(F.col(times_col) > 0).drop(own))
