"""N-gram Jaccard join with a token-group matrix.

Documents are sets of word shingles; two link if their sets are similar enough. All links between groups of
documents are found without comparing most documents:

1. Documents with equal sets are one. Near copies are likely to share two of three min-hashes. Of those that do,
   the sets are compared where one min-hash is the same, and those that link become a group.
2. The matrix has a row for each shingle and group: the union of the shingles by which the group's members can
   be found. Of a set, these are the few rarest, enough to meet in at least one with every similar set.
3. Groups that share no such shingle can't hold similar documents. Of the others, outlines of their sets bound
   what any two members can share, and most pairs of groups that have but a passage in common go.
4. What is left is opened: a document is held against a group's full union, which bounds its overlap with every
   member, and against the members only if that bound allows a link.

Groups are first joined through one leader each and one partner for each group; then only those still apart are
opened whole. The min-hashes save work and decide nothing: links that they miss are found by the matrix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.components import connected_components
from tideline.llm.shingles import mixed, shingle_set
from tideline.llm.work import WorkTables

#: Documents with a common min-hash that one task clusters.
_GROUP = 128
#: Queries, and members of a group, that one task compares, and how many shingles either may have on average.
_COMPARED = 1024
_SHINGLES = 1 << 22

#: Bits of the filter that goes to every task (8 MB), in rows of as many as one bitmap holds.
_FILTER, _BITMAP = 1 << 26, 1 << 15


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def common_shingles(texts: DataFrame, words: int, size: int = 1_000_000) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of several texts, sorted, and in how many they are, to tell rare from common. All texts are
    counted, equal sets once, but only where a batch has the shingle twice; a count that is too low costs time,
    not links."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = {s.tobytes(): s for t in batch["text"] if len(s := shingle_set(t, words))}
            found, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets.values()]), return_counts=True)
            yield pd.DataFrame({"shingle": found[n > 1].view(np.int64), "n": n[n > 1]})

    most = (texts.select("text").mapInPandas(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "shingle").limit(size).toArrow())
    shingles, n = (most.column(c).to_numpy() for c in ("shingle", "n"))
    order = np.argsort(shingles.view(np.uint64))
    return shingles.view(np.uint64)[order], n[order]


def rarest(shingles: np.ndarray, common: tuple[np.ndarray, np.ndarray], percent: int) -> np.ndarray:
    """The first of a set's shingles, from rare to common, that any set with a similarity of ``percent`` must meet."""
    need = len(shingles) - -(-percent * len(shingles) // 100) + 1
    if not len(common[0]):
        return shingles[:need]
    at = np.minimum(np.searchsorted(common[0], shingles), len(common[0]) - 1)
    n = np.where(common[0][at] == shingles, common[1][at], 0)
    return shingles[np.argsort(n, kind="stable")[:need]]


def min_hashes(shingles: np.ndarray) -> list[int]:
    """Three numbers, each of which two sets share with a chance that equals their similarity."""
    return [int(h.min().view(np.int64)) for h in (shingles, mixed(shingles, 1), mixed(shingles, 2))] if len(shingles) else []


def outline(shingles: np.ndarray) -> np.ndarray:
    """How many of a set's shingles fall in each of some places, two to four on average and never near 255. The
    number of places is a power of two, so outlines of sets of different sizes can be compared."""
    places = 1 << max((len(shingles) // 2).bit_length() - 1, 0)
    return np.bincount((shingles & np.uint64(places - 1)).astype(np.int64), minlength=places).astype(np.uint8)


def joint_outline(outlines: list[np.ndarray]) -> np.ndarray:
    """An outline with at least as many in each place as any of ``outlines``."""
    most: dict[int, np.ndarray] = {}
    for o in outlines:
        most[len(o)] = np.maximum(most.get(len(o), o), o)
    places = max(most)
    return np.max([np.tile(o, places // n) for n, o in most.items()], axis=0)


def most_shared(a: np.ndarray, b: np.ndarray) -> int:
    """As many shingles as two sets with these outlines can share."""
    places = min(len(a), len(b))
    return int(np.minimum(*(o.reshape(-1, places).sum(0, dtype=np.int64) for o in (a, b))).sum())


class _Members:
    """Sets side by side, to be compared with one set at a time."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sizes, self.percent = np.array([len(s) for s in sets]), percent
        self.all, self.owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(self.all, kind="stable")
        self.all, self.owner = self.all[order], self.owner[order]
        self.union = np.unique(self.all)

    def similar(self, one: np.ndarray) -> np.ndarray:
        """Indices of the members that link with ``one``."""
        at = np.searchsorted(self.union, one)
        known = one[self.union[np.minimum(at, len(self.union) - 1)] == one]
        if 100 * len(known) < self.percent * len(one):
            return np.zeros(0, int)
        low, high = np.searchsorted(self.all, known), np.searchsorted(self.all, known, "right")
        n = high - low
        places = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        shared = np.bincount(self.owner[places], minlength=len(self.sizes))
        return np.flatnonzero(100 * shared >= self.percent * (self.sizes + len(one) - shared))


def _sets(column: pd.Series) -> list[np.ndarray]:
    return [np.frombuffer(b, np.uint64) for b in column]


def likely_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` may be among those of ``wanted``. None of these is missed; the fewer keys are wanted, the fewer
    others pass. A filter of fixed size goes to the rows, so that a join need not shuffle them all."""
    spot = F.pmod(F.xxhash64(key), F.lit(_FILTER))
    bits = (wanted.select(F.floor(spot / _BITMAP).alias("bucket"), (spot % _BITMAP).alias("bit")).repartition("bucket")
            .groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")))
    bit = (spot % _BITMAP).cast("int")
    byte = F.conv(F.hex(F.substring(bits["bits"], F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
    return rows.join(F.broadcast(bits), (F.floor(spot / _BITMAP) == bits["bucket"]) & is_set, "left_semi")


def _candidates(rare: DataFrame, many: DataFrame, percent: int, work: WorkTables) -> DataFrame:
    """Pairs of groups (one < two) that may hold similar sets, by the matrix of shingles and groups.

    ``rare`` has grp, n (size of the set), rare (its shingles by which it can be found, in order) and outline;
    ``many`` has the groups with more than one member.

    The smaller of two similar sets meets the other within even fewer of its own rarest shingles. Its entries for
    those have ``least``, the smallest size of such a set, and only they ask the others. So documents that have but a
    common passage rarely meet: it comes late in the order of each.
    """
    asks = F.expr(f"place <= n - ceil(n * {2 * percent} / {100 + percent})")
    matrix = (rare.select("grp", "n", F.posexplode("rare").alias("place", "shingle")).repartition("shingle")
              .groupBy("shingle", "grp").agg(F.min("n").alias("low"), F.max("n").alias("high"), F.max("place").alias("place"),
                                             F.min(F.when(asks, F.col("n"))).alias("least")))
    a, b = matrix.where("least is not null").alias("a"), matrix.alias("b")
    fits = ((F.col("a.least") <= F.col("b.high")) & (F.col("a.high") * 100 >= F.col("b.low") * percent)
            & F.expr("a.grp <> b.grp and (a.grp < b.grp or b.least is null or b.least > a.high)"))
    # Two single sets share at most what they share up to their last common rare shingle and all that follows it.
    after = lambda side: F.max(f"{side}.high") - F.max(f"{side}.place") - 1
    shared = F.count("*") + F.least(after("a"), after("b"))
    large = lambda side: many.select(F.col("grp").alias(side), F.lit(True).alias(f"many_{side}"))
    pairs = (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & fits)
             .groupBy(F.least("a.grp", "b.grp").alias("one"), F.greatest("a.grp", "b.grp").alias("two"))
             .agg(shared.alias("shared"), F.max(F.col("a.high") + F.col("b.high")).alias("both"))
             .join(large("one"), "one", "left").join(large("two"), "two", "left")
             .where(F.expr(f"many_one or many_two or shared * {100 + percent} >= both * {percent}")).select("one", "two"))
    return work.save(_sharing(work.save(pairs), rare, many, percent, work))


def _sharing(pairs: DataFrame, sets: DataFrame, many: DataFrame, percent: int, work: WorkTables) -> DataFrame:
    """Those of ``pairs`` whose groups can share enough shingles, by the outlines of their ``sets``."""

    def join_members(members: pd.DataFrame) -> pd.DataFrame:
        joint = lambda outlines: joint_outline([np.frombuffer(o, np.uint8) for o in outlines]).tobytes()
        return members.groupby("grp", as_index=False).agg({"n": "min", "outline": joint})

    def join_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield join_members(batch)

    def enough(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            outlines = ([np.frombuffer(o, np.uint8) for o in batch[f"outline_{side}"]] for side in ("one", "two"))
            shared = np.array([most_shared(a, b) for a, b in zip(*outlines)], np.int64)
            yield batch.loc[shared * (100 + percent) >= percent * (batch["n_one"] + batch["n_two"]), ["one", "two"]]

    asked = pairs.select(F.explode(F.array("one", "two")).alias("grp")).distinct()
    own = work.save(sets.select("grp", "n", "outline").join(asked, "grp", "left_semi"))
    # Joined by batches first, so that no task gets all outlines of a large group.
    joint = (own.join(many, "grp", "left_semi").mapInPandas(join_batches, own.schema)
             .groupBy("grp").applyInPandas(join_members, own.schema))
    outlines = work.save(own.join(many, "grp", "left_anti").unionByName(joint))
    side = lambda name: outlines.select(F.col("grp").alias(name), F.col("n").alias(f"n_{name}"), F.col("outline").alias(f"outline_{name}"))
    return pairs.join(side("one"), "one").join(side("two"), "two").mapInPandas(enough, pairs.schema)


def _opened(queries: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between queries and members (both: grp, node) of the same group. Both are dealt into parts of
    bounded size, and each part of the queries meets each part of the members in a task of its own."""

    def parts(rows: DataFrame, name: str) -> DataFrame:
        n = F.greatest(F.ceil(F.count("*") / _COMPARED), F.ceil(F.sum("n") / _SHINGLES))
        return rows.join(sets.select("node", "n"), "node").groupBy("grp").agg(n.cast("int").alias(name))

    own = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    dealt = parts(queries, "asking").join(parts(members, "asked"), "grp")
    rows = (queries.join(dealt, "grp").select("grp", "node", F.lit(True).alias("asks"), own("asking").alias("part"), every("asked").alias("other"))
            .unionByName(members.join(dealt, "grp").select(
                "grp", "node", F.lit(False).alias("asks"), every("asking").alias("part"), own("asked").alias("other"))))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        asks, opened = group[group["asks"]], group[~group["asks"]]
        links = []
        if len(asks) and len(opened):
            own, held = opened["node"].to_numpy(), _Members(_sets(opened["shingles"]), percent)
            links = [(a, own[i]) for a, s in zip(asks["node"], _sets(asks["shingles"])) for i in held.similar(s) if own[i] != a]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return (rows.join(sets.select("node", "shingles"), "node").groupBy("grp", "part", "other")
            .applyInPandas(compare, "a long, b long"))


def _near_copies(nodes: DataFrame, sets: DataFrame, percent: int, work: WorkTables) -> DataFrame:
    """(node, grp) for those of ``nodes`` (node, hashes) that link with others of the same min-hash; grp is the
    smallest node so linked. Crowds are split; their parts are joined by the other min-hashes."""

    def cluster(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node")
        ids, own = group["node"].to_numpy(), _sets(group["shingles"])
        leader, held = np.full(len(ids), -1), _Members(own, percent)
        for i in range(len(ids)):
            waiting = [i] if leader[i] < 0 else []
            while waiting:
                leader[waiting] = i
                waiting = sorted({int(j) for k in waiting for j in held.similar(own[k]) if leader[j] < 0})
        return pd.DataFrame({"a": ids, "b": ids[leader]})[ids != ids[leader]]

    def linked(met: DataFrame) -> DataFrame:
        """Links between nodes of one place, for ``met`` (node, label, place); none where all have one label."""
        crowds = (met.groupBy("place").agg(F.count("*").alias("size"), F.min("label").alias("low"), F.max("label").alias("high"))
                  .where("low <> high").select("place", F.ceil(F.col("size") / _GROUP).alias("parts")))
        parted = met.join(crowds, "place").select("node", "place", F.pmod(F.xxhash64("place", "node"), "parts").alias("part"))
        return work.save(parted.join(sets, "node").groupBy("place", "part").applyInPandas(cluster, "a long, b long"))

    first = linked(nodes.select("node", F.col("node").alias("label"), F.get("hashes", F.lit(0)).alias("place")))
    known = nodes.join(first.select(F.col("a").alias("node"), "b"), "node", "left").withColumn("label", F.coalesce("b", "node"))
    rest = linked(known.select("node", "label", F.explode(F.slice("hashes", 2, 2)).alias("place")))
    return connected_components(first.unionByName(rest), work).withColumnRenamed("root", "grp")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id (smallest id reachable by links, its own included).

    Two documents link if 100 * shared shingles >= ``percent`` * all shingles of both. Documents without a word
    (null and empty texts too) link with nothing, nor do rows with a null id, whose component_id is null. Rows
    that repeat an id are one document for links, and each is returned. Other columns are ignored.
    """
    work = WorkTables(docs.sparkSession, "similar-sets")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(texts, words))
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n": [len(s) for s in sets], "digest": [_digest(s) for s in sets],
                "hashes": [min_hashes(s) for s in sets],
                "rare": [rarest(s, common.value, percent).view(np.int64) if len(s) else [] for s in sets],
                "outline": [outline(s).tobytes() for s in sets]})

    columns = f"doc_id {id_type}, n long, digest binary, hashes array<long>, rare array<long>, outline binary"
    described = work.save(texts.mapInPandas(describe, columns)
                          .withColumn("row", F.monotonically_increasing_id()))
    classes = work.save(described.where("n > 0 and doc_id is not null").groupBy("digest", "hashes")
                        .agg(F.min("doc_id").alias("first_id"), F.min("row").alias("node")))

    def shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch["text"]]
            out = pd.DataFrame({"node": batch["node"], "n": [len(s) for s in sets], "shingles": [s.tobytes() for s in sets]})
            yield out[[_digest(s) == d for s, d in zip(sets, batch["digest"])]]

    def sets_of(nodes: DataFrame) -> DataFrame:
        """node, n and shingles, read again from the texts; twice where a row repeats whole."""
        # Saved, so that Spark knows its size before it plans the join, and needn't move all texts for a few.
        needed = work.save(classes.join(nodes, "node", "left_semi").select(F.col("first_id").alias("doc_id"), "digest", "node"))
        return work.save(likely_among(texts, needed, "doc_id").join(needed, "doc_id").select("node", "text", "digest")
                         .mapInPandas(shingled, "node long, n long, shingles binary"))

    pair = lambda i, j: F.xxhash64(F.get("hashes", F.lit(i)), F.get("hashes", F.lit(j)))
    places = classes.select("node", F.explode(F.array(pair(0, 1), pair(0, 2), pair(1, 2))).alias("place"))
    shared = places.groupBy("place").count().where("count > 1")
    near = work.save(places.join(shared, "place", "left_semi").select("node").distinct())
    sets = sets_of(near)
    led = _near_copies(classes.select("node", "hashes").join(near, "node", "left_semi"), sets, percent, work)
    members = work.save(classes.select("node").join(led, "node", "left").select(F.coalesce("grp", "node").alias("grp"), "node"))
    crowd = work.save(members.groupBy("grp").agg(F.count("*").alias("size")).where("size > 1"))
    rare = described.select(F.col("row").alias("node"), "n", "rare", "outline").join(members, "node")
    pairs = _candidates(rare, crowd, percent, work)
    open_groups = pairs.select(F.explode(F.array("one", "two")).alias("grp")).distinct()
    sets = sets.unionByName(sets_of(members.join(open_groups, "grp", "left_semi").join(near, "node", "left_anti")))

    leaders = members.where("node = grp")
    hubs = work.save(pairs.groupBy("two").agg(F.min("one").alias("hub")))
    first = hubs.select(F.col("two").alias("grp"), F.col("hub").alias("node"))
    links = members.where("node <> grp").select(F.col("node").alias("a"), F.col("grp").alias("b")).unionByName(_opened(first, leaders, sets, percent))
    roots = connected_components(links, work)

    root = lambda side: roots.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}"))
    size = lambda side: crowd.select(F.col("grp").alias(side), F.col("size").alias(f"size_{side}"))
    apart = (pairs.join(hubs, "two").join(root("one"), "one", "left").join(root("two"), "two", "left")
             .join(size("one"), "one", "left").join(size("two"), "two", "left")
             .where("coalesce(root_one, one) <> coalesce(root_two, two) and (one <> hub or size_one > 1 or size_two > 1)"))
    # The smaller group asks the larger one.
    asks = F.expr("if(coalesce(size_one, 1) <= coalesce(size_two, 1), struct(one as grp, two as other), struct(two as grp, one as other))")
    asked = work.save(members.join(apart.select(asks.alias("asks")).select("asks.*"), "grp").select(F.col("other").alias("grp"), "node"))
    if not asked.isEmpty():
        more = _opened(asked, members.join(asked.select("grp").distinct(), "grp", "left_semi"), sets, percent)
        roots = connected_components(more.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))), work)

    known = classes.select("digest", "first_id", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = known.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = work.save(known.join(smallest, "root").select("digest", "component_id"))
    linked = F.when((F.col("n") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id"))
    return (described.select("doc_id", F.col("n").alias("n"), "digest").join(found, "digest", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), linked.alias("component_id")))
