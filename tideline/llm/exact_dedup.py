"""Exact duplicates by deterministic block naming, with DataFrame operations only.

A text without white space is cut into fixed-size blocks. The distinct blocks are sorted and numbered, so
that equal blocks, and only they, have equal integer names. Adjacent names are then named in pairs, again and
again, until one name stands for the whole text. Two texts are equal if they have as many blocks and the same
last name: no hash decides.

Block contents travel once, to be sorted. A document finds its blocks' names again by a 128-bit key, which is
first proven to differ between all distinct blocks; should two ever share a key, another seed is taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.work import WorkTables

#: ASCII white space, which does not count when texts are compared.
BLANKS = " \t\n\x0b\x0c\r"


def block_key(seed: int, block: Column) -> Column:
    """Two 64-bit hashes: enough to tell any number of blocks apart."""
    return F.struct(F.xxhash64(F.lit(2 * seed), block).alias("first"), F.xxhash64(block, F.lit(2 * seed + 1)).alias("second"))


def _named(df: DataFrame, *cols: str) -> DataFrame:
    """The distinct values of ``cols``, sorted within each partition and numbered without a repeat."""
    return df.select(*cols).distinct().sortWithinPartitions(*cols).withColumn("name", F.monotonically_increasing_id())


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_chars: int = 8192, row_col: str | None = None) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256, and ``row_col`` if given: a number
    that tells rows apart even if they share an id.

    Texts are equal if they are identical once ASCII white space is deleted; a null text counts as empty. Of
    each group the row with the most characters in its original text stays, then the smallest id (null ids
    last); of rows that repeat whole, one stays. Other columns of ``docs`` are ignored.
    """
    work = WorkTables(docs.sparkSession, "exact-dedup")
    text = F.coalesce(F.col(text_col), F.lit(""))
    key_of_row = [F.col(row_col).alias("row")] if row_col else []
    texts = docs.select(*key_of_row, F.col(id_col).alias("doc_id"), F.char_length(text).alias("n_chars"),
                        F.translate(text, BLANKS, "").alias("bare"))
    cut = F.regexp_extract_all("bare", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    blocks = F.when(F.col("bare") == "", F.array(F.lit(""))).otherwise(cut)

    seed = 0
    while True:
        key = lambda block: block_key(seed, block)
        names = work.save(_named(texts.select(F.explode(blocks).alias("block")), "block")
                          .select(key(F.col("block")).alias("key"), "name"))
        if names.groupBy("key").count().where("count > 1").isEmpty():
            break
        seed += 1

    rows = work.save(texts.select(
        F.col("row") if row_col else F.monotonically_increasing_id().alias("row"), "doc_id", "n_chars",
        F.sha2(F.col("bare").cast("binary"), 256).alias("text_sha256"),
        F.transform(blocks, key).alias("keys")))
    parts = work.save(
        rows.select("row", F.size("keys").alias("blocks"), F.size("keys").alias("left"), F.posexplode("keys").alias("pos", "key"))
        .join(names, "key").select("row", "blocks", "left", "pos", "name"))

    whole = [parts.where("left = 1")]
    while not (longer := parts.where("left > 1")).isEmpty():
        odd = F.col("pos") % 2 == 1
        pairs = longer.groupBy("row", "blocks", "left", F.floor(F.col("pos") / 2).cast("int").alias("pos")).agg(
            F.max(F.when(~odd, F.col("name"))).alias("first"),
            F.coalesce(F.max(F.when(odd, F.col("name"))), F.lit(-1)).alias("second"))
        pairs = work.save(pairs)
        names = work.save(_named(pairs, "first", "second"))
        parts = work.save(pairs.join(names, ["first", "second"]).select(
            "row", "blocks", F.ceil(F.col("left") / 2).cast("int").alias("left"), "pos", "name"))
        whole.append(parts.where("left = 1"))

    identity = whole[0]
    for more in whole[1:]:
        identity = identity.unionByName(more)
    members = work.save(rows.drop("keys").join(identity.select("row", "blocks", "name"), "row"))
    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row"))
    groups = work.save(members.groupBy("blocks", "name").agg(F.count("*").alias("group_size"), best.alias("best"))
                       .select("blocks", "name", "group_size", F.col("best.doc_id").alias("keep_id"),
                               F.col("best.row").alias("keep_row")))
    return members.join(groups, ["blocks", "name"]).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256",
        *([F.col("row").alias(row_col)] if row_col else []))
