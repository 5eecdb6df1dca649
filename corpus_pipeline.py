"""From raw documents to token ids: language, exact copies, near copies, mix of sources, encoding.

Each stage reads what the one before kept, from a table in the shared work folder. All but the last return the
columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm import exact_dedup, language_id, mixing, pieces, similar_sets
from tideline.llm.queries import BALANCED, table, text_kind, tokenizer_file
from tideline.llm.work import WorkTables, free_name


def _staying(docs: DataFrame, decided: DataFrame, stays: str) -> DataFrame:
    """``docs`` whose id has a decision for which ``stays`` holds; rows that share an id share their fate."""
    own = free_name(docs, "kept")
    kept = decided.where(stays).select(F.col("doc_id").alias(own))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col(own)), "left_semi")


def identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without a language: null, empty and without letters. The others get the predicted one if they
    have none."""
    return language_id.keep_identified(docs, language_id.fit(docs))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of equal texts, also where rows share an id or have none."""
    # Saved, so that a row has the same number whenever it is read.
    row = free_name(docs, "row")
    rows = WorkTables(spark, "exact-copies").save(docs.withColumn(row, F.monotonically_increasing_id()))
    kept = exact_dedup.exact_duplicates(rows, row_col=row).where("kept").select(row)
    return rows.join(kept, row, "left_semi").drop(row)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares at least 80% of its runs of five words. Rows that share an id share
    their fate; rows without an id or without a word all stay."""
    return _staying(docs, similar_sets.similar_documents(docs), "component_id <=> doc_id")


def balanced_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Four fifths of the tokens, mixed to the target weights, no document twice. Texts without a word are never read;
    null languages and sources are mixed as ``unknown``; rows with the same id and size share their fate."""
    target, times = mixing.MixTarget(BALANCED, share=0.8, epochs=1), free_name(docs, "times")
    return mixing.mix(docs, text_kind(F.col("text")), target, times_col=times).drop(times)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The ids to train on, one row per row: doc_id, n_tokens, ids, restored. A null text has no ids."""
    return pieces.encode(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language", identified_languages),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("mix", balanced_sources),
    ("encode", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    work, docs = WorkTables(spark, "corpus-pipeline"), table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir))
    return docs
