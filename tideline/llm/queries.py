"""The operators of this package over whole tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm import (byte_pairs, embedding_neighbours, exact_dedup, html_text, language_id, mixing, pieces, similar_sets,
                          token_counts, toxicity, vector_codes)
from tideline.llm.work import WorkTables, fold


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector with its links and component, to keep one of each group of near-duplicates."""
    return embedding_neighbours.near_duplicates(table(spark, data_dir, "embeddings"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether they decode to its text."""
    return pieces.encode(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, learned from labelled documents outside the evaluation fold."""
    docs, held_out = table(spark, data_dir, "documents"), fold(F.col("doc_id"), 5) == 0
    model = toxicity.fit(docs, table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, data_dir, "pages")
    return html_text.extract_main_text(pages, html_text.learn_scores(pages))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each document has, and whether it exceeds a context of 512."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def text_kind(text: Column) -> Column:
    """The domain of a document by its length: snippets, articles or long reads."""
    chars = F.coalesce(F.char_length(text), F.lit(0))
    return F.when(chars < 300, "snippets").when(chars < 6000, "articles").otherwise("long reads")


#: Half of a mix is English, and articles count most; sources of a language weigh the same. All other languages,
#: and texts of unknown language, weigh a fiftieth of the four named ones together.
BALANCED = {"domain": {"snippets": 0.1, "articles": 0.6, "long reads": 0.3},
            "lang": {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16, None: 0.02}}


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a balanced corpus of the same size reads, and how often."""
    docs = table(spark, data_dir, "documents")
    return mixing.mix(docs, text_kind(F.col("text")), mixing.MixTarget(BALANCED)).select(
        "doc_id", text_kind(F.col("text")).alias("domain"), "lang", "source", "times_read")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the one that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from labelled documents outside the evaluation fold."""
    docs, held_out = table(spark, data_dir, "documents"), fold(F.col("doc_id"), 4) == 2
    found = language_id.identify(docs, language_id.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its group of texts that share at least 85% of their runs of four words."""
    return similar_sets.similar_documents(table(spark, data_dir, "documents"), words=4, percent=85)


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector as a code of four bytes, with its error and that of its whole label."""
    codes, books = vector_codes.compress(table(spark, data_dir, "embeddings"))
    errors = WorkTables(spark, "label-errors").save(codes.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error")))
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(books)).alias("codebooks_sha256"))


def byte_pair_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of what they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = byte_pairs.decode(byte_pairs.encode(table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
