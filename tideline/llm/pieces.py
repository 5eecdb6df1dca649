"""SentencePiece encoding and decoding of whole texts, however long.

The models at hand merge pieces by rank (BPE), so a text's pieces are not its best-scoring path, and a
max-plus scan over piece scores would return other ids than the library. They allow a simpler split: no piece
has a word boundary inside, so the merges on both sides of one are independent. A giant text is cut at word
boundaries into chunks that are encoded on their own, on any executor, and joined in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the models write a space.
SPACE = "▁"
#: Rows that a task has in Python at a time, after its Arrow batch.
_ROWS = 500


class PieceCodec:
    """Encodes and decodes with one model file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
            raise ValueError(f"{path} has pieces that cross word boundaries; texts can't be encoded in chunks")

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self.model.decode(np.asarray(ids).tolist()) if len(ids) else ""


@lru_cache(maxsize=2)
def codec(path: str) -> PieceCodec:
    """One codec for each file and Python worker."""
    return PieceCodec(path)


def _encoded(rows: DataFrame, model_path: str) -> DataFrame:
    """``rows`` with ``ids`` and ``restored`` (they decode to the text) in place of ``text``."""
    kept = [c for c in rows.columns if c != "text"]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(model_path)
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part = batch.iloc[at:at + _ROWS]
                ids = [own.encode(t) for t in part["text"]]
                yield part[kept].assign(ids=ids, restored=[own.decode(i) == t for i, t in zip(ids, part["text"])])

    types = dict(rows.dtypes)
    return rows.mapInPandas(encode, ", ".join([*(f"{c} {types[c]}" for c in kept), "ids array<int>", "restored boolean"]))


def encode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
           chunk_chars: int = 1 << 16) -> DataFrame:
    """One row per input row: doc_id, n_tokens, ids and restored.

    The ids are those that the library gives for the whole text, without begin and end. ``restored`` tells
    whether they decode to exactly that text; only a text with the character U+2581 fails, which stands for a
    space. A null text counts as empty; other columns are ignored. The model file must lie at the same path on
    every executor."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    giant = F.char_length("text") > chunk_chars
    # A chunk ends with a word, so the next one begins with the space before a word.
    chunk = f"(?s).{{1,{chunk_chars}}}[ {SPACE}]*[^ {SPACE}]*"
    chunks = (rows.where(giant).withColumn("row", F.monotonically_increasing_id())
              .select("doc_id", "row", F.posexplode(F.regexp_extract_all("text", F.lit(chunk), F.lit(0))).alias("pos", "text"))
              .withColumn("text", F.when(F.col("pos") > 0, F.expr("substring(text, 2)")).otherwise(F.col("text")))
              .repartition("row", "pos"))
    joined = (_encoded(chunks, model_path).groupBy("row", "doc_id")
              .agg(F.sort_array(F.collect_list(F.struct("pos", "ids"))).alias("chunks"), F.bool_and("restored").alias("restored"))
              .select("doc_id", F.flatten("chunks.ids").alias("ids"), "restored"))
    return (_encoded(rows.where(~giant), model_path).unionByName(joined)
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "restored"))


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """doc_id and text for each row of ``encoded`` (doc_id, ids)."""

    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": [codec(model_path).decode(ids) for ids in batch["ids"]]})

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInPandas(decoded, f"doc_id {kind}, text string")
