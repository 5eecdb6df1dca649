"""Token counts of whole texts under a byte-level BPE tokenizer, without encoding most of them.

A text falls apart into pre-tokens, which no token crosses, so its count is the sum of theirs. The lengths of
frequent pre-tokens are looked up in a broadcast table; each Python worker encodes the others once and
remembers them. Pre-tokens are never shuffled: to find the frequent ones, each task reports its own top few.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Unicode's white space, as the tokenizer's pattern takes it.
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the space before it, or a run of white space without the space that belongs to a word.
_PRE_TOKEN = re.compile(f" ?[^{_BLANK}]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+")
#: What a worker remembers at most; beyond it, it starts afresh.
_REMEMBERED = 500_000


@lru_cache(maxsize=4)
def _tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@lru_cache(maxsize=4)
def _remembered(path: str) -> dict[str, int]:
    return {}


class TokenCounter:
    """Counts one text after another; ``frequent`` maps pre-tokens to their token counts."""

    def __init__(self, path: str, frequent: dict[str, int]):
        self.tokenizer, self.own, self.frequent = _tokenizer(path), _remembered(path), frequent
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def encoded(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def count(self, text: str) -> int:
        if any(s in text for s in self.special):  # such a string parts the text before pre-tokens are made
            return self.encoded([text])[0]
        total, rare = 0, Counter()
        for part in _PRE_TOKEN.findall(text):
            n = self.frequent.get(part) or self.own.get(part)
            if n:
                total += n
            else:
                rare[part] += 1
        if rare:
            if len(self.own) > _REMEMBERED:
                self.own.clear()
            lengths = dict(zip(rare, self.encoded(list(rare))))
            self.own.update(lengths)
            total += sum(n * lengths[part] for part, n in rare.items())
        return total


def frequent_lengths(texts: DataFrame, path: str, size: int = 60_000, per_task: int = 20_000) -> dict[str, int]:
    """Token counts of about ``size`` of the most frequent pre-tokens of all texts (column ``text``).

    Each task reports at most ``per_task`` pre-tokens, so what is gathered does not depend on how many
    different ones there are. A pre-token that is missed is only slower to count.
    """

    def top(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(_PRE_TOKEN.findall(text))
                if len(seen) > _REMEMBERED:
                    seen = Counter(dict(seen.most_common(_REMEMBERED // 4)))
        best = [(part, n) for part, n in seen.most_common(per_task) if n > 1]
        yield pd.DataFrame(best, columns=["part", "n"])

    most = (texts.select("text").dropna().mapInPandas(top, "part string, n long").groupBy("part").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "part").limit(size).toArrow().column("part").to_pylist())
    return dict(zip(most, TokenCounter(path, {}).encoded(most))) if most else {}


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 512) -> DataFrame:
    """One row per input row: doc_id, n_bytes, n_tokens, over_limit (n_tokens > ``limit``).

    Counts are those of the tokenizer file's own library for the whole text, without added special tokens; a
    null text counts as empty. Other columns of ``docs`` are ignored. The file must lie at the same path on
    every executor.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(frequent_lengths(rows, tokenizer_path))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(tokenizer_path, shared.value)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"],
                                "n_tokens": [counter.count(text) for text in batch["text"]]})

    kind = rows.schema["doc_id"].dataType.simpleString()
    counted = (rows.withColumn("n_bytes", F.octet_length("text").cast("long"))
               .mapInPandas(count, f"doc_id {kind}, n_bytes long, n_tokens long"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
