"""Language identification with error-correcting output codes.

Every language has a codeword. For each bit a binary classifier over hashed n-grams tells the languages whose
bit is set from the others; it needs only the n-gram counts of each language, which Spark sums over all
labelled texts. A text gets the language whose codeword is nearest, where a bit weighs as much as its
classifier can be relied on for that language. If another codeword is nearly as near, the text is ambiguous.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import erf

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKETS = 1 << 15
_LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
_PIECE = 1 << 20


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hashed 2-, 3- and 4-grams of a text's letters in UTF-8, a megabyte of text at a time."""
    raw = b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS_ONLY).split()) + b" "
    for start in range(0, max(1, len(raw) - 3), _PIECE):
        a = np.frombuffer(raw[start:start + _PIECE + 3], np.uint8).astype(np.uint32)
        two = a[:-1] | a[1:] << np.uint32(8)
        three = two[:-1] | a[2:] << np.uint32(16)
        four = three[:-1] | a[3:] << np.uint32(24)
        grams = np.concatenate([two * np.uint32(3), three * np.uint32(5), four])
        yield (grams * np.uint32(2654435761)) >> np.uint32(17)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            for buckets in gram_buckets(text):
                if len(buckets) > BUCKETS:
                    counts[lang] += np.bincount(buckets, minlength=BUCKETS)
                else:
                    seen, n = np.unique(buckets, return_counts=True)
                    counts[lang][seen] += n
    for lang, n in counts.items():
        used = np.flatnonzero(n)
        yield pd.DataFrame({"lang": lang, "bucket": used.astype(np.int32), "n": n[used]})


def codewords(languages: int) -> np.ndarray:
    """A codeword of +1 and -1 for each language: all ways to part up to five languages; for more, the most
    distant of several random codes (fixed seed)."""
    if languages <= 5:
        parts = np.arange(1, 2 ** max(0, languages - 1))
        return np.where(parts[None, :] >> np.arange(languages)[:, None] & 1, 1, -1)
    random, bits = np.random.default_rng(0), 10 * int(np.ceil(np.log2(languages)))
    codes = [random.choice([-1, 1], (languages, bits)) for _ in range(50)]
    nearest = lambda c: -(c @ c.T - 2 * bits * np.eye(languages)).max()
    return max((c for c in codes if (abs(c.sum(0)) < languages).all()), key=nearest, default=codes[0])


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray       # language x bit
    weights: np.ndarray     # bucket x bit
    reliance: np.ndarray    # language x bit
    ambiguous_below: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, score from 0 to 1, ambiguous); ``und`` for a text that is null or has no letter."""
        if not self.languages or text is None or not has_letter(text):
            return UNDETERMINED, 0.0, False
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        total, n = np.zeros(self.codes.shape[1]), 0
        for buckets in gram_buckets(text):
            total += self.weights[buckets].sum(0, dtype=np.float64)
            n += len(buckets)
        loss = (self.reliance * np.log1p(np.exp(-4 * self.codes * np.clip(total / n, -4, 4)))).sum(1)
        chance = np.exp(loss.min() - loss)
        chance /= chance.sum()
        first, second = np.sort(chance)[::-1][:2]
        return self.languages[int(loss.argmin())], float(first), bool(first - second < self.ambiguous_below)


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
        ambiguous_below: float = 0.2) -> LanguageModel:
    """Learn from every row that has a text and a language. What comes to the driver is one count per language
    and bucket, however many texts there are."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    counts = (rows.mapInPandas(_count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    languages = sorted(counts["lang"].unique())
    codes = codewords(len(languages))
    share = np.full((len(languages), BUCKETS), 0.5)
    share[np.searchsorted(languages, counts["lang"]) if languages else [], counts["bucket"]] += counts["n"]
    share /= share.sum(1, keepdims=True)
    weights, reliance = np.zeros((BUCKETS, codes.shape[1])), np.ones(codes.shape)
    for bit in range(codes.shape[1]):
        is_set = codes[:, bit] == 1
        w = np.log(share[is_set].mean(0) / share[~is_set].mean(0))
        mean = share @ w
        w /= abs(mean).mean()
        mean, square = share @ w, share @ (w * w)
        # How surely 60 n-grams of a language come out on its own side.
        z = codes[:, bit] * mean * np.sqrt(60 / np.maximum(square - mean**2, 1e-9))
        weights[:, bit], reliance[:, bit] = w, [(1 + erf(x / 2**0.5)) / 2 for x in z]
    return LanguageModel(languages, codes, weights.astype(np.float32), reliance, ambiguous_below)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, lang_pred, score, ambiguous. Nothing but the whole text is read for them;
    a text that is null or has no letter is ``und`` with score 0."""

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([model.predict(t) for t in batch["text"]], columns=["lang_pred", "score", "ambiguous"])
            yield found.assign(doc_id=batch["doc_id"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(predict, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean")


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` without the rows whose text has no language. An ambiguous text stays: it is text. So does any
    with a letter if the model knows no language. Where ``lang_col`` is null, it becomes the predicted language."""

    @F.pandas_udf("string")
    def language(texts: pd.Series) -> pd.Series:
        return pd.Series([model.predict(t)[0] if t and has_letter(t) else None for t in texts], dtype=object)

    # Spark would push the filter below a deterministic column and so predict twice.
    found = docs.withColumn("_predicted", language.asNondeterministic()(text_col)).where("_predicted is not null")
    if lang_col in docs.columns:
        found = found.withColumn(lang_col, F.coalesce(lang_col, F.nullif("_predicted", F.lit(UNDETERMINED))))
    return found.drop("_predicted")
