"""Toxicity scores by weak supervision.

Words and word beginnings that are much more common in toxic texts form many small lexicons. Each lexicon, a
few text patterns and the given label vote on a bounded sample of labelled texts. A generative model of the
votes estimates how accurate each voter is and how far voters repeat each other, and so the chance that each
text is toxic. A linear classifier learns these chances from lexicon counts; it alone scores the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LETTERS = re.compile(r"[^\W\d_]+")
_PREFIXES = (4, 5, 6, 7)
_LEXICONS = 24
_REMEMBERED = 1_000_000


def _terms(token: str) -> set[str]:
    """The words in a token of a lower-case text, and their beginnings, which end in ``*``."""
    return {t for w in _LETTERS.findall(token) for t in (w, *(f"{w[:n]}*" for n in _PREFIXES if len(w) >= n))}


@dataclass
class TextFeatures:
    """Logarithms of counts in a text: each lexicon term, shouted words, words with any term, these per hundred
    words, and exclamation marks per ten. Each different token is looked at once per task."""

    lexicon: list[str]
    known: dict[str, tuple[int, ...]] = field(default_factory=dict)

    def __post_init__(self):
        self.index = {term: i for i, term in enumerate(self.lexicon)}

    def _look_up(self, token: str) -> tuple[int, ...]:
        found = [i for t in _terms(token.lower()) if (i := self.index.get(t)) is not None]
        return (*found, *[len(self.lexicon)] * (len(token) > 3 and token.isupper()), *[len(self.lexicon) + 1] * bool(found))

    def __call__(self, text: str) -> np.ndarray:
        hits: Counter[tuple[int, ...]] = Counter()
        tokens, known = text.split(), self.known
        if len(known) > _REMEMBERED:
            known.clear()
        for token in tokens:
            at = known.get(token)
            if at is None:
                at = known[token] = self._look_up(token)
            if at:
                hits[at] += 1
        counts = np.zeros(len(self.lexicon) + 4)
        for at, n in hits.items():
            counts[list(at)] += n
        counts[-2:] = 100 * counts[-3] / max(1, len(tokens)), 10 * text.count("!") / max(1, len(tokens))
        return np.log1p(counts)


def _term_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            seen[toxic].update(set().union(*map(_terms, set(text.lower().split()))))
    for terms in batched(seen[0] | seen[1], 20_000):
        yield pd.DataFrame({"term": terms, "clean": [seen[0][t] for t in terms], "toxic": [seen[1][t] for t in terms]})


def label_model(votes: np.ndarray, given: np.ndarray, rounds: int = 25) -> np.ndarray:
    """The chance that each row is toxic, from 0/1 ``votes`` (row x voter) and the ``given`` labels.

    Expectation maximisation over each voter's accuracy for toxic and clean rows. A voter that repeats others,
    beyond what the given labels explain, weighs less: its evidence is divided by the sum of its correlations.
    The given label votes as well, with an accuracy of its own.
    """
    votes, chance = votes.astype(float), given.astype(float)
    rest = votes - np.where(given[:, None] == 1, votes[given == 1].mean(0), votes[given == 0].mean(0))
    spread = np.sqrt((rest**2).mean(0)) + 1e-3
    repeated = abs(rest.T @ rest / len(rest) / np.outer(spread, spread)).sum(0)
    votes, trust = np.column_stack([votes, given]), np.append(1 / np.maximum(1, repeated), 1)
    for _ in range(rounds):
        share = np.clip(chance.mean(), 1e-3, 1 - 1e-3)
        on = (votes.T @ chance + 1) / (chance.sum() + 2), (votes.T @ (1 - chance) + 1) / ((1 - chance).sum() + 2)
        evidence = votes * np.log(on[0] / on[1]) + (1 - votes) * np.log((1 - on[0]) / (1 - on[1]))
        chance = 1 / (1 + np.exp(-np.clip(np.log(share / (1 - share)) + evidence @ trust, -30, 30)))
    return chance


def _linear(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0, steps: int = 15) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method; the last coefficient is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    w, keep = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    keep[-1, -1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + keep, x.T @ (weight * (y - p)) - keep @ w)
        w += step
        if abs(step).max() < 1e-6:
            break
    return w


@dataclass
class ToxicityModel:
    lexicon: list[str]
    weights: np.ndarray


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", toxic_rows: int = 4000,
        clean_rows: int = 8000, terms: int = 400) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic): from all of them up to ``toxic_rows`` toxic and ``clean_rows``
    other rows, else from as many as that, chosen by a hash of the id. Only ids of that bounded sample are broadcast, and only its
    lexicon counts come to the driver. Without a label of each kind the model scores every text 0."""
    labels = labels.select(F.col(id_col).alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).dropna()
    kinds = {r.toxic: r["count"] for r in labels.where("toxic in (0, 1)").groupBy("toxic").count().collect()}
    if len(kinds) < 2:
        return ToxicityModel([], np.array([0.0] * 4 + [-30.0]))
    some = lambda toxic, n: labels.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    chosen = F.broadcast(some(1, toxic_rows).unionByName(some(0, clean_rows)))
    sample = (docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
              .join(chosen, "doc_id").select("text", "toxic"))

    n = [min(kinds[0], clean_rows), min(kinds[1], toxic_rows)]
    odds = (F.col("toxic") + 0.5) / n[1] / ((F.col("clean") + 0.5) / n[0])
    lexicon = [r.term for r in sample.mapInPandas(_term_counts, "term string, clean long, toxic long").groupBy("term")
               .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
               .where((F.col("toxic") >= max(3, n[1] // 200)) & (odds >= 4))
               .orderBy(F.desc(F.col("toxic") * F.log(odds)), "term").limit(terms).collect()]

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = TextFeatures(lexicon)
        for batch in batches:
            yield pd.DataFrame({"x": [features(t).astype(np.float32).tobytes() for t in batch["text"]], "toxic": batch["toxic"]})

    known = sample.mapInPandas(vectors, "x binary, toxic int").toArrow()
    x = np.array([np.frombuffer(v, np.float32) for v in known.column("x").to_pylist()], float).reshape(-1, len(lexicon) + 4)
    given = known.column("toxic").to_numpy()
    voters = [x[:, i:len(lexicon):_LEXICONS].any(1) for i in range(min(_LEXICONS, len(lexicon)))]
    patterns = [x[:, -4 + i] > np.log1p(n) for i, n in enumerate((5, 2, 1, 1))]
    chance = label_model(np.column_stack(voters + patterns), given)
    weight = np.where(given == 1, kinds[1] / n[1], kinds[0] / n[0])
    return ToxicityModel(lexicon, _linear(x, chance, weight / weight.mean()))


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, score from 0 to 1, predicted (1 from a score of 0.5). Whole texts are
    read and nothing else; a null text counts as empty."""

    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = TextFeatures(model.lexicon)
        for batch in batches:
            at = [float(features(t) @ model.weights[:-1] + model.weights[-1]) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-np.clip(at, -30, 30)))})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(scores, f"doc_id {kind}, score double").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
