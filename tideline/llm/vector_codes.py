"""Compression of vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

The distinct parts of a batch form a trie: sorted, those with the same leading components lie side by side. The
squared distances to all entries are summed up along the trie, depth first, so a common beginning is paid for once.
Below a node with few parts, the rest of their components is added in one step; each leaf then takes the nearest
entry, and counts as often as its part occurs.

Vectors never move: tasks send sums for each entry, and the codebooks are all that the driver holds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.work import WorkTables

#: Components are kept as integers: this many steps to one.
STEPS = 1024
#: The largest component, in steps. It keeps all sums of squares within 64 bits.
_LARGEST = 1 << 24
#: Parts below a node of the trie that are finished together.
_FEW = 64


def distinct_parts(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, and for each row of ``parts`` its place among them."""
    order = np.lexsort(parts.T[::-1])
    in_order = parts[order]
    new = np.r_[True, (in_order[1:] != in_order[:-1]).any(1)][:len(parts)]
    place = np.empty(len(parts), np.int64)
    place[order] = np.cumsum(new) - 1
    return in_order[new], place


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index of the nearest row of ``book``, squared distance) for ``parts``, which are distinct and sorted. The
    lowest index wins a tie."""
    width = parts.shape[1]
    most = int(max(np.abs(parts).max(initial=0), np.abs(book).max(initial=0)))
    exact = np.float64 if 4 * width * most * most < 1 << 53 else np.int64
    parts, book = parts.astype(exact), book.astype(exact)
    found, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    nodes = [(0, len(parts), 0, np.zeros(len(book), exact))] if len(parts) else []
    while nodes:
        low, high, depth, shared = nodes.pop()
        value = parts[low:high, depth]
        first = np.r_[0, np.flatnonzero(np.diff(value)) + 1]
        sizes = np.diff(np.r_[first, high - low])
        below = shared + (value[first][:, None] - book[:, depth]) ** 2
        large = (sizes > _FEW) & (depth + 1 < width)
        nodes += [(low + at, low + at + n, depth + 1, below[i]) for i, at, n in zip(np.flatnonzero(large), first[large], sizes[large])]
        child = np.repeat(np.arange(len(first)), sizes)
        done = np.flatnonzero(~large[child])
        rest, entries = parts[low + done, depth + 1:], book[:, depth + 1:]
        total = below[child[done]] + (rest * rest).sum(1)[:, None] - 2 * rest @ entries.T + (entries * entries).sum(1)
        found[low + done] = total.argmin(1) if len(done) else 0
        distance[low + done] = total.min(1) if len(done) else 0
    return found, distance


def _cut(vectors: pd.Series, parts: int) -> np.ndarray:
    """(part, row, component) of a column of vectors, with zeros after the last component if they don't divide."""
    rows = np.stack(vectors).astype(np.int64)
    rows = np.pad(rows, ((0, 0), (0, -rows.shape[1] % parts)))
    return rows.reshape(len(rows), parts, -1).transpose(1, 0, 2)


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components of the codebooks as decimal numbers with commas between, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def _tallied(kept: DataFrame, books: np.ndarray) -> np.ndarray:
    """``books`` with each entry replaced by the mean, rounded down, of the parts nearest to it."""
    parts, entries, width = books.shape

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, count = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for part, rows in enumerate(_cut(batch["vector"], parts)):
                own, place = distinct_parts(rows)
                times = np.bincount(place, minlength=len(own))
                entry, _ = nearest(own, books[part])
                np.add.at(total[part], entry, own * times[:, None])
                np.add.at(count[part], entry, times)
        part, entry = np.nonzero(count)
        yield pd.DataFrame({
            "part": np.repeat(part, width), "entry": np.repeat(entry, width), "place": np.tile(np.arange(width), len(part)),
            "n": np.repeat(count[part, entry], width), "total": total[part, entry].ravel()})

    sums = (kept.select("vector").mapInPandas(tally, "part int, entry int, place int, n long, total long")
            .groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toPandas())
    books = books.copy()
    books[sums["part"], sums["entry"], sums["place"]] = sums["total"] // sums["n"]
    return books


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
             parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """(codes, codebooks). Codes have vec_id, label, code (two hex digits for each part) and error, the squared
    distance to the entries in steps of 1/1024. Codebooks are integers by part, entry and component.

    The first ``entries`` (up to 256) ids give the first codebooks; each of ``rounds`` moves the entries to the
    mean of their parts. Vectors that are null or empty, hold null or non-finite components or have another length than
    that of the smallest id are left out. Components beyond 16384 either way count as that. Equal vectors get equal codes;
    rows without an id come last; other columns are ignored. Without a usable vector, both results are empty.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code holds two hex digits for each part, so up to 256 entries")
    work = WorkTables(vectors.sparkSession, "vector-codes")
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector_col) > 0)
    steps = lambda x: F.floor(F.greatest(F.least(x.cast("double") * STEPS, F.lit(float(_LARGEST))), F.lit(-float(_LARGEST)))).cast("int")
    kept = work.save(vectors.where(usable).select(
        F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.transform(vector_col, steps).alias("vector")))
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(1).select(F.size("vector")).collect()
    length = first[0][0] if first else 0
    kept = kept.where(F.size("vector") == length)
    start = kept.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").toPandas()["vector"]
    books = _cut(start, parts) if len(start) else np.zeros((parts, 0, 0), np.int64)
    for _ in range(rounds if len(start) else 0):
        books = _tallied(kept, books)

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes, error = np.zeros((len(batch), parts), np.uint8), np.zeros(len(batch), np.int64)
            for part, rows in enumerate(_cut(batch["vector"], parts)):
                own, place = distinct_parts(rows)
                entry, distance = nearest(own, books[part])
                codes[:, part] = entry[place]
                error += distance[place]
            yield batch[["vec_id", "label"]].assign(code=[code.tobytes().hex() for code in codes], error=error)

    types = dict(kept.dtypes)
    return work.save(kept.mapInPandas(coded, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long")), books
