"""Byte-level BPE: texts to token ids and back, exact for pieces of any length.

A text falls apart into pieces, which no token crosses. A piece that is no token itself is merged pair by pair.
For long pieces a segment tree over the bytes holds, for every stretch, the leftmost pair of lowest rank. The next
merge is read at the root, and each merge changes three leaves on the way up, so a piece of n bytes takes n log n
steps. Workers remember the ids of short pieces, and hand on their rows a few hundred at a time.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How texts are split for the vocabularies at hand: contractions, words, numbers, signs and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces that a worker remembers before it forgets those not met lately, and their greatest length in characters.
_REMEMBERED, _SHORT = 100_000, 64
#: Bytes up to which looking through all pairs of a piece is faster than a tree.
_SCANNED = 64
#: Characters beyond which a text's pieces are made one at a time.
_LONG = 1 << 20
#: Rows that a worker holds as Python objects at a time.
_ROWS = 256


class BytePairs(dict):
    """The ids of pieces, as little-endian unsigned 32-bit integers, for a file of ranks (``base64 rank`` lines)."""

    def __init__(self, path: str, pattern: str = PATTERN):
        super().__init__()
        with open(path, "rb") as lines:
            self.ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pieces = regex.compile(pattern)
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece) or np.array(self.merged(piece.encode()), "<u4").tobytes()
        if len(piece) <= _SHORT:
            if len(self) >= _REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids

    def merged(self, piece: bytes) -> list[int]:
        """The ids of one piece: the pair of lowest rank merges first, the leftmost of several."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        return self._scanned(piece) if len(piece) <= _SCANNED else self._by_tree(piece)

    def _scanned(self, piece: bytes) -> list[int]:
        rank_of, none = self.ranks.get, 1 << 32
        parts = [piece[at:at + 1] for at in range(len(piece))]
        pairs = [rank_of(piece[at:at + 2], none) for at in range(len(piece) - 1)]
        while pairs and (least := min(pairs)) < none:
            at = pairs.index(least)
            parts[at] += parts.pop(at + 1)
            del pairs[at]
            if at < len(pairs):
                pairs[at] = rank_of(parts[at] + parts[at + 1], none)
            if at:
                pairs[at - 1] = rank_of(parts[at - 1] + parts[at], none)
        return [self.ranks[part] for part in parts]

    def _by_tree(self, piece: bytes) -> list[int]:
        rank_of, size = self.ranks.get, len(piece)
        leaves = 1 << (size - 1).bit_length()
        none = leaves << 32
        after, before = list(range(1, size + 2)), list(range(-1, size + 1))
        # Each leaf holds rank and place, in one number, of the pair that begins there; each node its lesser child.
        least = [none] * (2 * leaves)
        for at in range(size - 1):
            rank = rank_of(piece[at:at + 2])
            if rank is not None:
                least[leaves + at] = rank * leaves + at
        for node in range(leaves - 1, 0, -1):
            left, right = least[2 * node], least[2 * node + 1]
            least[node] = left if left < right else right
        while least[1] < none:
            at = least[1] % leaves
            gone = after[at]
            after[at] = end = after[gone]
            before[end], after[gone] = at, size
            for leaf in (gone, at, before[at]):
                if leaf < 0:
                    continue
                value, node = none, leaf + leaves
                if after[leaf] < size:
                    rank = rank_of(piece[leaf:after[after[leaf]]])
                    if rank is not None:
                        value = rank * leaves + leaf
                least[node] = value
                while node > 1:
                    other = least[node ^ 1]
                    if other < value:
                        value = other
                    node >>= 1
                    if least[node] == value:
                        break
                    least[node] = value
        ids, at = [], 0
        while at < size:
            ids.append(self.ranks[piece[at:after[at]]])
            at = after[at]
        return ids

    def encode(self, text: str) -> bytes:
        found = self.pieces.findall(text) if len(text) < _LONG else (m[0] for m in self.pieces.finditer(text))
        return b"".join(map(self.__getitem__, found))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairs:
    """One codec for each file and Python worker."""
    return BytePairs(path)


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that few texts at a time are Python objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            yield batch.slice(at, _ROWS)


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_tokens and ids, packed as little-endian unsigned 32-bit integers.

    Special tokens are ordinary text. A null text counts as empty and has no ids; rows that repeat are encoded
    each; other columns are ignored. The file must lie at the same path on every executor."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks_path)
        for few in _few(batches):
            ids = pa.array([own.encode(text.as_py()) for text in few["text"]], pa.binary())
            yield pa.RecordBatch.from_arrays([few["doc_id"], ids], ["doc_id", "ids"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return (rows.mapInArrow(encoded, f"doc_id {kind}, ids binary")
            .select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids"))


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` (with ``ids`` as ``encode`` gives them) with the column ``decoded``: the text in UTF-8."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks_path)
        for few in _few(batches):
            texts = pa.array([own.decode(ids.as_py()) for ids in few["ids"]], pa.binary())
            yield pa.RecordBatch.from_arrays([*few.columns, texts], [*few.schema.names, "decoded"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name != "decoded")
    return encoded.drop("decoded").mapInArrow(decoded, f"{columns}, decoded binary")
