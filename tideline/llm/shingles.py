"""The set of word shingles of a text, as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np

_FOLD = bytes(32 if b in b" \t\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
_random = np.random.default_rng(2024)
_BYTE = _random.integers(0, 2**64, 256, np.uint64)
_PLACE = _random.integers(0, 2**63, 1 << 14, np.uint64) * np.uint64(2) + np.uint64(1)
_PIECE = 1 << 20


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A different, evenly spread number for each number."""
    x = (x ^ np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def word_hashes(text: str) -> np.ndarray:
    """One hash for each word: a run of anything but ASCII white space, with A-Z in lower case."""
    data, at, found = text.encode("utf-8", "surrogatepass").translate(_FOLD), 0, [np.zeros(0, np.uint64)]
    while at < len(data):
        end = data.find(b" ", at + _PIECE)
        end = len(data) if end < 0 else end
        raw = np.frombuffer(data, np.uint8, end - at, at)
        inside = raw != 32
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        lengths = edges[1::2] - edges[::2]
        if len(lengths):
            first = np.cumsum(lengths) - lengths
            place = np.arange(lengths.sum()) - np.repeat(first, lengths)
            found.append(np.add.reduceat(_BYTE[raw[inside]] * _PLACE[place % len(_PLACE)], first))
        at = end
    return np.concatenate(found)


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; of the whole sequence if it is shorter; none
    without words."""
    each = word_hashes(text)
    if not len(each):
        return each
    words = min(words, len(each))
    shingle = np.full(len(each) - words + 1, words, np.uint64)
    for i in range(words):
        shingle = mixed(shingle ^ each[i:len(each) - words + 1 + i], i)
    return np.unique(shingle)
