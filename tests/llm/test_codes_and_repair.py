"""Vector codes, byte-level BPE and repaired conversations against brute force. All texts are made up here."""

import hashlib
import heapq
import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from tideline.llm import byte_pairs, vector_codes
from tideline.llm.conversation_repair import RepairedConversations, tables

NAN = float("nan")


def plain_codes(vectors, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    x = np.floor(1024 * np.array([v for _, v in sorted(vectors)])).astype(int).reshape(len(vectors), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for last in range(rounds + 1):
        far = ((x[:, :, None] - books[None]) ** 2).sum(-1)
        code = far.argmin(-1)
        for p, e in itertools.product(range(parts), range(books.shape[1])):
            if last < rounds and (code[:, p] == e).any():
                books[p, e] = x[code[:, p] == e, p].sum(0) // (code[:, p] == e).sum()
    return code, far.min(-1).sum(1), books


def test_vector_codes_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    good = [(i, rng.choice([-1.5, -0.2, 0.01, 0.7, 3.0], 8).tolist() if i % 3 else rng.normal(size=8).tolist()) for i in range(600)]
    good += [(600 + i, good[0][1]) for i in range(50)]
    odd = [(-1, None), (-2, [NAN] * 8), (-3, [None] * 8), (-4, [float("inf")] * 8), (-5, []), (700, [1.0])]
    docs = spark.createDataFrame([(i, v, i % 3 or None, "x") for i, v in good + odd],
                                 "vec_id long, embedding array<double>, label int, code string").repartition(5)
    codes, books = vector_codes.compress(docs, entries=20)
    want, errors, want_books = plain_codes(good, 4, 20, 4)
    assert (books == want_books).all()
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == {
        i: (bytes(c.tolist()).hex(), e) for (i, _), c, e in zip(sorted(good), want, errors)}


def test_vector_codes_of_few_and_of_huge_vectors(spark):
    rows = spark.createDataFrame([(1, [1e300, 1.0, 2.0], None), (2, [-1e300, 1.0, 2.0], None)], "vec_id long, embedding array<double>, label int")
    assert {(r.vec_id, r.code, r.error) for r in vector_codes.compress(rows)[0].collect()} == {(1, "00000000", 0), (2, "01000000", 0)}
    codes, books = vector_codes.compress(rows.limit(0))
    assert codes.count() == 0 and books.size == 0


def test_byte_pairs_equal_the_library(spark):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    own = byte_pairs.BytePairs(path)
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    texts = [None, "", " ", "a", "don't  stop\n\n now\t", "x<|endoftext|>y", "日本 語 １２", "é" * 3000, "ab" * 5000, "\x1c\x85 ​　z", "\0", "same", "same"]
    texts += ["".join(random.Random(i).choices("abcdeéß '\n.1", k=400)) for i in range(50)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = byte_pairs.encode(docs, path)
    got = {r.doc_id: r for r in byte_pairs.decode(encoded, path).collect()}
    for i, text in enumerate(texts):
        ids = np.frombuffer(got[i].ids, "<u4").tolist()
        assert ids == library.encode_ordinary(text or "") and got[i].n_tokens == len(ids)
        assert got[i].decoded == (text or "").encode()
    assert byte_pairs.encode(docs.limit(0), path).count() == 0


def test_short_pieces_merge_as_long_ones_do():
    own = byte_pairs.BytePairs(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    rng = random.Random(3)
    for size in [*range(1, 65)] * 5:
        piece = "".join(rng.choices("aaeinrstäя", k=size)).encode()
        assert own._scanned(piece) == own._by_tree(piece), piece


def test_byte_pairs_hand_on_few_rows_at_a_time(spark, monkeypatch):
    """A batch of long texts must not be held as Python objects, nor its ids and decoded texts pile up, before rows are handed on."""
    path, functions = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), []
    frame = type(spark.range(0))
    for name in ("mapInArrow", "mapInPandas"):
        monkeypatch.setattr(frame, name, lambda self, f, *a, _m=getattr(frame, name), **k: functions.append(f) or _m(self, f, *a, **k))
    byte_pairs.decode(byte_pairs.encode(spark.createDataFrame([(1, "a")], "doc_id long, text string"), path), path)
    batch = pa.RecordBatch.from_pydict({"doc_id": range(5000), "text": ["so it goes "] * 5000})
    for function in functions:
        out = list(function(iter([batch])))
        assert max(len(part) for part in out) <= 1000 and sum(len(part) for part in out) == 5000
        batch = pa.Table.from_batches(out).combine_chunks().to_batches()[0]
    assert set(batch["decoded"].to_pylist()) == {b"so it goes "}


def cheapest(digits):
    """Cost and letters of the cheapest edits, by trying them in order of cost and then letters."""
    after = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
    waiting, seen = [(0, "", 0, 0)], set()
    while True:
        cost, letters, read, state = heapq.heappop(waiting)
        if (read, state) in seen:
            continue
        seen.add((read, state))
        if read == len(digits) and state in (0, 3):
            return cost, letters
        ways = [("I", 3, role, read) for role in "ua"]
        if read < len(digits):
            role, fault = "suao"[int(digits[read], 13) // 3], int(digits[read], 13) % 3
            heapq.heappush(waiting, (cost + 4, letters + "D", read + 1, state))
            if fault < 2:
                ways += [("K", 3 * fault, role, read + 1), *(("R", 3 + 3 * fault, r, read + 1) for r in "ua")]
        for letter, price, role, to in ways:
            if (state, role) in after:
                heapq.heappush(waiting, (cost + price, letters + letter, to, after[state, role]))


def test_cheapest_edits_equal_a_search():
    rng = random.Random(7)
    every = ["".join(s) for n in range(4) for s in itertools.product("0123456789ab", repeat=n)]
    for digits in every + ["".join(rng.choices("0123456789ab", k=rng.randint(4, 40))) for _ in range(500)]:
        assert tables().repair(digits) == cheapest(digits), digits


def repaired_by_hand(turns):
    """The report and the repaired lines of one conversation, turn by turn."""
    turns = sorted(((t is not None, t, r or " ", " " if x is None else x) for t, r, x in turns), key=lambda t: (t[0], t[1] or 0, *t[2:]))
    faults, seen, digits = [], set(), ""
    for _, _, role, text in turns:
        bare = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
        digits += "0123456789ab"[3 * ("sua" + role[:1]).index(role[:1]) + {"": 0, "truncated": 1}.get(faults[-1], 2)]
    cost, letters = cheapest(digits)
    initials = [role[:1] for _, _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    known = [t for _, t, _, _ in turns if t is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    lines, left = [], iter(turns)
    for letter in letters:
        _, _, role, text = next(left) if letter != "I" else (0, 0, "", "")
        if letter in "RI":
            role = "assistant" if lines and lines[-1].startswith("user:") else "user"
        if letter != "D":
            lines.append(f"{role}:{text}")
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, letters), "\n".join(lines)


@pytest.fixture(scope="module")
def conversations():
    """Made-up turns with every kind of fault."""
    rng = random.Random(11)
    texts = ["Yes.", "No!", "Why?", "so \n", "", None, " \t", "Fine. ", "Long. " * 300]
    return [(c, rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool"]), rng.choice(texts))
            for c in range(150) for _ in range(rng.randint(1, 9))]


def test_conversations_are_repaired(spark, conversations):
    rows = spark.createDataFrame([(*t, "x", 1) for t in conversations], "conv_id long, turn long, role string, text string, place string, row int")
    repaired = RepairedConversations(rows.repartition(5))
    want = {c: repaired_by_hand([t[1:] for t in conversations if t[0] == c]) for c in range(150)}
    assert {r[0]: r[1:] for r in map(tuple, repaired.report().collect())} == {c: report for c, (report, _) in want.items()}
    assert {r.conv_id: r.sha256 for r in repaired.digests().collect()} == {
        c: hashlib.sha256(lines.encode()).hexdigest() for c, (_, lines) in want.items() if lines}


def test_no_conversations(spark):
    repaired = RepairedConversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert repaired.report().count() == repaired.digests().count() == 0
