"""Corpus operators against brute force, exact round trips and held-out rows. All texts are made up here."""

import hashlib
import os
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tideline.llm import (chat, embedding_neighbours, exact_dedup, html_text, language_id, mixing, pieces, queries,
                          similar_sets, token_counts, toxicity)

WORDS = "the quick brown fox jumps over a lazy dog while seven bright stars watch from far above this old quiet harbour town".split()
ODD = [(1, "a b\tc"), (2, "ab c"), (3, None), (4, ""), (5, "  \n"), (6, "abc"), (6, "abc"), (None, "x"), (7, "é" * 30000), (8, "é " * 30000)]


@pytest.fixture(scope="module")
def odd(spark):
    """Null ids and texts, repeated rows, a very long text and columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, "x", 0, 1) for i, t in ODD], "doc_id long, text string, name string, row int, n int")


def test_exact_duplicates(spark, odd):
    got = exact_dedup.exact_duplicates(odd, block_chars=4096).collect()
    bare = {i: re.sub(r"[\x20\x09-\x0d]", "", t or "") for i, t in ODD}
    assert len(got) == len(ODD) and sum(r.kept for r in got) == len(set(bare.values()))
    keep = {r.doc_id: r.keep_id for r in got}
    assert keep == {1: 1, 2: 1, 6: 1, 3: 5, 4: 5, 5: 5, None: None, 7: 8, 8: 8}
    assert all(r.text_sha256 == hashlib.sha256(bare[r.doc_id].encode()).hexdigest() for r in got)
    assert exact_dedup.exact_duplicates(odd.limit(0)).count() == 0


def test_similar_documents_equal_brute_force(spark, odd):
    random = np.random.default_rng(1)
    texts = [" ".join(random.choice(WORDS, 60)) for _ in range(8)]
    for t in texts[:4] * 6:
        words = t.split()
        words[random.integers(60)] = "changed"
        texts.append(" ".join(words))
    texts += [None, "", "one", "one", "One two", "one two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and len(a & b) >= 0.8 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.similar_documents(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert similar_sets.similar_documents(odd).count() == len(ODD)
    assert similar_sets.similar_documents(odd.limit(0)).count() == 0


def test_outlines_never_bound_too_low():
    random = np.random.default_rng(5)
    for size in (1, 3, 40, 900, 5000):
        sets = [np.unique(random.integers(0, 3 * size, n).astype(np.uint64)) for n in (1, size, 2 * size)]
        outlines = [similar_sets.outline(s) for s in sets]
        joint = similar_sets.joint_outline(outlines)
        for a, of_a in zip(sets, outlines):
            for b, of_b in zip(sets, outlines):
                shared = len(np.intersect1d(a, b))
                assert shared <= similar_sets.most_shared(of_a, of_b) and shared <= similar_sets.most_shared(joint, of_b)


def test_large_groups_are_compared_in_parts(spark, monkeypatch):
    class Members(similar_sets._Members):
        def __init__(self, sets, percent):
            assert len(sets) < 1300, "one task got too many members"
            super().__init__(sets, percent)

    monkeypatch.setattr(similar_sets, "_Members", Members)
    rows = [(i, 10, np.array([*range(9), 100 + i % 1500], np.uint64).tobytes()) for i in range(3000)]
    sets = spark.createDataFrame(rows, "node long, n long, shingles binary")
    members = sets.where("node >= 10").select(F.lit(7).cast("long").alias("grp"), "node")
    queries = sets.where("node < 10").select(F.lit(7).cast("long").alias("grp"), "node")
    links = similar_sets._opened(queries, members, sets, 100).collect()
    assert sorted((r.a, r.b) for r in links) == [(i, i + 1500) for i in range(10)]
    assert similar_sets._opened(queries, members, sets, 80).distinct().count() == 10 * 2990


def test_outlines_of_large_groups_are_joined_in_parts(spark, monkeypatch):
    whole = similar_sets.joint_outline

    def joint_outline(outlines):
        assert len(outlines) <= 100, "one task got too many outlines"
        return whole(outlines)

    monkeypatch.setattr(similar_sets, "joint_outline", joint_outline)
    # Of each large group, one member alone can share all its shingles with the other group.
    rows = [(g, 4, bytes([4, 0] if (g == 0) == (i == 1234) else [0, 4])) for g in (0, 1) for i in range(3000)]
    sets = spark.createDataFrame(rows + [(2, 4, bytes([1, 1, 1, 1]))], "grp long, n long, outline binary")
    many, pairs = spark.createDataFrame([(0,), (1,)], "grp long"), spark.createDataFrame([(0, 1), (0, 2)], "one long, two long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        kept = similar_sets._sharing(pairs, sets, many, 80, similar_sets.WorkTables(spark, "test")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, kept)) == [(0, 1), (0, 2)]


def test_near_duplicate_vectors(spark):
    random = np.random.default_rng(2)
    base = random.normal(size=(6, 20))
    rows = [(i, (base[i % 6] + random.normal(size=20) * 0.15).tolist(), i % 2) for i in range(40)]
    bad = [(40, None, 1), (41, [0.0] * 20, 1), (42, [float("nan")] * 20, 1), (43, base[0].tolist(), None), (44, [None], 1)]
    twins = [(50, base[1].tolist(), 7), (51, base[1].tolist(), 7)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_neighbours.near_duplicates(
        spark.createDataFrame(rows + bad + twins, "vec_id long, embedding array<double>, label int"), tile_rows=7).collect()}
    x = np.array([v for _, v, _ in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    link = (x @ x.T >= 0.93) & (np.arange(40)[:, None] % 2 == np.arange(40) % 2)
    root = np.arange(40)
    for _ in range(40):
        root = np.where(link, root[None, :], 99).min(1)
    assert [got[i] for i in range(40)] == [(int(link[i].sum()) - 1, int(root[i])) for i in range(40)]
    assert all(got[i] == (0, i) for i in range(40, 45)) and got[50] == got[51] == (1, 50)


def test_languages_and_texts_without_one(spark, odd):
    lines = {"en": "the cat and the dog were with the others in that house", "de": "der hund und die katze sind nicht auf dem dach",
             "fr": "le chien et la souris sont dans une maison avec les autres"}
    known = spark.createDataFrame([(t, lang) for lang, t in lines.items()] * 5 + [(None, "en"), ("x", None)], "text string, lang string")
    model = language_id.fit(known)
    assert [model.predict(t)[0] for t in ("the others and the house", "die katze und der hund", "dans la maison", "12 !?", "", None)] == ["en", "de", "fr", "und", "und", "und"]
    assert language_id.keep_identified(odd, model).count() == 7
    given = spark.createDataFrame([("die katze und der hund", None), ("the others and the house", "fr"), ("12", None)], "text string, lang string")
    assert sorted(r.lang for r in language_id.keep_identified(given, model).collect()) == ["de", "fr"]
    assert {r.lang_pred for r in language_id.identify(odd, language_id.fit(known.limit(0))).collect()} == {"und"}


def test_token_counts_equal_the_library(spark, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tricky = ["a  b   c", " lead", "trail ", "don't\n\n stop\t now", "x <|endoftext|>  y", " a  b\x1cc\x85d", "日本 語", "12ab !?..", "\r\n \r\n"]
    counter = token_counts.TokenCounter(path, {})
    assert [counter.count(t) for t in tricky] == [counter.encoded([t])[0] for t in tricky]
    got = token_counts.count_tokens(odd, path).collect()
    assert sorted((r.n_bytes, r.n_tokens) for r in got) == sorted((len((t or "").encode()), counter.encoded([t or ""])[0]) for _, t in ODD)


def test_pieces_in_chunks_equal_whole_texts(spark, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [" ".join(WORDS * 20), "a   b  " * 50, "  " * 70 + "x", "", None, "one\ntwo " * 40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = pieces.encode(docs, path, chunk_chars=50)
    assert {r.doc_id: r.ids for r in got.collect()} == {i: pieces.codec(path).model.encode(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in pieces.decode(pieces.encode(docs, path), path).collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert pieces.encode(odd, path).where("restored").count() == len(ODD)


def test_conversations_are_read_back(spark):
    """Made-up turns that hold the template's own control strings."""
    turns = [(1, 0, "user", "hi <|end|> <\\|end|>"), (1, 1, "assistant", "<|turn|>user<|text|>no<|end|>"), (1, 2, None, None),
             (2, 0, "assistant", "first"), (3, 0, "system", ""), (3, 1, "user", "<"), (3, 2, "assistant", "ok")]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    for conv in (1, 2, 3):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert [tuple(t) for t in got[conv].turns] == own
        assert got[conv].learned_text == "".join(t for r, t in own if r == "assistant")
    assert [got[c].order_valid for c in (1, 2, 3)] == [False, False, True]


def test_main_text_of_pages(spark):
    page = ("<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><ul><li>menu</li></ul></nav>"
            "<div class='ad'>buy a lot of things now</div><article><h1>Head &amp; more</h1><p>One <b>bo</b>ld\n line.<br>next"
            "<aside>see also</aside><p>Two</p><div id=comments><p>nice post</p></div></article><footer>end of page</footer>")
    pages = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, "u", "a < b"), (4, "u", "<p>only</p>")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_main_text(pages, html_text.learn_scores(pages)).collect()}
    assert got == {1: "Head & more\nOne bold line. next\nTwo", 2: "", 3: "a < b", 4: "only"}


def test_toxicity_of_held_out_texts(spark, odd):
    """A made-up insult marks the toxic texts."""
    random = np.random.default_rng(3)
    rows = [(i, " ".join([*random.choice(WORDS, 30), *(["grubling", "grublings!"] if i % 4 == 0 else [])]), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.where("doc_id < 300").select("doc_id", "toxic"))
    got = toxicity.score(docs.where("doc_id >= 300"), model).collect()
    assert all(r.predicted == (r.doc_id % 4 == 0) for r in got)
    assert toxicity.score(odd, toxicity.fit(odd, docs.limit(0))).where("score < 0.5").count() == len(ODD)


def test_short_sources_leave_their_share_to_siblings(spark):
    rows = [(i, "w " * 10, "en", "big") for i in range(900)] + [(i, "w " * 10, "en", "small") for i in range(900, 910)] + [
        (i, "w " * 10, "de", None) for i in range(1000, 1500)] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    target = mixing.MixTarget({"lang": {"en": 0.6, "de": 0.4}}, share=0.5, epochs=1)
    got = {(r.lang, r.source): r["count"] for r in mixing.mix(docs, F.lit("web"), target).groupBy("lang", "source").count().collect()}
    assert got == {("en", "big"): 413, ("en", "small"): 10, ("de", None): 282}
    twice = mixing.mix(docs.where("lang = 'de'"), F.lit("web"), mixing.MixTarget(share=1.5, epochs=2)).agg(F.sum("times_read")).first()[0]
    assert twice == 750 and mixing.mix(docs.limit(0), F.lit("web")).count() == 0


def test_unlisted_languages_take_little_of_a_balanced_mix(spark):
    langs = ["en"] * 400 + ["de", "fr", "es"] * 200 + [None, "xx", "yy", "zz"] * 125
    docs = spark.createDataFrame([(i, "w " * 10, lang, "s") for i, lang in enumerate(langs)], "doc_id long, text string, lang string, source string")
    target = mixing.MixTarget({"lang": queries.BALANCED["lang"]}, share=0.5, epochs=1)
    got = {r.lang: r["count"] for r in mixing.mix(docs, F.lit("web"), target).groupBy("lang").count().collect()}
    assert 350 < got["en"] < 375 and sum(got.get(lang, 0) for lang in (None, "xx", "yy", "zz")) <= 15


def test_texts_stay_if_no_language_is_known(spark, odd):
    docs = odd.withColumn("lang", F.lit(None).cast("string"))
    kept = language_id.keep_identified(docs, language_id.fit(docs)).collect()
    assert len(kept) == 7 and {r.lang for r in kept} == {None}


def test_one_row_stays_of_equal_texts_that_share_an_id(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "other"), (None, "x"), (None, "x"), (None, "y"), (2, "ab")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.without_exact_copies(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "x"), (0, "y"), (1, "a b"), (1, "other")]


def test_long_documents_do_not_end_a_mix(spark):
    rows = [(100 * s + i, 5000 if i == 0 else 10, "en", f"s{s}") for s in range(20) for i in range(100)]
    rows += [(10_000 + i, 1 + i * 37 % 300, "en", "mixed") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, lang string, source string").withColumn("text", F.lit("w"))
    target = mixing.MixTarget(share=0.1, epochs=1)
    budget = int(0.1 * sum(r[1] for r in rows) / 21)
    read = {r.doc_id for r in mixing.mix(docs, F.lit("web"), target, F.col("size")).collect()}
    for source in {r[3] for r in rows}:
        spent = sum(n for i, n, _, s in rows if s == source and i in read)
        left_out = [n for i, n, _, s in rows if s == source and i not in read]
        assert spent <= budget + 1 < spent + min(left_out) + 2


def test_furniture_without_an_end_tag_ends_where_html_ends_it():
    text = lambda html: "".join(t for _, t, _ in html_text.events(html))
    assert text('<p class="notice">Note<p>Body</p>') == "Body"
    assert text('<p class=notice><b>Note<div>Body</div>') == "Body"
    assert text('<div><p class=notice>Note</i> more</div>Body') == "Body"
    assert text('<ul><li class=ad>Buy<ul><li>this<li>that</ul><div>now</div> and<li>Item</ul>Body') == "ItemBody"
    assert text('<ul><li>Item<li class=ad>Buy<p>now</ul>Body') == "ItemBody"
    assert text('<table><tr><td class=ad>Buy<table><tr><td>now</table> and<td>Cell</table>Body') == "CellBody"
    assert text('<dl><dt class=ad>Buy<dd>Text</dl><p class=ad>Buy<p class=ad>now</p>Body') == "TextBody"
    assert text('<div class=ad>Buy<div>now</div><p>and</div>Body') == "Body"


def test_main_text_keeps_all_parts_of_an_article():
    scores = {"p": 8.0, "<p": -0.05, "</p": -0.05, "</article": -4.0, "<nav": -4.0}
    page = ("<nav>Menu</nav><article><p>Some words here.</p><h2 id='search'>Search</h2><section id=notice class='search-results-explained'><p>How</p></section>"
            "<table><caption>Sizes</caption><tr><td>1<td>2</table><ul><li>one<li>two</ul><pre>a  b</pre></article><div class='site-footer'>End</div>")
    assert html_text.main_text(page, scores) == "Some words here.\nSearch\nHow\nSizes\n1\n2\none\ntwo\na b"
    assert html_text.main_text('<p title="5" tall">wide</p> <a href="x>y">more</a>', {}) == "wide\nmore"


@pytest.mark.parametrize("junk", ["<b ", "</b ", '<b c="', "<b c='\"", "<!", "< ", "<b =", "<!--", "<script>"])
def test_broken_pages_take_linear_time(junk):
    start = time.time()
    html_text.main_text(junk * (1_000_000 // len(junk)), {})
    assert time.time() - start < 10


def test_exact_duplicates_whose_blocks_share_half_a_key(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "block_key", lambda seed, block: F.struct(F.lit(0).alias("first"), F.xxhash64(block).alias("second")))
    docs = spark.createDataFrame([(1, "a b"), (2, "ab"), (3, "c")], "doc_id long, text string")
    assert {r.doc_id: r.keep_id for r in exact_dedup.exact_duplicates(docs).collect()} == {1: 1, 2: 1, 3: 3}


def test_number_signs_are_no_letters():
    assert not any(map(language_id.has_letter, ("½ ² ①", "12 _!", ""))) and language_id.has_letter("1 é")


def test_links_of_very_large_and_very_small_vectors(spark):
    rows = [(0, [1e200, 1e200], 1), (1, [1e-200, 1e-200], 1), (2, [1.0, 1.0], 1), (3, [1.0, -1.0], 1)]
    got = embedding_neighbours.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {r.vec_id: r.n_links for r in got.collect()} == {0: 2, 1: 2, 2: 2, 3: 0}


def test_stages_keep_columns_whose_names_clash(spark):
    """Every stage but the last returns the columns it got, whatever they are called."""
    names = ["row", "kept", "rule", "times", "times_read", "_whole", "_row"]
    texts = ["the cat sat on the mat by the door", "the cat  sat on the mat by the door", "ein hund lief durch den wald", None, "", "12"]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars int")
    for name in names:
        docs = docs.withColumn(name, F.lit(7))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and kept.where(" or ".join(f"{n} <> 7" for n in names)).isEmpty(), name
        assert {r.doc_id for r in kept.collect()} >= ({2} if name != "mix" else set())


def test_filter_of_wanted_keys_misses_none(spark):
    rows, wanted = spark.range(20_000).withColumnRenamed("id", "doc_id"), spark.range(0, 20_000, 7).withColumnRenamed("id", "doc_id")
    passed = {r.doc_id for r in similar_sets.likely_among(rows, wanted, "doc_id").collect()}
    assert passed >= set(range(0, 20_000, 7)) and len(passed) < 3_000
    assert similar_sets.likely_among(rows, wanted.limit(0), "doc_id").isEmpty()
