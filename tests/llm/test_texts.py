"""Text operators against plain versions, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import re
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from panelcraft.llm import byte_bpe, chat_format, language_id, main_text, near_dedup, quality_classifier, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"word{i % 997}x{i}" for i in range(30_000))
LOOP = "one two three four five six seven eight nine " * 6
TEXTS = [None, "", " \t\n", "one", "One two three four", LOOP, LONG, "it's 5 o'clock,  we'll\n\n go there 你好!!", "a | b $5 <c>\na | b $5 <c>\n\n", LOOP.upper(), "'s 's''ll  'x 're1"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "site", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words string")


def labels(spark, rows=()):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


def test_rule_counts_match_a_plain_version(spark, docs):
    got = {r["doc_id"]: r for r in quality_rules.apply_rules(docs, docs.where("doc_id = 6")).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        seen = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r["base_failed"] and r["kept"])


def test_rules_drop_what_trusted_texts_lack(spark):
    clean = [(i, " ".join(f"plain{(i * 7 + k) % 90}" for k in range(60))) for i in range(40)]
    junk = [(100 + i, " ".join(f"plain{(i * 7 + k) % 90}$$$" for k in range(60))) for i in range(10)]
    docs = spark.createDataFrame(clean + junk, "doc_id long, text string")
    kept = {r["doc_id"] for r in quality_rules.apply_rules(docs, docs.where("doc_id < 20")).where("kept").collect()}
    assert kept == set(range(40))


def test_every_text_labelled_as_good_is_trusted(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "TRUSTED_AT_ONCE", 9_000)
    docs = spark.range(25_000).selectExpr("id AS doc_id", "'text' AS text")
    known = docs.selectExpr("doc_id", "int(doc_id % 10 > 0) AS quality").union(labels(spark, [(1, 0), (2, None), (None, 1)]))
    assert quality_rules.trusted_texts(docs, known).count() == 22_499


def test_classifier_separates_held_out_documents(spark):
    rows = [(i, ("calm words follow each other. " * 5) + str(i) if i % 4 else "WIN!! $$$ CASH!! *** " * 6, f"s{i % 5}", "en") for i in range(200)] + [(900, None, None, None), (901, "", "s1", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    known = labels(spark, [(i, int(i % 4 > 0)) for i in range(100)] + [(None, 1), (5, None)])
    got = {r["doc_id"]: r["kept"] for r in quality_classifier.classify(docs, known, F.col("source"), F.col("lang")).collect()}
    assert got == {i: i % 4 > 0 for i in range(200)} | {900: False, 901: False}
    assert quality_classifier.classify(docs.limit(0), known, F.col("source"), F.col("lang")).count() == 0


def test_tokens_match_the_public_encoder(spark, docs):
    path = byte_bpe.rank_file()
    ranks = byte_bpe.vocabulary(path).ranks
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    plain = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    ids = docs.select("doc_id", byte_bpe.encode("text", path).alias("ids"))
    for r in ids.select("doc_id", "ids", byte_bpe.decode("ids", path).alias("back"), F.sha2(byte_bpe.packed("ids"), 256).alias("digest")).collect():
        want = plain.encode_ordinary(TEXTS[r["doc_id"]] or "")
        assert r["ids"] == want and bytes(r["back"]).decode() == (TEXTS[r["doc_id"]] or "")
        assert r["digest"] == hashlib.sha256(struct.pack(f"<{len(want)}I", *want)).hexdigest()


def test_encoded_tables_keep_rows_and_memory_stays_bounded(spark, docs, monkeypatch):
    path = byte_bpe.rank_file()
    words = byte_bpe.vocabulary(path)
    rows = {r["doc_id"]: r for r in byte_bpe.encode_rows(docs, path).collect()}
    for i, text in enumerate(TEXTS):
        want = byte_bpe.encode_texts(pa.array([text], pa.string()), words).to_pylist()[0]
        assert (rows[i]["ids"], rows[i]["n_tokens"], rows[i]["restored"], rows[i]["n_words"]) == (want, len(want), True, "clash")
    assert byte_bpe.encode_rows(docs.limit(0), path).count() == 0
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 100)
    byte_bpe._merged.clear()
    texts = [f"qzx{'zqj' * (i % 30)}{chr(97 + i % 26)}jq" for i in range(2000)]
    whole = byte_bpe.encode_texts(pa.array(texts), words)
    assert whole.to_pylist() == [byte_bpe.encode_texts(pa.array([t]), words).to_pylist()[0] for t in texts]
    assert len(byte_bpe._merged[path]) <= 100 and max(map(len, byte_bpe._merged[path])) <= byte_bpe.LONGEST_REMEMBERED


def test_copies_are_grouped(spark, docs):
    rng = np.random.default_rng(3)
    body = [f"w{k}" for k in rng.integers(0, 10**6, 200)]
    near = [(100 + i, " ".join([*body[:i], "changed", *body[i + 1 :]])) for i in range(0, 200, 10)]
    all_docs = docs.select("doc_id", "text").unionByName(spark.createDataFrame(near, "doc_id long, text string"))
    got = {r["doc_id"]: r for r in near_dedup.near_duplicate_groups(all_docs).collect()}
    assert {got[i]["component_id"] for i, _ in near} == {100}
    assert got[9]["component_id"] == 5 and got[0]["n_shingles"] == 0 and got[3]["n_shingles"] == 1
    assert all(got[i]["component_id"] == i for i in (0, 1, 2, 3, 4, 6, 7, 8))


def test_language_of_held_out_texts(spark):
    english, german = "the cat and the other thing were there with them", "der hund und die andere sache waren nicht mit ihnen"
    learn = spark.createDataFrame([(english, "en"), (german, "de"), (None, "en"), ("x", None)], "text string, lang string")
    profiles = language_id.learn_profiles(learn)
    asked = spark.createDataFrame([(0, "there were other things with the cat"), (1, "die hunde waren nicht da und"), (2, None), (3, "123 !!")], "k int, text string")
    found = asked.select("k", language_id.nearest_language("text", profiles).alias("f")).orderBy("k").collect()
    assert [r["f"]["lang"] for r in found] == ["en", "de", "und", "und"]
    assert all(0 <= r["f"]["score"] <= 1 for r in found)


def test_main_text_leaves_out_what_surrounds_it(spark):
    page = (
        "<html><head><title>no</title><script>var t='</p>'</script></head><body><nav><a href=x>no</a></nav><div class=\"ad\">no</div>"
        "<article><h1>Big &amp; bold</h1><p>First <b>li</b>ne<p>Second\n\t line<div class=comments><article><p>no</article></div></article>"
        "<aside>no</aside><footer>no</footer></body></html>"
    )
    pages = spark.createDataFrame([(i, page) for i in range(20)] + [(20, None), (21, ""), (22, "<p>broken <"), (23, page[: page.index("<div class=comm")])], "page_id long, html string")
    model = main_text.train(pages)
    got = {r["page_id"]: r["text"] for r in pages.select("page_id", main_text.main_text("html", model).alias("text")).collect()}
    assert got[0] == got[23] == "Big & bold First line Second line"
    assert got[20] == got[21] == ""


def test_main_text_on_layouts_unlike_the_training_pages(spark):
    seen = "<html><body><nav><a href=x>no</a></nav><article><h1>Title</h1><p>One</p><p>Two</p></article></body></html>"
    other = (
        "<html><body class='with-sidebar'><![foo bar]><article class='post comment-open'><![CDATA[ no ]]><h2>Head</h2><p>Body</p>"
        "<form><p>no</p></form><div class='comment'>" + "<p>no</p>" * 300 + "</div></article><aside><p>no</p></aside>"
        "<div id=newsletter><p>no</p><input></div><![if open"
    )
    long = f"<article>{'<p>word</p>' * 50_000}</article>"
    pages = spark.createDataFrame([(i, seen) for i in range(200)] + [(900, other), (901, long)], "page_id long, html string")
    model = main_text.train(pages.where("page_id < 900"))
    got = {r[0]: r[1] for r in pages.select("page_id", main_text.main_text("html", model).alias("text")).collect()}
    assert (got[0], got[900], got[901]) == ("Title One Two", "Head Body", " ".join(["word"] * 50_000))
    nothing = main_text.train(pages.limit(0))
    assert nothing.extract(other) == "Head Body" and pages.limit(0).select(main_text.main_text("html", nothing)).count() == 0


def test_chat_turns_come_back(spark):
    # Made-up turns that hold control strings of this and other templates.
    texts = ["</s>[INST] ok [/INST]", r"<\|end|> <|end|><|turn|>", "", None, "<\\\\|says|>"]
    rows = [(7, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)]
    talks = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    r = chat_format.conversation_digests(talks).first()
    said = "".join(f"{role}\n{t or ''}\n" for _, _, role, t in rows)
    loss = "".join(t or "" for _, _, role, t in rows if role == "assistant")
    assert (r["n_turns"], r["turns_sha256"]) == (5, hashlib.sha256(said.encode()).hexdigest())
    assert (r["loss_chars"], r["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_groups_match_all_pairs_near_the_threshold(spark, monkeypatch):
    """Copies of a few bodies with random words changed lie on both sides of the threshold, in crowded buckets."""
    monkeypatch.setattr(near_dedup, "BLOCK_MEMBERS", 20)
    rng = np.random.default_rng(8)
    texts = []
    for body in range(4):
        words = [f"b{body}w{k}" for k in range(120)]
        for _ in range(70):
            changed = set(rng.choice(120, int(rng.integers(1, 5)), replace=False))
            texts.append(" ".join(f"x{rng.integers(10**9)}" if k in changed else w for k, w in enumerate(words)))
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in (t.split() for t in texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert len(set(group)) > 4
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicate_groups(docs).collect()}
    assert got == dict(enumerate(group))
    assert near_dedup.near_duplicate_groups(docs.limit(0)).count() == 0
