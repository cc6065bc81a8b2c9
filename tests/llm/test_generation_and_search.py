"""Fill-in-the-middle, language-model scores and ranked search.  All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from punchcard.llm import fill_in_middle as middle
from punchcard.llm import language_model, lexical_search

DOCS = "doc_id long, text string, score string"


def make_texts():
    """Short texts over few words, with odd ones among them."""
    rng = np.random.default_rng(5)
    words = ["The", "cat", "sat", "mat", "on", "Übung", "42nd", "日本", "dog-eared", "it's", " ", "b"]
    texts = [" ".join(rng.choice(words, rng.integers(1, 30), p=[.3, .2, .1, .1, .1, .05, .05, .02, .02, .02, .02, .02])) for _ in range(60)]
    return [*texts, texts[0], texts[0], "", None, "a <M> b", "\t\n ", "\U0001f389é\n<P", "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*((i, t, "x") for i, t in enumerate(make_texts())), (None, "cat cat mat", "x"), (7, "dog b", "x")], DOCS)


def test_middle_moves_to_the_end_and_back(spark, docs):
    got = middle.restore(middle.fill_in_middle(docs)).collect()
    assert len(got) == docs.count()
    texts = dict(enumerate(make_texts()))
    forms = Counter()
    for r in got:
        if r["doc_id"] is None or r["doc_id"] == 7:
            continue
        text = texts[r["doc_id"]] or ""
        h = [int(hashlib.sha256(f"1:{r['doc_id']}".encode()).hexdigest()[8 * i:8 * i + 8], 16) for i in range(4)]
        a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
        prefix, between, suffix = text[:a], text[a:b], text[b:]
        plain = not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90
        form = "plain" if plain else "spm" if h[3] % 100 < 20 else "psm"
        assert r["form"] == form and r["n"] == len(text) and r["restored"] == text
        assert r["output"] == {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{between}",
                               "spm": f"<S>{suffix}<P>{prefix}<M>{between}"}[form]
        assert (r["prefix_chars"], r["middle_chars"]) == ((None, None) if plain else (len(prefix), len(between)))
        forms[form] += 1
    assert len(forms) == 3


def model_by_hand(texts, learned):
    """Token lists, word counts and totals of the learned texts."""
    low = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(low)), None] for t in texts]
    counts = Counter(w for t, use in zip(tokens, learned) if use for w in t)
    return tokens, counts, sum(counts.values()), len(counts)


@pytest.mark.parametrize("block", [20, 1_000_000])
def test_base_scores_match_brute_force(spark, docs, monkeypatch, block):
    monkeypatch.setattr(language_model, "BLOCK", block)
    rows = docs.collect()
    learned = [(r["doc_id"] or 0) % 3 > 0 for r in rows]
    tokens, counts, n, v = model_by_hand([r["text"] for r in rows], learned)
    want = Counter((r["doc_id"], len(t), sum(counts[w] > 0 for w in t), n,
                    round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t), 4)) for r, t in zip(rows, tokens))
    got = language_model.score_documents(docs, F.col("doc_id") % 3 > 0).collect()
    assert Counter((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 4)) for r in got) == want
    assert all(-1e6 < r["score"] < 0 for r in got)


def test_files_of_blocks_fit_into_memory(spark, monkeypatch):
    written = []
    monkeypatch.setattr(language_model, "cut_lineage", lambda *a, f=language_model.cut_lineage, **b: written.append(f(*a, **b)) or written[-1])
    docs = spark.range(6).coalesce(1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a "), 600_000).alias("text"))
    assert language_model.score_documents(docs, F.lit(True)).count() == 6
    assert written[0].count() == 6
    assert written[0].groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] <= 4


def test_probabilities_of_all_next_words_add_up_to_one(spark):
    seen = ["a b a c", "b a b", "a a c b", "c a b b a", "b c"] * 8
    words = ["a", "b", "c", "new"]
    rows = [(i, t, "") for i, t in enumerate(seen)] + [(1000 + i, w, "") for i, w in enumerate(["", *words])]
    ends = [(2000 + i, f"{w} {x}", "") for i, (w, x) in enumerate((w, x) for w in words for x in words)]
    got = {r["doc_id"]: 10 ** r["score"] for r in language_model.score_documents(
        spark.createDataFrame(rows + ends, DOCS), F.col("doc_id") < 1000).collect()}
    # P(w) + sum over x of P(w x ...) is P(text starts with w); here the share that two words and their end take stays below it.
    assert got[1000] + sum(got[1001 + i] for i in range(4)) + sum(got[2000 + i] for i in range(16)) < 1
    assert got[1001] > got[1004]


def test_the_model_beats_single_words_on_texts_it_has_not_seen(spark):
    rng = np.random.default_rng(3)
    follows = rng.permutation(200)
    def text():
        at, out = rng.integers(200), []
        for _ in range(60):
            out.append(f"w{at}")
            at = follows[at] if rng.random() < .8 else rng.integers(200)
        return " ".join(out)
    scored = language_model.score_documents(
        spark.createDataFrame([(i, text(), "") for i in range(400)], DOCS), F.col("doc_id") >= 80).where("doc_id < 80")
    base, score = scored.agg(F.avg("base_score"), F.avg("score")).first()
    assert score > 0.6 * base


def rank_by_hand(rows, item, k):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)))
    held = [Counter(terms(r["text"])) for r in rows]
    n_docs, n_terms = sum(bool(h) for h in held), sum(h.total() for h in held)
    scores = []
    for r, h in zip(rows, held):
        m = 100 - 75 + 75 * h.total() * n_docs // n_terms
        score = 0
        for t in terms(item):
            df = sum(t in x for x in held)
            if h[t]:
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * h[t] // (1000 * h[t] + 8 * m))
        if score and r["doc_id"] is not None:
            scores.append((-score, r["doc_id"]))
    return [(i, d, -s) for i, (s, d) in enumerate(sorted(scores)[:k], 1)]


@pytest.mark.parametrize("block", [2, 2_000])
def test_search_matches_brute_force(spark, docs, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "QUERIES", block)
    monkeypatch.setattr(lexical_search, "SUMS", 4_000)
    items = {1: "the CAT sat on the mat", 2: "cat sat, on: the mat!", 3: "42nd Übung the cat", 4: "", 5: None, 6: "unheard of", 7: "it's a dog"}
    got = lexical_search.search(docs, spark.createDataFrame([*items.items(), (1, items[1])], "item_id long, text string"), 10).collect()
    rows = docs.collect()
    for item, text in items.items():
        assert sorted((r["rank"], r["doc_id"], r["score"]) for r in got if r["item_id"] == item) == rank_by_hand(rows, text, 10)


def test_shared_sums_are_computed_once():
    queries = [Counter({1: 1, 2: 1, 3: 1, 9: 2}), Counter({1: 1, 2: 1, 3: 1, 4: 1}), Counter({2: 1, 3: 1}), Counter()]
    sums = lexical_search.share_sums(queries)
    value = lambda i: Counter({sums.leaves[i][0]: sums.leaves[i][1]}) if i < len(sums.leaves) else value(
        sums.steps[i - len(sums.leaves)][0]) + value(sums.steps[i - len(sums.leaves)][1])
    assert [sum(map(value, rest), Counter()) for rest in sums.queries] == queries
    assert len(sums.steps) == 2


def test_empty_tables(spark, docs):
    none, items = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "cat")], "item_id long, text string")
    assert middle.restore(middle.fill_in_middle(none)).collect() == []
    assert language_model.score_documents(none, F.lit(True)).collect() == []
    assert lexical_search.search(none, items).collect() == lexical_search.search(docs, items.limit(0)).collect() == []
    unlearned = language_model.score_documents(docs, F.lit(None).cast("boolean")).collect()
    assert len(unlearned) == docs.count() and all(r["n_known"] == 0 and r["base_score"] == 0 for r in unlearned)
