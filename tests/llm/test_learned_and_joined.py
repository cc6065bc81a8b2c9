"""Models, searches and joins against brute force and held-out labels.  All texts here are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from punchcard.llm import bpe, jobs, near_duplicates, nearest_vectors, url_filter


@pytest.mark.parametrize("texts", [
    ["a  b   c", " a \n b\n\n c ", "x<|endoftext|> y", "it's  'll\t\tx", "日本 語　x 🎉🎉", "", None, " ", "a ", "same", "same"], []])
def test_bpe_equals_the_tokenizer_and_round_trips(spark, texts):
    path = jobs.tokenizer_file()
    own = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = bpe.read_tokenizer(path)
    got = {r["doc_id"]: r for r in bpe.decode(bpe.encode(docs, tokenizer), tokenizer).collect()}
    assert {i: r["ids"] for i, r in got.items()} == {
        i: own.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    assert [got[i]["text"] for i in range(len(texts))] == [t or "" for t in texts]


def test_documents_of_a_block_are_put_together_a_few_at_a_time():
    n = 2 * bpe.JOINED_WORDS + 1  # documents of one word each, two of which take turns
    packed = bpe._compressed
    block = pa.table({"ids": [list(range(n))], "sizes": pa.array([[1] * n], pa.list_(pa.int32())), "places": [packed(np.arange(n) % 2)]})
    found = pa.table({"n": [2], "at": [packed(np.array([0, 1]))], "sizes": [packed(np.array([1, 2]))], "tokens": [packed(np.array([7, 8, 9]))]})
    joined = bpe._join_words(block, found, None)
    assert [len(b) for b in joined.to_batches()] == [bpe.JOINED_WORDS, bpe.JOINED_WORDS, 1]
    assert joined.column("doc_id").to_pylist() == list(range(n))
    assert joined.column("ids").to_pylist() == [[7], [8, 9]] * bpe.JOINED_WORDS + [[7]]


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randint(1, 5) for _ in range(60)) for _ in range(30)]
    for text in texts[:12]:
        words = text.split()
        words[rng.randrange(60)] = "changed"
        texts += [" ".join(words), text]
    docs = [*enumerate(texts), (900, None), (901, ""), (902, "two words"), (903, "two words")]
    sets = {i: {tuple((t or "").split()[j:j + 5]) for j in range(max(1, len((t or "").split()) - 4))} - {()} for i, t in docs}
    links = {i: {j for j in sets if j != i and len(s & sets[j]) >= 0.8 * len(s | sets[j]) > 0} for i, s in sets.items()}
    first = {i: i for i in sets}
    for _ in sets:
        first = {i: min([first[i], *(first[j] for j in links[i])]) for i in sets}
    got = near_duplicates.find_near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), recall=0.9999)
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in got.collect()} == {
        i: (first[i], len(links[i])) for i in sets}


def test_near_copies_among_many_texts_of_one_template(spark):
    rng = random.Random(9)
    draw = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    shared, texts = draw(130), []
    for i in range(1500):
        words = shared + draw(70)
        texts.append((2 * i, " ".join(words)))
        if i < 300:
            # Each change of a word replaces five shingles of 196.
            for at in range(10, 170, 40):
                words[at] = "changed"
            texts.append((2 * i + 1, " ".join(words)))
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.find_near_duplicates(
        spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert sum(got[2 * i + 1] == 2 * i for i in range(300)) >= 297
    assert all(got[2 * i] == 2 * i for i in range(1500))


def test_large_groups_of_near_copies_are_found_whole(spark):
    rng = random.Random(4)
    draw = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    base, texts = draw(200), []
    for _ in range(700):
        words = base.copy()
        words[rng.randrange(200)] = words[rng.randrange(200)] = "changed"
        texts.append(" ".join(words))
    texts += [" ".join(base[:90] + draw(110)) for _ in range(40)]
    sets = [{tuple(w[j:j + 5]) for j in range(len(w) - 4)} for w in map(str.split, texts)]
    links = [sum(len(s & t) >= 0.8 * len(s | t) for t in sets) - 1 for s in sets]
    got = near_duplicates.find_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in got.collect()} == {
        i: (0 if i < 700 else i, links[i]) for i in range(740)}


def test_nearest_vectors_skip_odd_rows_and_break_ties_by_id(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, rng.standard_normal(8).astype(np.float32).tolist()) for i in range(60)]
    vectors += [(100 + i, vectors[7][1]) for i in range(15)]
    odd = [(200, None), (201, [0.0] * 8), (202, [float("nan")] * 8), (203, [None] * 8), (204, [])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    got: dict = {}
    for r in nearest_vectors.nearest_vectors(df, F.col("vec_id") % 7 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    places = {i: np.array(v, np.float64) for i, v in vectors}
    assert got == {q: sorted((i for i in places if i != q), key=lambda i: (np.sqrt(((places[i] - places[q]) ** 2).sum()), i))[:10]
                   for q in places if q % 7 == 0}


def test_nearest_vectors_of_mixed_lengths(spark):
    rng = np.random.default_rng(8)
    vectors = {i: rng.standard_normal(8 if i % 250 == 0 else 16).astype(np.float32) for i in range(1500)}
    df = spark.createDataFrame([(i, v.tolist(), "x", 0) for i, v in vectors.items()], "vec_id long, embedding array<float>, id string, rank int")
    found = nearest_vectors.nearest_vectors(df, F.col("vec_id").isin(250, 251)).orderBy("rank").collect()
    others = {q: sorted((i for i, v in vectors.items() if i != q and len(v) == len(vectors[q])),
                        key=lambda i: ((vectors[i].astype(float) - vectors[q]) ** 2).sum())[:10] for q in (250, 251)}
    assert [r["vec_id"] for r in found if r["query_id"] == 250] == others[250] and len(others[250]) == 5
    assert len({r["vec_id"] for r in found if r["query_id"] == 251} & set(others[251])) >= 8
    assert not nearest_vectors.nearest_vectors(df.limit(0), F.lit(True)).count()


def test_nearest_vectors_recall(spark):
    folder = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.1"
    table = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    ids, vectors = np.array([r[0] for r in table]), np.array([r[1] for r in table], np.float64)
    found = {(r["query_id"], r["vec_id"]) for r in jobs.nearest_vectors(spark, folder).collect()}
    hits = 0
    for q in np.flatnonzero(ids % 100 == 0):
        far = ((vectors - vectors[q]) ** 2).sum(1)
        far[q] = np.inf
        hits += sum((ids[q], i) in found for i in ids[np.argsort(far)[:10]])
    assert hits >= 0.9 * 10 * (ids % 100 == 0).sum()


@pytest.mark.parametrize("rows", [10_000, 1_000_000, 1_000_000_000])
def test_hashing_reaches_the_recall_for_any_number_of_rows(rows):
    sample = np.random.default_rng(6).standard_normal((2000, 64))
    hashing = nearest_vectors.fit_hashing(sample, rows, 10, 0.97)
    far = ((sample[:200, None] - sample[None]) ** 2).sum(2)
    near = np.argsort(far, 1)[:, 1:11]
    found = np.zeros(near.shape, bool)
    for table in range(nearest_vectors.TABLES):
        buckets, visits = hashing.bucket(sample, table), hashing.visits(sample[:200], table)
        found |= (buckets[near][:, :, None] == visits[:, None]).any(2)
    assert found.mean() >= 0.97


@pytest.mark.parametrize("job, label, least", [(jobs.score_toxicity, "toxic", 0.97), (jobs.score_quality, "quality", 0.93)])
def test_scores_on_held_out_labels(spark, job, label, least):
    folder = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col(label).alias("label"))
    held = job(spark, folder).where("held_out").join(labels, "doc_id").where("label is not null")
    assert held.agg(F.avg((F.col("predicted") == F.col("label")).cast("int"))).first()[0] >= least


def test_trees_do_not_block_a_suffix_for_two_of_its_paths(spark):
    urls = [f"https://site{i}.net/{('es', 'fr', 'en', 'de', 'it', 'pt')[i % 6]}/{i}" for i in range(600)]
    urls += [f"https://site{i}.org/en/{i}" for i in range(100)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = url_filter.judge_urls(pages, jobs.URL_RULES)
    free = judged.where("rule is null")
    assert free.where("verdict = 'block'").count() <= 0.05 * free.count()
    assert judged.where("rule is not null and verdict = 'block'").count() == 200
    assert not url_filter.judge_urls(pages.limit(0), jobs.URL_RULES).count()


def test_url_rules(spark, tmp_path):
    urls = ["http://WWW.Example.com/en/a?b", "https://x.example.com/en/1", "http://a.net/es/", "http://a.org/x#y", "none", None, "http://b.com"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r["page_id"]: r for r in jobs.judge_urls(spark, str(tmp_path)).collect()}
    assert [got[i]["rule"] for i in range(7)] == ["www.example.com/en/", "example.com/en/", "net/es/", None, None, None, None]
    assert (got[0]["host"], got[0]["path"], got[0]["verdict"]) == ("www.example.com", "/en/a", "allow")
    assert (got[3]["host"], got[3]["path"], got[5]["host"]) == ("a.org", "/x", "")
    assert all(r["verdict"] in ("allow", "block") for r in got.values())
