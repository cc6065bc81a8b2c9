"""Jobs over a data folder: each reads its tables and applies one operator to all rows."""

from __future__ import annotations

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.llm import (bpe, compression_quality, language_model, lexical_search, mixing, near_duplicates, pseudonyms,
                           quality_rules, sentence_spans, toxicity, url_filter)
from punchcard.llm import fill_in_middle as middle
from punchcard.llm import nearest_vectors as nearest
from punchcard.llm.boosted_trees import labelled_texts


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def pseudonym_key(spark: SparkSession) -> str:
    """The secret behind pseudonyms, from ``spark.punchcard.pseudonymSecret``.

    Spark hides settings with such a name in its logs.  Without the setting a public
    default is used, with a warning: it keeps pseudonyms repeatable but does not
    protect them.
    """
    key = spark.conf.get("spark.punchcard.pseudonymSecret", None)
    if not key:
        warnings.warn("spark.punchcard.pseudonymSecret is not set: anybody can undo the pseudonyms", stacklevel=2)
    return key or "punchcard"


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in a folder, by default that of ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def corpus_tree() -> dict:
    """Levels for mixing: the form of a text stands for its domain, then language and source."""
    length = F.length("text")
    return {"domain": F.when(length < 1_000, "note").when(length < 10_000, "article").otherwise("book"),
            "lang": F.col("lang"), "source": F.col("source")}


#: Articles and books count for more than notes, and English for half of each.
CORPUS_WEIGHTS = {("note",): 1.0, ("article",): 4.0, ("book",): 2.0,
                  ("note", "en"): 3.0, ("article", "en"): 3.0, ("book", "en"): 3.0}


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents to train on, by id and epoch, mixed to ``CORPUS_WEIGHTS``."""
    mixed = mixing.mix_to_weights(_read(spark, data_dir, "documents"), corpus_tree(), CORPUS_WEIGHTS)
    return mixed.select("doc_id", "domain", "lang", "source", "n_tokens", "epoch")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    judged = quality_rules.judge_documents(_read(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "n_lines", "n_removed_lines", "lost_share")


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    return pseudonyms.pseudonymize(_read(spark, data_dir, "documents"), pseudonym_key(spark))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return bpe_digests(_read(spark, data_dir, "documents"), tokenizer_file())


def bpe_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode documents and describe the outcome in one row each."""
    return bpe.encode(docs, bpe.read_tokenizer(tokenizer_path), decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the sentences that repeat an earlier passage."""
    return sentence_spans.remove_repeated_passages(_read(spark, data_dir, "documents"))


def _score_by_label(spark: SparkSession, data_dir: str, label: str, held_out: Column, fit) -> DataFrame:
    """Scores of every document from a model that never saw the labels held out."""
    docs = _read(spark, data_dir, "documents")
    labels = _read(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col(label).alias("label"))
    score = fit(labelled_texts(docs, labels))
    return score(docs).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic; a quarter of the labels is held out for testing."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return _score_by_label(spark, data_dir, "toxic", held_out, toxicity.fit_toxicity)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is good; a fifth of the labels is held out for testing."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return _score_by_label(spark, data_dir, "quality", held_out, compression_quality.fit_quality)


URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block the URL of every page."""
    return url_filter.judge_urls(_read(spark, data_dir, "pages"), URL_RULES)


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near duplicates and number of links of every document."""
    return near_duplicates.find_near_duplicates(_read(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all the others."""
    return nearest.nearest_vectors(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every document with its middle at the end, and of the text restored from it."""
    moved = middle.restore(middle.fill_in_middle(_read(spark, data_dir, "documents")))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2("restored", 256).alias("restored_sha256"))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a language model that a seventh of them is held out from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = language_model.score_documents(_read(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))
