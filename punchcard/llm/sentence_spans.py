"""Remove passages that repeat across documents, by spans of sentences.

Every run of several consecutive sentences is hashed, and so is every long sentence
by itself, as it can be copied between neighbours that differ.  A run that occurs
more than once anywhere keeps its first occurrence; the sentences covered by any
other occurrence are removed, so shared passages survive exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places between sentences: after closing punctuation and white space, or after a line.
BOUNDARY = r"(?<=\s)(?=\S)(?<=[.!?]\s{1,4}|\n)"
SPACE = " \t\r\n"


def split_sentences(text: Column) -> Column:
    """Sentences with the white space behind them, so that joining them gives the text."""
    return F.split(text, BOUNDARY)


def find_repeated_sentences(docs: DataFrame, span: int = 2, min_words: int = 12, long_words: int = 25) -> DataFrame:
    """Positions of the sentences covered by a span that occurred before.

    Returns ``doc_id`` and ``repeated`` (sentence numbers from 0).  Spans are runs of
    ``span`` sentences, or of more if these are short, texts with fewer sentences
    than that, and single sentences of ``long_words`` words or more.  Spans with
    fewer than ``min_words`` words are too common to tell of copying and are not
    compared.  The first occurrence is that with the smallest ``doc_id``, then
    the smallest position.  Hot spans are reduced to their first occurrence before
    the shuffle, and the join that follows can be split at any span.
    """
    split = docs.where("doc_id is not null").select("doc_id", F.transform(
        split_sentences(F.coalesce("text", F.lit(""))), lambda s: F.trim(s, F.lit(SPACE))).alias("sentences"))
    hashed = split.select("doc_id", F.transform("sentences", lambda s: F.struct(
        F.xxhash64(s).alias("a"), F.hash(s).alias("b"), F.regexp_count(s, F.lit(r"\S+")).alias("n"))).alias("s"))
    words = lambda run: F.aggregate(run, F.lit(0), lambda a, x: a + x["n"])
    # Short sentences take in the next ones, up to the words needed for comparing.
    extended = lambda run, i: F.when(words(run) >= min_words, run).otherwise(F.aggregate(
        F.slice("s", i + span, min_words), run, lambda a, x: F.when(words(a) >= min_words, a).otherwise(F.concat(a, F.array(x)))))
    in_a_row = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("s") - (span - 1), F.lit(1))),
        lambda i: F.struct((i - 1).alias("at"), extended(F.slice("s", i, span), i).alias("run")))
    alone = F.filter(F.transform("s", lambda x, i: F.struct(i.alias("at"), F.array(x).alias("run"))),
                     lambda x: (F.size("s") > 1) & (x["run"][0]["n"] >= long_words))
    spans = hashed.select("doc_id", F.inline(F.concat(in_a_row, alone))).where(
        words(F.col("run")) >= min_words,
    ).select("doc_id", "at", F.size("run").alias("length"), F.xxhash64("run.a").alias("key"), F.hash("run.b").alias("check"))

    first = spans.groupBy("key", "check").agg(
        F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n")).where("n > 1")
    # Joining on a combined key shuffles the few repeated spans once more, which
    # lets adaptive execution split the partition of a hot span.
    joined = F.col("key").bitwiseXOR(F.col("check").cast("long"))
    later = spans.withColumn("joined", joined).alias("s").join(
        first.withColumn("joined", joined).alias("f"),
        (F.col("s.joined") == F.col("f.joined")) & (F.col("s.key") == F.col("f.key"))
    ).where(F.struct("s.doc_id", "s.at") != F.col("f.first"))
    return later.groupBy("s.doc_id").agg(F.collect_set(F.struct("s.at", "s.length")).alias("found")).select(
        "doc_id", F.array_distinct(F.flatten(F.transform(
            "found", lambda x: F.sequence(x["at"], x["at"] + x["length"] - 1)))).alias("repeated"))


def remove_repeated_passages(docs: DataFrame, span: int = 2, min_words: int = 12, long_words: int = 25) -> DataFrame:
    """The documents without the sentences that repeat an earlier passage.

    Returns the columns of ``docs`` with the new ``text`` (and ``n_chars``, if
    there is one) and ``n_sentences`` and ``n_removed``, which replace input
    columns of those names.  Every row is returned, even if its text becomes
    empty; null texts stay null.  Rows without a ``doc_id`` are left as they are,
    and rows that share one count as the same document.
    """
    own = [c for c in docs.columns if c not in ("n_sentences", "n_removed")]
    found = find_repeated_sentences(docs, span, min_words, long_words)
    joined = docs.alias("d").join(found.alias("r"), F.col("d.doc_id") == F.col("r.doc_id"), "left")
    sentences = split_sentences(F.col("d.text"))
    text = F.when(F.col("r.repeated").isNull(), F.col("d.text")).otherwise(F.array_join(F.filter(
        sentences, lambda s, i: ~F.array_contains("r.repeated", i)), ""))
    out = joined.select(
        F.struct(*[F.col(f"d.`{c}`") for c in own]).alias("doc"), text.alias("text"),
        F.when(F.length(F.col("d.text")) > 0, F.size(sentences)).otherwise(0).cast("long").alias("n_sentences"),
        F.coalesce(F.array_size("r.repeated"), F.lit(0)).cast("long").alias("n_removed"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return out.select(*[(new[c] if c in new else F.col("doc")[c]).alias(c) for c in own], "n_sentences", "n_removed")
