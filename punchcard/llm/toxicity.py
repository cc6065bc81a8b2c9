"""Toxicity of documents: boosted trees over dense features of their wording.

Insults differ by language and change with time, so the lexicon is learned from
labelled documents: the words that toxic ones use far more often than others.
The trees then weigh how dense those words are, how close they stand to a second
person, and how much a text shouts or disguises its words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.llm.boosted_trees import fit_boosted_trees

WORD = re.compile(r"[^\W\d_]+")
#: Words with digits or signs in place of letters.
DISGUISED = re.compile(r"[^\W\d_][0-9@$*!]+[^\W\d_]")
SECOND_PERSON = frozenset("you your yours yourself tu te toi ton ta tes vous votre du dich dir dein deine ihr euch usted ustedes tú ti".split())
NEAR = 5


def text_features(text: str, lexicon: frozenset[str]) -> list[float]:
    """Rates per word or per character of one whole text."""
    words = WORD.findall(text.lower())
    hits = [i for i, w in enumerate(words) if w in lexicon]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in hits)
    counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    n, size = max(1, len(words)), max(1, len(text))
    letters = counts[65:91].sum() + counts[97:123].sum()
    return [
        len(hits) / n, float(len(hits)), float(len({words[i] for i in hits})), near / n,
        counts[65:91].sum() / max(1, letters), counts[[33, 63]].sum() / size,
        (counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum()) / size,
        len(DISGUISED.findall(text)) / n, float(np.log1p(n)),
    ]


def learn_lexicon(train: DataFrame, size: int) -> frozenset[str]:
    """The ``size`` words whose use in toxic texts exceeds chance most clearly."""
    used = train.select("label", F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))).alias("word"))
    share = F.lit(train.agg(F.avg("label")).first()[0] or 0.0)
    words = used.groupBy("word").agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).where("toxic > 1")
    excess = (F.col("toxic") - share * F.col("n")) / F.sqrt(share * F.col("n") + 0.1)
    return frozenset(r["word"] for r in words.where(F.col("toxic") > 3 * share * F.col("n")).orderBy(
        excess.desc(), "word").limit(size).collect())


def add_features(docs: DataFrame, lexicon: frozenset[str]) -> DataFrame:
    """Replace ``text`` by ``features``; the other columns stay.  A null text counts as empty."""
    others = [c for c in docs.columns if c not in ("text", "features")]
    schema = docs.select(*[F.col(f"`{c}`") for c in others], F.array(F.lit(0.0)).alias("features")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [text_features(t.as_py() or "", lexicon) for t in batch.column(len(others))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(features, pa.list_(pa.float64()))], [*others, "features"])

    return docs.select(*[F.col(f"`{c}`") for c in others], "text").mapInArrow(run, schema)


def fit_toxicity(labelled: DataFrame, lexicon_size: int = 120) -> Callable[[DataFrame], DataFrame]:
    """Learn from ``doc_id``, ``text`` and ``label`` (1: toxic); returns the scoring function.

    Rows without a label are ignored.  The function takes documents with ``doc_id``
    and ``text`` and returns ``doc_id`` and ``score`` from 0 to 1 for every row, judged
    by the whole text; null and empty texts get the score of a text without words.
    """
    train = labelled.where("label is not null").select("text", "label").cache()
    lexicon = learn_lexicon(train, lexicon_size)
    score = fit_boosted_trees(add_features(train, lexicon))
    train.unpersist()
    return lambda docs: score(add_features(docs.select("doc_id", "text"), lexicon))
