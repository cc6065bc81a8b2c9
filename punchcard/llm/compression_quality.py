"""Quality of documents by how well known good and bad texts compress them.

Two zstandard dictionaries are built from labelled text, one from good and one
from bad documents.  A text is compressed with either, and the normalised
difference of the sizes tells which kind it resembles; isotonic regression turns
it into the probability of a good text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.llm.boosted_trees import fit_isotonic, sample_rows

#: Texts are compressed in pieces, or a long one would soon rely on its own
#: beginning instead of the dictionary.
PIECE = 1_000
LEVEL = 3


def build_dictionary(labelled: DataFrame, label: int, size: int, excerpt: int = 500) -> bytes:
    """Excerpts of labelled texts, up to ``size`` bytes."""
    rows = sample_rows(labelled.where(F.col("label") == label).where("length(text) > 0"), "doc_id", size // excerpt)
    # An excerpt starts anywhere in its text, as documents often begin alike.
    start = (F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - excerpt, F.lit(1))) + 1).cast("int")
    texts = rows.select(F.substring("text", start, F.lit(excerpt)).alias("text")).collect()
    return "\n".join(r["text"] for r in texts).encode()[:size]


def compare_sizes(docs: DataFrame, good: bytes, bad: bytes) -> DataFrame:
    """``raw``: how much smaller the good dictionary makes a text, from -1 to 1; other columns stay."""
    others = [c for c in docs.columns if c not in ("text", "raw")]
    schema = docs.select(*others, F.lit(0.0).alias("raw")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by = [zstandard.ZstdCompressor(
            level=LEVEL, write_content_size=False, write_dict_id=False,
            dict_data=_prepared(content)) for content in (good, bad)]
        for batch in batches:
            raw = []
            for text in batch.column(len(others)):
                data = (text.as_py() or "").encode()
                pieces = [data[i:i + PIECE] for i in range(0, len(data), PIECE)]
                as_good, as_bad = (sum(len(c.compress(p)) for p in pieces) for c in by)
                raw.append((as_bad - as_good) / max(as_good, as_bad, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(raw, pa.float64())], [*others, "raw"])

    return docs.select(*others, "text").mapInArrow(run, schema)


def _prepared(content: bytes) -> zstandard.ZstdCompressionDict:
    out = zstandard.ZstdCompressionDict(content or b"\n" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    out.precompute_compress(level=LEVEL)
    return out


def fit_quality(labelled: DataFrame, dictionary_size: int = 400_000) -> Callable[[DataFrame], DataFrame]:
    """Learn from ``doc_id``, ``text`` and ``label`` (1: good); returns the scoring function.

    Half of the labelled documents fills the dictionaries, the
    other half calibrates.  The function takes documents with ``doc_id`` and
    ``text`` and returns ``doc_id`` and ``score`` from 0 to 1 for every row, from
    the whole text.  Null and empty texts compress alike with both dictionaries
    and get the score of that tie; without labelled rows every score is 0.5.
    """
    train = labelled.where("label is not null").select("doc_id", "text", "label").withColumn("fills", F.pmod(F.hash("doc_id"), F.lit(2)) == 0).cache()
    good, bad = (build_dictionary(train.where("fills"), label, dictionary_size) for label in (1, 0))
    sizes = compare_sizes(train.where("not fills").select("text", F.col("label").cast("double")), good, bad)
    if not sizes.head(1):
        return lambda docs: docs.select("doc_id", F.lit(0.5).alias("score"))
    calibrate = fit_isotonic(sizes)
    train.unpersist()
    return lambda docs: compare_sizes(docs.select("doc_id", "text"), good, bad).select(
        "doc_id", calibrate(F.col("raw")).alias("score"))
