"""Fill-in-the-middle: texts whose middle part is moved to the end, behind sentinels.

A model that reads such texts learns to write what belongs between two given parts.
Two random cuts part a text into prefix, middle and suffix.  Sentinels are put before
each part, and neighbouring parts are then exchanged in place: turning each of two
blocks around, and then both together, swaps them without a second copy of the text.
The same exchange, applied the other way round, restores the text exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Bytes of text that a task hands over at once.
STEP = 16_000_000


def _swap(text: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange the neighbouring blocks ``start:middle`` and ``middle:end``."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        text[a:b] = text[a:b][::-1]


def move_middle(text: bytes, first: int, second: int, form: str) -> bytes:
    """Rearrange a text that is cut at the code points ``first`` and ``second``.

    ``psm`` gives prefix, suffix, middle; ``spm`` suffix, prefix, middle; ``plain`` the text.
    """
    if form == "plain":
        return text
    starts = np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
    a, b = (int(starts[i]) if i < len(starts) else len(text) for i in (first, second))
    out = bytearray(text)
    for at, sentinel in ((b, SUFFIX), (a, MIDDLE), (0, PREFIX)):
        out[at:at] = sentinel
    middle, suffix = a + len(PREFIX), b + len(PREFIX) + len(MIDDLE)
    _swap(out, middle, suffix, len(out))
    if form == "spm":
        _swap(out, 0, middle, middle + len(out) - suffix)
    return bytes(out)


def restore_text(moved: bytes, form: str) -> bytes:
    """The text that ``move_middle`` was given."""
    if form == "plain":
        return moved
    out = bytearray(moved)
    if form == "spm":
        _swap(out, 0, out.index(PREFIX), out.index(MIDDLE))
    suffix = out.index(SUFFIX)
    _swap(out, suffix, out.index(MIDDLE), len(out))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = out.index(sentinel)
        del out[at:at + len(sentinel)]
    return bytes(out)


def _replace_texts(df: DataFrame, change: Callable[..., bytes], given: list[str], result: str) -> DataFrame:
    """Put the column ``result`` in the place of the first of those ``given``, which holds texts, row by row."""
    others = [c for c in df.columns if c not in (given[0], result)]
    schema = df.select(*others, F.lit("").alias(result)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, size, start = [], 0, 0
            columns = [batch.column(c) for c in given]
            for i, row in enumerate(zip(*columns)):
                texts.append(change(*[v.as_py() for v in row]))
                size += len(texts[-1])
                if size >= STEP or i == len(batch) - 1:
                    part = batch.slice(start, len(texts))
                    yield pa.RecordBatch.from_arrays(
                        [*[part.column(c) for c in others], pa.array(texts, pa.binary()).cast(pa.string())], [*others, result])
                    texts, size, start = [], 0, i + 1

    return df.withColumn(given[0], F.col(given[0]).cast("binary")).mapInArrow(run, schema)


def _draw(digest: Column, i: int) -> Column:
    """The ``i``-th number of 32 bits in a hexadecimal digest."""
    return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Move the middle of every document's whole ``text`` to its end.

    The cuts depend only on ``seed`` and ``doc_id``, so every run makes the same ones
    and another seed, as for a further epoch, makes others.  ``plain_percent`` of the
    texts stay as they are, and so do empty ones and those that hold a sentinel, which
    could not be restored; of the rest, ``spm_percent`` have their suffix first.

    Returns ``doc_id``, ``n`` (code points), ``form``, ``prefix_chars``, ``middle_chars``
    (null for ``plain``) and ``output`` for every row, repeated ones too.  A null text
    counts as empty, and a null ``doc_id`` as one more id.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("digest")).select(
        "doc_id", "text", F.length("text").cast("long").alias("n"), *[_draw(F.col("digest"), i).alias(f"h{i + 1}") for i in range(4)])
    plain = (F.col("n") == 0) | F.col("text").rlike("<[PSM]>") | (F.col("h3") % 100 >= 100 - plain_percent)
    first, second = F.col("h1") % (F.col("n") + 1), F.col("h2") % (F.col("n") + 1)
    cut = drawn.select(
        "doc_id", "n", F.when(plain, "plain").when(F.col("h4") % 100 < spm_percent, "spm").otherwise("psm").alias("form"),
        F.least(first, second).alias("first"), F.greatest(first, second).alias("second"), "text")
    moved = _replace_texts(cut, move_middle, ["text", "first", "second", "form"], "output")
    is_moved = F.col("form") != "plain"
    return moved.select("doc_id", "n", "form", F.when(is_moved, F.col("first")).alias("prefix_chars"),
                        F.when(is_moved, F.col("second") - F.col("first")).alias("middle_chars"), "output")


def restore(moved: DataFrame) -> DataFrame:
    """Add ``restored``: the original texts, rebuilt from ``output`` and ``form`` alone."""
    return _replace_texts(moved.withColumn("bytes", F.col("output")), restore_text, ["bytes", "form"], "restored")
