"""Ranked search for many queries at once, sharing the sums that they have in common.

A document's score is a sum over the terms of a query, and queries overlap: common
words, phrases and whole templates recur.  Pairs of summands that several queries
share are mined greedily and become a summand of their own, which may be part of a
larger one.  Every batch of documents then computes each shared sum once, and the
queries are put together from them.  Only the best documents of each task are shuffled.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punchcard.llm.components import cut_lineage

#: ASCII letters and digits belong to terms, capitals as small letters; other ASCII characters part them.
_FOLD = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
#: Queries that one pass over the documents answers, and bytes of sums that a task holds.
QUERIES, SUMS = 2_000, 32_000_000


def find_terms(text: str | bytes | None) -> list[bytes]:
    """All terms of a text in order: runs of letters, digits and non-ASCII characters."""
    return (text.encode() if isinstance(text, str) else text or b"").translate(_FOLD).split()


@dataclass(frozen=True)
class SharedSums:
    """How to sum up many queries: ``steps`` of two earlier summands each, and every query's rest.

    Summands are numbered: first ``leaves`` (a term and how often a query holds it), then steps.
    """

    leaves: list[tuple[int, int]]
    steps: list[tuple[int, int]]
    queries: list[list[int]]


def share_sums(queries: Sequence[Counter]) -> SharedSums:
    """Mine the sums that queries (numbers of terms, with counts) have in common.

    The two summands that most queries hold are merged until no two have more than one query in common.
    """
    leaves = sorted({leaf for q in queries for leaf in q.items()})
    number = {leaf: i for i, leaf in enumerate(leaves)}
    holds = [0] * len(leaves)  # the queries of each summand, as bits
    for i, query in enumerate(queries):
        for leaf in query.items():
            holds[number[leaf]] |= 1 << i
    common = lambda a, b: (holds[a] & holds[b]).bit_count()
    shared = [i for i, h in enumerate(holds) if h.bit_count() > 1]
    pairs = [(-n, a, b) for i, a in enumerate(shared) for b in shared[i + 1:] if (n := common(a, b)) > 1]
    heapq.heapify(pairs)
    steps = []
    while pairs:
        n, a, b = heapq.heappop(pairs)
        if (now := common(a, b)) < -n:
            if now > 1:
                heapq.heappush(pairs, (-now, a, b))
            continue
        both = holds[a] & holds[b]
        holds[a], holds[b] = holds[a] & ~both, holds[b] & ~both
        merged = len(holds)
        steps.append((a, b))
        holds.append(both)
        shared = [i for i in shared if holds[i].bit_count() > 1]
        for i in shared:
            if (n := common(i, merged)) > 1:
                heapq.heappush(pairs, (-n, i, merged))
        shared.append(merged)
    rest = [[] for _ in queries]
    for summand, held in enumerate(holds):
        while held:
            rest[(held & -held).bit_length() - 1].append(summand)
            held &= held - 1
    return SharedSums(leaves, steps, rest)


def count_query_terms(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """``n`` (terms of the whole text), and numbers and counts of those among ``terms``, for every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1):
                words = find_terms(text.as_py())
                sizes.append(len(words))
                found.append(Counter(terms[w] for w in words if w in terms))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array([list(f) for f in found], pa.list_(pa.int32())),
                pa.array([list(f.values()) for f in found], pa.list_(pa.int64()))], ["doc_id", "n", "terms", "counts"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<long>")


def _best(counted: DataFrame, sums: SharedSums, weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The ``k`` best documents that each task finds for every query, by the query's number."""
    term, times = np.array(sums.leaves, np.int64).reshape(-1, 2).T
    shared = counted.sparkSession.sparkContext.broadcast((sums, weights, term, times))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, weights, term, times = shared.value
        room = max(1, SUMS // 8 // (len(term) + len(sums.steps) + len(weights)))
        best = np.zeros((len(sums.queries), 0), np.int64)
        best_ids = best
        for batch in batches:
            for part in (batch.slice(i, room) for i in range(0, len(batch), room)):
                ids, n = (part.column(i).to_numpy() for i in range(2))
                of_doc = np.repeat(np.arange(len(part)), np.diff(part.column(2).offsets.to_numpy()))
                found, count = (part.column(i).flatten().to_numpy() for i in (2, 3))
                length = 25 + 75 * n * n_docs // n_terms
                by_term = np.zeros((len(weights), len(part)), np.int64)
                by_term[found, of_doc] = weights[found] * (1_000_000_000 * count // (1000 * count + 8 * length[of_doc]))
                parts = np.empty((len(term) + len(sums.steps), len(part)), np.int64)
                np.multiply(by_term[term], times[:, None], out=parts[:len(term)])
                for i, (a, b) in enumerate(sums.steps, len(term)):
                    np.add(parts[a], parts[b], out=parts[i])
                scores = np.stack([parts[rest].sum(0) for rest in sums.queries])
                best = np.hstack([best, scores])
                best_ids = np.hstack([best_ids, np.broadcast_to(ids, scores.shape)])
                order = np.lexsort((best_ids, -best))[:, :k]
                best, best_ids = np.take_along_axis(best, order, 1), np.take_along_axis(best_ids, order, 1)
        query, place = np.nonzero(best > 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(best_ids[query, place]), pa.array(best[query, place])], ["query", "doc_id", "score"])

    return counted.where("doc_id is not null").mapInArrow(run, "query long, doc_id long, score long")


def _search(docs: DataFrame, queries: list[list[bytes]], k: int) -> DataFrame:
    terms = {t: i for i, t in enumerate(sorted({t for q in queries for t in q}))}
    counted = cut_lineage(count_query_terms(docs, terms))
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(len(terms), np.int64)
    for term, df in holding:
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    sums = share_sums([Counter(terms[t] for t in q) for q in queries])
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return _best(counted, sums, weights, n_docs, max(1, n_terms), k).withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """Rank the documents (``doc_id``, ``text``) for every item (``item_id``, ``text``).

    A term weighs more the fewer documents hold it, and counts less the longer the
    document is; all scores are whole numbers.  Returns ``item_id``, ``rank`` (from 1),
    ``doc_id`` and ``score`` of the ``k`` best documents with a score above 0, equal ones
    by ascending ``doc_id``.  Every row of ``docs`` is a document of its own, repeated
    ones too; those without an id count in the statistics but are never returned.
    Equal rows of ``items`` are one item.  Items without terms have no results.

    The documents are read once for every 2,000 items.
    """
    spark = docs.sparkSession
    rows = items.select("item_id", "text").distinct().orderBy("item_id", "text").toLocalIterator()
    kind = items.select("item_id").schema[0].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    while block := list(islice(rows, QUERIES)):
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(block)], f"query long, item_id {kind}")
        ranked = _search(docs, [find_terms(r["text"]) for r in block], k)
        found = found.union(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return found
