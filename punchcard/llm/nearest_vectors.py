"""Approximate nearest neighbours by multiprobe hashing with p-stable projections.

Each of several tables hashes a vector to a bucket: the slots that it falls into
on some random lines.  A near vector often misses the query's bucket by one slot
on a line where the query lies close to the slot's end, so a query visits the
buckets around its own in the order in which they are likely to succeed.  What
all tables offer is merged and ranked by exact distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punchcard.llm.boosted_trees import sample_rows
from punchcard.llm.components import cut_lineage

TABLES = 2
#: Buckets that a query visits in each table at most, however many rows there are.
MOST_PROBES = 64
#: Vectors that a bucket should hold on average.
BUCKET = 256
#: Queries and candidates that meet in one comparison at most, and distances computed at once.
ASKED, OFFERED, DISTANCES = 1024, 16_384, 2**21
SAMPLE = 5_000


@dataclass(frozen=True)
class Hashing:
    """Random lines, cut into slots as wide as ``width``, and how many buckets a query visits."""

    lines: int
    width: float
    probes: int = 1
    seed: int = 7

    def _project(self, vectors: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng([self.seed, table, vectors.shape[1]])
        lines, shift = rng.standard_normal((vectors.shape[1], self.lines)), rng.random(self.lines)
        steps = rng.integers(0, 2**63, self.lines + 1, np.uint64) * np.uint64(2) + np.uint64(1)
        return vectors @ lines / self.width + shift, steps

    def bucket(self, vectors: np.ndarray, table: int) -> np.ndarray:
        places, steps = self._project(vectors, table)
        return (np.floor(places).astype(np.int64).view(np.uint64) * steps[:-1]).sum(1, dtype=np.uint64) + steps[-1]

    def visits(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Buckets to visit for every vector, the likeliest first.

        The chance of a bucket falls with the squared distances to the slot ends
        that lie between; keeping the best sums line by line finds the best of all.
        """
        places, steps = self._project(vectors, table)
        inside = places - np.floor(places)
        buckets, cost = self.bucket(vectors, table)[:, None], np.zeros((len(vectors), 1))
        for i in range(self.lines):
            down, up = inside[:, i:i + 1] ** 2, (1 - inside[:, i:i + 1]) ** 2
            cost = np.hstack([cost, cost + down, cost + up])
            buckets = np.hstack([buckets, buckets - steps[i], buckets + steps[i]])
            best = np.argsort(cost, 1, kind="stable")[:, :self.probes]
            cost, buckets = np.take_along_axis(cost, best, 1), np.take_along_axis(buckets, best, 1)
        return buckets


def fit_hashing(sample: np.ndarray, rows: int, neighbours: int, recall: float) -> Hashing:
    """Choose the lines by the number of rows and the visits by the recall on a sample.

    Where the most visits allowed don't reach the recall, there are fewer lines and so
    larger buckets, down to a single one that holds all rows.  So a query costs the same
    number of visits in every table, and vectors that are hard to tell apart cost more
    comparisons in each.  Neighbours in a
    sample lie farther away than in the whole table and are harder to find, so the
    recall on all rows is higher.
    """
    most = min(24, max(0, round(math.log2(max(1, rows) / BUCKET))))
    if not most or len(sample) < 2:
        return Hashing(0, 1.0)
    spread = float(np.sqrt(((sample - sample.mean(0)) ** 2).sum(1).mean())) or 1.0
    queries = sample[:200]
    distances = ((queries[:, None] - sample[None]) ** 2).sum(2) if len(sample) < 500 else (
        (queries**2).sum(1)[:, None] + (sample**2).sum(1)[None] - 2 * queries @ sample.T)
    distances[np.arange(len(queries)), np.arange(len(queries))] = np.inf
    near = np.argsort(distances, 1)[:, :min(neighbours, len(sample) - 1)]
    for lines in range(most, 0, -1):
        trial = Hashing(lines, 2 * spread, MOST_PROBES)
        visit = np.full(near.shape, MOST_PROBES)
        for table in range(TABLES):
            buckets, visits = trial.bucket(sample, table), trial.visits(queries, table)
            for j in range(near.shape[1]):
                hit = visits == buckets[near[:, j]][:, None]
                visit[:, j] = np.minimum(visit[:, j], np.where(hit.any(1), hit.argmax(1), MOST_PROBES))
        needed = int(np.quantile(visit, recall, method="higher")) + 1
        if needed <= MOST_PROBES:
            return Hashing(lines, trial.width, needed)
    return Hashing(0, 1.0)


def _hash_rows(rows: DataFrame, hashing: Hashing, probing: bool) -> DataFrame:
    """``bucket`` of each table for every ``id`` and ``vector``, or all buckets that a query visits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(1).value_lengths().to_numpy()
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                part = batch.take(pa.array(at))
                vectors = part.column(1).flatten().to_numpy().reshape(len(at), length).astype(np.float64)
                for table in range(TABLES if hashing.lines else 1):
                    found = hashing.visits(vectors, table) if probing else hashing.bucket(vectors, table)[:, None]
                    for start in range(0, len(at), 64):
                        some = found[start:start + 64]
                        out = part.slice(start, 64).take(pa.array(np.repeat(np.arange(len(some)), some.shape[1])))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(some.ravel().view(np.int64)), *out.columns], ["bucket", "id", "vector"])

    return rows.select("id", "vector").mapInArrow(run, "bucket long, id long, vector array<float>")


def _into_blocks(rows: DataFrame, name: str, block: int) -> DataFrame:
    """Collect the rows of each bucket into lists of about ``block``, however many there are."""
    sizes = rows.groupBy("bucket").agg(F.ceil(F.count("*") / block).alias("parts"))
    parts = rows.join(sizes, "bucket").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    return parts.groupBy("bucket", "part").agg(F.collect_list(F.struct("id", "vector")).alias(name)).drop("part")


def _compare(queries: DataFrame, vectors: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` nearest vectors of each block for every query in the same bucket, which holds one length only."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, offered in zip(*batch.columns):
                ids, own = (x.values.field("id").to_numpy() for x in (asked, offered))
                a, b = (x.values.field("vector").flatten().to_numpy().astype(np.float64).reshape(len(x.values), -1)
                        for x in (asked, offered))
                lengths, step, last = (b**2).sum(1)[None], max(1, DISTANCES // len(own)), min(keep, len(own)) - 1
                for start in range(0, len(ids), step):
                    some = a[start:start + step]
                    own_lengths = (some**2).sum(1)
                    rough = own_lengths[:, None] + lengths - 2 * some @ b.T
                    # Products round differently from differences, which decide.
                    most = np.partition(rough, last, 1)[:, last] + 1e-9 * (1 + own_lengths)
                    i, j = np.nonzero(rough <= most[:, None])
                    yield pa.RecordBatch.from_arrays([pa.array(ids[start + i]), pa.array(own[j]), pa.array(
                        np.sqrt(((some[i] - b[j]) ** 2).sum(1)))], ["query", "found", "score"])

    pairs = _into_blocks(queries, "asked", ASKED).join(_into_blocks(vectors, "offered", OFFERED), "bucket")
    return pairs.select("asked", "offered").mapInArrow(run, "query long, found long, score double")


def nearest_vectors(vectors: DataFrame, is_query: Column, neighbours: int = 10, recall: float = 0.95) -> DataFrame:
    """The nearest rows of every query row by Euclidean distance.

    ``vectors`` needs ``vec_id`` and ``embedding``; ``is_query`` picks the rows to search for,
    and all rows but the query's own are candidates.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, the exact distance in double precision; ties go
    to the smaller id.  Vectors that are null, zero or empty or hold a null or
    non-finite component take no part, and vectors are compared with those of
    their length only.  Equal vectors are searched once: only their smallest ids
    can be among the nearest.  A query for which the buckets offer too few
    candidates is compared with every row of its length, in blocks.  Without sound
    vectors the result is empty.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where("vec_id is not null").where(sound & F.exists("embedding", lambda x: x != 0)).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<float>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    in_order = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = cut_lineage(rows.select("id", "vector").withColumn("nth", in_order).where(
        F.col("nth") <= neighbours + 1).groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")).select(
        F.col("ids")[0].alias("id"), "vector", "ids"))
    asking = cut_lineage(rows.where("asks").select(F.col("id").alias("query_id"), "vector").join(
        distinct.select("id", "vector"), "vector").select("query_id", "id"))

    sample = [r["vector"] for r in sample_rows(distinct, "id", SAMPLE).collect()]
    usual = max(map(len, sample), key=[len(v) for v in sample].count, default=0) if len(sample) < 50 else len(sample[0])
    hashing = fit_hashing(np.array([v for v in sample if len(v) == usual], np.float64), distinct.count(), neighbours, recall)
    queries = distinct.join(asking.select("id").distinct(), "id").select("id", "vector")
    index = _hash_rows(distinct, hashing, False)

    def best(found: DataFrame) -> DataFrame:
        merged = found.groupBy("query", "found").agg(F.min("score").alias("score"))
        ranked = F.row_number().over(Window.partitionBy("query").orderBy("score", "found"))
        near = merged.withColumn("nth", ranked).where(F.col("nth") <= neighbours + 1)
        ids = near.join(distinct.select(F.col("id").alias("found"), "ids"), "found")
        return ids.groupBy("query").agg(F.slice(F.array_sort(F.flatten(F.collect_list(F.transform(
            "ids", lambda i: F.struct(F.col("score").alias("score"), i.alias("id")))))), 1, neighbours + 1).alias("near"))

    found = cut_lineage(best(_compare(_hash_rows(queries, hashing, True), index, neighbours + 1)))
    short = found.where(F.size("near") <= neighbours).select(F.col("query").alias("id"))
    if hashing.lines and short.head(1):
        length = F.size("vector").alias("length")
        sizes = distinct.groupBy(length).agg(F.ceil(F.count("*") / OFFERED).alias("blocks"))
        dealt = distinct.select("id", "vector", length).join(sizes, "length").withColumn(
            "bucket", F.xxhash64("length", F.pmod(F.xxhash64("id"), F.col("blocks"))))
        everywhere = queries.join(short, "id").select("id", "vector", length).join(sizes, "length").select(
            "id", "vector", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")).select(
            F.xxhash64("length", "block").alias("bucket"), "id", "vector")
        again = best(_compare(everywhere, dealt.select("bucket", "id", "vector"), neighbours + 1))
        found = found.join(short, F.col("query") == F.col("id"), "left_anti").union(again)
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, neighbours)
    return asking.join(found, F.col("id") == F.col("query")).select(
        "query_id", F.posexplode(others).alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias("vec_id"), F.col("hit.score").alias("score"))
