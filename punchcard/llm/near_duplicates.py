"""Near-duplicate documents by a similarity join on word shingles.

The join follows chosen paths.  A sketch turns every shingle set into equally
many tokens, so that two sets share about as many of them as they are similar.
A path samples a few tokens of a set, then again under each sampled token, and
so on: similar sets often share a path, others hardly ever.  Buckets of sets with
the same path are split further while they are large, compared by brute force
once they are small, and all of it is repeated in independent runs until pairs
at the threshold are found with the target recall.

What the buckets link is then judged exactly: every pair inside a linked group is
compared by its full shingle sets, in blocks, and only counts and one link per
document leave a block.  Texts with equal sets are one member throughout, however
many copies there are.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.llm.components import connected_components, cut_lineage
from punchcard.llm.shingles import from_binary, mix, shingle_set, to_binary

TOKENS = 128
#: Levels sampled before buckets are looked at: near the root they hold everything.
FIRST_LEVELS = 3
LAST_LEVEL = 8
#: Sets in a bucket that brute force compares.
BUCKET = 256
#: Members of a linked group that are compared with each other, or with another block.
BLOCK = 512


def sketch(shingles: np.ndarray) -> np.ndarray:
    """``TOKENS`` tokens of a non-empty shingle set: the smallest hash in each equal range.

    Empty ranges borrow from others in an order that is the same for all sets,
    which keeps the share of equal tokens an unbiased estimate of similarity.
    """
    bounds = (np.arange(TOKENS + 1, dtype=np.float64) * (2.0**64 / TOKENS)).clip(max=2.0**64 - 2048).astype(np.uint64)
    at = np.searchsorted(shingles, bounds[:-1])
    full = at < np.searchsorted(shingles, bounds[1:])
    full[-1] |= bool(len(shingles)) and at[-1] < len(shingles)
    tokens = np.where(full, shingles[np.minimum(at, len(shingles) - 1)], 0)
    empty, attempt = np.flatnonzero(~full), 1
    while len(empty):
        source = (mix(empty.astype(np.uint64) * np.uint64(1_000_003) + np.uint64(attempt)) % np.uint64(TOKENS)).astype(int)
        ready = full[source]
        tokens[empty[ready]] = tokens[source[ready]]
        empty, attempt = empty[~ready], attempt + 1
    return (mix(tokens) >> np.uint64(48)).astype(np.uint16)


def extend_paths(paths: np.ndarray, tokens: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Sample tokens under each path: rows of ``tokens`` belong to ``paths``; returns origins and new paths."""
    places = np.arange(TOKENS, dtype=np.uint64) << np.uint64(16)
    below = mix((tokens + places) * np.uint64(0x9E3779B97F4A7C15) ^ paths[:, None])
    chosen = below < np.uint64(2**64 / (threshold * TOKENS))
    origin, _ = np.nonzero(chosen)
    return origin, below[chosen]


def runs_needed(levels: int, recall: float) -> int:
    """Runs after which a pair at the threshold shares a path of so many levels with the wanted probability.

    Under a shared path such a pair shares one more sampled token on average, so
    the number of shared paths is a branching process with a Poisson mean of 1.
    """
    missed = 0.0
    for _ in range(levels):
        missed = math.exp(missed - 1)
    return math.ceil(math.log(1 - recall) / math.log(missed))


def _paths(sets: DataFrame, runs: range, threshold: float) -> DataFrame:
    """Paths of the first levels for every set: ``path``, ``member``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            tokens = np.stack([from_binary(x, np.uint16) for x in batch.column(1)])
            member = batch.column(0).to_numpy()
            for i in runs:
                at = np.arange(len(member))
                path = np.full(len(member), mix(np.array([i + 1], np.uint64))[0])
                for _ in range(FIRST_LEVELS):
                    origin, path = extend_paths(path, tokens[at], threshold)
                    at = at[origin]
                yield pa.RecordBatch.from_arrays([pa.array(path.view(np.int64)), pa.array(member[at])], ["path", "member"])

    return sets.select("member", "tokens").mapInArrow(run, "path long, member long")


def _split_buckets(rows: DataFrame, threshold: float, last: bool) -> DataFrame:
    """Compare the sets of large buckets with the first of each (``pivot``) and split by one more level.

    Returns three kinds of rows: links with the first set (``member``, ``first``), sets
    that stay apart from it (``member``, ``parent``, ``n``, the size of the bucket) and new
    paths (``path``, ``member``, ``parent``).  Shares of equal tokens obey the triangle
    inequality: what resembles a set that is as similar to the first as ``threshold``
    is linked with the first as well, so such sets get no new paths.  On the last
    level sets share so many samples that all are linked.
    """
    linked = 2 * threshold - 1 - 4 * math.sqrt(threshold * (1 - threshold) / TOKENS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            path, member, first, n = (batch.column(i).to_numpy() for i in range(4))
            tokens, pivot = (np.stack([from_binary(x, np.uint16) for x in batch.column(i)]) for i in (4, 5))
            alike = (tokens == pivot).mean(1)
            link, stay = (alike >= linked) | last, np.flatnonzero((alike < threshold) & (not last))
            origin, new = extend_paths(path[stay].view(np.uint64), tokens[stay], threshold)
            origin = stay[origin]
            for found in ({"member": member[link], "first": first[link]},
                          {"member": member[~link], "parent": path[~link], "n": n[~link]},
                          {"path": new.view(np.int64), "member": member[origin], "parent": path[origin]}):
                yield pa.RecordBatch.from_arrays([
                    pa.array(found[c]) if c in found else pa.nulls(len(found["member"]), pa.int64())
                    for c in ("path", "member", "first", "parent", "n")], ["path", "member", "first", "parent", "n"])

    return rows.select("path", "member", "first", "n", "tokens", "pivot").mapInArrow(
        run, "path long, member long, first long, parent long, n long")


def _deal_blocks(paths: DataFrame, apart: DataFrame, few: DataFrame) -> DataFrame:
    """Buckets for brute force out of large ones (``few``) in which only some sets stay apart from the first.

    Each large bucket is dealt into blocks, and the sets that stay apart join every
    one of them, so they meet the whole bucket.
    """
    dealt = paths.join(few.withColumnRenamed("parent", "path"), "path").select(
        F.xxhash64("path", F.pmod(F.xxhash64("member"), F.col("blocks"))).alias("path"), "member")
    everywhere = apart.join(few, "parent").select(
        "parent", "member", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    return dealt.union(everywhere.select(F.xxhash64("parent", "block"), "member"))


def _first_reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row reached through them."""
    first = np.arange(len(linked))
    while True:
        lower = np.where(linked, first, len(linked)).min(1)
        lower = np.minimum(lower, lower[lower])
        if (lower == first).all():
            return first
        first = lower


def _compare_buckets(buckets: DataFrame, least: float) -> DataFrame:
    """Brute force on the sketches of each bucket; every set is linked with the first that it reaches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [np.array([], np.int64)], [np.array([], np.int64)]
            for bucket in batch.column(0):
                member = bucket.values.field("member").to_numpy()
                tokens = np.stack([from_binary(t, np.uint16) for t in bucket.values.field("tokens")])
                first = _first_reached(np.stack([(tokens == t).mean(1) >= least for t in tokens]))
                a.append(member)
                b.append(member[first])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return buckets.select("bucket").mapInArrow(run, "a long, b long").where("a <> b")


def link_by_paths(sets: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Likely links (``a``, ``b``) that connect all sets (``member``, ``tokens``) similar to each other.

    Sets from buckets that had to be split further can lose each other on any level
    down to the last, so they alone go through as many more runs as that takes.
    Of the pairs that may be missed, 0.6 are allowed to the first runs and 0.4 to these.
    """
    first = runs_needed(FIRST_LEVELS, 1 - 0.6 * (1 - recall))
    links, crowded = _link_in_runs(sets, range(first), threshold)
    if crowded is None:
        return links
    again = sets.join(crowded.distinct(), "member", "left_semi")
    return links.union(_link_in_runs(again, range(first, runs_needed(LAST_LEVEL, 1 - 0.4 * (1 - recall))), threshold)[0])


def _link_in_runs(sets: DataFrame, runs: range, threshold: float) -> tuple[DataFrame, DataFrame | None]:
    """The links that these runs find, and each ``member`` of a bucket that was split further, if there are any."""
    # Sketches err by some hundredths, so that much is allowed for.
    least = threshold - 4 * math.sqrt(threshold * (1 - threshold) / TOKENS)
    paths = cut_lineage(_paths(sets, runs, threshold))
    every_path, links, blocks, divided = paths, [], [], None
    for level in range(FIRST_LEVELS, LAST_LEVEL + 1):
        crowded = paths.groupBy("path").agg(F.count("*").alias("n"), F.min("member").alias("first")).where(F.col("n") > BUCKET)
        pivots = crowded.join(sets.toDF("first", "pivot"), "first")
        split = cut_lineage(_split_buckets(paths.join(pivots, "path").join(sets, "member"), threshold, level == LAST_LEVEL))
        links.append(split.where("first is not null and member <> first").select("member", "first"))
        apart = split.where("n is not null").select("parent", "member", "n")
        counted = apart.groupBy("parent").agg(
            F.count("*").alias("n_apart"), F.ceil(F.first("n") / BUCKET).alias("blocks"))
        blocks.append(_deal_blocks(paths, apart.drop("n"), counted.where(F.col("n_apart") <= BUCKET).drop("n_apart")))
        many = counted.where(F.col("n_apart") > BUCKET)
        if not many.count():
            break
        if divided is None:
            divided = apart.join(many, "parent", "left_semi").select("member")
        paths = cut_lineage(split.where("path is not null").join(many, "parent", "left_semi").select("path", "member"))
        every_path = every_path.union(paths)
    small = every_path.groupBy("path").agg(F.count("*").alias("n")).where(F.col("n").between(2, BUCKET))
    compared = reduce(DataFrame.union, blocks, every_path.join(small, "path").select("path", "member"))
    buckets = compared.join(sets, "member").groupBy("path").agg(F.collect_list(F.struct("member", "tokens")).alias("bucket"))
    return reduce(DataFrame.union, links).toDF("a", "b").union(_compare_buckets(buckets, least)), divided


def _compare_block(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Whether each pair of sets is as similar as ``threshold``, exactly."""
    sizes = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), sizes), (times > 1)[column]
    order = np.cumsum(times > 1) - 1
    row, column = row[shared], order[column[shared]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    by_column = np.argsort(column, kind="stable")
    row, column = row[by_column], column[by_column]
    for start in range(0, int(order[-1]) + 1 if len(order) else 0, 4096):
        part = slice(*np.searchsorted(column, [start, start + 4096]))
        has = np.zeros((len(sets), 4096), np.float32)
        has[row[part], column[part] - start] = 1
        common += has @ has.T
    alike = common >= threshold * (sizes[:, None] + sizes[None] - common) - 1e-4
    np.fill_diagonal(alike, True)
    return alike


def _judge_groups(members: DataFrame, words: int, threshold: float) -> DataFrame:
    """Exact links inside each group, from ``group``, ``member``, ``copies`` and ``text``.

    Returns for each member and block its number of links and the first member
    that it reaches there.  A group is cut into blocks, and every pair of blocks
    is one task's work, so no task holds a large group.
    """
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [to_binary(shingle_set(t.as_py() or "", words)) for t in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sets, pa.binary())], ["group", "member", "copies", "set"])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[np.array([], np.int64)] for _ in range(3)]
            for i in range(len(batch)):
                inner, block = batch.column(0)[i].as_py(), batch.column(1)[i].values
                member, copies, side = (block.field(c).to_numpy() for c in ("member", "copies", "side"))
                linked = _compare_block([from_binary(s) for s in block.field("set")], threshold)
                first = _first_reached(linked)
                np.fill_diagonal(linked, False)
                counted = linked if inner else linked & (side[:, None] != side[None])
                for values, new in zip(out, (member, member[first], counted @ copies)):
                    values.append(new)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(v)) for v in out], ["member", "first", "n_links"])

    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    sets = members.select("group", "member", "copies", "text").mapInArrow(
        shingle, "group long, member long, copies long, set binary")
    placed = sets.join(sizes, "group").withColumn("side", F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int"))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    blocks = paired.groupBy("group", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j")).agg(
        F.collect_list(F.struct("member", "copies", "side", "set")).alias("block"))
    return blocks.select((F.col("i") == F.col("j")).alias("inner"), "block").mapInArrow(
        judge, "member long, first long, n_links long")


def find_near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8, recall: float = 0.99) -> DataFrame:
    """Class and number of links of every document, by Jaccard similarity of word shingles.

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row for each row of
    ``docs`` with a ``doc_id``: ``doc_id``, ``class_id``, the smallest id among
    the documents linked with it directly or through others, and ``n_links``, how
    many other documents are at least as similar as ``threshold``.  Texts of fewer than
    ``words`` words are one shingle; null and empty texts resemble nothing and are
    classes of their own.  Every link inside a found group is exact; a pair at the
    threshold is missed with a probability of at most 1 - ``recall``.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, tokens = [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py() or "", words)
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                tokens.append(to_binary(sketch(shingles)) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digests, pa.binary()), pa.array(tokens, pa.binary())], ["doc_id", "digest", "tokens"])

    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    seen = cut_lineage(known.mapInArrow(read, "doc_id long, digest binary, tokens binary"))
    sets = cut_lineage(seen.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("member"), F.count("*").alias("copies"), F.min("tokens").alias("tokens")))
    groups = connected_components(link_by_paths(sets.select("member", "tokens"), threshold, recall))
    members = groups.toDF("member", "group").join(sets.select("member", "copies"), "member")
    texts = known.join(members, known["doc_id"] == members["member"]).dropDuplicates(["member"])
    judged = cut_lineage(_judge_groups(texts, words, threshold))
    classes = connected_components(judged.select(F.col("member").alias("a"), F.col("first").alias("b")))
    links = judged.groupBy("member").agg(F.sum("n_links").alias("n_links"))
    described = sets.join(links, "member", "left").join(classes.toDF("member", "class_id"), "member", "left").select(
        F.col("digest").alias("of"), F.coalesce("class_id", "member").alias("class_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return seen.join(described, seen["digest"] == described["of"], "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_of_each(docs: DataFrame, **options: float) -> DataFrame:
    """The document with the smallest id of each class; rows without an id are all kept."""
    first = find_near_duplicates(docs, **options).where("doc_id = class_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.union(docs.where("doc_id is null"))
