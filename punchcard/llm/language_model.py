"""Scoring documents with a bigram model smoothed by deleted interpolation.

The probability of a word after another mixes three estimates: how often the pair
occurs among all that begin alike, how often the word occurs at all, and an equal
share for every word, known or not.  How far each is trusted depends on how frequent
the word before is.  The weights are learned by expectation-maximisation on documents
that were deleted from the counts.

Both the texts and the tables of counts grow with the corpus, so neither is sent to
every task.  Documents are packed into blocks.  Each block asks for the counts of its
distinct words and pairs, in packets by ranges of hashes, where the counts of all
blocks are added up, and the answers go back to the block.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchcard.llm.components import cut_lineage
from punchcard.llm.shingles import mix

#: Tokens that a block holds; a longer text has a block of its own.
BLOCK = 1_000_000
#: Blocks, or answers to as many, that a file holds, as all of them are read into memory at once.
BLOCKS_PER_FILE = 4
#: Packets of every block, at least, and tokens of the corpus for each of them.
RANGES, RANGE_TOKENS = 256, 2_000_000
#: What a document is used for: counting, learning the weights, or only being scored.
COUNTED, TUNING, OTHER = 0, 1, 2
#: No word can be a line feed, which stands for the end of a text and what precedes it.
END = b"\n"
#: Grid of ratios between estimates: steps per doubling.
GRID = 4
NEVER = -1_000

_BLOCKS = "block string, part int, ids array<long>, lengths array<int>, words array<long>, tokens array<int>"


def _pack(docs: DataFrame) -> DataFrame:
    """Blocks of documents (``doc_id``, ``text``, ``part``): hashes of distinct words, and each token's place there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_blocks = {part: ([], [], []) for part in (COUNTED, TUNING, OTHER)}
        names = (f"{TaskContext.get().partitionId()}-{i}" for i in itertools.count())

        def close(part: int) -> pa.RecordBatch:
            ids, lengths, tokens = open_blocks[part]
            open_blocks[part] = ([], [], [])
            coded = pa.array(tokens, pa.large_binary()).dictionary_encode()
            words = np.fromiter((xxhash.xxh3_64_intdigest(w.as_py()) for w in coded.dictionary), np.uint64, len(coded.dictionary))
            return pa.RecordBatch.from_pylist([{
                "block": next(names), "part": part, "ids": ids, "lengths": lengths, "words": words.view(np.int64),
                "tokens": coded.indices.to_numpy()}], _ARROW_BLOCKS)

        for batch in batches:
            for doc_id, text, part in zip(*(batch.column(i) for i in range(3))):
                part = part.as_py()
                words = (text.as_py() or b"").lower().split()
                ids, lengths, tokens = open_blocks[part]
                if tokens and len(tokens) + len(words) >= BLOCK:
                    yield close(part)
                    ids, lengths, tokens = open_blocks[part]
                ids.append(doc_id.as_py())
                lengths.append(len(words) + 1)
                tokens += words
                tokens.append(END)
        for part in open_blocks:
            if open_blocks[part][0]:
                yield close(part)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), "part").mapInArrow(run, _BLOCKS)


_ARROW_BLOCKS = pa.schema([("block", pa.string()), ("part", pa.int32()), ("ids", pa.list_(pa.int64())),
                           ("lengths", pa.list_(pa.int32())), ("words", pa.list_(pa.int64())), ("tokens", pa.list_(pa.int32()))])


def _values(column: pa.Array | pa.ChunkedArray, i: int = 0) -> np.ndarray:
    return column[i].values.to_numpy(zero_copy_only=False)


class _Events:
    """The distinct words and pairs of a block, with their keys in order."""

    def __init__(self, words: np.ndarray, tokens: np.ndarray, lengths: np.ndarray) -> None:
        self.tokens, self.starts = tokens.astype(np.int64), np.cumsum(lengths) - lengths
        self.before = np.roll(self.tokens, 1)  # every text ends with the token that stands before its first word
        self.before[self.starts] = self.tokens[np.cumsum(lengths) - 1]
        pairs, self.pair, pair_counts = np.unique(
            self.before * len(words) + self.tokens, return_inverse=True, return_counts=True)
        hashes = words.view(np.uint64)
        # The last bit of a key tells pairs from words.
        of_pairs = mix(hashes[pairs // len(words)] * np.uint64(0x9E3779B97F4A7C15) + hashes[pairs % len(words)]) | np.uint64(1)
        keys = np.concatenate([hashes & ~np.uint64(1), of_pairs])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.counts = np.concatenate([np.bincount(self.tokens, minlength=len(words)), pair_counts])[self.order]
        self.n_words = len(words)

    def estimates(self, answers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts of every token, of the one before it and of both together."""
        counts = np.empty(len(answers), np.int64)
        counts[self.order] = answers
        return counts[self.tokens], counts[self.before], counts[self.n_words:][self.pair]


def _events(blocks: pa.Table | pa.RecordBatch, i: int = 0) -> _Events:
    return _Events(*(_values(blocks.column(c), i) for c in ("words", "tokens", "lengths")))


def _count_everywhere(blocks: DataFrame, ranges: int) -> DataFrame:
    """For every block and range of keys: ``counts`` in all that is learned from, and in the counted part alone.

    ``n_types`` is the number of distinct words learned, told once for every range.
    """
    shift = np.uint64(64 - (ranges - 1).bit_length())

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                events, part = _events(batch, i), batch.column("part")[i].as_py()
                ends = np.searchsorted(events.keys >> shift, np.arange(ranges + 1))
                learned = events.counts.astype(np.int32) if part != OTHER else np.array([], np.int32)
                filled = np.flatnonzero(np.diff(ends))
                yield pa.RecordBatch.from_arrays([
                    pa.array(filled.astype(np.int32)), pa.array([batch.column("block")[i].as_py()] * len(filled)),
                    pa.array([part] * len(filled), pa.int32()),
                    pa.array([events.keys[ends[r]:ends[r + 1]].view(np.int64) for r in filled], pa.list_(pa.int64())),
                    pa.array([learned[ends[r]:ends[r + 1]] for r in filled], pa.list_(pa.int32()))],
                    ["range", "block", "part", "keys", "counts"])

    def add_up(asked: pa.Table) -> pa.Table:
        asked = asked.combine_chunks()
        parts, keys = asked.column("part").to_numpy(), [_values(asked.column("keys"), i) for i in range(len(asked))]
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        place = np.split(place, np.cumsum([len(k) for k in keys])[:-1])
        totals = np.zeros((2, len(distinct)), np.int64)
        for i in np.flatnonzero(parts != OTHER):
            totals[parts[i], place[i]] += _values(asked.column("counts"), i)
        both = totals.sum(0)
        types = np.zeros(len(asked), np.int64)
        types[0] = np.count_nonzero(both[distinct & 1 == 0])
        return pa.table([
            asked.column("block"), asked.column("range"), pa.array([both[p] for p in place], pa.list_(pa.int64())),
            pa.array([totals[COUNTED][p] if part == TUNING else [] for p, part in zip(place, parts)], pa.list_(pa.int64())),
            pa.array(types)], ["block", "range", "counts", "counted", "n_types"])

    asked = blocks.mapInArrow(ask, "range int, block string, part int, keys array<long>, counts array<int>")
    return cut_lineage(asked.groupBy("range").applyInArrow(
        add_up, "block string, range int, counts array<long>, counted array<long>, n_types long"), rows_per_file=BLOCKS_PER_FILE * ranges)


def _with_answers(blocks: DataFrame, replies: DataFrame, column: str,
                  change: Callable[[pa.Table, _Events, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Apply a function to every block, its events, and the answers to their keys in ``column``."""
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        block, answers = block.combine_chunks(), answers.combine_chunks()
        order = np.argsort(answers.column("range").to_numpy())
        return change(block, _events(block), np.concatenate([_values(answers.column(column), i) for i in order]))

    return blocks.groupBy("block").cogroup(replies.select("block", "range", column).groupBy("block")).applyInArrow(run, schema)


def _bucket(counts: np.ndarray) -> np.ndarray:
    """0 for a word never seen, else one more than the whole part of the count's binary logarithm."""
    return np.frexp(counts.astype(float))[1]


def _ratios(word: np.ndarray, before: np.ndarray, pair: np.ndarray, n: int, v: int) -> np.ndarray:
    """Estimates from words and from pairs, each divided by the equal share of a word."""
    return (v + 1) * np.stack([word / max(1, n), pair / np.maximum(1, before)])


def _learn_weights(blocks: DataFrame, replies: DataFrame, n_counted: int, n_types: int, rounds: int = 200) -> np.ndarray:
    """Weights of the three estimates for every bucket, by expectation-maximisation.

    The tuning documents are reduced to a table of (bucket, ratios on a grid, count),
    whose size has a fixed bound.  Buckets without examples lean on all others.
    """
    def tell(block: pa.Table, events: _Events, counted: np.ndarray) -> pa.Table:
        word, before, pair = events.estimates(counted)
        with np.errstate(divide="ignore"):
            grid = np.round(GRID * np.log2(_ratios(word, before, pair, n_counted, n_types)))
        cells, n = np.unique(np.vstack([_bucket(before), np.maximum(grid, NEVER)]).astype(np.int64), axis=1, return_counts=True)
        return pa.table([*map(pa.array, cells), pa.array(n)], ["bucket", "by_word", "by_pair", "n"])

    told = _with_answers(blocks.where(F.col("part") == TUNING), replies.where("size(counted) > 0"), "counted", tell,
                         "bucket long, by_word long, by_pair long, n long")
    cells = told.groupBy("bucket", "by_word", "by_pair").agg(F.sum("n").alias("n")).collect()
    bucket, by_word, by_pair, n = np.array(cells, np.int64).reshape(-1, 4).T
    ratios = np.stack([np.ones(len(n)), *(np.where(g == NEVER, 0, 2.0 ** (g / GRID)) for g in (by_word, by_pair))])
    weights = np.full((65, 3), 1 / 3)
    prior = np.full(3, 1 / 3)
    for buckets in (np.zeros_like(bucket), bucket):  # all together first, which is what each bucket then starts from
        weights = np.tile(prior, (65, 1))
        for _ in range(rounds):
            shares = weights[buckets].T * ratios
            shares *= n / shares.sum(0)
            weights = np.stack([np.bincount(buckets, s, 65) for s in shares], 1) + prior
            weights /= weights.sum(1, keepdims=True)
        prior = weights[0]
    # No pair begins with a word never seen.
    weights[0, 2] = 0
    return weights / weights.sum(1, keepdims=True)


def score_documents(docs: DataFrame, learns: Column, tuning_share: float = 0.1) -> DataFrame:
    """Probability of every document's whole ``text`` under a model of those for which ``learns`` holds.

    Tokens are the words, with small letters for A-Z, and one end for every text.  Of the
    documents to learn from, ``tuning_share`` (by hash of ``doc_id``) is kept from the counts
    while the weights are learned; the model that scores counts them too.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that the model has met),
    ``train_tokens``, ``base_score`` (log10 probability by words alone, each counted once
    more than it occurs) and ``score`` (log10 probability by the model) for every row,
    repeated ones too.  Null texts count as empty, and a null ``learns`` as false.  Without
    documents to learn from, every word gets the same probability.
    """
    tuning = F.pmod(F.xxhash64("doc_id"), F.lit(10_000)) < 10_000 * tuning_share
    part = F.when(~F.coalesce(learns, F.lit(False)), OTHER).when(tuning, TUNING).otherwise(COUNTED)
    blocks = cut_lineage(_pack(docs.select("doc_id", "text", part.alias("part"))), rows_per_file=BLOCKS_PER_FILE)
    tokens = dict(blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))).collect())
    n_counted, n = tokens.get(COUNTED, 0), tokens.get(COUNTED, 0) + tokens.get(TUNING, 0)
    ranges = max(RANGES, 1 << (sum(tokens.values()) // RANGE_TOKENS).bit_length())
    replies = _count_everywhere(blocks, ranges)
    v = replies.agg(F.coalesce(F.sum("n_types"), F.lit(0))).first()[0]
    weights = _learn_weights(blocks, replies, n_counted, v)

    def score(block: pa.Table, events: _Events, counts: np.ndarray) -> pa.Table:
        word, before, pair = events.estimates(counts)
        by_word, by_pair = _ratios(word, before, pair, n, v)
        of_equal, of_word, of_pair = weights[_bucket(before)].T
        mixed = np.log10((of_equal + of_word * by_word + of_pair * by_pair) / (v + 1))
        known, base, score = (np.add.reduceat(x, events.starts) for x in (
            (word > 0).astype(np.int64), np.log10((word + 1) / (n + v + 1)), mixed))
        return pa.table([block.column("ids")[0].values, block.column("lengths")[0].values.cast(pa.int64()), pa.array(known),
                         pa.array(base), pa.array(score)], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    scored = _with_answers(blocks, replies, "counts", score,
                           "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score")
