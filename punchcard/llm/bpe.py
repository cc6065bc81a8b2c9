"""Byte-level BPE encoding and decoding through a table of distinct words.

Spark splits the texts into words.  Documents are packed into blocks that hold every
distinct word once and, for each place in the texts, the number of its word.  The
distinct words of all blocks meet by hash, where each is encoded once for the whole
corpus; the ids go back to the blocks and are joined with the places.  So far fewer
words are shuffled than the texts hold.  Decoding joins ids with the vocabulary's
pieces, a bounded table that is sent to every task.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from punchcard.llm.components import cut_lineage

#: A byte-level vocabulary never joins characters across the place before a
#: single space that a visible character follows.
WORD_START = r"(?= [^\s\p{Z}\p{C}])"
#: Words that a block holds; a longer text has a block of its own.
BLOCK = 2_500_000
#: Packets that a block's distinct words are dealt into, at least, and words of all blocks for each of them.
RANGES, RANGE_WORDS = 256, 500_000
#: Distinct words that the tokenizer is given at a time.
STEP = 5_000
#: Words whose documents are put together at a time; a longer text is put together alone.
JOINED_WORDS = 100_000


def read_tokenizer(path: str) -> str:
    """Definition of a tokenizer from its file, which only the driver needs to see."""
    with open(path, encoding="utf-8") as f:
        definition = f.read()
    kinds = json.loads(definition)
    if kinds["normalizer"] or (kinds["pre_tokenizer"] or {}).get("type") != "ByteLevel":
        raise ValueError("only byte-level vocabularies without a normalizer can be encoded word by word")
    return definition


def _lists(values: pa.Array, lengths: np.ndarray) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int64()), values)


def _compressed(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes, the first byte of each before all second ones."""
    return pa.compress(np.ascontiguousarray(numbers.astype(np.int32).view(np.uint8).reshape(-1, 4).T), "zstd", asbytes=True)


def _expanded(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view(np.int32).ravel()


def _runs(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Bounds of runs of neighbours that hold at most so many words together, or a single one that holds more."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + most, "right")))
        yield start, stop
        start = stop


def _pack(docs: DataFrame) -> DataFrame:
    """Blocks of documents (``doc_id``, ``words``): distinct words, and the number of each place's word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = (f"{TaskContext.get().partitionId()}-{i}" for i in itertools.count())
        for batch in batches:
            sizes = pc.list_value_length(batch.column(1)).to_numpy(zero_copy_only=False)
            for start, stop in _runs(sizes, BLOCK):
                part = batch.slice(start, stop - start)
                coded = part.column(1).flatten().dictionary_encode()
                yield pa.RecordBatch.from_arrays([
                    pa.array([next(names)]), pa.array([part.column(0)], pa.list_(pa.int64())),
                    pa.array([sizes[start:stop]], pa.list_(pa.int32())), _lists(coded.dictionary, np.array([len(coded.dictionary)])).cast(
                        pa.list_(pa.string())), pa.array([_compressed(coded.indices.to_numpy())], pa.binary())],
                    ["block", "ids", "sizes", "words", "places"])
                del part, coded
                pa.default_memory_pool().release_unused()  # the process lives on, and other tasks need the room

    return docs.mapInArrow(run, "block string, ids array<long>, sizes array<int>, words array<string>, places binary")


def _encode_words(blocks: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids (``tokens``, ``sizes``) of the ``n`` distinct words of every block and range, and their numbers (``at``).

    Blocks send their words in packets, one for each range of hashes; all numbers travel compressed.
    """
    shared = blocks.sparkSession.sparkContext.broadcast(tokenizer)
    total = blocks.agg(F.coalesce(F.sum(F.size("words")), F.lit(0))).first()[0]
    ranges = max(RANGES, total // RANGE_WORDS)
    loaded: list[Tokenizer] = []  # of a task, which encodes several ranges

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words in zip(batch.column("block"), batch.column("words")):
                words = [w.encode() for w in words.values.to_pylist()]
                to = np.fromiter((xxhash.xxh3_64_intdigest(w) % ranges for w in words), np.int32, len(words))
                order = np.argsort(to, kind="stable")
                packets = [p for p in np.split(order, np.flatnonzero(np.diff(to[order])) + 1) if len(p)]
                own = [[words[i] for i in p] for p in packets]
                yield pa.RecordBatch.from_arrays([
                    pa.array([to[p[0]] for p in packets], pa.int32()), pa.array([block.as_py()] * len(packets), pa.string()),
                    pa.array(map(len, packets), pa.int32()), pa.array([_compressed(np.diff(p, prepend=0)) for p in packets], pa.binary()),
                    pa.array([_compressed(np.array([*map(len, o)])) for o in own], pa.binary()),
                    pa.array([pa.compress(b"".join(o), "zstd", asbytes=True) for o in own], pa.binary())],
                    ["range", "block", "n", "at", "lengths", "words"])

    def encode_once(asked: pa.Table) -> pa.Table:
        if not loaded:
            loaded.append(Tokenizer.from_str(shared.value))
        asked, words = asked.combine_chunks(), []
        sizes = asked.column("n").to_numpy()
        for n, lengths, text in zip(sizes, *(asked.column(c).to_pylist() for c in ("lengths", "words"))):
            ends = np.cumsum(_expanded(lengths, n))
            text = pa.decompress(text, int(ends[-1]), "zstd", asbytes=True)
            words += [text[a:b] for a, b in zip([0, *ends], ends)]
        distinct = pa.array(words, pa.binary()).cast(pa.string()).dictionary_encode()
        found = [np.array(e.ids, np.int32) for start in range(0, len(distinct.dictionary), STEP) for e in loaded[0].encode_batch_fast(
            distinct.dictionary.slice(start, STEP).to_pylist(), add_special_tokens=False)]
        packets = [[found[i] for i in p] for p in np.split(distinct.indices.to_numpy(), np.cumsum(sizes)[:-1])]
        return pa.table([asked.column("block"), asked.column("n"), asked.column("at"),
                         pa.array([_compressed(np.array([*map(len, p)])) for p in packets], pa.binary()),
                         pa.array([_compressed(np.concatenate(p)) for p in packets], pa.binary())], ["block", "n", "at", "sizes", "tokens"])

    asked = blocks.select("block", "words").mapInArrow(deal, "range int, block string, n int, at binary, lengths binary, words binary")
    return asked.groupBy("range").applyInArrow(encode_once, "block string, n int, at binary, sizes binary, tokens binary")


def _join_words(block: pa.Table, found: pa.Table, pieces: pa.Array | None) -> pa.Table:
    """Ids of a block's documents from those of its words, and what they decode to if ``pieces`` are given.

    The documents are put together a few at a time and leave in as many batches, so that
    neither this process nor the reader of its rows needs room for a whole block at once.
    """
    at, of_word, tokens = ([np.array([], np.int32)] for _ in range(3))
    for n, steps, counts, ids in zip(*(found.column(c).to_pylist() for c in ("n", "at", "sizes", "tokens"))):
        at.append(np.cumsum(_expanded(steps, n)))
        of_word.append(_expanded(counts, n))
        tokens.append(_expanded(ids, int(of_word[-1].sum())))
    of_word = _lists(pa.array(np.concatenate(tokens)), np.concatenate(of_word)).take(pa.array(np.argsort(np.concatenate(at))))
    sizes = block.column("sizes")[0].values.to_numpy()
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    places = pa.array(_expanded(block.column("places")[0].as_py(), int(ends[-1])))
    batches = []
    for start, stop in _runs(sizes, JOINED_WORDS):
        ids = of_word.take(places.slice(ends[start], ends[stop] - ends[start]))
        bounds = ids.offsets.to_numpy()[ends[start:stop + 1] - ends[start]]
        out = [block.column("ids")[0].values.slice(start, stop - start),
               pa.ListArray.from_arrays(pa.array((bounds - bounds[0]).astype(np.int32)), ids.flatten())]
        if pieces is not None:
            out.append(_texts(out[1], pieces))
        batches.append(pa.RecordBatch.from_arrays(out, ["doc_id", "ids", "text"][:len(out)]))
    pa.default_memory_pool().release_unused()
    return pa.Table.from_batches(batches)


def encode(docs: DataFrame, tokenizer: str, decoded: bool = False) -> DataFrame:
    """Encode the whole ``text`` of every document.

    Returns ``doc_id`` and ``ids``, exactly as the tokenizer encodes the text
    without adding special tokens; names of special tokens inside a text become
    their ids.  Null and empty texts have no ids.  Repeated rows are all returned.

    With ``decoded``, ``text`` holds what the ids decode to, as ``decode`` gives it, without
    a second pass (and a second Python process for every task).
    """
    shared = docs.sparkSession.sparkContext.broadcast(_piece_bytes(tokenizer) if decoded else [])
    words = F.filter(F.split(F.coalesce("text", F.lit("")), WORD_START), lambda w: w != "")
    blocks = cut_lineage(_pack(docs.select(F.col("doc_id").cast("long"), words.alias("words"))), bucketed_by="block")
    encoded = _encode_words(blocks, tokenizer)

    def join(block: pa.Table, found: pa.Table) -> pa.Table:
        return _join_words(block.combine_chunks(), found, pa.array(shared.value, pa.large_binary()) if decoded else None)

    return blocks.drop("words").groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(
        join, "doc_id long, ids array<int>" + ", text string" * decoded)


def _piece_bytes(tokenizer: str) -> list[bytes]:
    """The bytes of every id's piece: vocabularies write bytes as printable characters."""
    own = Tokenizer.from_str(tokenizer)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    pieces = [own.id_to_token(i) or "" for i in range(own.get_vocab_size(with_added_tokens=True))]
    return [bytes(byte_of[c] for c in p) if all(c in byte_of for c in p) else p.encode() for p in pieces]


def _texts(ids: pa.ListArray, pieces: pa.Array) -> pa.Array:
    """Join ids with their pieces, and the pieces in order, for some hundred texts at a time."""
    texts = []
    for part in (ids.slice(start, 500) for start in range(0, len(ids), 500)):
        found = _lists(pieces.take(part.flatten()), pc.list_value_length(part).to_numpy(zero_copy_only=False))
        joined = pc.binary_join(found, pa.scalar(b"", pa.large_binary())).to_pylist()
        texts.append(pa.array([t.decode("utf-8", "replace") for t in joined], pa.string()))
    return pa.concat_arrays(texts or [pa.array([], pa.string())])


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Texts of encoded documents: ``doc_id``, ``ids`` and ``text``.

    Every id is joined with its piece, and the pieces are joined in order.  Bytes
    that form no character become replacement characters; no ids give an empty text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(_piece_bytes(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(shared.value, pa.large_binary())
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, _texts(batch.column(1), pieces)], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
