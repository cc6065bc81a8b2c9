"""Sets of word shingles as arrays of hashes, computed for whole batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_rng = np.random.default_rng(20240229)
#: A random number for every byte; capitals have those of small letters.
_BYTES = _rng.integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[65:91] = _BYTES[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, each to one of its own."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _word_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of every word among the bytes of one text."""
    if not len(data):
        return np.array([], np.uint64)
    space = _SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    ends = np.flatnonzero(~space & np.concatenate([space[1:], [True]])) + 1
    if not len(starts):
        return np.array([], np.uint64)
    # A word's hash is a sum over its bytes of number times power of place.
    places = np.arange(len(data)) - np.repeat(np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(data)]])))
    powers = np.cumprod(np.full(int(places.max()) + 1, _BASE))
    terms = np.where(space, np.uint64(0), _BYTES[data] * powers[places])
    return mix(np.add.reduceat(terms, starts) + (ends - starts).astype(np.uint64))


def shingle_set(text: str, words: int) -> np.ndarray:
    """The distinct runs of ``words`` words of a text, as sorted hashes.

    Letter case of ASCII letters is ignored.  A text with fewer words has one
    shingle, all of them; a text without words has none.
    """
    hashes = _word_hashes(np.frombuffer(text.encode(), np.uint8))
    n = max(0, len(hashes) - words + 1) or min(1, len(hashes))
    out = np.zeros(n, np.uint64)
    for i in range(min(words, len(hashes))):
        out = mix(out * _BASE + hashes[i:i + n])
    return np.unique(out)


def to_binary(values: np.ndarray) -> bytes:
    return values.tobytes()


def from_binary(data: pa.Scalar | bytes, kind: type = np.uint64) -> np.ndarray:
    return np.frombuffer(data if isinstance(data, bytes) else data.as_py(), kind)
