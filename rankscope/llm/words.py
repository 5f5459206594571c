"""Words and their hashes, for whole Arrow text columns at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. `A`-`Z` count as `a`-`z`; other letters stay as they are. A null text has
no words. Texts are worked on in chunks of about `CHUNK_BYTES`, so the 64-bit arrays made on
the way stay small whatever the batch holds; one longer text makes a chunk of its own.

Words are compared by 64-bit hashes. Two different words of a pair of texts share a hash
with a chance of about 1 in 10^19.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the splitmix64 finaliser)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64, kept for the next chunk."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        factors = np.full(max(count, CHUNK_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        known = np.cumprod(factors, dtype=np.uint64)
        if count <= 4 * CHUNK_BYTES:
            _powers[base] = known
    return known[:count]


class Words(NamedTuple):
    """The words of consecutive texts: hashes, and where each text's words begin."""

    hashes: np.ndarray
    bounds: np.ndarray


class TextChunk(NamedTuple):
    """Consecutive texts as bytes; text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def lowered(self) -> TextChunk:
        return self._replace(data=LOWER[self.data])


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES, lower: bool = True) -> Iterator[TextChunk]:
    """Cut a text column into chunks of about `limit` bytes, with A-Z in lower case."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)
    offsets = offsets[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        part = TextChunk(first, data[offsets[first]:offsets[last]],
                         offsets[first:last + 1] - offsets[first])
        yield part.lowered() if lower else part
        first = last


def word_spans(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word."""
    size = len(chunk.data)
    inside = np.zeros(size + 2, dtype=bool)
    np.logical_not(SEPARATORS[chunk.data], out=inside[1:-1])
    edges = np.zeros(size + 1, dtype=bool)
    edges[chunk.offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edges))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edges))
    return starts, ends, np.searchsorted(starts, chunk.offsets)


def span_hashes(chunk: TextChunk) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes spans of a chunk, given their first bytes and ends."""
    size = len(chunk.data)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[chunk.data] * _powers_of(_BASE, size), out=sums[1:])
    inverse = _powers_of(pow(_BASE, -1, 1 << 64), size + 1)
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * inverse[starts])


def hash_words(chunk: TextChunk) -> Words:
    """Hash every word of a chunk."""
    starts, ends, bounds = word_spans(chunk)
    return Words(span_hashes(chunk)(starts, ends), bounds)


class ShingleSets(NamedTuple):
    """Distinct shingle hashes of consecutive texts, sorted within each text."""

    hashes: np.ndarray
    bounds: np.ndarray


def shingle_sets(words: Words, width: int) -> ShingleSets:
    """Distinct runs of `width` words per text; a shorter text is one shingle of all its
    words, and a text without words has none."""
    hashes, bounds = words
    counts = np.diff(bounds)
    texts = len(counts)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)) | np.uint64(1)
    runs = np.zeros(max(len(hashes) - width + 1, 0), dtype=np.uint64)
    for k in range(width):
        runs += hashes[k:k + len(runs)] * factors[k]
    owner = np.repeat(np.arange(texts), counts)
    whole = owner[:len(runs)] == owner[width - 1:] if len(runs) else np.zeros(0, dtype=bool)
    runs, of_run = mix(runs[whole]), owner[:len(whole)][whole]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        sums = np.zeros(len(short), dtype=np.uint64)
        for k in range(width - 1):
            has = counts[short] > k
            sums[has] += hashes[bounds[short[has]] + k] * factors[k]
        sums = mix(sums + counts[short].astype(np.uint64))
        runs, of_run = np.concatenate([runs, sums]), np.concatenate([of_run, short])
    order = np.lexsort((runs, of_run))
    runs, of_run = runs[order], of_run[order]
    first = np.ones(len(runs), dtype=bool)
    first[1:] = (runs[1:] != runs[:-1]) | (of_run[1:] != of_run[:-1])
    runs, of_run = runs[first], of_run[first]
    return ShingleSets(runs, np.searchsorted(of_run, np.arange(texts + 1)))
