"""Words of whole texts as 64-bit hashes, computed for many documents at once with numpy.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return. Tasks read Arrow batches, cut them into chunks of a few megabytes of
text, and work on arrays with one entry per word, so memory is bounded by the chunk or by
the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BYTE_VALUE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_WORD_BASE = np.uint64(0xD1342543DE82EF95)

_powers: dict[str, np.ndarray] = {}


class Words(NamedTuple):
    """Words of a chunk of texts: hashes in order, byte spans, and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # len(texts) + 1 offsets into the word arrays

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit output (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 4 * CHUNK_BYTES:
            _powers[name] = have
    return have[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array and the offset of each text in them (null: no bytes)."""
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return raw[offsets[0] : offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `limit` bytes of text; a longer text is a batch of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def find_words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte spans of the words of each text, and each text's first word."""
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~_IS_SPACE[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(raw))]
    begins[edges] = inside[edges]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def hash_words(texts: pa.Array, lower: bool = False) -> Words:
    """Hashes of the words of each text; `lower` treats A-Z as a-z."""
    raw, offsets = text_bytes(texts)
    starts, ends, first = find_words(raw, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, ends, first)
    values = _BYTE_VALUE[_LOWER[raw]] if lower else _BYTE_VALUE[raw]
    values *= _power("up", _BASE, len(raw))
    total = np.empty(len(raw) + 1, dtype=np.uint64)
    total[0] = 0
    np.cumsum(values, out=total[1:])
    hashes = total[ends] - total[starts]
    hashes *= _power("down", _BASE_INVERSE, len(raw))[starts]
    hashes += (ends - starts).astype(np.uint64)
    return Words(mix(hashes), starts, ends, first)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` consecutive entries, in order (none if there are fewer)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= _WORD_BASE
        out += hashes[k : k + n]
    return mix(out)


def window_rows(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For windows inside one text each: the index of their first word, and windows per text."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    ends = np.cumsum(counts)
    index = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[:-1] - (ends - counts), counts)
    return index, counts
