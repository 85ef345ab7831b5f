"""Vectorised word and shingle hashing over Arrow text columns.

A word is a maximal run of bytes other than U+0020 and U+0009 to U+000D. The
functions work on whole columns at once: no Python object is made per word.
Hashes are 64 bits wide, so two different shingles of a pair of texts collide
with a probability below 1e-12 for texts of a thousand words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all of their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: np.uint64, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    out = np.full(max(count, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows. Null
    counts as the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(offsets):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return (np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]],
            offsets - offsets[0])


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``most_bytes`` of text (a
    longer text stands alone), so that working arrays stay small."""
    sizes = np.diff(text_buffer(batch.column(column))[1])
    part = np.cumsum(sizes) // most_bytes
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for first, last in zip(edges, edges[1:]):
        if last > first:
            yield batch.slice(first, last - first)


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words in the buffer, and per row the index of
    its first word (one more entry than rows)."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~SPACE[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every word."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    within = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
    letters = data[within + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)
    return mix(np.add.reduceat(letters * powers(_BYTE_BASE, int(lengths.max()))[within], first))


def hash_runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words, by first word."""
    count = max(len(words) - size + 1, 0)
    total = np.zeros(count, dtype=np.uint64)
    for place, weight in enumerate(powers(_WORD_BASE, size)):
        total += words[place:place + count] * weight
    return mix(total + np.uint64(size))


def shingle_sets(column: pa.Array, size: int = 5) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words with
    A-Z lower-cased. A text of fewer words has one: its whole sequence. A text
    without words has none."""
    out = []
    # Hashing takes about 40 times the bytes at hand, so only a few texts are hashed at once.
    for part in slices(pa.RecordBatch.from_arrays([column], names=["text"]), "text", 1 << 19):
        data, offsets = text_buffer(part["text"])
        data = LOWER[data]
        starts, ends, rows = find_words(data, offsets)
        words = hash_words(data, starts, ends)
        runs = hash_runs(words, size)
        for first, last in zip(rows[:-1].tolist(), rows[1:].tolist()):
            if last - first >= size:
                out.append(np.unique(runs[first:last - size + 1]))
            else:
                out.append(hash_runs(words[first:last], last - first) if last > first else runs[:0])
    return out
