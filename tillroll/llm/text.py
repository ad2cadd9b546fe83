"""Word and line hashing of whole Arrow batches with numpy.

Texts are read as UTF-8 bytes. A word is a run of bytes other than the space
and the control characters 0x09 to 0x0D; a null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Texts are worked on in slices of about this many bytes, which bounds the
# memory of a task; a longer text is a slice of its own.
SLICE_BYTES = 2 << 20


@dataclass
class Texts:
    """Some rows of a batch: all their text as one byte array, cut at ``offsets``."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[Texts]:
    """The batches as slices of bounded size."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        if not len(texts):
            continue
        buffers = texts.buffers()
        offsets = np.frombuffer(buffers[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
        start = 0
        while start < len(texts):
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1)
            yield Texts(batch.slice(start, end - start), data[offsets[start]:offsets[end]],
                        offsets[start:end + 1] - offsets[start])
            start = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    x = np.asarray(x).astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def factors(n: int, seed: int) -> np.ndarray:
    """``n`` odd pseudo-random 64-bit factors, the same for every task."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; spans are in order and do not overlap."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
    chosen = data[place + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)
    chosen *= factors(int(lengths.max()), 1)[place]
    # An empty span has no bytes of its own to add up.
    sums = np.zeros(len(starts), np.uint64)
    full = lengths > 0
    sums[full] = np.add.reduceat(chosen, firsts[full]) if full.any() else 0
    return mix(sums + lengths.astype(np.uint64))


def word_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and how many words come before each text's end."""
    if not len(texts.data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(texts) + 1, np.int64)
    inside = ~SPACE[texts.data]
    # Texts follow each other without a gap, so their borders also part words.
    border = np.zeros(len(texts.data) + 1, bool)
    border[texts.offsets] = True
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | border[1:-1]
    finishes[:-1] &= ~inside[1:] | border[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return starts, ends, np.searchsorted(starts, texts.offsets)


def windows(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside a text, and the number of runs before each text's end.

    A text with fewer words, but at least one, has a single run of them all.
    """
    if not len(words):
        return words, np.zeros(len(bounds), np.int64)
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    weights = factors(size, 2)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    sums = sum(padded[i:i + len(words)] * weights[i] for i in range(size))
    for text in np.flatnonzero((counts > 0) & (counts < size)):
        own = words[bounds[text]:bounds[text + 1]]
        sums[bounds[text]] = (own * weights[:len(own)]).sum() + np.uint64(len(own))
    starts = np.cumsum(runs) - runs
    index = np.arange(int(runs.sum())) - np.repeat(starts, runs) + np.repeat(bounds[:-1], runs)
    return mix(sums[index]), np.concatenate([[0], np.cumsum(runs)])


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each text, where ``bounds`` cuts them."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])
