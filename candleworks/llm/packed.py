"""Flat NumPy views of Arrow text batches, for vectorized processing without per-document or per-word loops."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Intermediate arrays use tens of bytes per byte of text. This chunk size keeps them in the CPU cache.
CHUNK_BYTES = 2**18

# Odd 64-bit constants of the SplitMix64 generator: its increment and its first multiplier.
_BASE = 0x9E3779B97F4A7C15
_MULTIPLIER = 0xBF58476D1CE4E5B9


@dataclass(frozen=True)
class PackedTexts:
    """Texts concatenated into one byte buffer, where text i is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "PackedTexts":
        """Pack an Arrow string or binary array, treating nulls as empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position. Positions must be in ascending order."""
        return np.repeat(
            np.arange(len(self)), np.diff(np.searchsorted(positions, self.offsets))
        )

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the maximal runs of True in a byte mask, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )


class SubstringHasher:
    """Polynomial rolling hash that uses prefix sums to hash any substring of a buffer in constant time."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_powers(_BASE, len(data)) * (data + np.uint16(1)), out=self._sums[1:])
        self._unshift = _powers(pow(_BASE, -1, 2**64), len(data) + 1)

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix_bits((self._sums[ends] - self._sums[starts]) * self._unshift[starts])


def _powers(base: int, count: int) -> np.ndarray:
    """Compute the first `count` powers of `base` modulo 2^64 as the outer product of two small lookup tables."""
    low = np.cumprod(np.array([1] + [base] * 1023, np.uint64))
    high = np.cumprod(
        np.array([1] + [pow(base, 1024, 2**64)] * (count // 1024), np.uint64)
    )
    return np.outer(high, low).ravel()[:count]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to unsigned 64-bit values so that every input bit affects the high bits."""
    return (values ^ (values >> np.uint64(29))) * np.uint64(_MULTIPLIER)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size, excluding the last item, is less than `limit`."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    for start, end in pairwise([*np.flatnonzero(changes(chunk_ids)), len(sizes)]):
        yield slice(start, end)


def text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch into chunks of about `CHUNK_BYTES` without splitting any text."""
    for row_slice in chunk_slices(np.diff(PackedTexts.of(texts).offsets), CHUNK_BYTES):
        yield texts[row_slice]


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True for the first element and for each element that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) with `j < counts[i]`, in order, as two parallel arrays."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch records sorted by the integer column `key` so that rows with the same key are in the same batch."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = np.flatnonzero(changes(batch[key].to_numpy()))[-1]
        if last_group_start:
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)
