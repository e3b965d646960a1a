"""Hashing and ragged-array arithmetic for use inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

_UINT64_MASK = 2**64 - 1


def mix64(value: np.ndarray | int) -> np.ndarray | int:
    """Scramble unsigned 64-bit values with the SplitMix64 finaliser."""
    value = ((value ^ (value >> 30)) * 0xBF58476D1CE4E5B9) & _UINT64_MASK
    value = ((value ^ (value >> 27)) * 0x94D049BB133111EB) & _UINT64_MASK
    return value ^ (value >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """An unsigned 64-bit hash of each string, the same on every machine."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges with these starts and lengths, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def iter_run_slices(keys: np.ndarray) -> Iterator[slice]:
    """The stretches of equal neighbours."""
    if len(keys):
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        yield from (
            slice(start, end) for start, end in pairwise([0, *cuts.tolist(), len(keys)])
        )


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Stretches that cover all items, each lighter than ``limit`` but for its last item."""
    return iter_run_slices(lengths_to_offsets(weights)[:-1] // limit)
