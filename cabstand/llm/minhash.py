"""Shingling, MinHash signatures and Bayesian pruning, run inside the similarity join's tasks."""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cabstand.llm.arrays import (
    lengths_to_offsets,
    chunk_by_weight,
    hash_strings,
    concat_ranges,
    mix64,
    iter_run_slices,
)
from cabstand.llm.words import PUNCTUATION_ATTACHED, split_words

BANDS = 40
BYTES_PER_HASH = 2

_MAX_HASHES_PER_BAND = 8
_MAX_BAND_MISS = 1e-6
_HASHES_PER_COMPARISON = 40
_SHINGLES_PER_BLOCK = 1024
_PAIRS_PER_BLOCK = 2**16
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class Similarity:
    """Finds pairs that meet a Jaccard threshold on word shingles, using MinHash LSH.

    Uses the longest bands for which a pair exactly at the threshold has at most a one in a million
    chance of sharing no band. A pair is pruned when its posterior probability of meeting the
    threshold falls below ``tolerance`` (Satuluri and Parthasarathy 2012).
    """

    def __init__(
        self, threshold: float = 0.8, shingle_words: int = 5, tolerance: float = 1e-8
    ):
        if not (0.3 <= threshold <= 1 and shingle_words >= 1 and 0 < tolerance < 1):
            raise ValueError(
                "need a threshold from 0.3 to 1, a shingle and a tolerance below 1"
            )
        self.threshold = Fraction(threshold).limit_denominator(10_000)
        self.shingle_words = shingle_words
        self.hashes_per_band = max(
            length
            for length in range(1, _MAX_HASHES_PER_BAND + 1)
            if (1 - threshold**length) ** BANDS <= _MAX_BAND_MISS
        )
        hash_count = BANDS * self.hashes_per_band
        self.multipliers = (
            mix64(np.arange(1, hash_count + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        self.least_matches = {
            num_compared: least_matches(num_compared, threshold, tolerance)
            for num_compared in range(
                _HASHES_PER_COMPARISON, hash_count + 1, _HASHES_PER_COMPARISON
            )
        }

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes."""
        words = split_words(pc.utf8_lower(texts), PUNCTUATION_ATTACHED)
        for hashes in words.per_text(hash_strings(words.vocabulary)[words.ids]):
            width = min(self.shingle_words, len(hashes))
            shingles = hashes[: len(hashes) - width + 1]
            for offset in range(1, width):
                shingles = (
                    shingles * _GOLDEN_RATIO + hashes[offset : offset + len(shingles)]
                )
            shingles = np.sort(mix64(shingles))
            yield np.concatenate(
                [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
            )

    def sketch(self, texts: pa.Array) -> tuple[list[bytes], list[int], list[bytes]]:
        """Return the digest, size and MinHash signature of each text's shingle set."""
        sets = list(self.shingle_sets(texts))
        digests = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
        return digests, list(map(len, sets)), list(map(self._signature, sets))

    def promising_pairs(
        self, rows: pa.Table, tiles: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the candidate pairs that survive pruning, as row indices in blocks of shape (2, n).

        Signatures are compared incrementally, and a pair is pruned as soon as it has too few
        matches. To avoid duplicates across tiles, a pair is emitted only by the tile that holds
        its first matching band.
        """
        sizes = rows["size"].to_numpy()
        bands = rows["bands"].to_numpy()
        signatures = _concat_buffers(rows["signature"], np.uint16).reshape(
            len(rows), -1
        )
        band_values = signatures.reshape(len(rows), BANDS, -1)
        band_keys = band_values @ mix64(
            np.arange(1, self.hashes_per_band + 1, dtype=np.uint64)
        )

        for pairs in _iter_tile_pairs(tiles, rows["side"].to_numpy()):
            pairs = pairs[:, bands[pairs[0]] & bands[pairs[1]] != 0]
            pairs = pairs[
                :, self._reaches(sizes[pairs].min(axis=0), sizes[pairs].max(axis=0))
            ]
            matches = np.zeros(pairs.shape[1], np.int64)
            for num_compared, min_matches in self.least_matches.items():
                left, right = signatures[
                    pairs, num_compared - _HASHES_PER_COMPARISON : num_compared
                ]
                matches += (left == right).sum(axis=1, dtype=np.uint8)
                pairs = pairs[:, matches >= min_matches]
                matches = matches[matches >= min_matches]
            band_matches = band_keys[pairs[0]] == band_keys[pairs[1]]
            has_first_band = (bands[pairs[0]] & bands[pairs[1]]) >> band_matches.argmax(
                axis=1
            ) & 1 == 1
            yield pairs[:, has_first_band & band_matches.any(axis=1)]

    def links(
        self, rows: pa.Table, tiles: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the candidate pairs that meet the threshold, with their exact Jaccard similarity."""
        sizes = rows["size"].to_numpy()
        offsets = lengths_to_offsets(sizes)
        codes, unique_shingles = pd.factorize(
            _concat_buffers(rows["shingles"], np.uint64)
        )
        in_left = np.zeros(len(unique_shingles), bool)

        for pairs in self.promising_pairs(rows, tiles):
            intersection = np.empty(pairs.shape[1], np.int64)
            for run in iter_run_slices(pairs[0]):
                left_row = pairs[0, run.start]
                right_rows = pairs[1, run]
                left_codes = codes[offsets[left_row] : offsets[left_row + 1]]
                in_left[left_codes] = True
                is_shared = in_left[
                    codes[concat_ranges(offsets[right_rows], sizes[right_rows])]
                ]
                intersection[run] = np.add.reduceat(
                    is_shared, lengths_to_offsets(sizes[right_rows])[:-1], dtype=int
                )
                in_left[left_codes] = False
            union = sizes[pairs].sum(axis=0) - intersection
            meets_threshold = self._reaches(intersection, union)
            yield pairs[:, meets_threshold], (intersection / union)[meets_threshold]

    def _reaches(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return (
            numerator * self.threshold.denominator
            >= denominator * self.threshold.numerator
        )

    def _signature(self, shingles: np.ndarray) -> bytes:
        """Compute the MinHash signature, keeping the low 16 bits of each minimum hash."""
        values = shingles.astype(np.uint32)[:, None] | 1
        min_hashes = np.full(len(self.multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(values), _SHINGLES_PER_BLOCK):
            block = values[start : start + _SHINGLES_PER_BLOCK] * self.multipliers
            min_hashes = np.minimum(min_hashes, block.min(axis=0))
        return min_hashes.astype(np.uint16).tobytes()


def least_matches(num_compared: int, threshold: float, tolerance: float) -> int:
    """Return the minimum match count for which P(similarity >= threshold) >= ``tolerance``.

    Under a uniform prior, m matches in n give a Beta(m + 1, n - m + 1) posterior. Its mass above
    the threshold equals the binomial CDF at m for n + 1 trials with p = ``threshold``.
    """
    trials = num_compared + 1
    binomial_pmf = (
        math.comb(trials, count)
        * threshold**count
        * (1 - threshold) ** (trials - count)
        for count in range(num_compared)
    )
    return sum(posterior < tolerance for posterior in accumulate(binomial_pmf))


def _concat_buffers(values: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_numpy()), dtype)


def _iter_tile_pairs(tiles: np.ndarray, sides: np.ndarray) -> Iterator[np.ndarray]:
    """Yield row index pairs within each tile: side 0 with later rows, and side 1 with side 2."""
    ends = np.searchsorted(tiles, tiles, side="right")
    right_side_starts = np.searchsorted(3 * tiles + sides, 3 * tiles + 2)
    row_indices = np.arange(len(tiles))
    starts = np.choose(sides, [row_indices + 1, right_side_starts, ends])
    counts = ends - starts
    for block in chunk_by_weight(counts, _PAIRS_PER_BLOCK):
        right_rows = concat_ranges(starts[block], counts[block])
        yield np.stack([np.repeat(row_indices[block], counts[block]), right_rows])
