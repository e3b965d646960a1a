"""A Bloom filter that prefilters texts against a large set of word n-grams (windows) in one pass.

False positives only cost an extra exact check, and there are no false negatives.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.llm.arrays import hash_strings, mix64
from cabstand.llm.batches import summarise_partitions
from cabstand.llm.words import PUNCTUATION_DROPPED, Words, split_words

# Allocate one 64-bit cell per window, capped at 32 MB in total.
MAX_CELLS = 2**22

_NUM_PROBES = 8
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


class WindowBloomFilter(NamedTuple):
    """The filter's bit array and the lengths, in words, of the windows it contains."""

    cells: np.ndarray
    lengths: frozenset[int]

    def suspects(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean mask of the texts that may contain a window in the filter."""
        words = _words(texts)
        text_indices = words.owners()
        is_candidate = np.zeros(len(texts), bool)
        for length, hashes in _window_hashes(words, self.lengths):
            starts = np.flatnonzero(
                text_indices[: len(hashes)] == text_indices[length - 1 :]
            )
            for probe in range(_NUM_PROBES):
                cells, bits = _probe(hashes[starts], probe, len(self.cells))
                starts = starts[self.cells[cells] & bits != 0]
            is_candidate[text_indices[starts]] = True
        return is_candidate


def build_bloom_filter(
    windows: DataFrame, max_cells: int = MAX_CELLS
) -> WindowBloomFilter:
    """Build a Bloom filter from every ``window``, given as words joined by single spaces.

    Spark merges the bits from all tasks, so only the filter itself is collected to the driver.
    """
    word_count = F.size(F.split("window", " "))
    count, distinct_lengths = windows.agg(
        F.count("*"), F.collect_set(word_count)
    ).first()
    cell_count = min(count + 1, max_cells)
    lengths = frozenset(distinct_lengths)

    def iter_cell_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for words in (_words(batch["text"]) for batch in batches):
            for length, hashes in _window_hashes(words, lengths):
                text_hashes = hashes[words.bounds[:-1][words.counts() == length]]
                yield from (
                    _probe(text_hashes, probe, cell_count)
                    for probe in range(_NUM_PROBES)
                )

    texts = windows.select(F.col("window").alias("text"))
    cell_bits = summarise_partitions(texts, iter_cell_bits, "cell int, bits long")
    merged = cell_bits.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    cells = np.zeros(cell_count, np.int64)
    cells[merged["cell"].to_numpy()] = merged["bits"].to_numpy()
    return WindowBloomFilter(cells, lengths)


def _words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), PUNCTUATION_DROPPED)


def _window_hashes(
    words: Words, lengths: frozenset[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length with the polynomial hashes of the windows starting at each word."""
    word_hashes = hash_strings(words.vocabulary)[words.ids]
    hashes = np.zeros_like(word_hashes)
    for length in range(1, max(lengths, default=0) + 1):
        last_word_hashes = word_hashes[length - 1 :]
        hashes = hashes[: len(last_word_hashes)] * _ODD_MULTIPLIER + last_word_hashes
        if length in lengths:
            yield length, hashes


def _probe(
    hashes: np.ndarray, probe: int, cell_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index and bitmask of each hash for the given probe."""
    cells, offsets = np.divmod(
        (mix64(hashes + probe) % (64 * cell_count)).astype(np.int64), 64
    )
    return cells.astype(np.int32), 1 << offsets
