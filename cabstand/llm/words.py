"""Split a batch of texts into words without allocating a Python object per word."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cabstand.llm.arrays import lengths_to_offsets

_GAP, _LETTER, _MARK = range(3)


def _build_byte_classes(punct_class: int) -> bytes:
    characters = (bytes([code]) for code in range(128))
    classes = [
        _GAP if c.isspace() else _LETTER if c.isalnum() else punct_class
        for c in characters
    ]
    return bytes(classes + [_LETTER] * 128)


# ASCII whitespace always ends a word. These lookup tables control how ASCII punctuation is handled.
PUNCTUATION_ATTACHED = _build_byte_classes(_LETTER)
PUNCTUATION_DROPPED = _build_byte_classes(_GAP)
PUNCTUATION_SEPARATE = _build_byte_classes(_MARK)


class Words(NamedTuple):
    """Tokenised texts: ``ids[bounds[i]:bounds[i + 1]]`` are text ``i``'s ``vocabulary`` indices."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def per_text(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Split per-word values into one array per text."""
        return (values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values within each text."""
        return np.diff(lengths_to_offsets(values)[self.bounds])


def split_words(texts: pa.Array, byte_classes: bytes) -> Words:
    """Split non-null texts into dictionary-encoded words."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = data_buffer[offsets[0] : offsets[-1]].to_pybytes()
    offsets = offsets - offsets[0]

    classes = np.frombuffer(data.translate(byte_classes), np.uint8)
    is_edge = np.ones(len(data) + 1, bool)
    is_edge[1:-1] = classes[1:] != classes[:-1]
    is_edge[offsets] = True
    edges = np.flatnonzero(is_edge)
    word_runs = np.flatnonzero(classes[edges[:-1]] != _GAP)

    runs = pa.LargeStringArray.from_buffers(
        len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data)
    )
    words = runs.take(word_runs).dictionary_encode()
    bounds = np.searchsorted(edges[word_runs], offsets)
    return Words(words.dictionary, words.indices.to_numpy(), bounds)
