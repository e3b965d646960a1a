import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabstand.llm.arrays import chunk_by_weight, mix64
from cabstand.llm.batches import rebatch_by_group
from cabstand.llm.words import (
    PUNCTUATION_SEPARATE,
    PUNCTUATION_ATTACHED,
    PUNCTUATION_DROPPED,
    split_words,
)

_LETTERS = r"0-9A-Za-z\x80-\U0010ffff"


@pytest.mark.parametrize(
    ("kinds", "word"),
    [
        (PUNCTUATION_ATTACHED, r"[^ \t-\r]+"),
        (PUNCTUATION_DROPPED, f"[{_LETTERS}]+"),
        (PUNCTUATION_SEPARATE, rf"[{_LETTERS}]+|[^{_LETTERS} \t-\r]+"),
    ],
    ids=["attached", "dropped", "apart"],
)
@settings(database=None, deadline=None, derandomize=True)
@given(texts=st.lists(st.text("ab1 \n\t\x00\x1c.,é😀", max_size=12), max_size=6))
def test_split_words_matches_reference_regex(kinds, word, texts):
    words = split_words(pa.array(["left out", *texts], pa.string())[1:], kinds)
    actual = [
        words.vocabulary.take(ids).to_pylist() for ids in words.per_text(words.ids)
    ]
    assert actual == [re.findall(word, text) for text in texts]


def test_mix64_is_consistent_for_scalars_and_arrays():
    values = [0, 1, 2**63, 2**64 - 1]
    assert mix64(np.array(values, np.uint64)).tolist() == [
        mix64(value) for value in values
    ]


def test_chunk_by_weight_covers_all_items_and_splits_after_oversized_item():
    weights = np.array([3, 3, 50, 1, 1, 9, 0])
    assert [weights[chunk].tolist() for chunk in chunk_by_weight(weights, 10)] == [
        [3, 3, 50],
        [1, 1, 9],
        [0],
    ]


def test_rebatch_by_group_does_not_split_groups():
    keys = [1, 1, 1, 1, 1, 2, 3, 3, 3, 4]
    batches = pa.table({"key": keys}).to_batches(max_chunksize=2)
    batch_keys = [
        table["key"].to_pylist() for table, _ in rebatch_by_group(batches, ["key"])
    ]
    assert batch_keys == [[1] * 5, [2], [3] * 3, [4]]
