import os
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cabstand.llm import pieces, queries
from cabstand.operators.frames import create_local_df
from cabstand.sources.dataset import Dataset
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    generate_text,
)

TEXTS = [
    generate_text(1),
    "  Two  spaces,\ta tab\r\nand a line end. ",
    "Größe ñandú 中文 😀 \x00",
    "thethethe" * 30,
    " " * 150,
    "=" * 61 + " " + "=" * 62,
]


@pytest.fixture(scope="module")
def model():
    return pieces.load_model()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL_FILE)
    return SentencePieceProcessor(model_file=path)


def tokenize_brute_force(processor, text, key, dropout):
    """Tokenize by repeatedly scanning the text for the highest-scoring BPE merge not dropped."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁")))
    while True:
        candidates = [
            (-processor.get_score(piece_id), index)
            for index, ((position, left), (_, right)) in enumerate(pairwise(symbols))
            if (piece_id := processor.piece_to_id(left + right)) != processor.unk_id()
            and not pieces.is_merge_dropped(key + (position << 24), piece_id, dropout)
        ]
        if not candidates:
            break
        _, index = min(candidates)
        symbols[index : index + 2] = [
            (symbols[index][0], symbols[index][1] + symbols[index + 1][1])
        ]
    tokens = []
    for _, symbol in symbols:
        in_vocabulary = processor.piece_to_id(symbol) != processor.unk_id()
        tokens += (
            [symbol]
            if in_vocabulary
            else [f"<0x{byte:02X}>" for byte in symbol.encode()]
        )
    return processor.piece_to_id(tokens)


def test_ids_match_sentencepiece_without_dropout(spark, small_dir, library):
    docs = (
        Dataset(spark, small_dir)
        .read("documents")
        .unionByName(make_documents_df(spark, TEXTS))
    )
    for row in pieces.encode_pieces(docs, dropout=0).collect():
        assert row.piece_ids == library.encode(row.text)


@pytest.mark.parametrize("dropout", [0.1, 0.6, 1])
def test_dropout_matches_brute_force(model, library, dropout):
    keys = [1000 * i + 7 for i in range(len(TEXTS))]
    expected = [
        tokenize_brute_force(library, *pair, dropout)
        for pair in zip(TEXTS, keys, strict=True)
    ]
    assert (
        model.encode(TEXTS, np.array(keys, np.uint64), dropout).to_pylist() == expected
    )
    assert library.decode(expected) == TEXTS


@settings(database=None, deadline=None, derandomize=True)
@given(
    texts=st.lists(st.text() | st.text(" ▁<s>the\n"), min_size=1),
    dropout=st.floats(0, 1),
)
def test_any_text_round_trips(model, texts, dropout):
    keys = np.full(len(texts), 2**64 - 1, np.uint64)
    assert model.decode(model.encode(texts, keys, dropout)) == texts


def test_merges_are_dropped_at_dropout_rate():
    position_keys = np.arange(100_000, dtype=np.uint64) << 24
    assert pieces.is_merge_dropped(position_keys, 5, 0.1).mean() == pytest.approx(
        0.1, abs=0.005
    )


def test_segmentations_vary_by_seed_and_document_but_not_by_partitioning(spark):
    docs = make_documents_df(spark, [generate_text(1)] * 4)

    def collect_piece_ids(df, seed):
        encoded_df = pieces.encode_pieces(df, seed=seed).orderBy("doc_id")
        return [tuple(row.piece_ids) for row in encoded_df.collect()]

    baseline = collect_piece_ids(docs, seed=1)
    assert baseline == collect_piece_ids(docs.repartition(3), seed=1)
    assert len({*baseline, *collect_piece_ids(docs, seed=2)}) == 8


def test_edge_case_rows_round_trip(spark, odd_corpus_dir):
    decoded = pieces.decode_pieces(
        queries.piece_encodings(spark, odd_corpus_dir)
    ).collect()
    assert {(row.doc_id, row.text) for row in decoded} == {
        row[:2] for row in EDGE_CASE_ROWS
    }
    assert len(decoded) == len(EDGE_CASE_ROWS) and all(
        row.round_trips for row in decoded
    )
    assert {row.text: row.n_pieces for row in decoded if not row.text} == {
        None: None,
        "": 0,
    }


def test_invalid_ids_decode_to_replacement_characters(spark, library):
    word_id = library.piece_to_id("▁word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    ids = [library.bos_id(), word_id, None, -1, 10**6, lead_byte_id, library.eos_id()]
    df = create_local_df(spark, [(ids,)], "piece_ids array<int>")
    assert pieces.decode_pieces(df).first().text == "word" + "\ufffd" * 4


def test_preserves_extra_columns(clashing):
    row = collect_by_id(pieces.encode_pieces(clashing))[0]
    assert row.n_pieces == len(row.piece_ids) and row.result == row["a.b c"] == "mine"
