import inspect

import pytest

import corpus_pipeline
from cabstand.llm import queries
from cabstand.llm.pieces import decode_pieces
from cabstand.operators.frames import create_local_df
from cabstand.sources.dataset import Dataset
from cabstand.storage.scratch import checkpoint_to_parquet
from tests.llm.corpora import (
    BENCHMARK_ITEM_SCHEMA,
    LABEL_SCHEMA,
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    and name[0] != "_"
]


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_corpus_returns_empty_result(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []


def test_each_stage_removes_expected_content(spark, tmp_path):
    # The toxic text, benchmark item and email address are synthetic.
    texts = [generate_text(seed) for seed in range(100)]
    texts += [
        f"{generate_text(seed, 40)} Zorgle! {generate_text(-seed - 500, 40)}"
        for seed in range(100, 130)
    ]
    texts += [
        texts[0],
        f"{texts[1]} One more.",
        f"{generate_text(200)} {generate_text(201, 12)}",
    ]
    texts += [f"{generate_text(202)} Mail ada@example.org."]
    tables = {
        "documents": with_conflicting_columns(make_documents_df(spark, texts)),
        "labels": create_local_df(
            spark, [(n, 1, int(n >= 100)) for n in range(10, 125)], LABEL_SCHEMA
        ),
        "benchmark": create_local_df(
            spark, [(1, generate_text(201, 30))], BENCHMARK_ITEM_SCHEMA
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    docs = Dataset(spark, str(tmp_path)).read("documents")
    schema = docs.schema
    remaining_ids = set(range(len(texts)))
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema == schema
        docs = checkpoint_to_parquet(stage(spark, docs, str(tmp_path)))
        removed_by_stage[name] = remaining_ids - collect_by_id(docs).keys()
        remaining_ids -= removed_by_stage[name]
    assert list(removed_by_stage.values()) == [
        set(range(100, 130)),
        {130, 131},
        {132},
        set(),
        set(),
    ]

    decoded = collect_by_id(decode_pieces(docs.drop("text")))
    assert decoded[2].text == texts[2] and decoded[133].text.endswith(" Mail [EMAIL].")
    assert all(row.n_chars == len(row.text) for row in decoded.values())


def test_pipeline_handles_edge_case_rows(spark, odd_corpus_dir):
    rows = corpus_pipeline.run(spark, odd_corpus_dir).collect()
    assert sorted(row.doc_id or 0 for row in rows) == [0, 0, 1, 2, 3, 5, 5, 8, 9]
    assert all(row.round_trips for row in rows)
