import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cabstand.definitions import sql_definition
from cabstand.llm import queries
from cabstand.llm.decontamination import drop_contaminated, find_contamination
from cabstand.llm.window_screen import build_bloom_filter
from cabstand.operators.frames import create_local_df
from cabstand.sources.dataset import Dataset
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    BENCHMARK_ITEM_SCHEMA,
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.corpora import generate_words as invented_words

# A synthetic benchmark item.
QUESTION = "Which planet of the solar system has the most known moons?"


@pytest.mark.parametrize("data", ["small_dir", "odd_corpus_dir", "empty_corpus_dir"])
def test_result_matches_sql(request, spark, data):
    data_dir = request.getfixturevalue(data)
    query = queries.benchmark_overlap
    tables = ("documents", "benchmark")
    assert_matches_sql(query(spark, data_dir), sql_definition(query), data_dir, tables)


def test_passage_offsets_refer_to_original_text(spark):
    reformatted_question = (
        "WHICH  planet, of the\nsolar-system has (the) most known moons"
    )
    texts = [
        f"Été 😀: {reformatted_question}? It is Saturn today.",
        "Saturnine todays",
        QUESTION[6:-7],
    ]
    benchmark_df = create_local_df(
        spark,
        [(10, QUESTION), (9, "Saturn, today"), (10, "saturn")],
        BENCHMARK_ITEM_SCHEMA,
    )
    rows_by_id = collect_by_id(
        find_contamination(make_documents_df(spark, texts), benchmark_df)
    )

    matched_texts = [
        texts[0][passage.start : passage.end] for passage in rows_by_id[0].passages
    ]
    assert matched_texts == [reformatted_question, "Saturn today"]
    assert (rows_by_id[0].n_words, rows_by_id[0].n_hit, rows_by_id[0].item_ids) == (
        17,
        13,
        ["10", "9"],
    )
    assert rows_by_id[1].n_hit == rows_by_id[2].n_hit == 0


@pytest.mark.parametrize(
    "max_window_bytes", [10**6, 150], ids=["one automaton", "several"]
)
def test_overlapping_windows_match_brute_force(spark, max_window_bytes):
    rng = random.Random(1)

    def make_random_text(max_words):
        return " ".join(
            rng.choices(["a", "b", "ab", "é", "c1"], k=rng.randint(0, max_words))
        )

    texts = [make_random_text(40) for _ in range(40)]
    items = [(item_id, make_random_text(9)) for item_id in range(14)]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    rows_by_id = collect_by_id(
        find_contamination(
            docs_df,
            create_local_df(spark, items, BENCHMARK_ITEM_SCHEMA),
            4,
            max_window_bytes,
        )
    )

    for doc_id, words in enumerate(map(str.split, texts)):
        hit_positions, item_ids = set(), set()
        for item_id, item_words in (
            (item_id, item_text.split()) for item_id, item_text in items if item_text
        ):
            width = min(4, len(item_words))
            windows = [
                item_words[start : start + width]
                for start in range(len(item_words) - width + 1)
            ]
            for start in (
                i for i in range(len(words)) if words[i : i + width] in windows
            ):
                hit_positions.update(range(start, start + width))
                item_ids.add(str(item_id))
        hit_mask = "".join(
            "x" if i in hit_positions else " " for i in range(len(words))
        )
        row = rows_by_id[doc_id]
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hit_positions),
            sorted(item_ids),
        )
        assert [p[:2] for p in row.passages] == [
            m.span() for m in re.finditer("x+", hit_mask)
        ]


def test_multiple_automata_match_single_automaton_on_edge_cases_and_scan_corpus_twice(
    spark, odd_corpus_dir
):
    dataset = Dataset(spark, odd_corpus_dir)
    rows_read = spark.sparkContext.accumulator(0)
    docs_df = dataset.read("documents")
    benchmark_df = dataset.read("benchmark").union(
        create_local_df(spark, [(4, generate_text(5, 14))], BENCHMARK_ITEM_SCHEMA)
    )

    def count_read(text):
        rows_read.add(1)
        return text

    instrumented_df = docs_df.withColumn(
        "text", F.udf(count_read).asNondeterministic()("text")
    )
    results = [
        sorted(
            df.select("doc_id", "n_words", "n_hit", "item_ids", "passages").collect(),
            key=str,
        )
        for df in (
            find_contamination(docs_df, benchmark_df),
            find_contamination(instrumented_df, benchmark_df, max_window_bytes=80),
        )
    ]
    assert results[0] == results[1] and sum(row.n_hit > 0 for row in results[0]) == 5
    assert rows_read.value == 2 * docs_df.count()


def test_bloom_filter_has_few_false_positives_and_no_false_negatives(spark):
    windows = [" ".join(invented_words(seed, 6 + seed % 5)) for seed in range(300)]
    windows_df = create_local_df(
        spark, [(window,) for window in windows], "window string"
    )
    clean_texts = [generate_text(seed) for seed in range(1000, 1300)]
    contaminated_texts = pa.array(
        [f"{text} ({w.upper()})" for text, w in zip(clean_texts, windows, strict=True)]
    )

    bloom_filter = build_bloom_filter(windows_df)
    saturated_filter = build_bloom_filter(windows_df, max_cells=8)
    assert (
        bloom_filter.suspects(contaminated_texts).all()
        and saturated_filter.suspects(contaminated_texts).all()
    )
    assert bloom_filter.suspects(pa.array(clean_texts)).mean() < 0.01
    assert not bloom_filter.suspects(pa.array(["", "two words"])).any()


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark, clashing):
    clean_df = drop_contaminated(
        clashing,
        create_local_df(spark, [(1, generate_text(1, 20))], BENCHMARK_ITEM_SCHEMA),
    )
    assert clean_df.collect() == clashing.filter("doc_id = 2").collect()
