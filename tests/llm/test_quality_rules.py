import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabstand.llm import queries
from cabstand.llm.quality_rules import (
    Rule,
    fit_label_model,
    with_quality_posterior,
    with_text_statistics,
)
from cabstand.operators.frames import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    generate_text,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def by_brute_force(text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "b ",
        "a",
        "\n",
        "\r\n",
        "\x0b",
        "é😀 ",
        "#<",
        "\xa0",
        "\x1c",
        "\x85",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)]
    stats_df = (
        with_text_statistics(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .select(*COUNT_COLUMNS)
    )
    assert stats_df.collect() == list(map(by_brute_force, texts))


def test_counts_and_verdicts_for_edge_case_rows(spark, odd_corpus_dir):
    rows = queries.rule_verdicts(spark, odd_corpus_dir).collect()
    expected = Counter((row[0], *by_brute_force(row[1])) for row in EDGE_CASE_ROWS)
    assert Counter(row[:6] for row in rows) == expected
    assert {row.doc_id for row in rows if row.kept} == {5, 6, 8, None}


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(1)
    accuracies = [0.95, 0.85, 0.7, 0.55, 0.9]
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = true_labels * np.where(rng.random((20_000, 5)) < accuracies, 1, -1)
    votes *= rng.random((20_000, 5)) < 0.7
    votes_df = create_local_df(
        spark, votes.tolist(), ", ".join(f"{name} int" for name in "abcde")
    )
    model = fit_label_model(
        votes_df, [Rule(name, f"{name} < 0", f"{name} > 0") for name in "abcde"]
    )
    assert list(model.accuracies.values()) == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_verdicts_match_unseen_labels(spark, medium):
    verdicts_df = queries.rule_verdicts(spark, medium.folder).filter("n_words >= 50")
    is_correct = (F.col("kept") == (F.col("quality") == 1)).cast("int")
    recall_df = (
        verdicts_df.join(medium.read("labels"), "doc_id")
        .groupBy("quality")
        .agg(F.avg(is_correct))
    )
    assert [recall > 0.97 for _, recall in recall_df.collect()] == [True, True]


def test_quality_posterior_tolerates_one_failed_rule_but_not_several(spark, medium):
    model = fit_label_model(with_text_statistics(medium.read("documents")))
    texts = [
        generate_text(1, 200) + "\nAll rights reserved." * 4,
        generate_text(2).upper().replace(" ", "!!! "),
    ]
    scores = collect_by_id(
        with_quality_posterior(
            with_text_statistics(make_documents_df(spark, texts)), model
        )
    )
    assert (
        scores[0].failed_rules == ["repeated_lines"]
        and scores[0].quality_probability > 0.9
    )
    assert len(scores[1].failed_rules) > 2 and scores[1].quality_probability < 0.1


def test_preserves_extra_columns(clashing):
    stats_df = with_text_statistics(clashing)
    row = collect_by_id(with_quality_posterior(stats_df, fit_label_model(stats_df)))[0]
    assert (row.n_words, row["count"]) == (80, "mine") and row.quality_probability > 0.5
