import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cabstand.llm import quality_classifier, queries, toxicity
from cabstand.llm.learning import deduplicate_labels, sample_labelled_texts, sigmoid
from cabstand.operators.frames import create_local_df
from tests.llm.corpora import (
    LABEL_SCHEMA,
    LONG_TEXT,
    collect_by_id,
    make_documents_df,
    generate_text,
    generate_words,
)

# Made-up insults.
TOXIC_WORDS = ("zorgle", "blarft", "quimble")


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_words(seed, 80)
    for i in rng.sample(range(80), 2):
        words[i] = rng.choice(TOXIC_WORDS)
    return " ".join(words)


@pytest.fixture(scope="module")
def network():
    texts = [
        generate_toxic_text(seed) if seed % 5 == 0 else generate_text(seed)
        for seed in range(400)
    ]
    model = toxicity.ToxicityNetwork(seed=0)
    model.fit(pa.array(texts), (np.arange(400) % 5 == 0).astype(int))
    return model


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_accuracy(spark, medium, query, label):
    predictions_df = (
        query(spark, medium.folder)
        .filter("held_out")
        .join(medium.read("labels"), "doc_id")
    )
    is_correct = (F.col("predicted") == F.col(label)).cast("int")
    recalls = dict(predictions_df.groupBy(label).agg(F.avg(is_correct)).collect())
    assert min(recalls.values()) > 0.8 and sum(recalls.values()) > 1.8


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_scores_ignore_held_out_labels_and_other_columns(
    spark, small_dir, tmp_path, query
):
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet")
    flipped_labels = {
        name: F.when(queries.is_held_out(), 1 - F.col(name)).otherwise(F.col(name))
        for name in ("quality", "toxic")
    }
    labels_df.withColumns(flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    modified_df = docs_df.withColumns({"lang": F.lit("xx"), "source": F.lit("other")})
    modified_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))

    baseline_df, rescored_df = (
        query(spark, path).select("doc_id", "score") for path in (small_dir, tmp_path)
    )
    assert dict(baseline_df.collect()) == pytest.approx(dict(rescored_df.collect()))


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_edge_case_rows_are_scored_by_text(spark, odd_corpus_dir, query):
    rows = query(spark, odd_corpus_dir).collect()
    assert len(rows) == 13 and all(0 <= row.score <= 1 for row in rows)
    scores = {row.doc_id: row.score for row in rows}
    assert scores[1] == scores[2] == scores[3]
    assert not any(row.held_out for row in rows if row.doc_id is None)


def test_sampling_respects_row_and_byte_limits_without_truncating_texts(spark):
    texts = [generate_text(seed, 20) for seed in range(100)]
    duplicate_id_df = make_documents_df(spark, texts).withColumn(
        "doc_id", F.lit(0).cast("long")
    )
    docs_df = make_documents_df(spark, [*texts, LONG_TEXT]).union(duplicate_id_df)
    labels_df = deduplicate_labels(
        create_local_df(spark, [(n, n % 2, 0) for n in range(500)], LABEL_SCHEMA),
        "quality",
    )

    assert (
        sample_labelled_texts(docs_df, labels_df, max_rows=30, max_bytes=10**7).count()
        == 30
    )
    sampled_texts = [
        row.text
        for row in sample_labelled_texts(
            docs_df, labels_df, 200, max_bytes=2000
        ).collect()
    ]
    assert (
        set(sampled_texts) <= set(texts) and 1800 < sum(map(len, sampled_texts)) <= 2000
    )


def test_detects_toxic_words_regardless_of_position_case_or_punctuation(network):
    toxic_texts = [
        f"{LONG_TEXT} zorgle",
        f"BLARFT! {LONG_TEXT}",
        "You “Quimble”.",
        generate_toxic_text(999),
    ]
    assert network.score(pa.array(toxic_texts)).min() > 0.5
    assert (
        network.score(pa.array([LONG_TEXT, generate_text(999), "", "?!"])).max() < 0.5
    )


def test_wider_filters_learn_from_word_order():
    rng = random.Random(1)
    texts, labels = [], np.arange(1200) % 2
    for label in labels:
        words = rng.choices(["one", "two", "three", "four"], k=6)
        words.insert(rng.randrange(7), "get lost" if label else "lost get")
        texts.append(" ".join(words))
    model = toxicity.ToxicityNetwork(seed=0)
    model.fit(pa.array(texts[200:]), labels[200:])
    assert ((model.score(pa.array(texts[:200])) > 0.5) == labels[:200]).all()


def test_drop_toxic_returns_same_rows_with_and_without_broadcast(
    spark, small_dir, monkeypatch
):
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels_df = queries.training_labels(spark, small_dir)
    accepted_ids = collect_by_id(
        queries.toxicity_scores(spark, small_dir).filter("not rejected")
    ).keys()
    assert 0 < len(accepted_ids) < docs_df.count()

    assert collect_by_id(toxicity.drop_toxic(docs_df, labels_df)).keys() == accepted_ids
    monkeypatch.setattr(toxicity, "fits_broadcast", lambda _: False)
    assert collect_by_id(toxicity.drop_toxic(docs_df, labels_df)).keys() == accepted_ids


def test_thresholds_are_tuned_per_language(spark):
    scores_by_lang = {"en": (0.1, 0.9), "de": (0.105, 0.305), None: (0.705, 0.9)}
    rows = [
        (lang, scores[label], label)
        for lang, scores in scores_by_lang.items()
        for label in (0, 1)
    ] * 9
    rows += [("fr", 0.955, 0), ("es", 0.6, None)]
    scores_df = create_local_df(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id long, lang string, score double, toxic int",
    )
    predictions_df = toxicity.with_toxicity_verdict(
        scores_df, toxicity.language_thresholds(scores_df, scores_df)
    )
    thresholds = dict(predictions_df.select("lang", "threshold").collect())
    assert thresholds == {"en": 0.5, "de": 0.3, None: 0.71, "fr": 0.5, "es": 0.5}
    assert all(
        row.rejected == row.toxic
        for row in predictions_df.collect()
        if row.lang in scores_by_lang
    )


def test_drop_toxic_preserves_all_rows_and_columns_without_toxic_examples(
    spark, clashing
):
    filtered_df = toxicity.drop_toxic(
        clashing, create_local_df(spark, [], LABEL_SCHEMA)
    )
    assert sorted(filtered_df.collect()) == sorted(clashing.collect())


def test_word_vectors_sum_context_word_signatures(spark):
    texts = [generate_text(seed, 30) for seed in range(20)] + [
        "alone",
        "",
        "WOW!! WOW!!",
    ]
    expected = np.zeros((quality_classifier.WORD_SLOTS, quality_classifier.DIMENSIONS))
    for text in filter(None, texts):
        words = pa.array(text.split())
        for i, slot in enumerate(quality_classifier.word_slots(words)):
            for j in {*range(max(0, i - 2), min(len(words), i + 3))} - {i}:
                for dimensions, sign in quality_classifier.ternary_signatures(
                    words[j : j + 1]
                ):
                    expected[slot, dimensions[0]] += sign
    common_component = expected.sum(axis=0)
    expected -= np.outer(expected @ common_component, common_component) / (
        common_component @ common_component
    )
    expected /= np.linalg.norm(expected, axis=1, keepdims=True).clip(1e-9)
    vectors = quality_classifier.train_word_vectors(make_documents_df(spark, texts))
    assert np.allclose(vectors, expected, atol=1e-6)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    inputs = rng.normal(size=(6000, 20))
    labels = (rng.random(6000) < sigmoid(2 * inputs[:, 0])).astype(int)
    network = quality_classifier.TwoLayerNetwork(20, seed=0)
    network.fit(inputs[:200], labels[:200])

    def compute_calibration_gap():
        scores = network.probability(inputs[3000:])
        return (
            np.maximum(scores, 1 - scores).mean()
            - ((scores > 0.5) == labels[3000:]).mean()
        )

    assert compute_calibration_gap() > 0.1
    network.calibrate(inputs[200:3000], labels[200:3000])
    assert network.temperature > 1 and abs(compute_calibration_gap()) < 0.03


def test_quality_score_is_neutral_without_labels_and_preserves_other_columns(
    spark, clashing
):
    model = quality_classifier.train_quality_model(
        clashing, create_local_df(spark, [], LABEL_SCHEMA)
    )
    rows_by_id = collect_by_id(quality_classifier.with_quality_score(clashing, model))
    assert {(row.score, row.result) for row in rows_by_id.values()} == {(0.5, "mine")}
