"""Predefined queries that apply each operator to the full corpus in a dataset directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.llm import (
    decontamination,
    jaccard,
    language,
    language_model,
    personal_data,
    pieces,
    quality_classifier,
    quality_rules,
    sharding,
    toxicity,
)
from cabstand.sources.dataset import Dataset
from cabstand.storage.scratch import checkpoint_to_parquet

# Favour recall: dropping a good document is considered worse than keeping a poor one.
QUALITY_THRESHOLD = 0.3

_STANDARD_KINDS = ("email", "ip", "card", "phone")


def is_held_out() -> Column:
    """Flag a deterministic 20% of ids, excluded from all training and used for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that are not held out."""
    return Dataset(spark, data_dir).read("labels").filter(~is_held_out())


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as subword ids with 10% merge dropout, and check the round trip."""
    encoded = pieces.encode_pieces(_read_documents(spark, data_dir))
    return encoded.select("doc_id", "piece_ids", "n_pieces", "round_trips")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarise the matched items."""
    benchmark = Dataset(spark, data_dir).read("benchmark")
    return decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of linked documents."""
    return jaccard.jaccard_join(_read_documents(spark, data_dir)).classes()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, and classify it at 0.5 and at its language's threshold."""
    docs = _read_documents(spark, data_dir)
    labels = training_labels(spark, data_dir)
    network = toxicity.train_toxicity_network(docs, labels)
    scored = toxicity.with_toxicity_score(docs, network)
    scores = checkpoint_to_parquet(scored.select("doc_id", "lang", "score"))
    classified = toxicity.with_toxicity_verdict(
        scores, toxicity.language_thresholds(scores, labels)
    )
    return classified.select(
        *_prediction_columns(toxicity.DEFAULT_THRESHOLD), "threshold", "rejected"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calibrated probability that each document is of good quality."""
    docs = _read_documents(spark, data_dir)
    model = quality_classifier.train_quality_model(
        docs, training_labels(spark, data_dir)
    )
    scored = quality_classifier.with_quality_score(docs, model)
    return scored.select(*_prediction_columns(QUALITY_THRESHOLD))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each web page's language, using a trigram model trained on the documents."""
    model = language.train_trigram_model(_read_documents(spark, data_dir))
    return language.identify_languages(Dataset(spark, data_dir).read("pages"), model)


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    docs = _read_documents(spark, data_dir)
    return language_model.pseudo_likelihoods(
        docs, language_model.train_masked_model(docs)
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents to keep: 50+ words, at most half repeated, and quality probability >= 0.5."""
    with_stats = quality_rules.with_text_statistics(_read_documents(spark, data_dir))
    statistics = checkpoint_to_parquet(
        with_stats.select("doc_id", *quality_rules.STATISTICS)
    )
    model = quality_rules.fit_label_model(statistics)
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < 50) | (100 * n_repeat_words > 50 * n_words)
    return quality_rules.with_quality_posterior(statistics, model).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        base_failed.alias("base_failed"),
        (~base_failed & (F.col("quality_probability") >= 0.5)).alias("kept"),
        "quality_probability",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the standard-format matches."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def get_seed_spans(*kinds: str) -> Column:
        return F.filter(
            "spans", lambda span: span["is_seed"] & span["kind"].isin(*kinds)
        )

    return personal_data.find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(get_seed_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _STANDARD_KINDS
        ],
        F.sha2(format_spans(get_seed_spans(*_STANDARD_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating duplicate texts."""
    doc_metadata = _read_documents(spark, data_dir).select(
        "doc_id",
        sharding.text_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        sharding.duplicate_text_link_keys().alias("link_keys"),
    )
    return sharding.assign_shards(
        doc_metadata, F.col("size"), F.col("link_keys")
    ).select(
        *["doc_id", "size", "text_crc32"],
        F.lit("bytes").alias("law"),
        *["shard", "slot"],
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("documents")


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return [F.col("doc_id"), is_held_out().alias("held_out"), F.col("score"), predicted]
