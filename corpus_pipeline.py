"""From raw documents to token ids: drop toxic, repeated and leaked ones, redact, and encode.

Each stage takes a SparkSession, the previous stage's output and the dataset directory. All but the
last preserve their input columns. Null and empty texts pass through every stage, and an empty
corpus produces an empty result. See the individual operators for other edge cases.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.llm.decontamination import drop_contaminated
from cabstand.llm.jaccard import jaccard_join
from cabstand.llm.personal_data import redact_personal_data
from cabstand.llm.pieces import encode_pieces
from cabstand.llm.queries import training_labels
from cabstand.llm.toxicity import drop_toxic
from cabstand.session import build_session
from cabstand.sources.dataset import Dataset
from cabstand.storage.scratch import checkpoint_to_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return drop_toxic(docs, training_labels(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single row, with the lowest id, from each cluster of exact and near duplicates."""
    return jaccard_join(docs).keep_one_per_class(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram, or an entire shorter item, from a benchmark."""
    return drop_contaminated(docs, Dataset(spark, sf_dir).read("benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's subword token ids, encoded with BPE dropout."""
    return encode_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", redact),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing to Parquet after each stage."""
    docs = Dataset(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new Parquet folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)
