from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from cabstand.operators.frames import create_local_df
from tests.llm import corpora

_SCHEMAS = {
    "documents": corpora.DOCUMENT_SCHEMA,
    "labels": corpora.LABEL_SCHEMA,
    "benchmark": corpora.BENCHMARK_ITEM_SCHEMA,
    "pages": corpora.PAGE_SCHEMA,
}


def _write(spark: SparkSession, data_dir: Path, **tables: list[tuple]) -> str:
    for name, schema in _SCHEMAS.items():
        df = create_local_df(spark, tables.get(name, []), schema)
        df.coalesce(2).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_corpus_dir(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    page = (1, "https://example.org/", f"<html lang='en'><p>{corpora.generate_text(2)}")
    return _write(
        spark,
        tmp_path_factory.mktemp("odd corpus"),
        documents=corpora.EDGE_CASE_ROWS,
        labels=[
            (5, 1, 0),
            (5, 1, 0),
            (4, None, None),
            (None, 0, 1),
            (8, 1, 0),
            (9, 0, 0),
        ],
        benchmark=[(1, None), (2, ""), (None, "中文"), (3, "Word!"), (3, "Word!")],
        pages=[
            page,
            page,
            (None, None, None),
            (2, "not an address", ""),
            (
                3,
                "http://example.de",
                f"<p>{corpora.LONG_TEXT}" + "<script <!-- <a " * 20_000,
            ),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return _write(spark, tmp_path_factory.mktemp("empty corpus"))


@pytest.fixture(scope="session")
def clashing(spark: SparkSession) -> DataFrame:
    texts = [
        corpora.generate_text(1),
        corpora.generate_text(1),
        "Write to ada@example.org today.",
    ]
    return corpora.with_conflicting_columns(corpora.make_documents_df(spark, texts))
