"""Small test corpora. All texts, addresses, numbers and keys in them are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cabstand.operators.frames import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"
BENCHMARK_ITEM_SCHEMA = "item_id long, text string"
PAGE_SCHEMA = "page_id long, url string, html string"

_SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sa", "vor", "ne", "di", "ba", "pel", "go")
_FUNCTION_WORDS = ("the", "of", "and", "with", "to")

# Names that the operators use for output or intermediate columns.
_CONFLICTING_COLUMNS = """
    key _key result found node original language label count score threshold rejected n_words n_hit
    item_ids passages spans kind start size shard slot digest signature ticket piece_ids n_tokens
    quality_probability host vote weights
""".split()


def generate_words(seed: int, count: int) -> list[str]:
    """Generate random synthetic words, about 20% of which are function words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.2
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        for _ in range(count)
    ]


def generate_text(seed: int, count: int = 80) -> str:
    """Generate ``count`` synthetic words grouped into ten-word sentences."""
    words = generate_words(seed, count)
    sentences = (" ".join(words[start : start + 10]) for start in range(0, count, 10))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


LONG_TEXT = generate_text(1, 200_000)

EDGE_CASE_ROWS = [
    (1, None, "en", "web", None),
    (2, "", None, None, 0),
    (3, " \t\r\n ", "en", "web", 5),
    (4, "word", "de", "web", 4),
    (5, generate_text(5), "en", "web", 1),
    (5, generate_text(5), "en", "web", 1),
    (5, generate_text(6), "en", "web", 1),
    (6, generate_text(5), "EN-gb", None, None),
    (None, generate_text(7), "fr", "web", 1),
    (None, None, None, None, None),
    (-7, "\ufeffÉté 😀 中文 \x00 a▁b ǅ İ", "es", "web", 1),
    (8, LONG_TEXT, "en", "web", len(LONG_TEXT)),
    (9, "a" * 50_000 + " " + "1 " * 20_000, "en", "web", 1),
]


def make_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return create_local_df(spark, rows, DOCUMENT_SCHEMA).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns that collide with operator columns, plus one whose name needs quoting."""
    return df.select(
        "*", *[F.lit("mine").alias(name) for name in (*_CONFLICTING_COLUMNS, "a.b c")]
    )


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    return {row[0]: row for row in df.collect()}
