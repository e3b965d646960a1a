"""Find benchmark passages in a corpus with an Aho-Corasick automaton.

The corpus and benchmark use the same normalisation: A to Z are lower-cased, and words are runs of
ASCII letters, digits and non-ASCII characters. The automaton holds every word window (n-gram) of
every item, so a single pass over a text finds them all, at a cost independent of the window count.
"""

import math
import re
import string

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.llm.arrays import lengths_to_offsets
from cabstand.llm.batches import with_arrow_columns
from cabstand.llm.columns import (
    unique_column_name,
    filter_preserving_columns,
    row_key,
    text_or_empty,
)
from cabstand.llm.window_screen import build_bloom_filter
from cabstand.operators.frames import union_all
from cabstand.operators.joins import materialize_lookup
from cabstand.storage.scratch import checkpoint, checkpoint_to_parquet

# Maximum total size of the windows in one automaton, which uses about 50 times as much memory.
MAX_WINDOW_BYTES = 4 * 2**20

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BYTE_NORMALISATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()

_PASSAGES_TYPE = (
    "array<struct<first_word: long, end_word: long, start: long, end: long>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_window_bytes: int = MAX_WINDOW_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``passages`` to each document.

    ``benchmark`` has ``item_id`` and ``text``; a question and its answer may be two rows with the
    same id. An item shorter than a window yields one window, and an item with no words yields
    none. A passage is a maximal run of words covered by matching windows, given as word indices
    and as code point offsets into the original text, both end-exclusive. ``n_hit`` counts those
    words. ``item_ids`` are deduplicated and sorted as strings; an item with a null id still
    matches but is not listed.

    A benchmark too large for one automaton is sharded across several, with the same result. Shards
    scan only the candidates selected by a Bloom filter, so the corpus is read twice regardless of
    the shard count. Null and empty texts have no words, long texts are not truncated, and
    duplicate rows are evaluated independently.
    """
    windows = checkpoint(_item_windows(benchmark, window_words))
    total_bytes = windows.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "window", "item_id")))
    ).first()[0]
    shard_count = max(1, math.ceil((total_bytes or 0) / max_window_bytes))

    def scan(df: DataFrame, shard: int) -> DataFrame:
        shard_windows = windows.filter(
            F.pmod(F.xxhash64("window", "item_id"), F.lit(shard_count)) == shard
        )
        schema = f"n_words long, item_ids array<string>, passages {_PASSAGES_TYPE}"
        return with_arrow_columns(
            df, _WindowScanner(shard_windows.toArrow()), schema, text_or_empty()
        )

    if shard_count == 1:
        scanned = scan(docs, 0)
    else:
        candidates = checkpoint_to_parquet(_find_candidates(docs, windows))
        hits = (
            scan(candidates, shard).filter(F.size("passages") > 0)
            for shard in range(shard_count)
        )
        scanned = _with_hits(
            docs,
            union_all(
                checkpoint_to_parquet(shard_hits.drop("text")) for shard_hits in hits
            ),
        )

    def add_passage_length(acc: Column, passage: Column) -> Column:
        return acc + passage["end_word"] - passage["first_word"]

    return scanned.withColumn(
        "n_hit", F.aggregate("passages", F.lit(0).cast("long"), add_passage_length)
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the rows in which :func:`find_contamination` finds no matches, unchanged."""

    def filter_uncontaminated(df: DataFrame) -> DataFrame:
        return find_contamination(df, benchmark).filter(F.col("n_hit") == 0)

    return filter_preserving_columns(docs, filter_uncontaminated, "doc_id", "text")


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    lowered = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    last_start = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    window = F.array_join(F.slice("words", F.col("start"), window_words), " ")
    return (
        benchmark.select(
            F.col("item_id").cast("string"), _words(lowered).alias("words")
        )
        .filter(F.size("words") > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .select(window.alias("window"), "item_id")
        .distinct()
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def _find_candidates(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the ``key`` and ``text`` of the rows that may contain a benchmark window."""
    bloom_filter = build_bloom_filter(windows)

    def flag_candidates(texts: pa.Array) -> list[np.ndarray]:
        return [bloom_filter.suspects(texts)]

    flagged = with_arrow_columns(
        docs, flag_candidates, "is_suspect boolean", text_or_empty()
    )
    return flagged.filter("is_suspect").select(row_key().alias("key"), "text")


def _with_hits(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Merge the matches from all shards and join them to the documents."""
    window_spec = Window.partitionBy("key").orderBy("first_word", "end_word")
    prev_max_end = F.max("end_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = F.struct(
        F.min("first_word"), F.max("end_word"), F.min("start"), F.max("end")
    )
    passages = (
        hits.select("key", F.inline("passages"))
        .distinct()
        .withColumn("is_apart", F.col("first_word") > prev_max_end)
        .withColumn("number", F.count_if("is_apart").over(window_spec))
        .groupBy("key", "number")
        .agg(merged.alias("passage"))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list("passage"))
            .cast(_PASSAGES_TYPE)
            .alias("passages")
        )
    )
    items = (
        hits.select("key", F.explode_outer("item_ids").alias("item_id"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    join_key = unique_column_name(docs, "key")
    matches = materialize_lookup(
        passages.join(items, "key").withColumnRenamed("key", join_key)
    )
    keyed = docs.drop("item_ids", "passages").withColumns(
        {join_key: row_key(), "n_words": F.size(_words(text_or_empty())).cast("long")}
    )
    return (
        keyed.join(matches, join_key, "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("item_ids", "passages")}
        )
        .drop(join_key)
    )


class _WindowScanner:
    """Scan batches of texts for benchmark windows.

    The automaton is built lazily inside the task, since the windows are much smaller to serialise.
    It reads UTF-8 bytes decoded as Latin-1. Each window is padded with a space on both sides so
    that it only matches at word boundaries.
    """

    def __init__(self, windows: pa.Table) -> None:
        self.items: dict[str, set[str | None]] = {}
        for row in windows.to_pylist():
            self.items.setdefault(row["window"], set()).add(row["item_id"])
        self.automaton = None

    def __call__(self, texts: pa.Array) -> list[tuple]:
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for window in self.items:
                self.automaton.add_word(
                    f" {window} ".encode().decode("latin-1"), window
                )
            self.automaton.make_automaton()
        return list(
            zip(
                *map(self._scan, texts.cast(pa.large_binary()).to_pylist()), strict=True
            )
        )

    def _scan(self, text: bytes) -> tuple[int, list[str], list[tuple]]:
        words = text.translate(_BYTE_NORMALISATION_TABLE).split()
        normalised = (b" %b " % b" ".join(words)).decode("latin-1")
        matches = list(self.automaton.iter(normalised)) if self.items else []
        if not matches:
            return len(words), [], []

        end_offsets, windows = zip(*matches, strict=True)
        ends = np.searchsorted(
            lengths_to_offsets([len(word) + 1 for word in words]), end_offsets
        )
        starts = ends - [window.count(" ") + 1 for window in windows]
        start_counts, end_counts = (
            np.bincount(indices, minlength=len(words) + 1) for indices in (starts, ends)
        )
        is_hit = np.cumsum(start_counts - end_counts) > 0
        hit_ranges = (
            np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).tolist()
        )

        spans = [match.span() for match in re.finditer(_WORD, text.decode())]
        passages = [
            (start, end, spans[start][0], spans[end - 1][1])
            for start, end in hit_ranges
        ]
        item_ids = set().union(*(self.items[window] for window in set(windows))) - {
            None
        }
        return len(words), sorted(item_ids), passages
