"""Identify the language of web pages by combining several signals with Bayes' rule.

    P(language | page) ~ P(text | language) P(declared | language) P(language | URL)

The text is scored by a byte trigram model. The other two factors are estimated from that model's
predictions over the whole crawl: how often each declared language is correct, and the language
distribution of each top-level domain (TLD), domain and host. Each of these three levels is smoothed
towards its parent, so a host with few pages backs off to the distribution of its domain.
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.errors import SourceError
from cabstand.functions.basics import array_literal
from cabstand.llm.batches import (
    matrix_to_lists,
    summarise_partitions,
    with_arrow_columns,
)
from cabstand.llm.columns import text_or_empty
from cabstand.operators.joins import materialize_lookup
from cabstand.storage.scratch import checkpoint, checkpoint_to_parquet

UNDETERMINED = "und"

# The model takes 256 KB per language and is sent to every task.
MAX_LANGUAGES = 256

# Country-code TLDs, grouped by the language that most of their sites use.
_COUNTRY_LANGUAGES = {
    "de": ("at", "ch", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_ORDER, _BUCKET_BITS, _SMOOTHING = 3, 16, 0.1
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)
_BYTES_PER_BLOCK = 2**16

# Pseudocount, in pages, used to smooth each level towards its parent.
_SMOOTHING_PSEUDOCOUNT = 10.0
# Prior weight of a declared language or country-code TLD, before observing the crawl.
_PRIOR_WEIGHT = 0.8

_BOILERPLATE_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\Z)"
    r"|<[a-z/!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_DECLARED_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


class TrigramModel(NamedTuple):
    """The log-probability of each hashed byte trigram, with one column per language."""

    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, text: str) -> np.ndarray:
        """Return the log-likelihood of ``text`` for each language.

        Scores are divided by the n-gram order, since overlapping trigrams count each byte that
        many times.
        """
        total = np.zeros(len(self.languages))
        for buckets in _trigrams(text):
            total += self.log_probabilities.take(buckets, axis=0).sum(
                axis=0, dtype=float
            )
        return total / _ORDER


def train_trigram_model(docs: DataFrame) -> TrigramModel:
    """Train a model from trigram counts, grouped by the primary subtag of ``lang``.

    Unlabelled rows are skipped. If no row is labelled, the only language is ``UNDETERMINED``.
    """
    primary_subtag = F.regexp_extract(F.lower("lang"), r"^\s*([a-z]{2,3})(?![a-z])", 1)
    labelled = docs.select("text", primary_subtag.alias("lang")).filter(
        F.col("lang") != ""
    )
    languages = [
        row.lang for row in labelled.select("lang").distinct().head(MAX_LANGUAGES + 1)
    ]
    if len(languages) > MAX_LANGUAGES:
        raise SourceError(
            f"the training texts have more than {MAX_LANGUAGES} languages"
        )
    languages = sorted(languages) or [UNDETERMINED]

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        counts = defaultdict(lambda: np.zeros(2**_BUCKET_BITS, np.int64))
        for batch in batches:
            for row in batch.to_pylist():
                for buckets in _trigrams(row["text"]):
                    np.add.at(counts[row["lang"]], buckets, 1)
        for language, bucket_counts in counts.items():
            nonzero = np.flatnonzero(bucket_counts)
            yield nonzero * len(languages) + languages.index(language), bucket_counts[
                nonzero
            ]

    partial_counts = summarise_partitions(
        labelled, count_trigrams, "cell long, count long", "lang"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.full((2**_BUCKET_BITS, len(languages)), _SMOOTHING)
    counts.ravel()[totals["cell"].to_numpy()] += totals["count"].to_numpy()
    return TrigramModel(
        languages, np.log(counts / counts.sum(axis=0)).astype(np.float32)
    )


def identify_languages(pages: DataFrame, model: TrigramModel) -> DataFrame:
    """Return each page's ``page_id``, predicted ``lang``, ``confidence`` and input signals.

    The signals are ``text_lang``, ``declared_lang`` and ``host``. A missing signal is null, and the
    prediction falls back on the others or on the crawl-wide prior. Pages are read in full,
    excluding scripts, menus and footers. Ties are broken alphabetically by language. A page is
    excluded from its own prior, but its duplicates are not.
    """
    signals = checkpoint_to_parquet(_extract_language_signals(pages, model))
    vote_sums = F.array(
        *[F.sum(F.col("vote")[index]) for index in range(len(model.languages))]
    )
    sites = checkpoint(
        signals.groupBy("suffix", "domain", "host", "declared_lang").agg(
            vote_sums.alias("vote")
        )
    )
    global_counts = (
        np.array([count or 0 for count in sites.agg(vote_sums).first()[0]]) + 1
    )
    global_prior = array_literal((global_counts / global_counts.sum()).tolist())
    languages = array_literal(model.languages, "string")

    def sum_votes_by(level: str) -> DataFrame:
        return sites.groupBy(level).agg(vote_sums.alias(f"{level}_counts"))

    def bias_prior_towards(language: Column) -> Column:
        def interpolate(candidate: Column, base_rate: Column) -> Column:
            return (
                F.when(candidate == language, _PRIOR_WEIGHT).otherwise(0)
                + (1 - _PRIOR_WEIGHT) * base_rate
            )

        is_known = F.array_contains(languages, language)
        return F.when(
            is_known, F.zip_with(languages, global_prior, interpolate)
        ).otherwise(global_prior)

    hosts = sites.groupBy("suffix", "domain", "host").agg(
        vote_sums.alias("host_counts")
    )
    for level in ("domain", "suffix"):
        hosts = hosts.join(materialize_lookup(sum_votes_by(level)), level).drop(level)
    joined = signals.join(materialize_lookup(hosts), "host", "left").join(
        materialize_lookup(sum_votes_by("declared_lang")), "declared_lang", "left"
    )

    url_prior = bias_prior_towards(_country_language(F.col("suffix")))
    for level in ("suffix", "domain", "host"):
        url_prior = _smoothed_distribution(f"{level}_counts", url_prior)
    markup_posterior = _smoothed_distribution(
        "declared_lang_counts", bias_prior_towards(F.col("declared_lang"))
    )
    # P(declared | language) is proportional to P(language | declared) / P(language).
    markup_likelihood = F.zip_with(
        markup_posterior,
        global_prior,
        lambda posterior, base_rate: posterior / base_rate,
    )
    prior = F.zip_with(url_prior, markup_likelihood, lambda a, b: a * b)
    weights = F.zip_with(prior, "likelihood", lambda a, b: a * b)

    def argmax_language(scores_col: str) -> Column:
        return F.element_at(
            languages, F.array_position(scores_col, F.array_max(scores_col)).cast("int")
        )

    return joined.withColumn("weights", weights).select(
        "page_id",
        argmax_language("weights").alias("lang"),
        (F.array_max("weights") / _array_sum(F.col("weights"))).alias("confidence"),
        F.when(F.array_max("vote") > 0, argmax_language("vote")).alias("text_lang"),
        "declared_lang",
        "host",
    )


def _extract_language_signals(pages: DataFrame, model: TrigramModel) -> DataFrame:
    """Extract the text, markup and URL signals of each page.

    ``likelihood`` sums to 1. ``vote`` is the same, but all zeros for a page with no text.
    """

    def score_pages(html_docs: pa.Array) -> list[pa.Array]:
        texts = (
            html.unescape(_BOILERPLATE_PATTERN.sub(" ", html_doc))
            for html_doc in html_docs.to_pylist()
        )
        log_likelihoods = np.array([model.log_likelihoods(text) for text in texts])
        likelihoods = np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        )
        likelihoods /= likelihoods.sum(axis=1, keepdims=True)
        votes = likelihoods * log_likelihoods.any(axis=1, keepdims=True)
        return [matrix_to_lists(likelihoods), matrix_to_lists(votes)]

    def extract(source: Column, regex: str) -> Column:
        return F.nullif(F.regexp_extract(source, regex, 1), F.lit(""))

    declared_lang = F.coalesce(
        *[extract(F.col("html"), regex) for regex in _DECLARED_LANGUAGE_PATTERNS]
    )
    parsed = pages.select(
        "page_id",
        "html",
        F.lower(declared_lang).alias("declared_lang"),
        extract(F.lower("url"), _HOST_PATTERN).alias("host"),
    ).withColumns(
        {
            "domain": F.coalesce(extract(F.col("host"), _DOMAIN_PATTERN), "host"),
            "suffix": F.substring_index("host", ".", -1),
        }
    )
    schema = "likelihood array<double>, vote array<double>"
    return with_arrow_columns(parsed, score_pages, schema, text_or_empty("html")).drop(
        "html"
    )


def _smoothed_distribution(counts_col: str, parent: Column) -> Column:
    """Return a group's leave-one-out language distribution, smoothed towards ``parent``.

    Falls back to ``parent`` if the page has no group.
    """
    other_counts = F.zip_with(
        counts_col, "vote", lambda count, vote: F.greatest(count - vote, F.lit(0.0))
    )
    total = _array_sum(other_counts) + _SMOOTHING_PSEUDOCOUNT
    smoothed = F.zip_with(
        other_counts,
        parent,
        lambda n, prior: (n + _SMOOTHING_PSEUDOCOUNT * prior) / total,
    )
    return F.coalesce(smoothed, parent)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _country_language(suffix: Column) -> Column:
    cases = [
        F.when(suffix.isin(*tlds), language)
        for language, tlds in _COUNTRY_LANGUAGES.items()
    ]
    return F.coalesce(*cases)


def _trigrams(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of the normalised text's byte trigrams, one block at a time."""
    words = text.lower().encode().translate(_LETTERS_ONLY).split()
    data = np.frombuffer(b" %b " % b" ".join(words), np.uint8)
    for start in range(0, len(data) - _ORDER + 1, _BYTES_PER_BLOCK):
        block = data[start : start + _BYTES_PER_BLOCK + _ORDER - 1].astype(np.uint32)
        packed = block[:-2] << 16 | block[1:-1] << 8 | block[2:]
        yield (packed * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)).astype(np.int64)
