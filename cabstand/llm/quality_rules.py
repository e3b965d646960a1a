"""Quality filtering by weak supervision.

Each rule is a labelling function over text statistics that votes good or bad, or abstains. Rule
accuracies are estimated without labels, from the agreement between rules over the whole corpus,
by expectation-maximisation (Dawid and Skene 1979). Each document is then scored by its posterior
probability of being good, so a single failed rule does not necessarily filter it out.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions.basics import sum_of
from cabstand.llm.batches import lists_to_matrix, with_arrow_columns
from cabstand.llm.columns import text_or_empty
from cabstand.llm.learning import logit, sigmoid
from cabstand.llm.words import PUNCTUATION_ATTACHED, Words, split_words

# The most common function words in English, German, French and Spanish.
_STOP_WORDS = """
    the be to of and that have with a in is it for
    der die das und ist nicht mit von zu den ein
    le la les de des et un une est que pour
    el los las y en del una se por con
""".split()

# Statistics that count all regex matches within each word.
_WORD_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_marks": r"[\pP\pS]",
}
# Statistics that count the words matching a regex.
_WORD_KINDS = {
    "n_letter_words": r"\pL",
    "n_plain_words": r"^\pP?\pL[\p{Ll}\p{Lo}\pM'’-]*\pP?$",
    "n_upper_words": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "n_sentence_ends": r"[.!?。]\pP?$",
    "n_stop_words": rf"(?i)^(?:{'|'.join(_STOP_WORDS)})[.,]?$",
}
STATISTICS = (
    "n_words",
    "word_chars",
    *_WORD_PATTERNS,
    *_WORD_KINDS,
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)

# The vote counts collected to the driver have at most 3 ** MAX_RULES rows.
MAX_RULES = 12

# Initial and prior accuracy of every rule, and the prior's weight as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 10
# Clip accuracies so that no rule is worse than chance or can veto all the others.
_ACCURACY_RANGE = (0.5, 0.99)
_MAX_ITERATIONS, _SETTLED = 500, 1e-9


class Rule(NamedTuple):
    """SQL conditions over ``STATISTICS``. If neither holds, the rule abstains."""

    name: str
    bad_if: str = "false"
    good_if: str = "false"

    def vote(self) -> Column:
        """Return -1 for bad, 1 for good and 0 to abstain."""
        return (
            F.when(F.expr(self.bad_if), -1).when(F.expr(self.good_if), 1).otherwise(0)
        )


RULES = (
    Rule("symbols", bad_if="n_symbols > 0.1 * n_words"),
    Rule("shouting", bad_if="n_upper_words > 0.3 * n_words"),
    Rule("few_letters", bad_if="n_letter_words < 0.8 * n_words"),
    Rule("repeated_lines", bad_if="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", bad_if="n_repeat_words > 0.4 * n_words"),
    Rule("small_vocabulary", bad_if="n_distinct_words < 3 * sqrt(n_words)"),
    Rule("word_length", bad_if="word_chars not between 3 * n_words and 10 * n_words"),
    Rule("punctuation", "n_marks > 0.12 * word_chars", "n_marks < 0.07 * word_chars"),
    Rule(
        "plain_words", "n_plain_words < 0.6 * n_words", "n_plain_words > 0.85 * n_words"
    ),
    Rule("stop_words", "n_stop_words < 0.03 * n_words", "n_stop_words > 0.1 * n_words"),
    Rule(
        "sentence_length",
        bad_if="n_words not between 3 * n_sentence_ends and 80 * n_sentence_ends",
        good_if="n_words between 5 * n_sentence_ends + 1 and 40 * n_sentence_ends",
    ),
)


class LabelModel(NamedTuple):
    """The class prior for good documents, and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: dict[Rule, float]


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the counts in ``STATISTICS``, which are all 0 for a null or empty text.

    Words are split on ASCII whitespace. ``n_repeat_words`` counts words in a trigram that occurs
    more than once in the text, and ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line. Each row is processed independently, without truncation.
    """
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    return with_arrow_columns(docs, _compute_text_statistics, schema, text_or_empty())


def fit_label_model(statistics: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all rows, including duplicates.

    Spark counts the rows for each combination of votes, and EM runs on those counts on the driver.
    A rule keeps the prior accuracy if the input is empty or the rule always abstains.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    votes_col = F.array(*[rule.vote().cast("byte") for rule in rules]).alias("votes")
    vote_counts = statistics.groupBy(votes_col).count().toArrow()
    votes = lists_to_matrix(vote_counts["votes"], len(rules))
    order = np.lexsort(votes.T)
    votes = votes[order]
    counts = vote_counts["count"].to_numpy()[order]

    good_share = 0.5
    accuracies = np.full(len(rules), _PRIOR_ACCURACY)
    for _ in range(_MAX_ITERATIONS):
        good_counts = counts * sigmoid(logit(good_share) + votes @ logit(accuracies))
        correct = good_counts @ (votes > 0) + (counts - good_counts) @ (votes < 0)
        estimate = (correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        prev_accuracies = accuracies
        accuracies = estimate.clip(*_ACCURACY_RANGE)
        good_share = float((good_counts.sum() + 1) / (counts.sum() + 2))
        if np.abs(accuracies - prev_accuracies).max() < _SETTLED:
            break
    return LabelModel(good_share, dict(zip(rules, accuracies.tolist(), strict=True)))


def with_quality_posterior(statistics: DataFrame, model: LabelModel) -> DataFrame:
    """Add ``quality_probability`` and ``failed_rules``, the names of the rules that voted bad.

    If all rules abstain on a row, its probability is the class prior.
    """
    votes = {rule: rule.vote() for rule in model.accuracies}
    evidence = sum_of(
        vote * float(logit(model.accuracies[rule])) for rule, vote in votes.items()
    )
    probability = 1 / (1 + F.exp(-evidence - float(logit(model.good_share))))
    failed_names = [F.when(vote < 0, rule.name) for rule, vote in votes.items()]
    failed = F.array_compact(F.array(*failed_names))
    return statistics.withColumns(
        {"quality_probability": probability, "failed_rules": failed}
    )


def _compute_text_statistics(texts: pa.Array) -> list:
    words = split_words(texts, PUNCTUATION_ATTACHED)
    word_stats = [
        pc.utf8_length(words.vocabulary),
        *[
            pc.count_substring_regex(words.vocabulary, regex)
            for regex in _WORD_PATTERNS.values()
        ],
        *[
            pc.match_substring_regex(words.vocabulary, regex)
            for regex in _WORD_KINDS.values()
        ],
    ]
    return [
        words.counts(),
        *[
            words.totals(values.to_numpy(zero_copy_only=False)[words.ids])
            for values in word_stats
        ],
        *_repetition_counts(words),
        *zip(
            *map(_line_counts, texts.cast(pa.large_binary()).to_pylist()), strict=True
        ),
    ]


def _repetition_counts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Count distinct words and words in repeated trigrams per text, using exact ids, not hashes."""
    text_indices = words.owners()
    vocab_size = max(1, len(words.vocabulary))
    unigram_ids, distinct = pd.factorize(text_indices * vocab_size + words.ids)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    ngram_ids = unigram_ids[starts]
    for offset in (1, 2):
        ngram_ids, _ = pd.factorize(ngram_ids * vocab_size + words.ids[starts + offset])
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(text_indices), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return np.bincount(
        distinct // vocab_size, minlength=len(words.counts())
    ), words.totals(is_repeated)


def _line_counts(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))
