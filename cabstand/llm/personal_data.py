"""Detect personal data (PII) with regexes and context patterns bootstrapped from the corpus.

Well-formed email and IP addresses, card numbers, phone numbers and secrets are the seeds. The words
around them are candidate patterns. A pattern is scored by the share of its identifiers known to be
of one kind, and an identifier by the confidence of the patterns it occurs with. Iterating over
this bipartite graph discovers identifiers in formats that the seed regexes do not cover
(Agichtein and Gravano 2000). Everything runs in Spark's built-in operators.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.llm.columns import digest, unique_column_name, row_key, text_or_empty
from cabstand.operators.joins import broadcast_if_small, materialize_lookup
from cabstand.storage.scratch import checkpoint_to_parquet


class IdentifierFormat(NamedTuple):
    """An identifier kind, the regex that detects it, and the validator that a match must pass."""

    kind: str
    regex: str
    is_valid: Callable[[Column], Column] = lambda _: F.lit(True)


class BootstrapConfig(NamedTuple):
    """Settings for bootstrapping new identifiers from the seeds.

    A pattern needs at least ``min_support`` distinct known identifiers and a precision of
    ``min_confidence``. New identifiers' confidence is scaled by ``decay`` to limit semantic drift.
    """

    rounds: int = 3
    min_support: int = 5
    min_confidence: float = 0.75
    decay: float = 0.95


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."), lambda octet: octet.try_cast("double") <= 255
    )


def _is_card(match: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (position % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    terms = F.transform(F.split(F.reverse(_digits(match)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
    return F.when(F.length(_digits(match)).between(12, 19), checksum % 10 == 0)


def _is_phone(match: Column) -> Column:
    return F.length(_digits(match)).between(9, 15)


# The lookbehinds and possessive quantifiers do not change what is matched. They keep matching
# linear in time and avoid stack overflows on long runs of letters or digits.
IDENTIFIER_FORMATS = (
    IdentifierFormat(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    IdentifierFormat(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip
    ),
    IdentifierFormat("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    IdentifierFormat("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
    IdentifierFormat("secret", r"""(?<=["'])(?=[a-f]*+[0-9])[0-9a-f]{32,}+(?=["'])"""),
)
IDENTIFIER_KINDS = tuple(fmt.kind for fmt in IDENTIFIER_FORMATS)

# Candidates for bootstrapping: a long number in digit groups, or a token with a digit or an at sign.
_CANDIDATE_FORMAT = IdentifierFormat(
    "candidate",
    r"(?<![\p{L}\w@.+/-])(?:"
    r"\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,24}+(?![\w@])"
    r"|(?=[\p{L}_.+/-]*+[0-9@])[\p{L}\w@][\p{L}\w@.+/-]{4,}[\p{L}\w])",
)
_PREFILTER_PATTERN = "[0-9@]"

# A context is one or two words on the same line, including adjacent punctuation.
_CONTEXT_CHARACTERS = 48
_WORD_BEFORE = r"\p{L}++[^\p{L}\p{N}\n]++"
_WORD_AFTER = r"[^\p{L}\p{N}\n]++\p{L}++"


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add ``spans``, an array of detections with ``kind``, ``start``, ``end`` and ``is_seed``.

    Offsets are in code points and end-exclusive. Spans are sorted by start, then in
    ``IDENTIFIER_KINDS`` order. Seeds of different kinds may overlap; discovered spans never overlap
    another span. Null and empty texts have no spans, and texts are never truncated. Duplicate rows
    get the same spans and do not increase a pattern's support. Ids may be null.
    """
    rank = F.array_position(F.lit(list(IDENTIFIER_KINDS)), F.col("kind")).alias("rank")
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", rank, "kind", "end", "is_seed"))
    )
    fields = ("kind", "start", "end", "is_seed")
    spans = F.transform(
        sorted_spans,
        lambda span: F.struct(*[span[name].alias(name) for name in fields]),
    )
    detections = _find_spans(docs, config).groupBy("key").agg(spans)
    return _join_detections(
        docs, detections, "spans", lambda spans: F.coalesce(spans, F.array())
    )


def redact_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each span from :func:`find_personal_data` in ``text`` with a label like ``[EMAIL]``.

    Overlapping spans are merged and take the first span's label. Texts without spans, including
    null texts, are unchanged.
    """
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("start", F.desc("end"), "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    redaction = F.when(
        F.col("start") >= F.col("kept_from"), F.struct("kept_from", "start", "kind")
    )
    plans = (
        _find_spans(docs, config)
        .withColumn(
            "kept_from", F.coalesce(F.max("end").over(preceding_window), F.lit(0))
        )
        .groupBy("key")
        .agg(
            F.struct(
                F.sort_array(F.collect_list(redaction)).alias("cuts"),
                F.max("end").alias("rest"),
            )
        )
    )
    return _join_detections(docs, plans, "text", _apply_redactions)


def _join_detections(
    docs: DataFrame,
    detections: DataFrame,
    output_column: str,
    transform: Callable[[Column], Column],
) -> DataFrame:
    """Left-join detections (null for most rows) on the row key and derive ``output_column``."""
    join_key = unique_column_name(docs, "key")
    result_column = unique_column_name(docs, "found")
    lookup = materialize_lookup(detections.toDF(join_key, result_column))
    joined = docs.withColumn(join_key, row_key()).join(lookup, join_key, "left")
    return joined.withColumn(output_column, transform(F.col(result_column))).drop(
        join_key, result_column
    )


def _apply_redactions(plan: Column) -> Column:
    """Apply a redaction plan to ``text``, slicing in UTF-32 for constant-time offset lookups.

    Each slice is prefixed with a space so that a leading U+FEFF is not read as a byte order mark.
    """

    def redact(utf32_text: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            segment = F.substring(
                utf32_text, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            prefixed = F.concat(F.encode(F.lit(" "), "UTF-32"), segment)
            return F.substr(F.decode(prefixed, "UTF-32"), F.lit(2))

        def render_redaction(redaction: Column) -> Column:
            label = F.format_string("[%s]", F.upper(redaction["kind"]))
            return F.concat(
                decode_slice(redaction["kept_from"], redaction["start"]), label
            )

        suffix = decode_slice(plan["rest"], F.length(utf32_text) / 4)
        return F.concat(
            F.array_join(F.transform(plan["cuts"], render_redaction), ""), suffix
        )

    encoded_once = F.array(F.encode(text_or_empty(), "UTF-32"))
    return F.when(plan.isNull(), F.col("text")).otherwise(
        F.transform(encoded_once, redact)[0]
    )


def _find_spans(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    mentions = checkpoint_to_parquet(_extract_mentions(docs))
    is_seed = F.col("kind") != _CANDIDATE_FORMAT.kind
    known_identifiers = _bootstrap_identifiers(mentions, config).select(
        "identifier", "kind"
    )
    discovered = (
        mentions.filter(~is_seed)
        .drop("kind")
        .join(broadcast_if_small(known_identifiers), "identifier")
    )
    seeds = mentions.filter(is_seed).withColumn("is_seed", F.lit(True))
    return seeds.unionByName(discovered.withColumn("is_seed", F.lit(False)))


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract valid seeds and the candidates that overlap no seed, with their context patterns."""
    kind, match = F.col("kind"), F.col("match")
    formats = (*IDENTIFIER_FORMATS, _CANDIDATE_FORMAT)
    is_valid = F.coalesce(
        *[F.when(kind == fmt.kind, fmt.is_valid(match)) for fmt in formats]
    )
    matches = (
        docs.filter(F.col("text").rlike(_PREFILTER_PATTERN))
        .select(row_key().alias("key"), text_or_empty().alias("text"))
        .select(
            "key",
            F.inline(F.array(*[_find_matches(F.col("text"), fmt) for fmt in formats])),
        )
        .select("key", "kind", F.posexplode("matches").alias("number", "found"))
        .select("key", "kind", "number", "found.*")
        .select(
            *["key", "kind", "number"],
            F.length("before").alias("skipped"),
            F.length(match).alias("length"),
            F.when(is_valid, digest(F.lower(match))).alias("identifier"),
            F.when(is_valid, _context_patterns(F.col("before"), F.col("after"))).alias(
                "patterns"
            ),
        )
        .distinct()
    )

    cumulative_window = Window.partitionBy("key", "kind").orderBy("number")
    spans = (
        matches.withColumn(
            "end", F.sum(F.col("skipped") + F.col("length")).over(cumulative_window)
        )
        .withColumn("start", F.col("end") - F.col("length"))
        .filter(F.col("identifier").isNotNull())
    )
    span_window = Window.partitionBy("key").orderBy("start", "end", "kind")
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = (max_previous_end > F.col("start")) | (
        F.lead("start").over(span_window) < F.col("end")
    )
    return (
        spans.withColumn("overlaps", F.coalesce(overlaps, F.lit(False)))
        .filter((kind != _CANDIDATE_FORMAT.kind) | ~F.col("overlaps"))
        .select("key", "kind", "start", "end", "identifier", "patterns")
    )


def _find_matches(text: Column, fmt: IdentifierFormat) -> Column:
    """Find the leftmost non-overlapping matches, each with the text up to the adjacent matches."""
    matched_strings = F.regexp_extract_all(text, F.lit(fmt.regex), 0)
    gaps = F.split(text, fmt.regex)
    count = F.size(gaps) - 1
    zipped = F.arrays_zip(
        F.slice(gaps, 1, count), matched_strings, F.slice(gaps, 2, count)
    )
    match_structs = zipped.cast(
        "array<struct<before: string, match: string, after: string>>"
    )
    matches = F.when(text.rlike(fmt.regex), match_structs)
    return F.struct(F.lit(fmt.kind).alias("kind"), matches.alias("matches"))


def _context_patterns(before: Column, after: Column) -> Column:
    """Build a mention's patterns: one word before, two before, one on each side, and two after."""

    def extract_context(text: Column, regex: str) -> Column:
        return F.regexp_replace(
            F.lower(F.regexp_substr(text, F.lit(regex))), r"\s+", " "
        )

    max_chars = F.lit(_CONTEXT_CHARACTERS)
    left = [
        extract_context(F.right(before, max_chars), rf"(?:{_WORD_BEFORE}){{{n}}}\z")
        for n in (1, 2)
    ]
    right = [
        extract_context(F.left(after, max_chars), rf"\A(?:{_WORD_AFTER}){{{n}}}")
        for n in (1, 2)
    ]
    slot = F.lit("0")
    templates = [
        (left[0], slot),
        (left[1], slot),
        (left[0], slot, right[0]),
        (slot, right[1]),
    ]
    return F.array_compact(F.array(*[F.concat(*parts) for parts in templates]))


def _bootstrap_identifiers(mentions: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return each seed or discovered ``identifier`` with its likeliest ``kind`` and ``confidence``."""
    edges = checkpoint_to_parquet(
        mentions.select("identifier", F.explode("patterns").alias("pattern")).distinct()
    )
    known_identifiers = checkpoint_to_parquet(
        mentions.filter(F.col("kind") != _CANDIDATE_FORMAT.kind)
        .groupBy("identifier")
        .agg(F.min("kind").alias("kind"), F.lit(1.0).alias("confidence"))
    )
    for _ in range(config.rounds):
        patterns = materialize_lookup(
            _select_confident_patterns(edges, known_identifiers, config)
        )
        # Combine confidences with a noisy-OR, treating each pattern as independent evidence.
        confidence = config.decay * (1 - F.product(1 - F.col("confidence")))
        new_identifiers = checkpoint_to_parquet(
            edges.join(patterns, "pattern")
            .groupBy("identifier", "kind")
            .agg(F.round(confidence, 6).alias("confidence"))
            .groupBy("identifier")
            .agg(F.max(F.struct("confidence", "kind")).alias("best"))
            .select("identifier", "best.kind", "best.confidence")
            .join(known_identifiers, "identifier", "left_anti")
        )
        if new_identifiers.isEmpty():
            break
        known_identifiers = known_identifiers.unionByName(new_identifiers)
    return known_identifiers


def _select_confident_patterns(
    edges: DataFrame, known_identifiers: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return the patterns that meet the support and confidence thresholds.

    Confidence is the precision over a pattern's distinct identifiers, smoothed by adding one to
    the denominator.
    """
    identifier_count = F.sum("support").over(Window.partitionBy("pattern"))
    return (
        edges.join(broadcast_if_small(known_identifiers), "identifier", "left")
        .groupBy("pattern", "kind")
        .agg(F.count("*").alias("support"), F.sum("confidence").alias("belief"))
        .withColumn("confidence", F.round(F.col("belief") / (identifier_count + 1), 6))
        .filter(F.col("support") >= config.min_support)
        .filter(F.col("confidence") >= config.min_confidence)
        .select("pattern", "kind", "confidence")
    )
