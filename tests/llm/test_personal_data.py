"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import pytest

from cabstand.llm import queries
from cabstand.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from cabstand.sources.dataset import Dataset
from tests.llm.corpora import collect_by_id, make_documents_df

CARD = "4111 1111 1111 1111"


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def passes_luhn(match):
    terms = (
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(extract_digits(match)[::-1])
    )
    return sum(terms) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 12 <= len(extract_digits(m)) <= 19 and passes_luhn(m),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_pii_brute_force(text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (regex, is_valid)) in enumerate(REFERENCE_PATTERNS.items())
        for match in re.finditer(regex, text)
        if is_valid(match[0])
    )
    return [f"{kind}:{start}:{end}" for start, _, kind, end in spans]


def test_standard_pii_formats_match_reference_regexes(spark, small_dir, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"@@..  +-_()a0é😀\n",
        "1.2",
        "255.0003",
        "256",
        "b.c",
        "+1 555",
        "010 9999",
        CARD,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    texts += ["a@b.c_x@d.e", "1.2.3.4.5.6.7.8", "9" * 400 + ".1.1.1"]
    texts += [row.text for row in Dataset(spark, small_dir).read("documents").collect()]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    rows_by_id = collect_by_id(queries.personal_data_spans(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        expected, row = find_pii_brute_force(text), rows_by_id[doc_id]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        ), text
        assert row[1:5] == tuple(
            sum(kind in span for span in expected) for kind in REFERENCE_PATTERNS
        )
        assert set(expected) <= set(row.spans.split(","))
    assert all(
        any(row[f"n_{kind}"] for row in rows_by_id.values())
        for kind in REFERENCE_PATTERNS
    )


@pytest.fixture(scope="module")
def letters():
    """Texts where "call us on" is learned from seed matches, then "hotline" from its matches."""
    return [
        "Our hotline: 0800-555-0199 never sleeps.",
        "😀 Please call us on 020 7946 0900 today.",
        "The same 020 7946 0900 elsewhere.",
        "Invoice number 555-0100-22 is due.",
        "Copied remark 0171-555-777 here.",
        *[
            f"Please call us on +44 20 7946 0{number} today."
            for number in range(100, 140)
        ],
        *[f"Please call us on 020 7946 090{number} today." for number in range(1, 10)],
        *[f"Our hotline: 020 7946 090{number} is open." for number in range(10)],
        *[f"Invoice number 555-01{number}-22 is due." for number in range(10, 30)],
        *[f"Invoice number +1 555 010 99{number} is due." for number in range(10, 16)],
        *["Copied remark +1 555 010 0000 here."] * 50,
    ]


@pytest.mark.parametrize(("rounds", "reached"), [(0, []), (1, [1, 2]), (3, [0, 1, 2])])
def test_more_bootstrap_rounds_discover_more_identifiers(
    spark, letters, rounds, reached
):
    rows_by_id = collect_by_id(
        find_personal_data(
            make_documents_df(spark, letters), BootstrapConfig(rounds=rounds)
        )
    )
    phone_numbers = ["0800-555-0199", "020 7946 0900", "020 7946 0900"]
    for doc_id, text in enumerate(letters[:5]):
        spans = [
            (span.kind, text[span.start : span.end], span.is_seed)
            for span in rows_by_id[doc_id].spans
        ]
        assert spans == (
            [("phone", phone_numbers[doc_id], False)] if doc_id in reached else []
        )


def test_learned_context_detects_secrets_in_other_formats(spark):
    texts = [f'api_key = "{hashlib.sha1(bytes([n])).hexdigest()}"' for n in range(9)]
    redacted_df = redact_personal_data(
        make_documents_df(spark, [*texts, 'api_key = "Made-up_K3Y"'])
    )
    assert {row.text for row in redacted_df.collect()} == {'api_key = "[SECRET]"'}


def test_redaction_replaces_only_pii_spans(spark):
    cases = {
        "\ufeffÉ😀 ada@example.org\ufeff, 10.0.0.1!": "\ufeffÉ😀 [EMAIL]\ufeff, [IP]!",
        f"{CARD}": "[CARD]",
        "root@10.0.0.1.example.org and +1 (555) 010-9999@example.org": "[EMAIL] and [PHONE]",
        "10.0.0.256, 4111 1111 1111 1112, 2024": "10.0.0.256, 4111 1111 1111 1112, 2024",
        "é a@b.cd " * 20_000: "é [EMAIL] " * 20_000,
        "": "",
        None: None,
    }
    docs = make_documents_df(spark, list(cases))
    redacted_rows = redact_personal_data(docs.union(docs)).orderBy("doc_id").collect()
    assert [row.text for row in redacted_rows] == [
        text for text in cases.values() for _ in range(2)
    ]


def test_edge_case_rows_have_no_pii_spans(spark, odd_corpus_dir):
    rows = queries.personal_data_spans(spark, odd_corpus_dir).collect()
    assert [row[1:] for row in rows] == [
        (0, 0, 0, 0, hashlib.sha256().hexdigest(), "")
    ] * 13


def test_preserves_extra_columns(clashing):
    redacted_df = redact_personal_data(clashing)
    assert redacted_df.columns == clashing.columns
    assert collect_by_id(redacted_df)[2][1:] == (
        "Write to [EMAIL] today.",
        *collect_by_id(clashing)[2][2:],
    )
    assert collect_by_id(find_personal_data(clashing))[2].spans == [
        ("email", 9, 24, True)
    ]
