"""Tests for language identification. All pages and URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from cabstand.llm import queries
from cabstand.llm.language import UNDETERMINED, identify_languages, train_trigram_model
from cabstand.operators.frames import create_local_df
from tests.llm.corpora import (
    PAGE_SCHEMA,
    collect_by_id,
    make_documents_df,
    with_conflicting_columns,
)

TEXTS = {
    "en": "The weather was fine, and we walked through the old town with our friends.",
    "de": "Das Wetter war schön, und wir gingen mit unseren Freunden durch die alte Stadt.",
    "fr": "Il faisait beau et nous avons traversé la vieille ville avec nos amis.",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_trigram_model(
        create_local_df(spark, [*TEXTS.items()] * 5, "lang string, text string")
    )


def make_html_page(text="", declared=None):
    lang_attribute = f' lang="{declared}"' if declared else ""
    return f"<html{lang_attribute}><body><p>{text}</p></body></html>"


@pytest.fixture(scope="module")
def verdicts(spark, model):
    """Language predictions by test case, scored alongside a crawl of 30 pages per host."""
    boilerplate = (
        f"<script>{TEXTS['en']}</script><!-- {TEXTS['en']} --><nav>{TEXTS['en']}</nav>"
    )
    cases = {
        "text against markup": (
            "https://news.example.com/",
            make_html_page(TEXTS["de"], "en-US"),
        ),
        "text among chrome": (
            None,
            boilerplate + make_html_page("La vieille ville travers&eacute;"),
        ),
        "markup alone": (None, make_html_page(declared="FR-ca")),
        "meta tag alone": (None, "<meta content='fr' http-equiv='Content-Language'>"),
        "unreliable markup": (None, make_html_page(declared="nl")),
        "host alone": ("https://user@Paris.example.com:8080/a?b", make_html_page()),
        "domain alone": ("https://new.zeitung.example/", make_html_page()),
        "suffix alone": ("https://unseen.at/", make_html_page()),
        "nothing": (None, None),
    }
    crawl = [
        ("https://news.example.com/", make_html_page(TEXTS["en"], "en")),
        ("https://shop.example.com/", make_html_page(TEXTS["en"], "en")),
        ("https://paris.example.com/", make_html_page(TEXTS["fr"], "fr")),
        ("https://www.zeitung.example/", make_html_page(TEXTS["de"], "nl")),
    ] * 30
    rows = [(page_id, *row) for page_id, row in enumerate([*cases.values(), *crawl])]
    rows_by_id = collect_by_id(
        identify_languages(
            with_conflicting_columns(create_local_df(spark, rows, PAGE_SCHEMA)), model
        )
    )
    return {name: rows_by_id[page_id] for page_id, name in enumerate(cases)}


@pytest.mark.parametrize(
    ("case", "language"),
    [
        ("text against markup", "de"),
        ("text among chrome", "fr"),
        ("markup alone", "fr"),
        ("meta tag alone", "fr"),
        ("unreliable markup", "de"),
        ("host alone", "fr"),
        ("domain alone", "de"),
        ("suffix alone", "de"),
        ("nothing", "en"),
    ],
)
def test_identifies_language_from_each_signal(verdicts, case, language):
    assert verdicts[case].lang == language


def test_prior_uses_hierarchical_smoothing(verdicts):
    crawl_prior = (31 + 1) / (122 + 3)
    suffix_prior = (30 + 10 * crawl_prior) / 40
    domain_prior = (30 + 10 * suffix_prior) / 40
    assert verdicts["domain alone"].confidence == pytest.approx(domain_prior)
    assert verdicts["domain alone"].text_lang is None


def test_held_out_accuracy(spark, medium):
    docs_df = medium.read("documents")
    pages_df = docs_df.filter(queries.is_held_out()).select(
        F.col("doc_id").alias("page_id"),
        F.lit("").alias("url"),
        F.col("text").alias("html"),
    )
    predictions_df = identify_languages(
        pages_df, train_trigram_model(docs_df.filter(~queries.is_held_out()))
    )
    expected_langs = dict(docs_df.select("doc_id", "lang").collect())
    is_correct = [
        row.lang == expected_langs[row.page_id] for row in predictions_df.collect()
    ]
    assert sum(is_correct) > 0.98 * len(is_correct) > 100


def test_every_edge_case_page_gets_a_prediction(spark, odd_corpus_dir):
    rows = queries.page_languages(spark, odd_corpus_dir).collect()
    assert sorted(row.page_id or 0 for row in rows) == [0, 1, 1, 2, 3]
    assert all(row.lang and 0 < row.confidence <= 1 for row in rows)


def test_language_is_undetermined_without_training_data(spark):
    pages_df = create_local_df(
        spark,
        [(1, "https://example.de", make_html_page(TEXTS["de"], "de"))],
        PAGE_SCHEMA,
    )
    untrained_model = train_trigram_model(make_documents_df(spark, []))
    assert identify_languages(pages_df, untrained_model).first().lang == UNDETERMINED
