"""Tests for language identification: held-out accuracy and how each signal is weighted."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, from_json

from kinrisk.llm import language, queries
from kinrisk.llm.language import (
    UNKNOWN,
    Evidence,
    identify_languages,
    train_language_model,
)
from kinrisk.llm.language.origins import extract_registered_domain, extract_tld
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)

# Two synthetic languages with the same vowels, so a vowel-only word is ambiguous.
LETTERS_BY_LANGUAGE = {"de": "aeioukwzhg", "fr": "aeioulmqvx"}
AMBIGUOUS_LETTERS = "aeiou"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 3000, LETTERS_BY_LANGUAGE[lang]), lang)
        for lang in LETTERS_BY_LANGUAGE
        for n in range(3)
    ]
    invalid_rows = [(9, None, "de"), (9, "unlabelled", None)]
    return train_language_model(
        documents(spark, [*rows, *invalid_rows], ", lang string")
    )


def test_metadata_determines_language_of_short_text_but_not_long_text(spark, model):
    def make_pages(lang, host, declared=None):
        return [
            (None, generate_text(n, 40, LETTERS_BY_LANGUAGE[lang]), host, declared)
            for n in range(30)
        ]

    corpus = [
        *make_pages("de", "a.one.com", "de"),
        *make_pages("fr", "b.one.com", "fr"),
    ]
    corpus += [*make_pages("de", "www.two.com"), *make_pages("fr", "www.three.com")]
    cases = {
        (AMBIGUOUS_LETTERS, "a.one.com", None): "de",
        (AMBIGUOUS_LETTERS, "b.one.com", None): "fr",
        (AMBIGUOUS_LETTERS, "new.two.com", None): "de",
        (AMBIGUOUS_LETTERS, "new.three.com", None): "fr",
        (AMBIGUOUS_LETTERS, "four.at", None): "de",
        (AMBIGUOUS_LETTERS, "five.fr", None): "fr",
        (AMBIGUOUS_LETTERS, "six.com", "de"): "de",
        (AMBIGUOUS_LETTERS, "seven.com", "fr"): "fr",
        (generate_text(99, 40, LETTERS_BY_LANGUAGE["fr"]), "a.one.com", "de"): "fr",
    }
    rows = [*corpus, *((n, *case) for n, case in enumerate(cases))]
    docs = documents(spark, rows, ", host string, declared string")
    actual = identify_languages(docs, model, Evidence("host", "declared")).filter(
        "doc_id >= 0"
    )
    assert {row[1:4]: row.language for row in actual.collect()} == cases


# Stub model that parses each text as a JSON array of log-likelihoods.
STUB_MODEL = SimpleNamespace(
    languages=("de", "fr"),
    classes=("de", "fr", UNKNOWN),
    log_likelihoods=lambda text: from_json(text, "array<double>"),
)


def test_posteriors_match_row_by_row_bayes_rule(spark):
    rng = np.random.default_rng(0)
    classes = np.array(STUB_MODEL.classes)
    hosts = rng.choice(["a.x.com", "b.x.com", "c.y.com", "d.z.de", "e.w.de"], 60)
    declared = rng.choice(["de", "fr", None], 60)
    scores = rng.normal(size=(60, 3))
    text_probs = np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)
    is_declared = declared[:, None] == classes
    declared_accuracy = (text_probs[is_declared].sum() + 0.9 * 10) / (
        is_declared.sum() + 10
    )

    def compute_posterior(doc_id):
        prior = (text_probs.sum(axis=0) + 1) / (60 + 3)
        if hosts[doc_id].endswith(".de"):
            prior = 0.8 * (classes == "de") + 0.2 * prior
        suffixes = (hosts[doc_id].split(".", n)[-1] for n in (2, 1, 0))
        level_masks = [
            *(np.char.endswith(hosts, suffix) for suffix in suffixes),
            np.arange(60) == doc_id,
        ]
        for parent_mask, child_mask in zip(level_masks, level_masks[1:]):
            sibling_mask = parent_mask & ~child_mask
            prior = (text_probs[sibling_mask].sum(axis=0) + 10 * prior) / (
                sibling_mask.sum() + 10
            )
        joint = (
            prior
            * text_probs[doc_id]
            * np.where(
                is_declared[doc_id], declared_accuracy, (1 - declared_accuracy) / 2
            )
        )
        return joint / joint.sum()

    rows = zip(range(60), map(str, scores.tolist()), hosts.tolist(), declared)
    docs = documents(spark, rows, ", host string, declared string")
    for row in identify_languages(
        docs, STUB_MODEL, Evidence("host", "declared")
    ).collect():
        posterior = compute_posterior(row.doc_id)
        assert row.language == classes[posterior.argmax()]
        assert row.confidence == pytest.approx(posterior.max())


def test_breaks_ties_by_language_name(spark):
    docs = documents(spark, [(1, "[0, 0, -99]", "s")], ", source string")
    (row,) = identify_languages(docs, STUB_MODEL).collect()
    assert (row.language, row.confidence, row.kept) == ("de", 0.5, True)


def test_handles_edge_case_rows(spark, model):
    cases = [
        (1, None, "s", UNKNOWN),
        (2, "", None, UNKNOWN),
        (3, "123 ### 😀", "lonely", UNKNOWN),
        (4, "Это совсем другой язык, которого модель не знает.", "s", UNKNOWN),
        (5, generate_text(5, 60_000, LETTERS_BY_LANGUAGE["de"]), None, "de"),
        *[(None, generate_text(6, 20, LETTERS_BY_LANGUAGE["fr"]), "s", "fr")] * 2,
    ]
    docs = with_colliding_columns(
        documents(spark, cases, ", source string, wanted string")
    )
    actual = identify_languages(docs, model).collect()
    assert [(row.language, row.kept) for row in actual] == [
        (row.wanted, row.wanted != UNKNOWN) for row in actual
    ]
    assert_columns_preserved(actual, "kept")

    french_docs = language.keep_languages(docs, model, Evidence(languages=["fr"]))
    assert (
        french_docs.columns == docs.columns
        and [row.wanted for row in french_docs.collect()] == ["fr"] * 2
    )


def test_handles_empty_input_and_empty_training_data(spark, model):
    empty_df = documents(spark, [], ", lang string, source string")
    assert identify_languages(empty_df, model).isEmpty()
    docs = documents(spark, [(1, "some words", "s"), (2, "", "s")], ", source string")
    actual = identify_languages(docs, train_language_model(empty_df)).sort("doc_id")
    assert actual.select("language", "kept").collect() == [
        (UNKNOWN, True),
        (UNKNOWN, False),
    ]


def test_parses_hosts_and_declared_languages(spark):
    url_cases = {
        "HTTPS://u@Blog.Example.co.uk:80/a?b": (
            "blog.example.co.uk",
            "example.co.uk",
            "uk",
        ),
        "a.b.example.de./x@y": ("a.b.example.de", "example.de", "de"),
        "//intranet": ("intranet", "intranet", None),
        "": (None, None, None),
    }
    host = language.url_host(col("text"))
    actual = documents(spark, enumerate(url_cases)).select(
        "text", host, extract_registered_domain(host), extract_tld(host)
    )
    assert {row[0]: row[1:] for row in actual.collect()} == url_cases
    html_cases = {
        "<HTML class=x LANG='pt-BR'>": "pt",
        '<html><meta content="de_DE" property="og:locale">': "de",
        '<html lang=""><p lang="fr">': None,
    }
    declared = language.declared_language(col("text"))
    assert (
        dict(documents(spark, enumerate(html_cases)).select("text", declared).collect())
        == html_cases
    )


def test_accuracy_on_held_out_documents(spark, larger_sample):
    docs = queries.read_corpus(spark, larger_sample)
    trained_model = train_language_model(docs.filter("doc_id % 2 = 0"))
    predictions = identify_languages(
        docs.filter("doc_id % 2 = 1"), trained_model
    ).collect()
    assert sum(
        row.kept and row.language == row.lang for row in predictions
    ) > 0.99 * len(predictions)


def test_corpus_languages_covers_documents_and_pages(spark, sample):
    actual = queries.corpus_languages(spark, sample).collect()
    pages = [row for row in actual if row.doc_id is None]
    assert len(actual) - len(pages) == queries.read_corpus(spark, sample).count()
    assert len(pages) == queries.read_corpus(spark, sample, "pages").count()
    assert all(row.language == row.declared for row in pages)
