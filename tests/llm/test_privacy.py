"""Tests for PII detection and disclosure-based term masking. All personal data is synthetic."""

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from kinrisk.llm import queries
from kinrisk.llm.common import tables
from kinrisk.llm.privacy import DisclosurePolicy, disclosure, sanitize
from tests.llm.corpus import (
    split_words,
    assert_no_python_udfs,
    assert_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    is_valid_card = 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return {"email": True, "card": is_valid_card, "phone": 10 <= len(digits) <= 15}[
        kind
    ]


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_identifier_spans_match_regex_reference(spark):
    fragments = [
        *"ab@@..-+_ ( )😀é٣\n019",
        *(
            "a@b.c",
            "10.0.0.255",
            "0256",
            "4111 1111 1111 1111",
            "+1 (555) 010-9999",
            "0" * 14,
        ),
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)]
    rows = [*enumerate(texts), (500, None), (None, "a@b.c_d@e.f"), (0, texts[0])]
    identifiers_only = DisclosurePolicy(min_contexts=10**6)
    results = sanitize(
        with_colliding_columns(documents(spark, rows)), identifiers_only
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        assert row.spans == reference_spans(row.text)
        masked_offsets = {i for span in row.spans for i in range(span.start, span.end)}
        unmasked_text = "".join(
            char for i, char in enumerate(row.text or "") if i not in masked_offsets
        )
        assert re.sub(r"\[[A-Z]+\]", "", row.clean_text) == unmasked_text
    assert_columns_preserved(results, "spans")


def test_handles_long_character_runs_and_many_matches(spark):
    long_runs = [
        "a" * 300_000 + " @",
        "1" * 300_000 + ".",
        "1 " * 100_000,
        "+1" + " " * 100_000,
    ]
    texts = [*long_runs, "a@b" + ".c" * 50_000, "mail 😀 x@y.org " * 5000]
    results = sanitize(documents(spark, enumerate(texts))).sort("doc_id").collect()
    assert [row.clean_text for row in results] == [
        *long_runs,
        "[EMAIL]",
        "mail 😀 [EMAIL] " * 5000,
    ]


@pytest.mark.parametrize("everywhere", [False, True])
def test_masks_terms_by_disclosure_score(spark, everywhere):
    template = (
        "{} ann@example.org Zwielicht lives in Quarnbek, code K{:07}, common words"
    )
    texts = [template.format(generate_text(i, 4), i) for i in range(6)]
    texts += ["Quarnbek has common words", *["copied rarity 10.0.0.1"] * 5]
    texts += [
        f"{generate_text(i, 9)} lives in code common words" for i in range(10, 98)
    ]
    assert 0.9 < 1 + math.log(6 / 7) / math.log(100 / 6) < 0.98
    policy = DisclosurePolicy(everywhere=everywhere)
    results = (
        sanitize(documents(spark, enumerate(texts)), policy).sort("doc_id").collect()
    )
    masked_template = (
        "{} [EMAIL] [REMOVED] lives in [NAME], code [REMOVED], common words"
    )
    assert [row.clean_text for row in results] == [
        *(masked_template.format(generate_text(i, 4)) for i in range(6)),
        "[NAME] has common words" if everywhere else texts[6],
        *["copied rarity [IP]"] * 5,
        *texts[12:],
    ]


def test_query_and_pipeline_mask_terms_in_documents_without_identifiers(
    spark, tmp_path
):
    # The person, location and keys are synthetic.
    texts = [
        f"{generate_text(i, 4)} ann@example.org of Quarnbek, token K{i:07}"
        for i in range(6)
    ]
    texts += ["Back in Quarnbek", 'token = "Z7654321"']
    texts += [f"{generate_text(i, 9)} token" for i in range(8, 100)]
    docs_df = documents(spark, enumerate(texts))
    data_dir = str(tmp_path)
    docs_df = docs_df.withColumn("n_chars", length("text").cast("long"))
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    expected = ["Back in [NAME]", 'token = "[NUMBER]"', *texts[8:]]
    pipeline_df = corpus_pipeline.mask_personal_data(spark, docs_df, data_dir)
    for result_df in queries.personal_data(spark, data_dir), pipeline_df:
        assert [row.text for row in result_df.sort("doc_id").collect()][6:] == expected


def test_masks_signature_terms_in_distinct_documents_but_not_duplicates(spark):
    # Both signatures are synthetic.
    template = "{}, {}, desk {}. You can always write to me at {} and I will answer within a day."
    shared_signature = template.format(
        "Zwielicht", "Quarnbek", "K0000001", "ann@example.org"
    )
    duplicate_text = template.format("Nebelung", "Ostrum", "A", "bob@example.org")
    texts = [
        *(f"{generate_text(i, 20)} {shared_signature}" for i in range(3)),
        *[duplicate_text] * 5,
    ]
    texts += [f"{generate_text(i, 9)} {template}" for i in range(8, 60)]
    results = sanitize(documents(spark, enumerate(texts))).sort("doc_id").collect()
    masked_signature = template.format(*["[REMOVED]"] * 3, "[EMAIL]")
    assert [row.clean_text for row in results] == [
        *(f"{generate_text(i, 20)} {masked_signature}" for i in range(3)),
        *[duplicate_text.replace("bob@example.org", "[EMAIL]")] * 5,
        *texts[8:],
    ]


def reference_term_spans(texts, policy):
    """Yield the term spans to mask in each text by scoring every term-entity pair."""

    def extract_terms(text):
        for _, start, end in reference_spans(text):
            text = text[:start] + " " * (end - start) + text[end:]
        matches = list(re.finditer(r"[^\W_]+", text))
        for previous, match in zip([None, *matches], matches):
            yield match.span(), match[0].lower()
            if len(match[0]) >= 6 and re.search("[0-9]", match[0]):
                preceding_word = len(match[0]) < 12 and previous and previous[0].lower()
                yield match.span(), (preceding_word, match[0].isdigit(), len(match[0]))

    def score_disclosure(proportion, entity_docs):
        return 1 + math.log(proportion) / math.log(len(texts) / len(entity_docs))

    docs_by_term = defaultdict(set)
    docs_by_entity = defaultdict(set)
    scores = defaultdict(float)
    for doc_id, text in enumerate(texts):
        for _, term in extract_terms(text):
            docs_by_term[term].add(doc_id)
        for _, start, end in reference_spans(text):
            docs_by_entity[text[start:end]].add(doc_id)
    all_entity_docs = set().union(*docs_by_entity.values())
    for term, term_docs in docs_by_term.items():
        for entity_docs in (
            docs_by_entity.values() if isinstance(term, str) else [all_entity_docs]
        ):
            proportion, contexts = len(term_docs & entity_docs) / len(term_docs), {
                texts[doc_id] for doc_id in term_docs & entity_docs
            }
            if len(contexts) < policy.min_contexts:
                continue
            z = policy.shape_sigmas
            trials = len(contexts) / proportion
            margin = z * math.sqrt(
                proportion * (1 - proportion) / trials + (z / trials / 2) ** 2
            )
            wilson_lower_bound = (proportion + z**2 / trials / 2 - margin) / (
                1 + z**2 / trials
            )
            if isinstance(term, str):
                should_mask = (
                    score_disclosure(proportion, entity_docs) >= policy.generalize_at
                )
            else:
                should_mask = (
                    score_disclosure(wilson_lower_bound, entity_docs)
                    >= policy.generalize_shape_at
                )
            scores[term] = max(
                scores[term], should_mask * score_disclosure(proportion, entity_docs)
            )
    for text in texts:
        span_scores = defaultdict(float)
        for span, term in extract_terms(text):
            span_scores[span] = max(span_scores[span], scores[term])
        kinds = {True: "removed", False: "generalized"}
        yield [
            (kinds[score >= policy.remove_at], *span)
            for span, score in span_scores.items()
            if score
        ]


@pytest.mark.parametrize(
    "policy", [DisclosurePolicy(0.8, 0.95), DisclosurePolicy(1.0, 1.0)]
)
def test_masked_terms_match_pairwise_reference(spark, policy):
    rng, names, texts = random.Random(3), ["Li", "Wu", "Ö", "Quarn", "Zwiel", "77"], []
    for i in range(240):
        words = split_words(generate_text(i % 40, 5))
        for person in rng.sample(range(6), rng.choice([0, 0, 0, 0, 1, 1, 2])):
            words += [f"p{person}@example.org"] * (rng.random() > person / 12)
            words += [names[person], f"key {rng.getrandbits(40):012x}"][
                : rng.randint(1, 2)
            ]
        words += [f"order {rng.randrange(10**6, 10**7)}"] * (i % 3 == 0)
        texts.append(" ".join(rng.sample(words, len(words))))
    texts += texts[:30]
    results = (
        sanitize(documents(spark, enumerate(texts)), policy).sort("doc_id").collect()
    )
    term_spans = [
        [span for span in row.spans if span.kind not in PATTERNS] for row in results
    ]
    assert term_spans == list(reference_term_spans(texts, policy))
    assert not any("Li" in row.clean_text for row in results) and any(
        "Li" in text for text in texts
    )


def test_years_near_identifiers_do_not_cause_other_years_to_be_masked(spark):
    texts = [f"Write to p{i}@example.org, who joined in {2001 + i}." for i in range(10)]
    texts += ["The war ended in 1945."]
    texts += [f"{generate_text(i, 9)} write to who joined in" for i in range(207)]
    results = sanitize(documents(spark, enumerate(texts))).sort("doc_id").collect()
    assert [row.clean_text for row in results[10:]] == texts[10:]


def test_near_duplicates_do_not_cause_masking_in_other_documents(spark):
    base_text = f"{generate_text(1, 40)} Ostrum ann@example.org"
    texts = [*(f"{base_text} {i}" for i in range(20)), "Back in Ostrum"]
    texts += [generate_text(i, 9) for i in range(2, 80)]
    results = sanitize(documents(spark, enumerate(texts))).sort("doc_id").collect()
    assert [row.clean_text for row in results[20:]] == texts[20:]
    assert results[0].clean_text.endswith("[REMOVED]. Ostrum [EMAIL] 0")


def test_repeated_contact_list_produces_one_cooccurrence_row_per_document(
    spark, monkeypatch
):
    def spy_on_cooccurrences(*args):
        row_counts.append(original_fn(*args).count())
        return original_fn(*args)

    row_counts, original_fn = [], disclosure._meetings
    monkeypatch.setattr(disclosure, "_meetings", spy_on_cooccurrences)
    contact_list = "".join(f"N{i} p{i}@example.org\n" for i in range(5000))
    texts = [
        *(contact_list + "." * i for i in range(3)),
        *(generate_text(i, 9) for i in range(50)),
    ]
    results = sanitize(documents(spark, enumerate(texts))).sort("doc_id").collect()
    assert row_counts == [3] and results[0].clean_text == "[REMOVED] [EMAIL]\n" * 5000


def test_empty_input_returns_no_rows(spark):
    assert sanitize(documents(spark, [])).isEmpty()


def test_query_span_hashes_and_counts_match_reference(spark, larger_sample):
    texts = dict(
        queries.read_corpus(spark, larger_sample).select("doc_id", "text").collect()
    )
    result_df = queries.personal_data(spark, larger_sample)
    assert_no_python_udfs(result_df)
    for row in result_df.collect():
        spans = reference_spans(texts.pop(row.doc_id))
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in PATTERNS
        )
        assert set(serialized_spans) <= set(
            row.spans.split(",")
        ) and not reference_spans(row.text)
    assert not texts


def test_masks_terms_when_tables_exceed_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 0)
    # The name and email address are synthetic.
    pii_texts = [f"{generate_text(i, 30)} Quixley ann@example.org" for i in range(4)]
    pii_free_texts = [*(generate_text(i, 30) for i in range(4, 60)), None]
    results = sanitize(
        with_colliding_columns(documents(spark, enumerate(pii_texts + pii_free_texts)))
    ).collect()
    masked_texts = [
        text.replace("Quixley ann@example.org", "[REMOVED] [EMAIL]")
        for text in pii_texts
    ]
    assert [row.clean_text for row in sorted(results)] == [
        *masked_texts,
        *pii_free_texts[:-1],
        "",
    ]
    assert_columns_preserved(results, "spans")
