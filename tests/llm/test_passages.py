"""Tests for passage deduplication against a brute-force search over sentence spans."""

import random
from collections import Counter
from itertools import combinations

import pytest

from kinrisk.llm import queries
from kinrisk.llm.passages import SpanRule, remove_repeated_passages
from tests.llm.corpus import (
    split_words,
    assert_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)


def reference_passage_dedup(corpus):
    """Yield each document without previously seen sentence spans that meet the length threshold."""
    seen = set()
    for sentences in corpus:
        dropped_indices = set()
        for start, stop in combinations(range(len(sentences) + 1), 2):
            span = tuple(sentences[start:stop])
            n_words = sum(len(split_words(sentence)) for sentence in span)
            if span in seen and (len(span) >= 3 and n_words >= 20 or n_words >= 25):
                dropped_indices.update(range(start, stop))
            seen.add(span)
        yield "".join(
            sentence for i, sentence in enumerate(sentences) if i not in dropped_indices
        )


def test_deduplication_matches_brute_force_reference(spark):
    rng = random.Random(0)
    sentence_pool = [
        generate_text(n, n).replace(".", "") + ". " for n in (1, 2, 3, 6, 9, 12, 19, 26)
    ]
    corpus = [rng.choices(sentence_pool, k=rng.randrange(25)) for _ in range(80)]
    docs_df = documents(spark, enumerate(map("".join, corpus)))
    results = remove_repeated_passages(docs_df).sort("doc_id").collect()
    assert [row.clean_text for row in results] == list(reference_passage_dedup(corpus))
    for row in results:
        removed_offsets = {
            i for span in row.removed_spans for i in range(span.start, span.end)
        }
        assert (
            "".join(char for i, char in enumerate(row.text) if i not in removed_offsets)
            == row.clean_text
        )
        assert len(removed_offsets) == row.n_removed_chars


def test_removes_long_duplicates_regardless_of_sentence_boundaries(spark):
    rng, rows, passages = random.Random(1), [], {}

    def generate_words(prefix, n_words, mean_sentence_length):
        return [
            f"{prefix}w{i}" + "." * (rng.random() < 1 / mean_sentence_length)
            for i in range(n_words)
        ]

    for case in range(300):
        mean_sentence_length = rng.choice([4, 12, 30, 10**9])
        passage = generate_words(
            f"p{case}", rng.choice([51, 51, 60, 400]), mean_sentence_length
        )
        for doc_id in (2 * case, 2 * case + 1):
            before, after = (
                generate_words(f"{x}{doc_id}", rng.randrange(70), 20) for x in "ab"
            )
            rows.append((doc_id, " ".join(before + passage + after)))
            passages[doc_id] = passage
    for row in remove_repeated_passages(documents(spark, rows)).collect():
        passage, removed_words = passages[row.doc_id], set(split_words(row.text)) - set(
            split_words(row.clean_text)
        )
        if row.doc_id % 2:
            assert set(passage[50:-50]) <= removed_words <= set(passage)
            assert all(
                removed_words & set(passage[i : i + 51])
                for i in range(len(passage) - 50)
            )
        else:
            assert row.clean_text == row.text


def test_removal_offsets_are_correct_for_unicode_text(spark):
    passage = generate_text(3, 56)
    cjk_passage = "".join(f"{chr(0x4E00 + i) * 3}。" for i in range(30))
    expected = [
        (1, f"{passage} {cjk_passage}", f"{passage} {cjk_passage}"),
        (2, f"İİİ İstanbul. {passage} Son.", "İİİ İstanbul. Son."),
        (
            3,
            "Début.\xa0" + passage.replace(" ", "\u3000") + "\u2003Fin.",
            "Début.\xa0Fin.",
        ),
        (4, f"前。{cjk_passage}後。", "前。後。"),
    ]
    result_df = remove_repeated_passages(
        documents(spark, [row[:2] for row in expected])
    )
    assert (
        sorted(result_df.select("doc_id", "text", "clean_text").collect()) == expected
    )


def test_deduplicates_cjk_passages_without_whitespace(spark):
    def make_cjk_passage(first_codepoint, n_sentences, sentence_length):
        starts = range(
            first_codepoint,
            first_codepoint + n_sentences * sentence_length,
            sentence_length,
        )
        return "".join(
            "".join(map(chr, range(start, start + sentence_length))) + "。"
            for start in starts
        )

    # Synthetic sentences of consecutive Han, hiragana, katakana and rare Han code points.
    passages = [
        make_cjk_passage(*args)
        for args in [(0x4E00, 3, 9), (0x3041, 4, 12), (0x30A1, 5, 7)]
    ]
    passages.append(make_cjk_passage(0x20000, 3, 30))
    expected = [("是。不。也许。好。",) * 2] * 2
    for passage in passages:
        expected += [
            (passage, passage),
            (f"前。{passage}後。", "前。後。"),
            (passage, ""),
        ]
    docs_df = documents(spark, enumerate(text for text, _ in expected))
    result_df = remove_repeated_passages(docs_df).sort("doc_id")
    assert result_df.select("text", "clean_text").collect() == expected


def test_span_rule_rejects_inconsistent_word_thresholds():
    with pytest.raises(ValueError, match="certain_words"):
        SpanRule(enough_words=30)


def test_handles_edge_case_rows(spark):
    passage = generate_text(1, 56)
    long_text = generate_text(2, 40_000)
    expected = [
        (1, f"😀 Own start. {passage}", f"😀 Own start. {passage}"),
        (1, f"😀 Own start. {passage}", f"😀 Own start. {passage}"),
        (2, f"😀 Before. {passage.upper()}\nAfter.", "😀 Before. \nAfter."),
        (3, f"Above\n{passage.replace(' ', '  ')}\nBelow", "Above\nBelow"),
        (None, passage, ""),
        (4, f"{long_text} {long_text}", f"{long_text} "),
        (5, None, ""),
        (6, "\n \n", "\n \n"),
        (7, "Yes. No. Maybe. So.", "Yes. No. Maybe. So."),
        (8, "Yes. No. Maybe. So.", "Yes. No. Maybe. So."),
    ]
    docs_df = with_colliding_columns(documents(spark, [row[:2] for row in expected]))
    results = remove_repeated_passages(docs_df).collect()
    assert Counter(
        (row.doc_id, row.text, row.clean_text) for row in results
    ) == Counter(expected)
    assert_columns_preserved(results)
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_query_deduplicates_long_lines_in_sample(spark, larger_sample):
    def get_max_long_line_frequency(df):
        lines = (line.strip() for row in df.collect() for line in row.text.split("\n"))
        return max(
            Counter(line for line in lines if len(split_words(line)) > 50).values()
        )

    assert get_max_long_line_frequency(queries.read_corpus(spark, larger_sample)) > 1
    assert (
        get_max_long_line_frequency(queries.deduplicated_passages(spark, larger_sample))
        == 1
    )
