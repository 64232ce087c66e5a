"""Tests for line-level quality rules and document-level metrics."""

import random
import re
import textwrap
from collections import Counter

from pyspark.sql.functions import col

from kinrisk.llm import queries
from kinrisk.llm.quality import QualityRules, first_failed_rule, clean_lines
from tests.llm.corpus import (
    split_words,
    assert_no_python_udfs,
    assert_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.plans import get_physical_plan

# Synthetic lines, some deliberately low quality, mapped to the first rule they fail (or None).
LINE_CASES = {
    "An ordinary sentence.": None,
    'He asked: "Why not?"\r': None,
    " \t": None,
    "It costs $5 & is 10% off this week, which is a good deal.": None,
    generate_text(1, 60) + " and then it is cut": None,
    "Home | News | Sport | Contact.": "navigation",
    "buy### now$$$ cheap***.": "symbols",
    "This site uses cookies.": "boilerplate",
    "Diese Website verwendet Cookies.": "boilerplate",
    "Lisez nos conditions d’utilisation.": "boilerplate",
    "Todos los derechos reservados.": "boilerplate",
    "They sell house cookies.": None,
    "यह एक वाक्य है।": None,
    "Il a dit : « Non ! »": None,
    "A heading without an end": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
}


def reference_metrics(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j for i, gram in enumerate(trigrams) if counts[gram] > 1 for j in range(3)
    }
    lines = [line for line in text.split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 2 * len(repeated) > len(words),
    }


def reference_line_filter(text):
    """Return the lines of ASCII text that pass the line rules, evaluated in reverse order."""
    valid_lines = []
    next_line = ""
    next_is_terminated = False
    for line in reversed(text.split("\n")):

        def is_dense(pattern, chars_per_match):
            return len(re.findall(pattern, line)) * chars_per_match >= len(line)

        is_short = len(line) <= 200
        next_word = next_line.split(" ")[0]
        is_wrapped = 30 <= len(line) <= 200 and len(f"{line} {next_word}") > len(
            next_line
        )
        is_terminated = bool(
            re.search(r"[.!?]\s*$" if is_short else r"[.!?](\s|$)", line)
        )
        is_terminated |= is_wrapped and next_is_terminated
        is_noise = (
            is_dense(r"\s[|>]\s", 40)
            or is_dense("[#*$%&|<>]", 10)
            or is_dense("[!?]{2,}", 25)
        )
        if (
            not split_words(line)
            or is_terminated
            and not (is_noise or is_short and "click here" in line)
        ):
            valid_lines.insert(0, line)
        next_line = line
        next_is_terminated = is_terminated
    return valid_lines


def test_clean_text_and_kept_flag_match_reference(spark):
    def random_line():
        words = split_words(
            generate_text(rng.random(), rng.choice([2, 7, 9, 11, 50])).replace(".", "")
        )
        words += rng.choices(
            ["|", "###", "click here", "no!!", "end."], k=rng.randrange(3)
        )
        return " ".join(rng.sample(words, len(words))) + rng.choice(
            ["", ".", ".", ".\n"]
        )

    rng = random.Random(1)
    texts = [
        "\n".join(random_line() for _ in range(rng.randint(1, 12))) for _ in range(300)
    ]
    actual = clean_lines(documents(spark, enumerate(texts))).collect()
    for row in actual:
        valid_lines = reference_line_filter(row.text)
        n_chars = len(row.text.replace("\n", ""))
        within_loss_limit = 100 * (n_chars - sum(map(len, valid_lines))) <= 40 * n_chars
        assert row.clean_text == "\n".join(valid_lines)
        assert row.kept == (
            within_loss_limit and not reference_metrics(row.text)["base_failed"]
        )
    assert {row.kept for row in actual} == {True, False}


def test_wrapped_prose_is_preserved_and_loss_threshold_is_inclusive(spark):
    paragraphs = [generate_text(n, 90) for n in range(3)]
    wrapped = [
        "\n\n".join(textwrap.fill(text, n) for text in paragraphs) for n in (40, 72)
    ]
    actual = clean_lines(documents(spark, enumerate(wrapped))).sort("doc_id").collect()
    assert [(row.clean_text, row.kept) for row in actual] == [
        (text, True) for text in wrapped
    ]
    boundary_df = documents(spark, enumerate(["Menu\nIt is.", "Menus\nIt is."]))
    results = (
        clean_lines(boundary_df, QualityRules(min_words=1)).sort("doc_id").collect()
    )
    assert [(row.lost_share == 0.4, row.kept) for row in results] == [
        (True, True),
        (False, False),
    ]


def test_first_failed_rule_returns_expected_rule(spark):
    actual = (
        documents(spark, enumerate(LINE_CASES))
        .select("text", first_failed_rule(col("text")))
        .collect()
    )
    assert dict(actual) == LINE_CASES


def test_metrics_match_reference_on_edge_cases(spark):
    rng, fragments = random.Random(0), [
        "a",
        "b",
        "é😀",
        "#",
        " ",
        " ",
        "\n",
        "\x0b",
        "\xa0",
        "\r",
    ]
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(0, 400, 7)]
    texts += [
        None,
        "a a a",
        "a a a a",
        generate_text(2, 30_000) * 2,
        generate_text(3, 50),
        generate_text(3, 49),
    ]
    rows = [*enumerate(texts), (None, "no id"), (1, texts[1])]
    actual = clean_lines(with_colliding_columns(documents(spark, rows))).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert all(
        reference_metrics(row.text or "").items() <= row.asDict().items()
        for row in actual
    )
    assert not any(row.kept for row in actual if row.base_failed)
    assert_columns_preserved(actual, "kept")


def test_removes_failing_lines_and_rejects_documents_only_above_loss_threshold(spark):
    body = f"{generate_text(4, 40)}\n\n{generate_text(5, 40)}"
    menu = " | ".join(split_words(generate_text(6, 80)))
    docs_df = documents(
        spark, enumerate([body, f"Home | News\n{body}", f"{body}\n{menu}"])
    )
    result_df = (
        clean_lines(docs_df)
        .sort("doc_id")
        .select("clean_text", "n_removed_lines", "kept")
    )
    assert result_df.collect() == [(body, 0, True), (body, 1, True), (body, 1, False)]
    assert clean_lines(documents(spark, [])).isEmpty()


def test_document_quality_matches_labels_without_udfs_or_shuffles(spark, larger_sample):
    result_df = queries.document_quality(spark, larger_sample)
    assert_no_python_udfs(result_df)
    assert "Exchange" not in get_physical_plan(result_df)
    labelled = result_df.join(
        queries.read_corpus(spark, larger_sample, "labels"), "doc_id"
    ).collect()
    assert all(row.kept == bool(row.quality) for row in labelled if row.n_words >= 50)
