"""Tests that each corpus pipeline stage processes the output of the previous stage."""

import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from kinrisk.llm.packing.tokens import DEFAULT_FILE
from kinrisk.llm.queries import read_corpus
from kinrisk.sources.scratch import materialize
from kinrisk.sources.tables import literal_table
from tests.llm.corpus import (
    split_words,
    assert_columns_preserved,
    documents,
    with_colliding_columns,
)


def test_injected_rows_are_handled_by_expected_stage(spark, sample):
    corpus_df = read_corpus(spark, sample)
    base_text = max(
        (row.text for row in corpus_df.collect()),
        key=lambda text: len(set(split_words(text))),
    )
    reversed_text = " ".join(reversed(split_words(base_text)))
    # Synthetic rows: three with no recognized language, an exact duplicate, a near duplicate,
    # and one with a fake email address.
    texts = [
        None,
        "12 34",
        "Это другой язык.",
        base_text,
        f"{base_text} more",
        f"{reversed_text} a@b.org",
    ]
    injected_rows = [
        (9000 + i, text, None, "src0", None) for i, text in enumerate(texts)
    ]
    docs_df = with_colliding_columns(
        corpus_df.union(
            literal_table(spark, injected_rows * 2, corpus_df.schema.toDDL())
        )
    )

    expected_dtypes, outputs = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize(stage(spark, docs_df, sample))
        outputs[name] = docs_df.collect()

    def count_doc_ids(stage_name):
        return Counter(row.doc_id for row in outputs[stage_name])

    assert set(count_doc_ids("language_id")) == {
        row.doc_id for row in corpus_df.collect()
    } | {9003, 9004, 9005}
    assert [
        doc_id for doc_id in count_doc_ids("near_dedup").elements() if doc_id >= 9000
    ] == [9005]
    assert count_doc_ids("pii") == count_doc_ids("near_dedup")
    (masked_row,) = (row for row in outputs["pii"] if row.doc_id == 9005)
    assert (masked_row.text, masked_row.n_chars) == (
        f"{reversed_text} [EMAIL]",
        len(reversed_text) + 8,
    )
    pii_free_rows = {
        row
        for row in outputs["near_dedup"]
        if not any(c.isdigit() or c == "@" for c in row.text)
    }
    assert pii_free_rows <= set(outputs["pii"]) >= set(outputs["mixing"])
    n_words_before, n_words_after = (
        sum(len(split_words(row.text)) for row in outputs[name])
        for name in ("pii", "mixing")
    )
    assert 1.4 < n_words_after / n_words_before < 1.6
    assert Counter(
        row.doc_id for row in outputs["packing"] if row.piece == 0
    ) == count_doc_ids("mixing")
    assert_columns_preserved(outputs["mixing"])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, sample, name, stage):
    english_rows = read_corpus(spark, sample).filter("lang = 'en'").collect()
    pii_free_texts = {
        row.text
        for row in english_rows
        if not any(c.isdigit() or c == "@" for c in row.text)
    }
    *_, text_a, text_b, text_c = sorted(
        pii_free_texts, key=lambda text: (len(set(split_words(text))), text)
    )[::5]
    # The email address is synthetic.
    long_text, masked_text = (
        f"{text_a}\n" * 60 + suffix for suffix in ("a@b.org", "[EMAIL]")
    )
    rows = [
        (1, None, "s"),
        (2, "", "s"),
        (3, long_text, "s"),
        (4, text_b, "s"),
        (5, text_b, None),
    ]
    rows += [(6, text_c, "s")] * 2
    docs_df = with_colliding_columns(documents(spark, rows, ", source string"))
    result_df = stage(spark, docs_df, sample)
    results = result_df.collect()
    row_counts = Counter(row[:3] for row in results)

    if name == "packing":
        copies = {(row.doc_id, row.copy_id) for row in results}
        assert sorted(doc_id for doc_id, _ in copies) == [1, 2, 3, 4, 5, 6, 6]
        assert {row.length for row in results if row.doc_id < 3} == {1}
        return
    assert result_df.dtypes == docs_df.dtypes
    assert_columns_preserved(results)
    if name == "mixing":
        assert row_counts.keys() == set(rows) and all(
            row_counts[row] <= 2 * rows.count(row) for row in rows
        )
        return
    expected = {
        "language_id": rows[2:],
        "near_dedup": [*rows[:4], rows[5]],
        "pii": [*rows[:2], (3, masked_text, "s"), *rows[3:]],
    }
    assert row_counts == Counter(expected[name])


def test_pipeline_handles_empty_corpus_and_reruns_only_changed_stage(
    spark, sample, tmp_path, monkeypatch
):
    read_corpus(spark, sample).filter(lit(False)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for _ in range(2):
        assert corpus_pipeline.run(
            spark, str(tmp_path), str(tmp_path / "out")
        ).isEmpty()
    assert len(list(tmp_path.glob("out/*/*/_SUCCESS"))) == len(corpus_pipeline.STAGES)

    (tmp_path / DEFAULT_FILE).symlink_to(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    run_counts = Counter(path.parts[-3] for path in tmp_path.glob("out/*/*/_SUCCESS"))
    assert [name for name, count in run_counts.items() if count > 1] == ["packing"]
