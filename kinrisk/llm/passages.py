"""Passage-level deduplication by exact matching of consecutive sentences."""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    inline,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from kinrisk.llm.common.batches import iter_texts, to_list_array
from kinrisk.llm.common.columns import named, null_to_empty
from kinrisk.llm.common.tables import left_join_sparse, with_struct_fields
from kinrisk.sources.scratch import materialize

# A sentence ends at a line break, or at terminal punctuation followed by whitespace, optionally
# with a few quotes, brackets or symbols in between. The match includes the trailing whitespace.
SENTENCE_END = re.compile(r"[.!?…。！？\n](?:(?<=[。！？\n])\s*|[^\w\s,;]{0,4}\s+)")

# Whitespace lookup table indexed by code point. Higher code points are clipped to the last entry.
_IS_WHITESPACE = np.array([chr(code).isspace() for code in range(0x3002)])
# Chinese and Japanese have no spaces between words, so each Han or kana character starts a word.
_CJK_CODE_POINTS = np.r_[
    0x3005:0x3008,
    0x3041:0x3097,
    0x30A1:0x30FB,
    0x31F0:0x3200,
    0x3400:0x4DC0,
    0x4E00:0xA000,
    0xF900:0xFB00,
    0xFF66:0xFF9E,
    0x20000:0x40000,
]
_STARTS_WORD = np.isin(np.arange(_CJK_CODE_POINTS[-1] + 2), _CJK_CODE_POINTS)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_SPANS_SCHEMA = (
    "array<struct<hash: bigint, check: int, start: int, end: int, echo: boolean>>"
)
_SPAN_DTYPE = np.dtype(
    [("hash", "i8"), ("check", "i4"), ("start", "i4"), ("end", "i4"), ("echo", "?")]
)
_REMOVAL_RESULT_SCHEMA = (
    "struct<clean_text: string, removed_spans: array<struct<start: int, end: int>>>"
)


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds for treating a span of consecutive sentences as a passage.

    Each Chinese or Japanese character counts as a word.

    Attributes:
        sentences: Target number of sentences per span.
        min_words: Spans are extended to at least this many words, since short ones repeat by chance.
        enough_words: Word count at which a span is complete, even with fewer sentences.
        certain_words: Duplicates of this many words are detected regardless of sentence boundaries.
            If a duplicate contains no complete span, half of its words are hashed instead.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 25
    certain_words: int = 51

    def __post_init__(self) -> None:
        if not (self.sentences >= 1 and 1 <= self.min_words <= self.enough_words):
            raise ValueError("need sentences >= 1 and 1 <= min_words <= enough_words")
        if self.certain_words < 2 * self.enough_words:
            raise ValueError("certain_words must be at least twice enough_words")


class _TokenizedText(NamedTuple):
    """A normalized text with word and sentence offsets. Each offset array has an end sentinel.

    Attributes:
        letters: Lowercased code points with whitespace removed.
        in_letters: Start offset of each word in ``letters``.
        in_text: Start offset of each word in the original text.
        sentences: Index of the first word of each sentence.
    """

    letters: np.ndarray
    in_letters: np.ndarray
    in_text: np.ndarray
    sentences: np.ndarray


def remove_repeated_passages(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove the sentences covered by duplicate spans from each ``text``.

    A sliding window over each document's sentences yields spans, which are hashed to 96 bits,
    ignoring case and whitespace. The first occurrence, by ``doc_id`` and then offset, is kept.
    The join uses only hashes and offsets, and hot spans are pre-aggregated before the shuffle.
    Texts are shuffled only to join with their removal spans, so unaffected texts are rarely shuffled.

    Every exact duplicate of ``rule.certain_words`` words is at least partly removed, even if it
    starts mid-sentence or has no punctuation. A partly covered sentence keeps its other words.

    Adds ``clean_text``, ``removed_spans`` (``start`` and exclusive ``end`` in code points of the
    original, merged and sorted) and ``n_removed_chars``.

    Null text is treated as empty. Texts are never truncated, and those shorter than a span are
    unchanged. Null ids sort last. Rows with the same id are not deduplicated against each other,
    so duplicate rows get identical results. Empty input produces empty output.
    """
    join_keys = {"doc_id": col("doc_id"), "digest": xxhash64("text")}

    @arrow_udf(_SPANS_SCHEMA)
    def hash_spans_udf(texts: pa.Array) -> pa.Array:
        return to_list_array(
            [_hash_spans(text, rule) for text in iter_texts(texts)], _SPAN_DTYPE
        )

    @arrow_udf(_REMOVAL_RESULT_SCHEMA)
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        results = (
            _remove_spans(text, spans.as_py() or [])
            for text, spans in zip(iter_texts(texts), span_lists)
        )
        return pa.array(
            results,
            pa.struct({"clean_text": pa.string(), "removed_spans": span_lists.type}),
            size=len(texts),
        )

    hashed = materialize(
        docs.select(*named(join_keys), hash_spans_udf("text").alias("spans"))
    )
    duplicates = _find_duplicate_spans(hashed.select(*join_keys, inline("spans")))
    removed_spans = sort_array(collect_set(struct("start", "end"))).alias(
        "removed_spans"
    )
    joined = left_join_sparse(
        docs, materialize(duplicates.groupBy(*join_keys).agg(removed_spans)), join_keys
    )
    n_removed = F.length(null_to_empty("text")) - F.length("clean_text")
    cleaned = with_struct_fields(joined, remove_spans_udf("text", "removed_spans"))
    return cleaned.withColumn("n_removed_chars", n_removed.cast("long"))


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    span_counts = spans.groupBy("hash", "check").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    # Joining against a materialized table lets AQE split partitions skewed by hot spans.
    repeated = spans.join(
        materialize(span_counts.filter("n > 1").drop("n")), ["hash", "check"]
    )
    return repeated.filter(col("echo") | ~col("doc_id").eqNullSafe(col("first")))


def _hash_spans(text: str, rule: SpanRule) -> np.ndarray:
    """Return a text's hashed spans in order. ``echo`` flags repeats of its earlier spans."""
    tokens = _tokenize(text)
    sentence_spans = tokens.sentences.take(_minimal_span_ranges(tokens.sentences, rule))
    starts, stops = np.hstack(
        [
            sentence_spans,
            _fallback_minimizer_ranges(tokens, *sentence_spans, rule.certain_words),
        ]
    )
    n = len(tokens.in_text)
    ranges = np.divmod(_sorted_unique(starts * n + stops), n)
    chars = memoryview(tokens.letters)
    char_ranges = zip(*tokens.in_letters.take(ranges).tolist())
    digests = [xxh3_128_digest(chars[start:end]) for start, end in char_ranges]
    spans = np.ones(len(digests), _SPAN_DTYPE)
    spans["hash"], spans["check"] = (
        np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    )
    spans["start"], spans["end"] = tokens.in_text.take(ranges)
    spans["echo"][np.unique(spans["hash"], return_index=True)[1]] = False
    return spans


def _tokenize(text: str) -> _TokenizedText:
    # Only the dotted capital I expands when lowercased. The appended period is the end sentinel.
    code_points = np.frombuffer(
        f"{text.replace('İ', 'i').lower()}.".encode("utf-32-le"), np.uint32
    )
    is_whitespace = _IS_WHITESPACE.take(code_points, mode="clip")
    sentence_bounds = np.array(
        [0, *map(re.Match.end, SENTENCE_END.finditer(text)), len(text)]
    )
    is_word_boundary = np.concatenate([[True], is_whitespace])
    is_word_boundary[sentence_bounds] = True
    if not text.isascii():
        is_word_boundary[:-1] |= _STARTS_WORD.take(code_points, mode="clip")
    positions = np.flatnonzero(~is_whitespace)
    letter_offsets = np.flatnonzero(is_word_boundary.take(positions))
    text_offsets = positions.take(letter_offsets)
    return _TokenizedText(
        code_points.take(positions),
        letter_offsets,
        text_offsets,
        _sorted_unique(text_offsets.searchsorted(sentence_bounds)),
    )


def _minimal_span_ranges(
    sentence_starts: np.ndarray, rule: SpanRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return index ranges for the shortest span starting, and the shortest ending, at each sentence.

    Using both directions covers every sentence of a duplicate, including short ones at either end.
    """

    def search_forward(n_words: int) -> np.ndarray:
        return sentence_starts.searchsorted(sentence_starts + n_words)

    def search_backward(n_words: int) -> np.ndarray:
        return sentence_starts.searchsorted(sentence_starts - n_words, side="right") - 1

    n = len(sentence_starts)
    idx = np.arange(n)
    stops = np.minimum(
        np.maximum(idx + rule.sentences, search_forward(rule.min_words)),
        search_forward(rule.enough_words),
    )
    starts = np.maximum(
        np.minimum(idx - rule.sentences, search_backward(rule.min_words)),
        search_backward(rule.enough_words),
    )
    packed_ranges = np.concatenate(
        [(idx * n + stops)[stops < n], (starts * n + idx)[starts >= 0]]
    )
    return np.divmod(_sorted_unique(packed_ranges), n)


def _fallback_minimizer_ranges(
    tokens: _TokenizedText, span_starts: np.ndarray, span_stops: np.ndarray, width: int
) -> np.ndarray:
    """Return a word range for each window of ``width`` words with no span strictly inside it.

    The range is half a window long and starts at the word with the minimum hash. The choice depends
    only on the window's content, so it is the same for all duplicates and usually for adjacent
    windows. This is the winnowing algorithm of Schleimer, Wilkerson and Aiken (2003).
    """
    n = len(tokens.in_text)
    windows = np.arange(n - width)
    earliest_stop = np.minimum.accumulate(np.append(span_stops, n)[::-1])[::-1]
    uncovered = windows[
        earliest_stop[span_starts.searchsorted(windows, side="right")]
        >= windows + width
    ]
    if not len(uncovered):
        return np.empty((2, 0), np.int64)
    length = width // 2 + 1
    hashes = (
        np.add.reduceat(tokens.letters**2, tokens.in_letters, dtype=np.uint32)
        * _HASH_MULTIPLIER
    )
    rolling_min = hashes.astype(np.int64) * n + np.arange(n)
    rolling_width = 1
    while step := min(rolling_width, width - length + 1 - rolling_width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        rolling_width = rolling_width + step
    starts = rolling_min[uncovered] % n
    return np.array([starts, starts + length])


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _remove_spans(
    text: str, spans: list[dict[str, int]]
) -> tuple[str, list[dict[str, int]]]:
    """Remove the sorted ``spans`` and return the text and merged spans, preserving line breaks."""
    merged: list[dict[str, int]] = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    segments, cursor = [], 0
    for span in merged:
        start, end = span["start"], span["end"]
        if start > 0 and text[start - 1] != "\n" and text[end - 1] == "\n":
            span["end"] = end = end - 1
        segments.append(text[cursor:start])
        cursor = end
    return "".join([*segments, text[cursor:]]), merged
