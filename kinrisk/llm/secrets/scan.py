"""Two-pass secret scanning: collect corpus statistics, then detect and mask secrets."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, inline, lit, posexplode
from pyspark.sql.pandas.types import from_arrow_type

from kinrisk.llm.common.batches import iter_texts, to_list_array
from kinrisk.llm.common.tables import with_struct_fields
from kinrisk.llm.secrets import discovery, patterns
from kinrisk.llm.secrets.battery import ENCODINGS
from kinrisk.llm.secrets.discovery import (
    LENGTH_BANDS,
    GRID_SHAPE,
    DiscoveryPolicy,
    grade_tokens,
)
from kinrisk.sources.scratch import materialize, scratch_scope

SECRET_KINDS = (*patterns.KNOWN_FORMS, "random")
MASK = "[SECRET]"

_TEXT_BATCH_SIZE = 1024
_DECOY_BATCH_SIZE = 5000
_CANDIDATE_DTYPE = np.dtype([("token", np.int64), ("cell", np.int64)])
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "encoding": pa.string(),
        "q_value": pa.float64(),
    }
)
_FINDINGS_TYPE = pa.struct({"spans": pa.list_(_SPAN_TYPE), "clean_text": pa.string()})


class _Span(NamedTuple):
    kind: str
    start: int
    end: int
    encoding: str | None = None
    q_value: float | None = None


def scan_secrets(
    docs: DataFrame, policy: DiscoveryPolicy = DiscoveryPolicy()
) -> DataFrame:
    """Detect known secret formats and random-looking tokens in the ``text`` column.

    The randomness threshold depends on all candidate tokens in ``docs``. Computing it shuffles
    only candidate hashes and collects only per-grade counts to the driver.

    Adds two columns:

    - ``spans``: ``kind``, ``start`` and exclusive ``end`` in code points, sorted by start and then
      in :data:`SECRET_KINDS` order. Spans of different kinds may overlap. Spans of kind ``random``
      also have an ``encoding`` and a ``q_value``.
    - ``clean_text``: the text with each range covered by spans replaced by ``[SECRET]``.

    Null text is treated as empty and has no spans. Texts and tokens are never truncated. Ids are
    not used, so they may be null. Candidate tokens are deduplicated, so duplicate rows get the
    same results and do not affect other rows. Tokens with the same grade get the same decision.
    Empty input returns an empty result.
    """
    with scratch_scope():
        schema = (
            "letters array<long>, candidates array<struct<token: long, cell: long>>"
        )
        batch_stats = materialize(
            docs.select("text").mapInArrow(_scan_candidates, schema)
        )
        tokens = batch_stats.select(inline("candidates")).distinct()
        candidate_counts = _to_dense_array(tokens.groupBy("cell").count(), GRID_SHAPE)
        letter_counts = _to_dense_array(
            _sum_by_position(batch_stats, "letters"), (len(ascii_lowercase),)
        )
    q_values = _estimate_q_values(
        docs.sparkSession,
        candidate_counts,
        discovery.smoothed_letter_frequencies(letter_counts),
        policy,
    )
    scanned = with_struct_fields(
        docs, _build_findings_column(q_values, policy.false_discovery_rate)
    )
    return scanned.withColumn("clean_text", coalesce("clean_text", "text", lit("")))


def _iter_text_batches(column: pa.Array) -> Iterator[list[str]]:
    texts = iter_texts(column)
    while batch := list(islice(texts, _TEXT_BATCH_SIZE)):
        yield batch


def _scan_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the graded candidates and the non-token letter counts for each batch of texts."""

    def count_letters(texts: list[str]) -> np.ndarray:
        byte_arrays = (np.frombuffer(text.encode().lower(), np.uint8) for text in texts)
        counts = sum(
            np.bincount(text_bytes, minlength=256) for text_bytes in byte_arrays
        )
        return counts[list(ascii_lowercase.encode())]

    for batch in batches:
        for texts in _iter_text_batches(batch["text"]):
            tokens = [token for text in texts for token in patterns.find_tokens(text)]
            letter_counts = count_letters(texts) - count_letters(
                ["".join(token.group() for token in tokens)]
            )
            candidates = list({match.group() for match in patterns.candidates(tokens)})
            hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, map(str.encode, candidates)), "u8"
            )
            graded = np.rec.fromarrays(
                [hashes.view(np.int64), grade_tokens(candidates)],
                dtype=_CANDIDATE_DTYPE,
            )
            columns = [
                to_list_array([letter_counts], np.int64),
                to_list_array([graded], _CANDIDATE_DTYPE),
            ]
            yield pa.record_batch(columns, ["letters", "candidates"])


def _estimate_q_values(
    spark: SparkSession,
    candidate_counts: np.ndarray,
    letter_freqs: np.ndarray,
    policy: DiscoveryPolicy,
) -> np.ndarray:
    """Estimate each cell's q-value, doubling a stratum's decoy sample until it is large enough."""
    decoy_counts = np.zeros_like(candidate_counts)
    decoy_batches = range(math.ceil(policy.n_decoys / _DECOY_BATCH_SIZE))
    while len(
        strata := np.argwhere(
            discovery.needs_more_decoys(candidate_counts, decoy_counts, policy)
        )
    ):
        decoy_counts += _score_decoys(
            spark, strata, decoy_batches, letter_freqs, policy
        )
        decoy_batches = range(decoy_batches.stop, 2 * decoy_batches.stop)
    return discovery.adjust_q_values_across_strata(
        candidate_counts, discovery.q_values(candidate_counts, decoy_counts)
    ).ravel()


def _score_decoys(
    spark: SparkSession,
    strata: np.ndarray,
    decoy_batches: range,
    letter_freqs: np.ndarray,
    policy: DiscoveryPolicy,
) -> np.ndarray:
    """Generate decoys and count them per cell. Seeding by batch id makes batches reproducible."""
    n_batches = len(decoy_batches)
    batch_size = min(policy.n_decoys, _DECOY_BATCH_SIZE)

    def sample_decoy_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row_id in (
            row_id for batch in batches for row_id in batch["id"].to_pylist()
        ):
            (encoding, band), batch_id = (
                strata[row_id // n_batches],
                decoy_batches[row_id % n_batches],
            )
            rng = np.random.default_rng([policy.seed, encoding, band, batch_id])
            decoys = discovery.make_decoys(
                ENCODINGS[encoding], LENGTH_BANDS[band], batch_size, letter_freqs, rng
            )
            cells, counts = np.unique(grade_tokens(decoys), return_counts=True)
            matches_encoding = np.unravel_index(cells, GRID_SHAPE)[0] == encoding
            yield pa.record_batch(
                {"cell": cells[matches_encoding], "n": counts[matches_encoding]}
            )

    decoy_batches = spark.range(len(strata) * n_batches).mapInArrow(
        sample_decoy_counts, "cell long, n long"
    )
    return _to_dense_array(decoy_batches.groupBy("cell").sum("n"), GRID_SHAPE)


def _sum_by_position(df: DataFrame, array_col: str) -> DataFrame:
    return df.select(posexplode(array_col)).groupBy("pos").sum("col")


def _to_dense_array(counts: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    grid = np.zeros(shape, np.int64)
    for cell, count in counts.collect():
        grid.flat[cell] = count
    return grid


def _build_findings_column(q_values: np.ndarray, fdr: float) -> Column:
    """Build a struct column of each text's spans and masked text (null if there are no spans)."""

    def scan_batch(texts: list[str]) -> Iterator[tuple[list[_Span], str | None]]:
        tokens_per_text = [patterns.find_tokens(text) for text in texts]
        candidates = list(
            {
                match.group()
                for tokens in tokens_per_text
                for match in patterns.candidates(tokens)
            }
        )
        cells = grade_tokens(candidates)
        scored = zip(
            candidates,
            np.unravel_index(cells, GRID_SHAPE)[0],
            q_values[cells],
            strict=True,
        )
        flagged = {
            token: (ENCODINGS[encoding], q) for token, encoding, q in scored if q <= fdr
        }
        for text, tokens in zip(texts, tokens_per_text, strict=True):
            spans = [_Span(*span) for span in patterns.find_known_secrets(text, tokens)]
            last_end = 0
            for match in patterns.candidates(tokens):
                if match.start() >= last_end and match.group() in flagged:
                    spans.append(
                        _Span("random", *match.span(), *flagged[match.group()])
                    )
                    last_end = match.end()
            spans.sort(key=lambda span: (span.start, SECRET_KINDS.index(span.kind)))
            yield spans, _mask_spans(text, spans) if spans else None

    @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def find_secrets(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row for batch in _iter_text_batches(texts) for row in scan_batch(batch)],
            _FINDINGS_TYPE,
        )

    return find_secrets("text")


def _mask_spans(text: str, spans: list[_Span]) -> str:
    parts, last_end = [], 0
    for span in spans:
        if span.start >= last_end:
            parts += [text[last_end : span.start], MASK]
        last_end = max(last_end, span.end)
    return "".join([*parts, text[last_end:]])
