"""Find and replace text spans. Offsets are in code points, and end offsets are exclusive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_prepend,
    concat,
    greatest,
    length,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from kinrisk.llm.common.columns import accumulate, bind, find_all


def locate(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of each match of ``pattern``.

    Spark does not report match offsets, so they are computed as a cumulative sum of the lengths
    of the matches and the gaps between them.
    """

    def add_offsets(values: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
            )

        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(accumulate(lengths), build_span)

    def locate_matches(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, pattern))
        return bind(gaps, lambda bound_gaps: add_offsets(values, bound_gaps))

    return bind(find_all(text, pattern), locate_matches)


def with_reach(spans: Column) -> Column:
    """Add ``reach``, the maximum end of all preceding spans (or 0), to spans sorted by start."""

    def add_reach(sorted_spans: Column) -> Column:
        def attach_max_ends(max_ends: Column) -> Column:
            return transform(
                sorted_spans, lambda span, i: span.withField("reach", max_ends[i])
            )

        return bind(
            accumulate(array_prepend(sorted_spans["end"], 0), greatest), attach_max_ends
        )

    return bind(spans, add_reach)


def replace(
    text: Column, spans: Column, substitute: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text`` with ``substitute(span)``. Spans must be sorted by start.

    Spans may overlap. A span fully covered by earlier spans produces no replacement.
    """

    def rebuild(chars: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Array indexing is constant time, whereas substring would rescan the text from the start.
            segment = transform(sequence(start, end - 1), lambda i: chars[i])
            return when(start < end, array_join(segment, "")).otherwise("")

        def render_gap_and_span(span: Column) -> Column:
            return concat(slice_text(span["reach"], span["start"]), substitute(span))

        outer_spans = F.filter(
            with_reach(spans), lambda span: span["end"] > span["reach"]
        )
        suffix = slice_text(array_max(spans["end"]), size(chars))
        return concat(
            array_join(transform(outer_spans, render_gap_and_span), ""), suffix
        )

    return when(size(spans) > 0, bind(split(text, ""), rebuild)).otherwise(text)
