"""Sanitize a corpus by masking identifiers, then the terms that disclose them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    get,
    greatest,
    lit,
    lower,
    map_from_entries,
    pmod,
    repeat,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from kinrisk.llm.common.columns import bind, null_to_empty
from kinrisk.llm.common.tables import (
    left_join_lookup,
    left_join_sparse,
    is_broadcastable,
    inner_join_sparse,
    unique_column_name,
    with_struct_fields,
)
from kinrisk.llm.privacy.disclosure import (
    TERM_PATTERN,
    DisclosurePolicy,
    distinct_terms,
    find_disclosive_terms,
    code_shape,
)
from kinrisk.llm.privacy.identifiers import IDENTIFIER_RULES, find_identifiers
from kinrisk.llm.privacy.spans import locate, replace
from kinrisk.sources.scratch import materialize, scratch_scope

SPAN_KINDS = (*IDENTIFIER_RULES, "generalized", "removed")
_NUM_TERM_BUCKETS = 128


def sanitize(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Mask the identifiers in every ``text``, and the terms from which they could be inferred.

    A surname or street that mostly co-occurs with one email address can re-identify that person
    after the address is masked. Such terms are detected from co-occurrence across ``docs`` and,
    by default, masked everywhere, including in documents without an identifier.

    Adds two columns:

    - ``spans``: ``kind``, ``start`` and ``end`` of each masked span, sorted by start and then in
      :data:`SPAN_KINDS` order. Identifiers of different kinds may overlap.
    - ``clean_text``: the text with ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]`` for
      identifiers, ``[NAME]``, ``[NUMBER]`` or ``[WORD]`` for generalized terms, and ``[REMOVED]``.

    Null text is treated as empty and has no spans. Texts are never truncated. Ids are unused and
    may be null; duplicate rows count as separate documents and get identical results. Disclosure
    thresholds are inclusive. Empty input produces empty output.
    """
    text = null_to_empty("text")
    with scratch_scope() as keep:
        corpus = materialize(
            _extract_entities_and_terms(docs.select(text.alias("text")))
        )
        disclosive_terms = materialize(find_disclosive_terms(corpus, policy))
        target_docs = (
            corpus if policy.everywhere else corpus.filter(size("entities") > 0)
        )
        risk_maps = keep(_build_risk_maps(target_docs, disclosive_terms, policy))

    risk_col = unique_column_name(docs, "risks")
    risk_maps = risk_maps.withColumnRenamed("risks", risk_col)
    join_keys = {"digest": _digest(text)}
    if is_broadcastable(risk_maps):
        joined = left_join_lookup(docs, broadcast(risk_maps), join_keys)
    else:
        joined = left_join_sparse(docs, risk_maps, join_keys)

    def mask_spans(spans: Column) -> Column:
        return struct(
            spans.alias("spans"),
            replace(text, spans, _mask_placeholder).alias("clean_text"),
        )

    result = with_struct_fields(
        joined, bind(_find_sensitive_spans(text, col(risk_col)), mask_spans)
    ).drop(risk_col)
    return result.withColumn("spans", transform("spans", _public_fields))


def _digest(text: Column) -> Column:
    return xxhash64(text).alias("digest")


def _extract_entities_and_terms(texts: DataFrame) -> DataFrame:
    """Extract the entities and the non-identifier terms from each text."""
    text, mentions = col("text"), col("found")
    terms = distinct_terms(
        _blank_out_identifiers(text, transform(mentions, _identifier_span))
    )
    # The explode generator stops Spark from re-evaluating the search at every reference.
    with_mentions = texts.select(
        text, explode(array(find_identifiers(text))).alias("found")
    )
    entities = array_distinct(mentions["entity"])
    return with_mentions.select(
        _digest(text), entities.alias("entities"), terms.alias("terms")
    )


def _blank_out_identifiers(text: Column, identifiers: Column) -> Column:
    """Replace each identifier character with a space, preserving offsets."""

    def build_padding(span: Column) -> Column:
        return repeat(lit(" "), span["end"] - greatest(span["start"], span["reach"]))

    return replace(text, sort_array(identifiers), build_padding)


def _build_risk_maps(
    docs: DataFrame, disclosive_terms: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Map each distinct text's disclosive terms to masking actions, by :func:`_term_bucket`."""
    terms = docs.select("digest", explode("terms").alias("term"))
    matched = inner_join_sparse(terms, disclosive_terms, "term")
    kind = when(col("disclosure") >= policy.remove_at, "removed").otherwise(
        "generalized"
    )
    buckets = matched.groupBy("digest", _term_bucket(col("term")).alias("shelf")).agg(
        map_from_entries(collect_set(struct("term", kind))).alias("kinds")
    )
    risk_map = map_from_entries(collect_list(struct("shelf", "kinds")))
    return buckets.groupBy("digest").agg(risk_map.alias("risks"))


def _term_bucket(term: Column) -> Column:
    """Return a term's hash bucket. Spark map lookups are linear, so buckets keep each map small."""
    return pmod(F.hash(term), _NUM_TERM_BUCKETS)


def _find_sensitive_spans(text: Column, risk_map: Column) -> Column:
    def lookup_action(key: Column) -> Column:
        return try_element_at(try_element_at(risk_map, _term_bucket(key)), key)

    def find_disclosive_spans(matches: Column) -> Column:
        def build_term_span(match: Column, i: Column) -> Column:
            term = match["value"]
            previous_term = get(matches, i - 1)["value"]
            lookup_keys = array(lower(term), code_shape(term, previous_term))
            # The stricter action ("removed") sorts last, so array_max selects it.
            return _build_span(
                match, array_max(transform(lookup_keys, lookup_action)), term
            )

        return F.filter(
            transform(matches, build_term_span), lambda span: span["kind"].isNotNull()
        )

    def add_term_spans(identifiers: Column) -> Column:
        remaining_text = when(
            risk_map.isNotNull(), _blank_out_identifiers(text, identifiers)
        ).otherwise("")
        term_spans = bind(
            bind(remaining_text, lambda bound_text: locate(bound_text, TERM_PATTERN)),
            find_disclosive_spans,
        )
        return sort_array(concat(identifiers, term_spans))

    return bind(transform(find_identifiers(text), _identifier_span), add_term_spans)


def _identifier_span(mention: Column) -> Column:
    return _build_span(mention, mention["kind"], lit(""))


def _build_span(match: Column, kind: Column, term: Column) -> Column:
    return struct(
        match["start"].alias("start"),
        array_position(lit(list(SPAN_KINDS)), kind).alias("rank"),
        match["end"].alias("end"),
        kind.alias("kind"),
        term.alias("term"),
    )


def _mask_placeholder(span: Column) -> Column:
    label = (
        when(span["kind"] != "generalized", upper(span["kind"]))
        .when(span["term"].rlike(r"\p{N}"), "NUMBER")
        .when(span["term"].rlike(r"^\p{Lu}"), "NAME")
        .otherwise("WORD")
    )
    return concat(lit("["), label, lit("]"))


def _public_fields(span: Column) -> Column:
    return struct(*(span[name].alias(name) for name in ("kind", "start", "end")))
