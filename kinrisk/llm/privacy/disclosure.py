"""Score each term in a corpus by its risk of disclosing a protected entity.

This follows the C-sanitization model of Sánchez and Batet (2016). The information content of
entity ``e`` is ``-log p(e)``. Observing term ``t`` reveals ``log(p(e | t) / p(e))`` of that,
their pointwise mutual information. The ratio is the term's *disclosure* risk: 0 for a term that is
independent of the entity, 1 for a term that occurs only with it.

A code, such as an account number, rarely occurs twice, so its own counts are too sparse to use.
It is therefore also scored by its *shape*: its length, whether it has letters, and for a short code
the preceding word. Shapes are scored against the presence of any identifier.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    array_union,
    bit_xor,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    inline,
    length,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from kinrisk.llm.common.columns import bind, find_all
from kinrisk.llm.common.tables import materialize_lookup_table
from kinrisk.sources.scratch import materialize

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Shorter numbers, such as years or prices, have too few distinct values to identify anyone.
MIN_CODE_LENGTH = 6
# The shape of a code at least this long does not depend on the preceding word.
LONG_CODE_LENGTH = 12

_SHAPE_MARKER = "#"
_BLOCK_SIZE = 512
_MIN_HASHES = 32
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds for masking terms by disclosure risk.

    Attributes:
        generalize_at: Minimum risk at which a term is replaced by its category.
        remove_at: Minimum risk at which a term is removed without revealing its category.
        generalize_shape_at: Minimum risk at which all codes of a shape are generalized.
        shape_sigmas: Margin, in standard errors, by which a shape must clear its threshold, since
            it also masks codes that never co-occur with an identifier.
        min_contexts: Minimum number of distinct texts in which a term and entity must co-occur.
            A word seen only in one document and its exact duplicates may just be rare by chance.
        copy_similarity: Mean pairwise Jaccard similarity above which an entity's texts are
            near-duplicates. These count as evidence only for terms that occur nowhere else.
        everywhere: Whether to also sanitize documents that contain no identifier.
    """

    generalize_at: float = 0.9
    remove_at: float = 0.98
    generalize_shape_at: float = 0.5
    shape_sigmas: float = 2.0
    min_contexts: int = 3
    copy_similarity: float = 0.65
    everywhere: bool = True


def code_shape(term: Column, previous_term: Column) -> Column:
    """Return the shape of ``term`` if it is a code (a long term with a digit), otherwise null."""
    kind = when(term.rlike("[^0-9]"), "mixed").otherwise("digits")
    label = when(length(term) < LONG_CODE_LENGTH, lower(previous_term))
    shape = concat_ws(" ", lit(_SHAPE_MARKER), label, kind, length(term))
    return when((length(term) >= MIN_CODE_LENGTH) & term.rlike("[0-9]"), shape)


def distinct_terms(text: Column) -> Column:
    """Return the distinct lowercased terms and code shapes in a text."""

    def collect_terms(bound_text: Column, words: Column) -> Column:
        terms = transform(array_distinct(words), lambda word: lower(word))
        candidates = when(bound_text.rlike("[0-9]"), words).otherwise(array())
        shapes = transform(
            candidates, lambda word, i: code_shape(word, get(words, i - 1))
        )
        return array_union(terms, array_compact(shapes))

    return bind(
        text,
        lambda bound_text: bind(
            find_all(bound_text, TERM_PATTERN),
            lambda words: collect_terms(bound_text, words),
        ),
    )


def find_disclosive_terms(corpus: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return each ``term`` or shape to generalize or remove, with its maximum ``disclosure``.

    Probabilities are fractions of all documents. Counts are pre-aggregated before the shuffle to
    handle skew, such as an entity or term that appears in a third of the corpus.

    Args:
        corpus: Materialized table of all documents, with the text's ``digest``, the ``entities``
            its identifiers refer to, and its remaining ``terms``.
        policy: Disclosure risk thresholds.
    """
    has_entities = size("entities") > 0
    n_docs, n_docs_with_entities = corpus.agg(
        count("*"), count_if(has_entities)
    ).first()
    grouped = corpus.filter(has_entities).groupBy(*corpus.columns)
    holders = materialize(grouped.agg(count("*").alias("copies")))
    doc_frequencies = (
        corpus.select(explode("terms").alias("value")).groupBy("value").count()
    )
    terms = _filter_by_min_support(holders, "terms", policy).join(
        doc_frequencies.toDF("value", "n_term"), "value"
    )
    terms = materialize(terms)
    is_shape = col("value").startswith(_SHAPE_MARKER)

    proportion = col("n_holders") / col("n_term")
    lower_bound = _wilson_lower_bound(
        proportion, col("n_contexts") / proportion, policy.shape_sigmas
    )
    is_significant = (
        _disclosure_risk(lower_bound, lit(n_docs_with_entities), n_docs)
        >= policy.generalize_shape_at
    )
    shapes = terms.filter(is_shape & is_significant).select(
        "value",
        _disclosure_risk(proportion, lit(n_docs_with_entities), n_docs).alias(
            "disclosure"
        ),
    )
    words = _find_disclosive_words(holders, terms.filter(~is_shape), n_docs, policy)
    return words.unionByName(shapes).withColumnRenamed("value", "term")


def _find_disclosive_words(
    holders: DataFrame, words: DataFrame, n_docs: int, policy: DisclosurePolicy
) -> DataFrame:
    """Find words that meet the risk threshold, pruning word-entity pairs by frequency first."""

    def can_reach_threshold(n_cooccurrences: Column, n_entity: Column) -> Column:
        upper_bound = _disclosure_risk(
            n_cooccurrences / col("n_term"), n_entity, n_docs
        )
        return upper_bound >= policy.generalize_at - _ROUNDING_TOLERANCE

    n_entity = col("n_entity")
    proportion = col("n_together") / col("n_term")
    candidates = words.filter(
        can_reach_threshold(col("n_holders"), lit(policy.min_contexts))
    )
    max_cooccurrences = (
        _meetings(holders, candidates, policy)
        .filter(can_reach_threshold(n_entity, n_entity))
        .groupBy("company", "entity_company", n_entity, "is_copied")
        .agg(F.sum("copies").alias("n_together"), count("*").alias("n_contexts"))
        .filter(col("n_contexts") >= policy.min_contexts)
        .groupBy("company", n_entity, "is_copied")
        .agg(F.max("n_together").alias("n_together"))
    )
    return (
        candidates.join(max_cooccurrences, "company")
        .filter(~col("is_copied") | (proportion == 1))
        .groupBy("value")
        .agg(F.max(_disclosure_risk(proportion, n_entity, n_docs)).alias("disclosure"))
        .filter(col("disclosure") >= policy.generalize_at)
    )


def _disclosure_risk(proportion: Column, n_entity: Column, n_docs: int) -> Column:
    """Compute a term's risk from the ``proportion`` of its documents that contain the entity."""
    information = log(try_divide(lit(n_docs), n_entity))
    return try_divide(information + log(proportion), information)


def _wilson_lower_bound(proportion: Column, n_trials: Column, z_score: float) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion."""
    weight = z_score**2 / n_trials
    margin = sqrt(weight * proportion * (1 - proportion) + weight**2 / 4)
    return (proportion + weight / 2 - margin) / (1 + weight)


def _filter_by_min_support(
    holders: DataFrame, array_col: str, policy: DisclosurePolicy
) -> DataFrame:
    """Return each ``value`` found in at least ``policy.min_contexts`` distinct texts.

    ``holders`` contains the distinct texts that have an identifier. ``company`` is a fingerprint
    of the set of texts containing a value, so it groups values that always occur together.
    """
    return (
        holders.select("digest", "copies", explode(array_col).alias("value"))
        .groupBy("value")
        .agg(
            F.sum("copies").alias("n_holders"),
            count("*").alias("n_contexts"),
            bit_xor("digest").alias("company"),
        )
        .filter(col("n_contexts") >= policy.min_contexts)
    )


def _sum_pairwise_similarity(holders: DataFrame) -> DataFrame:
    """Estimate the Jaccard ``similarity`` summed over all ordered pairs of each entity's texts.

    Two term sets share a MinHash value with probability equal to their Jaccard similarity, so
    counting the texts per MinHash value avoids generating the pairs.
    """

    def minhash(seed: Column) -> Column:
        return array_min(transform("terms", lambda term: xxhash64(seed, term)))

    signature = transform(sequence(lit(1), lit(_MIN_HASHES)), minhash)
    n_texts = col("count").cast("double")
    return (
        holders.select("entities", posexplode(signature).alias("seed", "lowest"))
        .select(explode("entities").alias("value"), "seed", "lowest")
        .groupBy("value", "seed", "lowest")
        .count()
        .groupBy("value")
        .agg(F.sum(n_texts * (n_texts - 1) / _MIN_HASHES).alias("similarity"))
    )


def _meetings(
    holders: DataFrame, words: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return one row per co-occurrence of a word group and an entity group in a text.

    Values found in the same texts form a group (``company``) with a single representative, so an
    address list repeated across documents counts once in each. Documents that still have many
    groups of both kinds are split into blocks and repartitioned across tasks.
    """

    def build_blocks(array_col: str, groups: DataFrame) -> DataFrame:
        matched = holders.select(
            "digest",
            "copies",
            size(array_col).alias("n"),
            explode(array_col).alias("value"),
        ).join(materialize_lookup_table(groups), "value")
        block_id = pmod(xxhash64("value"), ceil(col("n") / _BLOCK_SIZE))
        members = collect_list(struct(*groups.drop("value").columns)).alias(array_col)
        return matched.groupBy(
            "digest", "copies", block_id.alias(f"block_of_{array_col}")
        ).agg(members)

    n_pairs = col("n_contexts").cast("double") * (col("n_contexts") - 1)
    entity_stats = _filter_by_min_support(holders, "entities", policy).join(
        _sum_pairwise_similarity(holders), "value"
    )
    entity_groups = entity_stats.groupBy(
        col("company").alias("entity_company"),
        col("n_holders").alias("n_entity"),
        (col("similarity") > policy.copy_similarity * n_pairs).alias("is_copied"),
    )
    representative = F.min("value").alias("value")
    entity_blocks = build_blocks("entities", entity_groups.agg(representative))
    term_blocks = build_blocks(
        "terms",
        words.groupBy("company").agg(representative, F.min("n_term").alias("n_term")),
    )
    block_pairs = entity_blocks.join(term_blocks, ["digest", "copies"])
    n_partitions = int(holders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = block_pairs.repartition(
        n_partitions, "digest", "block_of_entities", "block_of_terms"
    )
    return repartitioned.select("copies", "terms", inline("entities")).select(
        "*", inline("terms")
    )
