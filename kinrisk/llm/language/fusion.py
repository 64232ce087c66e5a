"""Bayesian fusion of language signals. Each distribution is an array with one entry per class."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    exp,
    get,
    greatest,
    lit,
    log,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from kinrisk.llm.common.columns import bind, nested_literal, named
from kinrisk.llm.common.tables import (
    left_join_lookup,
    materialize_lookup_table,
    unique_column_name,
    with_struct_fields,
)
from kinrisk.llm.language.model import UNKNOWN, LanguageModel
from kinrisk.llm.language.origins import (
    COUNTRY_SUFFIXES,
    extract_registered_domain,
    extract_tld,
)
from kinrisk.operators.membership import anti_join_ids
from kinrisk.sources.scratch import materialize, scratch_scope

# Priors for the fraction of a country's pages written in its usual languages, and the fraction of
# language declarations that are correct. Observed corpus counts override both.
COUNTRY_SHARE = 0.8
DECLARED_SHARE = 0.9


@dataclass(frozen=True)
class Evidence:
    """Input columns, smoothing and filter settings for language identification.

    Attributes:
        host: Column containing the host name or another source identifier.
        declared: Optional column containing the language declared in the HTML.
        smoothing: Pseudo-count, in documents, given to the parent level of a hierarchical prior.
        min_confidence: Minimum posterior probability required to keep a document.
        languages: Languages to keep. Defaults to all languages in the model.
        scores: Optional column of precomputed log-likelihoods, used instead of the text.
    """

    host: str = "source"
    declared: str | None = None
    smoothing: float = 10.0
    min_confidence: float = 0.5
    languages: Collection[str] | None = None
    scores: str | None = None


def identify_languages(
    docs: DataFrame, model: LanguageModel, evidence: Evidence = Evidence()
) -> DataFrame:
    """Add the most probable ``language`` of each ``text``, its ``confidence`` and a ``kept`` flag.

    The posterior is the product of the text likelihood, the declared-language likelihood and a
    hierarchical prior. The prior is the language distribution of the host's other documents,
    smoothed towards other hosts in its domain, then other domains in its TLD, then the TLD's
    country and the whole corpus. Declaration accuracy is also estimated from the corpus. The text
    likelihood therefore dominates for long documents, and the metadata for short ones.

    The texts, or their precomputed scores, are scanned twice: to aggregate per host and to predict.
    Only counts are aggregated, so skew on the host key is not a problem.

    Null text or text without letters is labelled ``und`` with confidence 0. ``und`` also covers
    unknown languages and is not kept unless the model has no languages. Texts are never truncated.
    A null host is treated as a regular host, and a null declaration is ignored. Ties resolve to the
    first language in sort order. Ids are not used; duplicate rows are all counted and get identical
    results. Empty input returns an empty DataFrame.
    """
    predicted_df, prediction_col = _with_prediction(docs, model, evidence)
    return with_struct_fields(predicted_df, col(prediction_col)).drop(prediction_col)


def keep_languages(
    docs: DataFrame, model: LanguageModel, evidence: Evidence = Evidence()
) -> DataFrame:
    """Filter to the rows that :func:`identify_languages` marks as kept, preserving the schema.

    Each text is scored once, and only the scores are joined with the host priors. Rejected rows are
    then removed with an anti join on a hash of the text, host and declared language.
    """
    declared = col(evidence.declared) if evidence.declared else lit(None).cast("string")
    text = col("text")
    metadata = {"host": col(evidence.host), "declared": declared}
    join_key = xxhash64(*map(xxhash64, [text, *metadata.values()]))
    scored_evidence = replace(
        evidence, host="host", declared="declared", scores="scores"
    )
    with scratch_scope() as materialize_result:
        scored_df = docs.select(
            *named({"key": join_key, "scores": model.log_likelihoods(text), **metadata})
        )
        predicted_df = identify_languages(
            materialize(scored_df), model, scored_evidence
        )
        rejected_keys = materialize_result(
            predicted_df.filter("NOT kept").select("key").distinct()
        )
    return anti_join_ids(docs, join_key, rejected_keys)


def _with_prediction(
    docs: DataFrame, model: LanguageModel, evidence: Evidence
) -> tuple[DataFrame, str]:
    """Add a prediction struct column to ``docs`` and return the DataFrame and the column name."""
    scores_col, host_stats_col, prediction_col = (
        unique_column_name(docs, name) for name in ("scores", "origin", "verdict")
    )
    text_scores = (
        col(evidence.scores) if evidence.scores else model.log_likelihoods(col("text"))
    )
    scored_df = docs.withColumn(scores_col, text_scores)
    declared = _declared_class(model, evidence)
    host_counts = _aggregate_host_counts(
        scored_df, col(scores_col), declared, len(model.classes), evidence
    )
    n_declared, n_correct = (
        host_counts.agg(F.sum("claims"), F.sum("true_claims")).fillna(0).first()
    )
    accuracy = (n_correct + DECLARED_SHARE * evidence.smoothing) / (
        n_declared + evidence.smoothing
    )
    error_prob = (1 - accuracy) / max(len(model.languages), 1)
    priors = _host_priors(host_counts, model, evidence.smoothing)
    host_lookup = materialize_lookup_table(
        priors.select("host", struct("counts", "base").alias(host_stats_col))
    )

    def compute_posterior(scores: Column) -> Column:
        def log_joint(prior: Column, index: Column) -> Column:
            declared_likelihood = when(declared == index, accuracy).otherwise(
                error_prob
            )
            return get(scores, index) + log(prior * declared_likelihood)

        host_stats = col(host_stats_col)
        prior = _smoothed_prior(
            host_stats["counts"],
            _softmax(scores),
            host_stats["base"],
            evidence.smoothing,
        )
        return _softmax(transform(prior, log_joint))

    prediction = bind(
        bind(col(scores_col), compute_posterior),
        lambda probs: _predict_language(probs, model, evidence),
    )
    joined_df = left_join_lookup(scored_df, host_lookup, {"host": col(evidence.host)})
    return (
        joined_df.withColumn(prediction_col, prediction).drop(
            scores_col, host_stats_col
        ),
        prediction_col,
    )


def _declared_class(model: LanguageModel, evidence: Evidence) -> Column:
    language = col(evidence.declared) if evidence.declared else lit(None).cast("string")
    index = array_position(lit(list(model.classes)), language) - 1
    return pmod(index, lit(len(model.classes))).cast("int")


def _aggregate_host_counts(
    scored_df: DataFrame,
    scores: Column,
    declared: Column,
    n_classes: int,
    evidence: Evidence,
) -> DataFrame:
    """Aggregate expected class counts and correct declarations per host, using text scores only."""
    columns = {
        "host": col(evidence.host),
        "counts": _softmax(scores),
        "claim": declared,
    }
    projected_df = scored_df.select(*named(columns))
    declared_prob = get("counts", col("claim"))
    aggs = (
        _sum_class_counts(n_classes),
        F.count(declared_prob).alias("claims"),
        F.sum(declared_prob).alias("true_claims"),
    )
    return materialize(projected_df.groupBy("host").agg(*aggs))


def _host_priors(
    host_counts: DataFrame, model: LanguageModel, smoothing: float
) -> DataFrame:
    """Add ``base``, the leave-one-host-out prior. No document is counted at two levels."""
    counts_agg = _sum_class_counts(len(model.classes))
    levels = {
        "domain": extract_registered_domain(col("host")),
        "suffix": extract_tld(col("host")),
    }
    hierarchy_df = joined_df = host_counts.withColumns(levels)
    for level in levels:
        level_counts = materialize_lookup_table(
            hierarchy_df.groupBy(level).agg(counts_agg.alias(f"in_{level}"))
        )
        joined_df = left_join_lookup(joined_df, level_counts, {level: col(level)})
    country_priors = _country_priors(
        host_counts.agg(counts_agg).first()[0], model.classes
    )
    country_prior = coalesce(country_priors[col("suffix")], country_priors[""])
    tld_prior = _smoothed_prior(
        col("in_suffix"), col("in_domain"), country_prior, smoothing
    )
    return joined_df.withColumn(
        "base", _smoothed_prior(col("in_domain"), col("counts"), tld_prior, smoothing)
    )


def _country_priors(counts: list[float], classes: tuple[str, ...]) -> Column:
    """Build a map from TLD to prior. The empty key holds the corpus-wide distribution."""
    corpus_prior = [(count + 1) / (sum(counts) + len(counts)) for count in counts]
    class_tlds = [COUNTRY_SUFFIXES.get(language, "").split() for language in classes]
    priors = {"": corpus_prior}
    for tld in {tld for tlds in class_tlds for tld in tlds}:
        local_mask = [tld in tlds for tlds in class_tlds]
        priors[tld] = [
            COUNTRY_SHARE * is_local / sum(local_mask) + (1 - COUNTRY_SHARE) * prob
            for is_local, prob in zip(local_mask, corpus_prior)
        ]
    return nested_literal(priors, "map<string, array<double>>")


def _predict_language(
    posterior: Column, model: LanguageModel, evidence: Evidence
) -> Column:
    confidence = array_max(posterior)
    language = get(
        lit(list(model.classes)), array_position(posterior, confidence).cast("int") - 1
    )
    allowed_languages = evidence.languages or model.languages or [UNKNOWN]
    is_kept = language.isin(*allowed_languages) & (
        confidence >= evidence.min_confidence
    )
    return struct(
        coalesce(language, lit(UNKNOWN)).alias("language"),
        coalesce(confidence, lit(0.0)).alias("confidence"),
        coalesce(is_kept, lit(False)).alias("kept"),
    )


def _sum_class_counts(n_classes: int) -> Column:
    sums = (coalesce(F.sum(get("counts", i)), lit(0.0)) for i in range(n_classes))
    return array(*sums).alias("counts")


def _smoothed_prior(
    counts: Column, excluded: Column, parent_prior: Column, smoothing: float
) -> Column:
    """Subtract ``excluded`` from ``counts``, smooth towards ``parent_prior`` and normalize."""
    remaining = zip_with(
        counts, excluded, lambda total, part: greatest(total - part, lit(0.0))
    )
    return _normalize_weights(
        zip_with(remaining, parent_prior, lambda count, prob: count + smoothing * prob)
    )


def _softmax(logits: Column) -> Column:
    def shifted_exp(values: Column) -> Column:
        return bind(
            array_max(values),
            lambda max_logit: transform(values, lambda x: exp(x - max_logit)),
        )

    return _normalize_weights(bind(logits, shifted_exp))


def _normalize_weights(weights: Column) -> Column:
    def normalize(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, value: acc + value)
        return bind(
            total, lambda divisor: transform(values, lambda value: value / divisor)
        )

    return bind(weights, normalize)
