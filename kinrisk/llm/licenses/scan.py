"""Score and confirm licences per paragraph. The model is inlined as a literal to avoid a shuffle."""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    array_union,
    coalesce,
    concat_ws,
    exists,
    exp,
    flatten,
    get,
    greatest,
    lit,
    lower,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from kinrisk.llm.common.columns import (
    bind,
    nested_literal,
    find_all,
    named,
    null_to_empty,
)
from kinrisk.llm.common.tables import with_struct_fields
from kinrisk.llm.licenses.classifier import UNKNOWN, LicenseModel, train_license_model
from kinrisk.llm.licenses.confirmation import (
    granted_families,
    notice_containment,
    rights_reserved_containment,
)
from kinrisk.llm.licenses.templates import LICENSE_FAMILIES, PROPRIETARY
from kinrisk.llm.licenses.words import TOKEN_PATTERN

# A line break ends a paragraph, unless it only wraps a sentence.
PARAGRAPH_BREAK = r"\r?\n(?:\s*\n|(?<![\p{L},]\r?\n))"
_NUM_BUCKETS = 256


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel | None = None,
    min_probability: float = 0.25,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Classify each paragraph of ``text`` and confirm the predictions against licence templates.

    Adds these columns:

    - ``findings``: one entry per predicted family and paragraph, with the ``paragraph`` index, the
      ``family``, its calibrated ``probability``, the ``unknown`` class probability, the
      ``similarity`` to the family's closest template, a ``confirmed`` flag, and an
      ``only_reserves`` flag for bare rights-reserved notices. Negated grants do not confirm.
    - ``licenses``: the confirmed families, sorted. A bare "All rights reserved" counts only if the
      text has no other licence, since many open licences begin with it.
    - ``license``, ``terms``: the family in ``licenses`` with the highest probability summed over
      paragraphs, and its usage terms, or ``unknown``. Summing ranks a licence above any that its
      text merely mentions.

    Null or empty text has no findings. Texts are never truncated. Ties resolve to the first family
    in sort order. Rows are processed independently, so null ids and duplicate rows are allowed.
    Empty input returns an empty DataFrame.

    Args:
        docs: DataFrame with a ``text`` column.
        model: A model from :func:`train_license_model`. If omitted, one is trained.
        min_probability: Minimum probability for a family to be reported as a finding.
        min_similarity: Minimum fraction of a template's n-grams needed to confirm a prediction.
    """
    model = model or train_license_model()

    def scan_paragraph(paragraph: Column, index: Column) -> Column:
        def classify_if_candidate(words: Column) -> Column:
            # Skip paragraphs without cue words: they have no positive feature for any family.
            has_features = exists(words, lambda word: word.isin(model.cue_words))
            return when(has_features, bind(_ngrams(words), classify))

        def classify(grams: Column) -> Column:
            def confirm(prediction: Column) -> Column:
                indexed_prediction = prediction.withField("paragraph", index)
                return _confirm_prediction(
                    indexed_prediction, normalized_text, grams, min_similarity
                )

            return transform(_predict(grams, model, min_probability), confirm)

        normalized_text = replace(lower(paragraph), lit("licence"), lit("license"))
        return bind(find_all(normalized_text, TOKEN_PATTERN), classify_if_candidate)

    paragraphs = split(null_to_empty("text"), PARAGRAPH_BREAK)
    findings = flatten(array_compact(transform(paragraphs, scan_paragraph)))
    return with_struct_fields(docs, bind(findings, _summarize_findings))


def _ngrams(words: Column) -> Column:
    bigrams = transform(words, lambda word, i: concat_ws(" ", word, get(words, i + 1)))
    return array_union(words, bigrams)


def _predict(grams: Column, model: LicenseModel, min_probability: float) -> Column:
    """Return a (``family``, ``probability``, ``unknown``) struct per family meeting the threshold."""
    # Spark map lookups are linear scans, so hash the weights into many small maps.
    buckets: list[dict[str, list[float]]] = [{} for _ in range(_NUM_BUCKETS)]
    for gram, weights in model.weights.items():
        buckets[crc32(gram.encode()) % _NUM_BUCKETS][gram] = weights
    weight_table = nested_literal(buckets, "array<map<string, array<double>>>")

    def lookup_weights(gram: Column) -> Column:
        return weight_table[(F.crc32(gram.cast("binary")) % _NUM_BUCKETS).cast("int")][
            gram
        ]

    def select_predictions(scores: Column) -> Column:
        def build_prediction(family: Column, i: Column) -> Column:
            family_prob, unknown_prob = (
                1 / (1 + exp(-score)) for score in (scores[i + 1], scores[0])
            )
            return struct(
                *named(
                    {
                        "family": family,
                        "probability": family_prob,
                        UNKNOWN: unknown_prob,
                    }
                )
            )

        predictions = transform(
            nested_literal(model.classes[1:], "array<string>"), build_prediction
        )
        return F.filter(
            predictions, lambda prediction: prediction["probability"] >= min_probability
        )

    return aggregate(
        F.filter(transform(grams, lookup_weights), lambda weights: weights.isNotNull()),
        nested_literal(model.bias, "array<double>"),
        lambda scores, weights: zip_with(scores, weights, lambda x, y: x + y),
        select_predictions,
    )


def _confirm_prediction(
    prediction: Column, paragraph: Column, grams: Column, min_similarity: float
) -> Column:
    """Add template match fields to a prediction. A grant naming the family is a full match."""
    family = prediction["family"]
    grant_score = array_contains(granted_families(paragraph), family).cast("double")
    reserved_score = when(
        family == PROPRIETARY, rights_reserved_containment(grams)
    ).otherwise(0.0)

    def with_match_fields(scores: Column) -> Column:
        explicit_score = scores[0]
        similarity = array_max(scores)
        return (
            prediction.withField("similarity", similarity)
            .withField("confirmed", similarity >= min_similarity)
            .withField(
                "only_reserves",
                (explicit_score < min_similarity) & (similarity >= min_similarity),
            )
        )

    return bind(
        array(greatest(notice_containment(grams, family), grant_score), reserved_score),
        with_match_fields,
    )


def _top_family(findings: Column) -> Column:
    def sort_key(family: Column) -> Column:
        probabilities = F.filter(findings, lambda finding: finding["family"] == family)[
            "probability"
        ]
        total = aggregate(
            probabilities, lit(0.0), lambda acc, probability: acc + probability
        )
        return struct((-total).alias("rank"), family.alias("family"))

    return array_min(transform(array_distinct(findings["family"]), sort_key))["family"]


def _summarize_findings(findings: Column) -> Column:
    confirmed = F.filter(findings, lambda finding: finding["confirmed"])
    explicit = F.filter(confirmed, lambda finding: ~finding["only_reserves"])
    eligible = when(size(explicit) > 0, explicit).otherwise(confirmed)
    top_family = bind(eligible, _top_family)
    terms = nested_literal(
        {name: spec.terms for name, spec in LICENSE_FAMILIES.items()},
        "map<string, string>",
    )
    return struct(
        coalesce(top_family, lit(UNKNOWN)).alias("license"),
        coalesce(terms[top_family], lit(UNKNOWN)).alias("terms"),
        sort_array(array_distinct(eligible["family"])).alias("licenses"),
        findings.alias("findings"),
    )
