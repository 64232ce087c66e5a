"""Match a paragraph against a licence family's notice templates and grant clauses that name it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_join,
    array_max,
    forall,
    greatest,
    lit,
    regexp_replace,
    size,
    transform,
)

from kinrisk.llm.common.columns import nested_literal, find_all
from kinrisk.llm.licenses.templates import (
    NEGATIONS,
    LICENSE_FAMILIES,
    GRANT_PREFIXES,
    GRANT_SUFFIXES,
    LICENSE_FIELD_LABELS,
    LIST_WORDS,
    RIGHTS_RESERVED_NOTICES,
    LicenseFamily,
)
from kinrisk.llm.licenses.words import TOKEN_PATTERN, ngrams, tokenize

_NAME_TO_FAMILY = {
    " ".join(tokenize(name)): family
    for family, spec in LICENSE_FAMILIES.items()
    for name in spec.names
}


def _build_alternation(phrases: Iterable[str]) -> str:
    """Build a whole-word regex for the phrases, longest first, allowing non-letter separators."""
    patterns = sorted(
        {_GAP_PATTERN.join(tokenize(phrase)) for phrase in phrases},
        key=lambda p: (-len(p), p),
    )
    return f"(?<![a-zà-ÿ])(?:{'|'.join(patterns)})(?![a-zà-ÿ])"


# Separator between words within a sentence. A period is allowed only as part of a number or "v.".
_GAP_PATTERN = r"(?:[^a-zà-ÿ.!?;]|\.(?=\S|\x20[0-9])){1,200}+"
_NAME_PATTERN = _build_alternation(_NAME_TO_FAMILY)
_NAME_LIST_PATTERN = f"{_NAME_PATTERN}(?:{_GAP_PATTERN}(?:{_build_alternation(LIST_WORDS)}{_GAP_PATTERN}){{0,9}}{_NAME_PATTERN}){{0,20}}"
_GRANT_PATTERN = (
    f"(?:{_build_alternation(GRANT_PREFIXES)}{_GAP_PATTERN}(?:{TOKEN_PATTERN}{_GAP_PATTERN}){{0,4}}?{_NAME_LIST_PATTERN}"
    rf"|{_build_alternation(LICENSE_FIELD_LABELS)}(?=\W{{0,3}}[:=]){_GAP_PATTERN}(?:{TOKEN_PATTERN}{_GAP_PATTERN})??{_NAME_LIST_PATTERN}"
    f"|{_NAME_LIST_PATTERN}{_GAP_PATTERN}{_build_alternation(GRANT_SUFFIXES)})"
)
_NEGATED_GRANT_PATTERN = (
    rf"{_build_alternation(NEGATIONS)}\s+(?:{TOKEN_PATTERN}\s+){{0,2}}?{_GRANT_PATTERN}"
)
# Title of a full licence text: the name and version, optionally followed by a date.
_TITLE_PATTERN = (
    rf"\A\W*+{_NAME_PATTERN}{_GAP_PATTERN}version\x20[0-9.]++"
    rf"(?:,?\x20(?:[0-9]+\x20)?{TOKEN_PATTERN}\x20[0-9]{{4}}|\x20*(?:\r?\n|\z))"
)


def granted_families(paragraph: Column) -> Column:
    """Return the families named in a lowercased paragraph's title or non-negated grant clauses."""
    clauses = find_all(
        regexp_replace(paragraph, _NEGATED_GRANT_PATTERN, ". "),
        f"{_TITLE_PATTERN}|{_GRANT_PATTERN}",
    )
    family_lookup = nested_literal(_NAME_TO_FAMILY, "map<string, string>")
    names = find_all(array_join(clauses, ". "), _NAME_PATTERN)
    return transform(
        names,
        lambda name: family_lookup[array_join(find_all(name, TOKEN_PATTERN), " ")],
    )


def notice_containment(grams: Column, family: Column) -> Column:
    """Return the highest fraction of n-grams found in ``grams`` across the family's notices.

    Related licences share the same wording under different names, so a notice that names its family
    is considered only if the full name is present.
    """
    notices = {
        name: list(_iter_notice_ngrams(spec)) for name, spec in LICENSE_FAMILIES.items()
    }
    schema = "map<string, array<struct<name: array<string>, grams: array<string>>>>"
    candidates = F.filter(
        nested_literal(notices, schema)[family],
        lambda notice: forall(notice["name"], lambda gram: array_contains(grams, gram)),
    )
    return _max_containment(grams, candidates["grams"])


def rights_reserved_containment(grams: Column) -> Column:
    """Return the highest n-gram containment across the "all rights reserved" templates."""
    return _max_containment(
        grams,
        nested_literal(
            _template_ngrams(RIGHTS_RESERVED_NOTICES), "array<array<string>>"
        ),
    )


def _iter_notice_ngrams(family: LicenseFamily) -> Iterator[dict[str, list[str]]]:
    """Yield the n-grams of each notice, along with those of the longest family name it contains."""
    for grams in _template_ngrams(family.notices):
        names = [
            name for name in _template_ngrams(family.names) if set(name) <= set(grams)
        ]
        yield {"name": max(names, key=len, default=[]), "grams": grams}


def _template_ngrams(sentences: Iterable[str]) -> list[list[str]]:
    return [ngrams(tokenize(sentence)) for sentence in sentences]


def _max_containment(grams: Column, templates: Column) -> Column:
    scores = transform(
        templates,
        lambda template: size(array_intersect(template, grams)) / size(template),
    )
    return greatest(array_max(scores), lit(0.0))
