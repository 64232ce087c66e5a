"""Detect protected entities: email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from kinrisk.llm.common.columns import bind, total
from kinrisk.llm.privacy.spans import locate


class IdentifierRule(NamedTuple):
    """Detection rule for one kind of identifier.

    Attributes:
        marker: A character present in every match, used to skip texts that cannot match.
        pattern: Regex that finds candidates. Invalid candidates are dropped, not shortened.
        is_valid: Validates a candidate.
        canonical: Normalizes an identifier so that different formats compare equal.
    """

    marker: str
    pattern: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + index_from_right % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = total(transform(split(reverse(_extract_digits(value)), ""), luhn_term))
    return length(_extract_digits(value)).between(14, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# and avoid stack overflows on very long runs of letters or digits.
IDENTIFIER_RULES = {
    "email": IdentifierRule(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        lower,
    ),
    "ip": IdentifierRule(
        ".", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address, lower
    ),
    "card": IdentifierRule(
        "", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number, _extract_digits
    ),
    "phone": IdentifierRule(
        "+", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, _extract_digits
    ),
}


def find_identifiers(text: Column) -> Column:
    """Return all identifiers in a text, grouped by kind. Different kinds may overlap.

    Each has a ``kind``, ``start`` and ``end``, and an ``entity`` hash of its kind and normalized value.
    """

    def search(has_digit: Column) -> Column:
        def apply_rule(kind: str, rule: IdentifierRule) -> Column:
            may_match = text.contains(rule.marker) & (has_digit | lit(kind == "email"))
            return _find_mentions(when(may_match, text).otherwise(""), kind, rule)

        return concat(
            *(apply_rule(kind, rule) for kind, rule in IDENTIFIER_RULES.items())
        )

    return bind(text.rlike("[0-9]"), search)


def _find_mentions(text: Column, kind: str, rule: IdentifierRule) -> Column:
    def build_mention(match: Column) -> Column:
        return struct(
            lit(kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            xxhash64(lit(kind), rule.canonical(match["value"])).alias("entity"),
        )

    valid_matches = F.filter(
        locate(text, rule.pattern), lambda match: rule.is_valid(match["value"])
    )
    return transform(valid_matches, build_mention)
