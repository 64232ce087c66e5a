"""Paragraph tokenization and n-gram extraction for training and templates."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import pairwise

TOKEN_PATTERN = "[a-zà-ÿ][a-zà-ÿ0-9]*"

# English, German, French and Spanish stop words. N-grams made up only of these are not features.
STOP_WORDS = frozenset(
    "a an and any are as at be been but by can for from has have if in into is it no not of on one"
    " or that the their this to v was with you your"
    " das der die dieser dieses einer ist nicht oder und"
    " ce cette de est et la le n ou pas"
    " el esta este está los o una y".split()
)


def tokenize(text: str) -> list[str]:
    """Split text into lowercase tokens, dropping numbers and normalizing "licence" to "license"."""
    return re.findall(TOKEN_PATTERN, text.lower().replace("licence", "license"))


def ngrams(tokens: Sequence[str]) -> list[str]:
    """Return the distinct unigrams and bigrams."""
    return list(dict.fromkeys([*tokens, *map(" ".join, pairwise(tokens))]))
