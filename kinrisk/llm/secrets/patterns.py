"""Patterns for known secret formats and for tokens long enough to test for randomness."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

KNOWN_FORMS = ("assign", "access", "hex")
MIN_TOKEN_LENGTH = 16
MIN_ASSIGNED_LENGTH = 12

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_EMBEDDED_SECRET_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{14,}"),
    "hex": re.compile("[0-9a-f]{16,}"),
}
_TOKEN = re.compile(f"[A-Za-z0-9+/_-]{{{MIN_TOKEN_LENGTH},}}")
_ALPHANUMERIC_RUN = re.compile(f"[A-Za-z0-9]{{{MIN_TOKEN_LENGTH},}}")


def find_tokens(text: str) -> list[re.Match]:
    """Find maximal runs of the characters used by common key encodings."""
    return list(_TOKEN.finditer(text))


def candidates(tokens: Sequence[re.Match]) -> Iterator[re.Match]:
    """Yield each token, followed by its long alphanumeric segments.

    Segments are included because keys often follow a prefix or appear inside a path.
    """
    for token in tokens:
        yield token
        if not token.group().isalnum():
            yield from _ALPHANUMERIC_RUN.finditer(token.string, *token.span())


def find_known_secrets(
    text: str, tokens: Sequence[re.Match]
) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for each :data:`KNOWN_FORMS` match. Different kinds may overlap.

    An assignment spans from its name to the end of its value. If the value is too short, the match
    is skipped and scanning resumes after it.
    """
    if ":" in text or "=" in text:
        for match in _ASSIGNMENT.finditer(text):
            if len(match.group(2)) >= MIN_ASSIGNED_LENGTH:
                yield "assign", *match.span()
    for token in tokens:
        for kind, pattern in _EMBEDDED_SECRET_PATTERNS.items():
            for match in pattern.finditer(text, *token.span()):
                yield kind, *match.span()
