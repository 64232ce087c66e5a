"""Extract language signals from a page's HTML and URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, lower, regexp_extract_all

# Country-code TLDs where each language is commonly used.
COUNTRY_SUFFIXES = {
    "ar": "ae eg sa",
    "cs": "cz",
    "da": "dk",
    "de": "at ch de",
    "el": "gr",
    "en": "au ca ie nz uk us",
    "es": "ar cl es mx pe",
    "fi": "fi",
    "fr": "be ca ch fr",
    "hu": "hu",
    "it": "ch it",
    "ja": "jp",
    "ko": "kr",
    "nl": "be nl",
    "no": "no",
    "pl": "pl",
    "pt": "br pt",
    "ro": "ro",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "uk": "ua",
    "vi": "vn",
    "zh": "cn tw",
}

_LANGUAGE_CODE_PATTERN = r"""\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
_DECLARATION_PATTERNS = (
    rf"(?i)<html[^<>]*?[\s:]lang{_LANGUAGE_CODE_PATTERN}",
    rf"(?i)<meta(?=[^<>]*(?:content-language|og:locale))[^<>]*?\scontent{_LANGUAGE_CODE_PATTERN}",
)


def declared_language(html: Column) -> Column:
    """Return the language code from the root element or a meta tag, without its region, or null."""
    return lower(
        coalesce(
            *(_extract_first_group(html, pattern) for pattern in _DECLARATION_PATTERNS)
        )
    )


def url_host(url: Column) -> Column:
    """Return the lowercased host of a URL, or null."""
    return _extract_first_group(
        lower(url), r"^(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/@]*@)?([^/:?#\s]*[^/:?#\s.])"
    )


def extract_registered_domain(host: Column) -> Column:
    """The name that was registered: ``example.co.uk`` for ``blog.example.co.uk``."""
    return _extract_first_group(
        host, r"(?:^|\.)([^.]+(?:\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.]+)?)$"
    )


def extract_tld(host: Column) -> Column:
    """Return the top-level domain, or null for a single-label host name."""
    return _extract_first_group(host, r"\.([^.]+)$")


def _extract_first_group(text: Column, pattern: str) -> Column:
    return get(regexp_extract_all(text, lit(pattern), 1), 0)
