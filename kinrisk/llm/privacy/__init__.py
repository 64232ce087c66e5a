"""Removing personal data, and the terms that would give it away. Built-in functions only."""

from kinrisk.llm.privacy.disclosure import DisclosurePolicy
from kinrisk.llm.privacy.masking import sanitize

__all__ = ["DisclosurePolicy", "sanitize"]
