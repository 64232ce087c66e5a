"""Main text extraction from web pages, using gradient-boosted trees to classify DOM nodes."""

from kinrisk.llm.extraction.main_text import extract_main_text, fit_extractor

__all__ = ["extract_main_text", "fit_extractor"]
