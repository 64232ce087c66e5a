"""Language identification that combines text, HTML metadata and URL signals."""

from kinrisk.llm.language.fusion import Evidence, identify_languages, keep_languages
from kinrisk.llm.language.model import UNKNOWN, LanguageModel, train_language_model
from kinrisk.llm.language.origins import declared_language, url_host

__all__ = [
    "UNKNOWN",
    "Evidence",
    "LanguageModel",
    "declared_language",
    "identify_languages",
    "keep_languages",
    "train_language_model",
    "url_host",
]
