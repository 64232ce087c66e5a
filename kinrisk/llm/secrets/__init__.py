"""Detect keys and passwords using known patterns and randomness tests."""

from kinrisk.llm.secrets.discovery import DiscoveryPolicy
from kinrisk.llm.secrets.scan import scan_secrets

__all__ = ["DiscoveryPolicy", "scan_secrets"]
