"""Finding licence notices with a trained paragraph classifier. Built-in functions only."""

from kinrisk.llm.licenses.classifier import UNKNOWN, LicenseModel, train_license_model
from kinrisk.llm.licenses.scan import scan_licenses

__all__ = ["UNKNOWN", "LicenseModel", "scan_licenses", "train_license_model"]
