"""Brute-force DuckDB SQL reference implementations of some corpus queries. No job runs these."""

from __future__ import annotations

from importlib.resources import files


def get_statement(name: str) -> str:
    """Load the SQL statement for ``name``. It expects views named after the input tables."""
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
