"""Reference implementations of each job in plain DuckDB SQL.

The queries use naive joins between dates and a calendar. They serve as documentation and test
oracles, and no job runs them. A file's ``-- uses:`` line lists the other files it depends on.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def definition(name: str) -> str:
    """Build a self-contained query for ``name`` over views named after the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_text(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _text(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep for line in _USES_PATTERN.findall(_text(name)) for dep in line.split(", ")
    ]
    all_deps = [
        transitive_dep
        for dep in direct_deps
        for transitive_dep in _resolve_dependencies(dep)
    ]
    return list(dict.fromkeys([*all_deps, name]))
