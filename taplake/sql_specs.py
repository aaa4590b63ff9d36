"""Reference implementations of the queries in DuckDB SQL, used to cross-check the Spark versions.

Each spec lives in the `sql` folder of the package it describes and reads a dataset's tables as
views. A `-- uses: a, b` line declares dependencies on other specs, which it can query as tables.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def list_spec_names() -> list[str]:
    """Return the sorted names of all SQL specs."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def load_spec(name: str) -> str:
    """Load the named SQL spec, including all of its dependencies."""
    return with_dependencies(_read_spec_text(name))


def with_dependencies(statement: str) -> str:
    """Prepend the direct and transitive dependencies of `statement` as common table expressions (CTEs)."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_spec_text(name)})"
        for name in dict.fromkeys(_resolve_dependencies(statement))
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_dependencies(statement: str) -> list[str]:
    direct_deps = [
        name for line in _USES_PATTERN.findall(statement) for name in line.split(", ")
    ]
    return [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_read_spec_text(name)), name)
    ]


def _read_spec_text(name: str) -> str:
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")
