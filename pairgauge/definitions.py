"""Reference SQL definitions of the queries, used for documentation and testing.

Each ``sql/<name>.sql`` file next to a query's code defines one result in the DuckDB dialect. A
``-- uses: a, b`` line declares dependencies on other definitions, which it references as tables.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _texts() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def get_definition_names() -> set[str]:
    return set(_texts())


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL query for the named definition, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_texts()[cte]})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return a definition's transitive dependencies in topological order, followed by ``name``."""
    deps = [
        dep
        for line in _USES_PATTERN.findall(_texts()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [*(cte for dep in deps for cte in _resolve_dependencies(dep)), name]
        )
    )
