"""Reference SQL that defines each job's expected output, for validation against DuckDB.

Each `.sql` file lives next to the code it describes and queries views named after the raw
tables. A `-- uses: a, b` line declares other statements that it can reference by name.
"""

import re
from functools import cache
from pathlib import Path


def build_statement(name: str) -> str:
    """Build the named SQL statement, including its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_sources()[cte]})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_sql_sources() -> dict[str, str]:
    paths = Path(__file__).parent.rglob("*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.+)$", _load_sql_sources()[name], re.MULTILINE)
    direct_deps = uses_match[1].split(", ") if uses_match else []
    all_deps = [
        dep for direct_dep in direct_deps for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*all_deps, name]))
