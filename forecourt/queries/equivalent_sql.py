"""Reference DuckDB SQL implementations of the queries over the input tables, used in tests.

Each file in ``sql`` computes one result. It may depend on other files' results, which it declares
in a ``-- uses:`` line.
"""

import re
from importlib.resources import files

_FOLDER = files(__package__) / "sql"


def _collect_sql_dependencies(name: str, sql_by_name: dict[str, str]) -> None:
    """Add a file's SQL and its transitive dependencies to ``sql_by_name`` in topological order."""
    if name in sql_by_name:
        return
    sql = (_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            _collect_sql_dependencies(dependency, sql_by_name)
    sql_by_name[name] = sql


def equivalent_sql(name: str) -> str:
    """Build a self-contained SQL statement for query ``name``, with its dependencies as CTEs."""
    sql_by_name: dict[str, str] = {}
    _collect_sql_dependencies(name, sql_by_name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
