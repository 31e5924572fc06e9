"""Independent DuckDB implementations of the named queries, used to cross-check their results.

Each `.sql` file holds one SELECT and is named after its result. A `-- uses: a b=c` line declares
dependencies, exposing the queries `a` and `c` as the CTEs `a` and `b`.
"""

from pathlib import Path

DEPENDENCY_MARKER = "-- uses:"

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether the query `name` has a SQL implementation."""
    return name in _SQL_FILES


def build_statement(name: str) -> str:
    """Build a standalone SQL statement for `name`, inlining its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name, name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(cte_name: str, name: str) -> dict[str, str]:
    """Map CTE names to SQL in dependency order, ending with the query `name` as `cte_name`."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for line in sql.splitlines():
        if line.startswith(DEPENDENCY_MARKER):
            for dependency in line.removeprefix(DEPENDENCY_MARKER).split():
                alias, _, source = dependency.rpartition("=")
                ctes |= _resolve_dependencies(alias or source, source)
    return ctes | {cte_name: sql}
