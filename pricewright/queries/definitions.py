"""Reference SQL definitions of the queries, written for DuckDB.

They share no code with the Spark jobs and are not optimised for scale, so they provide an independent
correctness check. A definition may select from others by declaring them on a ``-- Uses:`` line.
"""

from __future__ import annotations

from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parents[1].rglob("*.sql"))
}
_DEPENDENCY_PREFIX = "-- Uses:"


def list_definition_names() -> list[str]:
    """Return the names of all SQL definitions."""
    return list(_SQL_FILES)


def build_sql_definition(name: str) -> str:
    """Build one SQL statement over views named after the raw tables, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8").strip()
        for line in sql.splitlines():
            if line.startswith(_DEPENDENCY_PREFIX):
                for dependency in line.removeprefix(_DEPENDENCY_PREFIX).split(","):
                    add_cte(dependency.strip())
        ctes.setdefault(cte_name, f"{cte_name} AS MATERIALIZED (\n{sql}\n)")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
