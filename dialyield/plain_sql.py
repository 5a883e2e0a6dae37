"""DuckDB reference queries that reproduce the jobs' results at their default settings.

The queries are stored next to the jobs, in ``plans/sql`` and ``streaming/sql``. They are written for
clarity, not for scale, and the tests compare job output against them. A query lists any other
queries it depends on in a line that starts with ``-- uses:``.
"""

from pathlib import Path

_USES_PREFIX = "-- uses:"


def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def names() -> list[str]:
    """Return the names of the available reference queries."""
    return list(_find_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies as CTEs."""
    sql_files, ctes = _find_sql_files(), {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_PREFIX):
                for dependency in line.removeprefix(_USES_PREFIX).split(","):
                    add_cte(dependency.strip())
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
