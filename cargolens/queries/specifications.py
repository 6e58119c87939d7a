"""Reference SQL for the queries, run in DuckDB against views named after the input tables.

These statements favour obvious correctness over performance, and tests compare each query with
its reference SQL. Header comments in each file declare its dependencies:

    -- uses: a, b               includes statements a and b as CTEs
    -- reruns: a with t = b     defines `a_rerun`: statement a, with table t replaced by b
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_sql_specification(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_sql_specification(name: str, **table_overrides: str) -> str:
    """Build the full SQL statement for a query, including its dependencies as CTEs."""
    override_ctes = {
        table: f"SELECT * FROM {source}\n" for table, source in table_overrides.items()
    }
    ctes = override_ctes | _resolve_sql_dependencies(name) | override_ctes
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}\n"


def _resolve_sql_dependencies(name: str) -> dict[str, str]:
    """Return SQL by name for a statement and its dependencies, in topological order."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    ctes = {}
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            ctes |= _resolve_sql_dependencies(dependency)
    for dependency, override_clause in re.findall(
        r"^-- reruns: (\w+) with (.+)$", sql, re.MULTILINE
    ):
        table_overrides = dict(re.findall(r"(\w+) = (\w+)", override_clause))
        ctes[f"{dependency}_rerun"] = build_sql_specification(
            dependency, **table_overrides
        )
    return ctes | {name: sql}
