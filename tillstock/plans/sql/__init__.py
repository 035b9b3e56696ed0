"""DuckDB SQL equivalents of the exact queries, using the original ERP table names.

Each file defines one query. It can reference another file by name as a CTE, or put the name in
braces to inline that file as a subquery, evaluated over the referencing file's filtered tables.
"""

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent


def build_statement(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained SQL statement from the named file and its dependencies."""
    paths = {
        path.stem: path
        for sql_dir in (SQL_DIR, *extra_dirs)
        for path in sql_dir.glob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = paths[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:from|join)\s+(\w+)", sql):
            if dependency in paths and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = re.sub(
            r"(?<=from )\{(\w+)\}",
            lambda match: f"({build_statement(match[1], *extra_dirs)})",
            sql,
        )

    add_cte(name)
    cte_sql = ",\n".join(f"{table} as (\n{sql})" for table, sql in ctes.items())
    return f"with {cte_sql}\nselect * from {name}"
