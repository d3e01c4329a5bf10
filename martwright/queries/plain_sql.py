"""Independent reference implementations of the queries in plain DuckDB SQL, used to test their results.

Each statement is stored in a `.sql` file next to its query. A `-- uses: a, b as c` line declares other
SQL files it reads as tables, and `{white_space}` is a placeholder for the characters that trimming removes.
"""

from __future__ import annotations

import re
from pathlib import Path

from martwright.functions.text import WHITE_SPACE


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def build_plain_sql(name: str) -> str:
    """Build the named SQL statement over views of the input tables, inlining its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, _find_sql_files(), ctes)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    whitespace_expr = " || ".join(f"chr({ord(character)})" for character in WHITE_SPACE)
    return f"WITH {cte_definitions}\nSELECT * FROM {name}".replace(
        "{white_space}", whitespace_expr
    )


def _collect_dependencies(
    reference: str, sql_files: dict[str, Path], ctes: dict[str, str]
) -> None:
    """Recursively add a statement's dependencies to `ctes`, followed by the statement itself."""
    name, _, alias = reference.partition(" as ")
    sql = sql_files[name].read_text(encoding="utf-8")
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            _collect_dependencies(dependency, sql_files, ctes)
    ctes.setdefault(alias or name, sql)
