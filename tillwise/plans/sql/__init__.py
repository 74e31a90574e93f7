"""Reference implementations of the jobs in single-machine DuckDB SQL.

The library never runs these queries; tests compare each job with its reference query. Two comment
directives let queries build on each other:

``-- uses: a, b``
    Queries ``a`` and ``b`` and their transitive dependencies are available as CTEs.
``-- repeats: c``
    The file contains only a ``WITH`` clause. Its result is query ``c``, re-evaluated with the
    clause's CTEs overriding the queries of the same names.
"""

import re
from collections.abc import Collection
from pathlib import Path

SQL_FOLDER = Path(__file__).parent


def build_statement(
    name: str, *extra_folders: Path, given: Collection[str] = ()
) -> str:
    """Build the full query for ``<name>.sql``. Tables named in ``given`` are left undefined."""
    folders = (SQL_FOLDER, *extra_folders)
    paths = {path.stem: path for folder in folders for path in folder.glob("*.sql")}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes or cte_name in given:
            return
        sql = paths[cte_name].read_text(encoding="utf-8")
        for dependency in _parse_directive("uses", sql):
            add_cte(dependency)
        for base_query in _parse_directive("repeats", sql):
            overrides = re.findall(r"(\w+) AS \(", sql)
            sql += f"FROM ({build_statement(base_query, *extra_folders, given=overrides)})\n"
        ctes[cte_name] = sql

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _parse_directive(directive: str, sql: str) -> list[str]:
    match = re.search(rf"^-- {directive}: (.+)$", sql, re.MULTILINE)
    return match.group(1).split(", ") if match else []
