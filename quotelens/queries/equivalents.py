"""Reference implementations of the queries in plain DuckDB SQL. They define the results and are not tuned for scale.

Each file in ``sql/`` contains one SELECT and may reference another file's result by that file's name.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_SQL_DIR = files("quotelens.queries") / "sql"


def sql_names() -> set[str]:
    """Return the names of all queries and intermediate results that have a SQL file."""
    return {
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    }


def equivalent_sql(query_name: str) -> str:
    """Build one SQL statement for a query, with its dependencies as CTEs. Input tables must exist as same-named views."""
    known_names = sql_names()
    sql_by_name = {}
    dependencies = {}
    pending = [query_name]
    while pending:
        cte_name = pending.pop()
        sql_by_name[cte_name] = (_SQL_DIR / f"{cte_name}.sql").read_text(
            encoding="utf-8"
        )
        dependencies[cte_name] = sorted(
            known_names.intersection(
                re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql_by_name[cte_name])
            )
        )
        pending.extend(set(dependencies[cte_name]) - set(sql_by_name))
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {query_name}"
