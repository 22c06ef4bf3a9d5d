"""What the queries return, stated a second time in plain DuckDB SQL.

Each file in ``sql/`` is one SELECT over the input tables and over other files, which it names
like tables. The statements are written to be obviously right, not fast, and the tests compare the
queries with them.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files


@cache
def _load_sql_definitions() -> dict[str, str]:
    folder = files(__package__) / "sql"
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in folder.iterdir()
    }


def has_definition(name: str) -> bool:
    """Whether SQL can state the result of the named query."""
    return name in _load_sql_definitions()


def get_definition(name: str) -> str:
    """One self-contained statement for the named query."""
    statements = _load_sql_definitions()
    needs, pending = {}, [name]
    while pending:
        current = pending.pop()
        tables = re.findall(r"\b(?:FROM|JOIN) (\w+)", statements[current])
        needs[current] = sorted(statements.keys() & tables)
        pending += [table for table in needs[current] if table not in needs]
    order = TopologicalSorter(needs).static_order()
    parts = (f"{part} AS (\n{statements[part]})" for part in order)
    return "WITH " + ",\n".join(parts) + f"\nSELECT * FROM {name}"
