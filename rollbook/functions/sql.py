"""Helpers for building SQL expression strings."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def quoted(*texts: str) -> str:
    """Format strings as escaped, comma-separated SQL literals."""
    return ", ".join(
        "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'" for text in texts
    )


def sql_literal(value: str | int) -> str:
    """Format a string or integer as a SQL literal."""
    return quoted(value) if isinstance(value, str) else f"{value}L"


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert each SQL expression to a Column aliased to its keyword name."""
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def stack(columns: Sequence[str], rows: Iterable[Sequence[object]]) -> str:
    """Build a ``stack`` expression that expands each input row into ``rows`` of expressions."""
    row_exprs = [", ".join(map(str, row)) for row in rows]
    return f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({', '.join(columns)})"


def create_values_df(
    spark: SparkSession, name: str, values: Sequence[str]
) -> DataFrame:
    """Create a single-column DataFrame. Union it with a table to guarantee a group per value."""
    return spark.sql(f"SELECT col1 AS {name} FROM VALUES {quoted(*values)}")
