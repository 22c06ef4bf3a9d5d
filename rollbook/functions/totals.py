"""Aggregates that support partial aggregation, so hot keys can be split to mitigate skew."""

from collections.abc import Mapping
from typing import Literal, NamedTuple

from pyspark.sql import Column

from rollbook.functions.sql import aliased_columns


class Aggregate(NamedTuple):
    """A per-row SQL ``value`` and the function that both aggregates it and merges partial results."""

    function: Literal["sum", "min", "max"]
    value: str


Aggregates = Mapping[str, Aggregate]


def row_count(*conditions: str) -> Aggregate:
    """Count the rows that satisfy all the SQL conditions."""
    return Aggregate(
        "sum", f"IF({' AND '.join(conditions)}, 1L, 0L)" if conditions else "1L"
    )


def sum_of(value: str) -> Aggregate:
    """Return an aggregate for the sum of ``value``."""
    return Aggregate("sum", value)


def min_of(value: str) -> Aggregate:
    """Return an aggregate for the minimum non-null ``value``."""
    return Aggregate("min", value)


def max_of(value: str) -> Aggregate:
    """Return an aggregate for the maximum non-null ``value``."""
    return Aggregate("max", value)


def aggregate_rows(aggregates: Aggregates) -> list[Column]:
    """Build expressions that compute the aggregates from input rows."""
    return aliased_columns(
        **{name: f"{agg.function}({agg.value})" for name, agg in aggregates.items()}
    )


def merge_partial_aggregates(aggregates: Aggregates) -> list[Column]:
    """Build expressions that merge partial aggregates stored in columns of the same names."""
    return aliased_columns(
        **{name: f"{agg.function}({name})" for name, agg in aggregates.items()}
    )


def sum_columns(*names: str) -> list[Column]:
    """Build expressions that sum each column, keeping its name."""
    return aliased_columns(**{name: f"sum({name})" for name in names})
