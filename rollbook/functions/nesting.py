"""SQL expression builders that serialize values to JSON with a given nested layout.

``to_json`` alone cannot write an array that mixes strings and numbers. Converting to ``variant``
can, but corrupts non-ASCII text unless the JVM's default encoding is UTF-8. Instead, Spark
serializes each value, and the enclosing brackets are added by string concatenation.
"""

import json
from collections.abc import Mapping
from typing import Union

from rollbook.functions.sql import quoted

Layout = Mapping[str, Union[str, "Layout"]]


class JsonExpr(str):
    """A SQL expression that already evaluates to a JSON string."""


def to_json_expr(value: str | Layout) -> JsonExpr:
    """Serialize an expression or a layout of expressions to compact JSON, preserving key order."""
    if isinstance(value, JsonExpr):
        return value
    if isinstance(value, str):
        return JsonExpr(rf"regexp_replace(to_json(array({value})), r'\A\[|\]\z', '')")
    members = (
        f"{quoted(json.dumps(key) + ':')} || {to_json_expr(child)}"
        for key, child in value.items()
    )
    return _join_in_brackets("{}", *members)


def _join_in_brackets(brackets: str, *parts: str) -> JsonExpr:
    return JsonExpr(
        f"concat('{brackets[0]}', concat_ws(',', {', '.join(parts)}), '{brackets[1]}')"
    )


def structs_to_json_arrays(structs: str, *fields: str) -> JsonExpr:
    """Serialize each struct in ``structs`` as a JSON array of ``fields``, which may differ in type."""
    items = _join_in_brackets(
        "[]", *(to_json_expr(f"entry.{field}") for field in fields)
    )
    return _join_in_brackets("[]", f"transform({structs}, entry -> {items})")


def extract_struct_fields(structs: str, *fields: str) -> dict[str, str]:
    """Return layout entries that select ``fields`` from the single-element array ``structs``."""
    return {field: f"{structs}[0].{field}" for field in fields}


def filter_structs(structs: str, field: str, value: str) -> str:
    """Filter the array ``structs`` to the elements whose ``field`` equals the string ``value``."""
    return f"filter({structs}, entry -> entry.{field} = {quoted(value)})"
