"""SQL expression builders that clean and parse raw export values, given a column name.

These expressions run on every value of every row, so well-formed values take a fast path of a few
comparisons and only the rest are trimmed or matched against a regex. They must also stay short:
the JVM does not JIT-compile Spark's generated per-row code once it exceeds 8,000 bytes. They are
SQL strings so that a whole export row can be planned in a few calls instead of a thousand.
"""

import re
from collections.abc import Sequence

from rollbook.functions.sql import quoted
from rollbook.functions.text import WHITESPACE, strip

# Years outside this range, such as 0000 or 9999, are sentinels for "never". The range also bounds
# the size of every table that has one row per day or month.
FIRST_YEAR, LAST_YEAR = 1678, 2261
_YEAR_PATTERN = (
    "(?:167[89]|16[89][0-9]|1[7-9][0-9]{2}|2[01][0-9]{2}|22[0-5][0-9]|226[01])"
)

_ISO_TIMESTAMP_PATTERN = (
    _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?"
)
_SECOND_SUFFIXES = [f":{second:02}" for second in range(60)]
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_WHITESPACE_LAST_BYTES = bytes(char.encode()[-1] for char in WHITESPACE)


def is_missing_token(column: str, tokens: Sequence[str]) -> str:
    """Check whether the value exactly matches a missing-value token; null for null input."""
    return f"{column} IN ({quoted(*tokens)})" if tokens else f"{column} != {column}"


def default_if_missing(
    column: str, tokens: Sequence[str], value: str | None = None, default: str = "NULL"
) -> str:
    """Return ``default`` for nulls and missing-value tokens, else ``value`` or the column itself."""
    return f"IF(NOT {is_missing_token(column, tokens)}, {value or column}, {default})"


def strip_whitespace(column: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    may_end_in_space = (
        f"contains(X'{_WHITESPACE_LAST_BYTES.hex()}', substr(binary({column}), -1))"
    )
    return f"IF({column} < '!' OR {column} > '~' OR {may_end_in_space}, {strip(column)}, {column})"


def parse_timestamp(
    column: str, tokens: Sequence[str] = (), formats: Sequence[str] = ()
) -> str:
    """Parse a ``timestamp_ntz`` in ISO format or one of ``formats``; null if parsing fails."""
    # Spark's cast validates digits and ranges but also accepts short fields, fractional seconds and
    # time zones. Requiring these separators, with nothing after the seconds, rules those out.
    is_canonical = f"""startswith({column}, '20') AND substr({column}, 5, 1) = '-'
        AND substr({column}, 14, 1) = ':' AND substr({column}, 17) IN ({quoted(*_SECOND_SUFFIXES)})"""
    iso_text = f"IF({is_canonical}, {column}, IF({_matches_pattern(column, _ISO_TIMESTAMP_PATTERN)}, {strip(column)}, NULL))"
    parse_exprs = [
        f"try_cast({iso_text} AS timestamp_ntz)",
        *(_parse_with_format(column, fmt) for fmt in formats),
    ]
    return _null_if_matching_token(
        column, tokens, r"\d\d", f"coalesce({', '.join(parse_exprs)})"
    )


def parse_number(column: str, tokens: Sequence[str] = ()) -> str:
    """Parse a finite decimal number as a double; null for other text, such as ``50%`` or ``1f``."""
    # Modulo infinity leaves finite values unchanged and turns infinite values into NaN.
    finite_expr = f"nanvl(try_cast({strip(column)} AS double) % double('inf'), NULL)"
    number_expr = f"""CASE WHEN {column} = '0' THEN 0D WHEN {column} = '100' THEN 100D
                      WHEN {_matches_pattern(column, _DECIMAL_PATTERN)} THEN {finite_expr} END"""
    return _null_if_matching_token(
        column, tokens, rf"^\s*{_DECIMAL_PATTERN}\s*$", number_expr
    )


def _matches_pattern(column: str, pattern: str) -> str:
    return rf"{column} RLIKE r'(?U)\A\s*+{pattern}\s*+\z'"


def _null_if_matching_token(
    column: str, tokens: Sequence[str], pattern: str, value: str
) -> str:
    """Apply ``default_if_missing`` only for tokens that match ``pattern`` and so might parse."""
    parseable_tokens = [token for token in tokens if re.search(pattern, token)]
    return (
        default_if_missing(column, parseable_tokens, value)
        if parseable_tokens
        else value
    )


def _parse_with_format(column: str, pattern: str) -> str:
    # The JSON reader is the only built-in that parses a timestamp_ntz with a custom pattern and
    # returns null instead of raising on malformed input.
    options = f"map('timestampNTZFormat', {quoted(pattern)})"
    timestamps = f"from_json(to_json(array({strip_whitespace(column)})), 'array<timestamp_ntz>', {options})"
    return f"get(filter({timestamps}, time -> year(time) BETWEEN {FIRST_YEAR} AND {LAST_YEAR}), 0)"
