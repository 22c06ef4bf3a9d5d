"""SQL expression builders for the percentages and ratios shown in reports."""


def _round_or_zero(value: str, places: int) -> str:
    # Round half to even directly on doubles. Spark's rounding functions convert through a decimal
    # string and break some ties differently.
    scale = 10**places
    return f"coalesce(rint({value} * {scale}) / {scale}, 0D)"


def percent(part: str, total: str) -> str:
    """Return ``part`` as a percentage of ``total`` to one decimal place; 0 if ``total`` is 0."""
    return _round_or_zero(f"try_divide({part}, {total}) * 100", 1)


def ratio(dividend: str, divisor: str, places: int) -> str:
    """Return the quotient rounded to ``places`` decimal places; 0 if the divisor is 0."""
    return _round_or_zero(f"try_divide({dividend}, {divisor})", places)


COMPLETION_RATE = percent("completions", "enrollments")
