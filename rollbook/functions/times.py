"""SQL expression builders for timestamps without a time zone (``timestamp_ntz``).

Exports contain wall-clock times. Unlike Spark's ``date_trunc`` and ``timestampdiff``, nothing here
depends on the session time zone, so timestamps inside a daylight-saving gap are not shifted.
"""

from datetime import date

SECONDS_PER_DAY = 86_400

# Patterns for labels like "Mar 2024" and "Mar 05, 2026".
MONTH_LABEL_FORMAT = "MMM yyyy"
DAY_LABEL_FORMAT = "MMM dd, yyyy"


def start_of_day(day: date) -> str:
    """Return a timestamp literal for midnight at the start of ``day``."""
    return f"TIMESTAMP_NTZ '{day}'"


def truncate_to_month(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its month."""
    return f"trunc(date({timestamp}), 'month')"


def truncate_to_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its hour."""
    return f"CAST(date({timestamp}) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp}))"


def label(timestamp: str, pattern: str) -> str:
    """Format a timestamp's date in English using a Spark datetime pattern."""
    return f"date_format(date({timestamp}), '{pattern}')"


def format_date_range(start: str, end: str, pattern: str) -> str:
    """Format two dates joined by an en dash; null if either is null."""
    return f"concat({label(start, pattern)}, ' – ', {label(end, pattern)})"
