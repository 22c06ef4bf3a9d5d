"""Classify role families and departments using ordered substring rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.sql import quoted
from rollbook.schema import PLACEHOLDERS
from rollbook.settings import DEFAULT_SETTINGS, Rules, Settings

UNSPECIFIED_ROLE = "Not Specified"
OTHER_ROLE = "Other"


def _first_match_sql(column: str, rules: Rules, default: str) -> str:
    result_sql = quoted(default)
    for label, substrings in reversed(rules):
        condition = " OR ".join(
            f"contains({column}, {quoted(substring)})" for substring in substrings
        )
        result_sql = f"IF({condition or 'false'}, {quoted(label)}, {result_sql})"
    return result_sql


def with_role(
    table: DataFrame, title: str = "job_title", settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the ``role`` family from the first rule matching the job title, which must be trimmed."""
    has_title = f"_text NOT IN ({quoted(*map(str.lower, PLACEHOLDERS))})"
    role_sql = _first_match_sql("_text", settings.role_rules, OTHER_ROLE)
    role = F.expr(f"IF({has_title}, {role_sql}, '{UNSPECIFIED_ROLE}')")
    return (
        table.withColumn("_text", F.lower(title)).withColumn("role", role).drop("_text")
    )


def with_department(df: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add ``department``, derived from the email local part for staff rows and null otherwise."""
    local_part = F.expr("IF(is_internal, lower(substring_index(email, '@', 1)), NULL)")
    department_sql = _first_match_sql(
        "_text", settings.department_rules, settings.default_department
    )
    department = F.expr(f"IF(_text IS NULL, NULL, {department_sql})")
    return (
        df.withColumn("_text", local_part)
        .withColumn("department", department)
        .drop("_text")
    )
