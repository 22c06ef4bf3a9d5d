"""Clean and cast raw exports into the typed rows used by all metrics.

All steps except ``flag_active`` are stateless and row-wise, so they also work on streams.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.errors import MissingColumnsError
from rollbook.functions.cells import (
    parse_number,
    parse_timestamp,
    strip_whitespace,
    default_if_missing,
)
from rollbook.functions.sql import quoted
from rollbook.functions.text import email_domain
from rollbook.operators.cohorts import flag_active
from rollbook.operators.skew import salted_join
from rollbook.schema import (
    EXPORT_COLUMNS,
    PLACEHOLDERS,
    REQUIRED_COLUMNS,
    TIMESTAMP_COLUMNS,
)
from rollbook.settings import DEFAULT_SETTINGS, Settings

CLEANED_COLUMNS = (
    "row_id",
    *EXPORT_COLUMNS,
    "is_internal",
    "is_active",
    "company_enriched",
)

# Defaults for missing values in text columns.
TEXT_DEFAULTS = {"status": "", "job_title": "", "branch": "Unspecified", "mobile": "No"}

# Consumer domain tables up to this size are inlined as literals instead of joined.
MAX_INLINE_DOMAINS = 10_000


def conform_schema(
    raw: DataFrame, required_cols: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Validate that required columns exist and add missing optional columns as nulls.

    ``has_progress`` records whether the source export had a progress column, so that unknown
    progress is not mistaken for zero progress.
    """
    if missing_required := set(required_cols).difference(raw.columns):
        raise MissingColumnsError(missing_required)
    missing_optional = [name for name in EXPORT_COLUMNS if name not in raw.columns]
    new_cols = {name: F.lit(None).cast("string") for name in missing_optional}
    if "has_progress" not in raw.columns:
        new_cols["has_progress"] = F.lit("progress" not in missing_optional)
    return raw.withColumns(new_cols)


def nullify_missing_tokens(
    raw: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replace export values that exactly match a missing-value token with null."""
    return _with_sql_columns(raw, _null_if_missing_exprs(settings))


def cast_cells(raw: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Cast export columns, apply defaults and add ``is_internal``. Other columns pass through."""
    return _with_sql_columns(conform_schema(raw), cell_readings(settings)).drop(
        "has_progress"
    )


def cell_readings(settings: Settings) -> dict[str, str]:
    """Return the SQL for each ``cast_cells`` column, evaluated on ``conform_schema`` output."""
    return {
        **_null_if_missing_exprs(settings),
        **{
            c: parse_timestamp(c, settings.missing_tokens, settings.time_formats)
            for c in TIMESTAMP_COLUMNS
        },
        **_normalized_text_exprs(settings),
        "progress": _progress_expr(settings),
        "is_internal": _is_internal_expr(settings),
    }


def _with_sql_columns(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
    return df.withColumns({name: F.expr(sql) for name, sql in exprs.items()})


def _null_if_missing_exprs(settings: Settings) -> dict[str, str]:
    return {
        name: default_if_missing(name, settings.missing_tokens)
        for name in EXPORT_COLUMNS
    }


def _normalized_text_exprs(settings: Settings) -> dict[str, str]:
    """Return SQL that trims text columns and applies their defaults.

    Only missing values get the default, so a whitespace-only branch becomes an empty string.
    """
    exprs = {
        name: default_if_missing(
            name, settings.missing_tokens, strip_whitespace(name), quoted(default)
        )
        for name, default in TEXT_DEFAULTS.items()
    }
    return exprs | {"mobile": f"upper({exprs['mobile']})"}


def _progress_expr(settings: Settings) -> str:
    """Return SQL for progress: 0 if missing or unparseable, null if the column was not exported."""
    parsed_sql = parse_number("progress", settings.missing_tokens)
    return f"IF(has_progress, coalesce({parsed_sql}, 0D), NULL)"


def _is_internal_expr(settings: Settings) -> str:
    """Return a SQL predicate matching emails at the internal domain, excluding subdomains."""
    suffix = quoted(f"@{settings.internal_domain.lower()}")
    return f"coalesce(endswith(lower({strip_whitespace('email')}), {suffix}), false)"


def enrich_company(
    rows: DataFrame,
    consumer_domains: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add ``company_enriched``: the stated company, falling back to the email domain, then ``''``.

    Domains in ``consumer_domains`` (column ``email_domain``) are not used as company names. If that
    table is not given, ``settings.consumer_domains`` is used.
    """
    company_sql = f"""CASE WHEN _stated NOT IN ({quoted(*PLACEHOLDERS)}) THEN _stated
                       WHEN is_consumer THEN ''
                       ELSE coalesce(_domain, '') END"""
    return (
        _with_sql_columns(
            rows,
            {"_stated": strip_whitespace("company"), "_domain": email_domain("email")},
        )
        .transform(flag_consumer_domains, "_domain", consumer_domains, settings)
        .withColumn("company_enriched", F.expr(company_sql))
        .drop("_stated", "_domain", "is_consumer")
    )


def flag_consumer_domains(
    rows: DataFrame, domain: str, consumer_domains: DataFrame | None, settings: Settings
) -> DataFrame:
    """Add ``is_consumer``, indicating whether column ``domain`` is in ``consumer_domains``.

    If that table is not given, ``settings.consumer_domains`` is used.
    """
    domain_list = settings.consumer_domains
    if consumer_domains is not None:
        lookup_df = consumer_domains.select("email_domain").filter(
            "email_domain IS NOT NULL"
        )
        domain_list = [
            row.email_domain for row in lookup_df.take(MAX_INLINE_DOMAINS + 1)
        ]
        if len(domain_list) > MAX_INLINE_DOMAINS:
            lookup_df = (
                lookup_df.distinct().toDF(domain).withColumn("is_consumer", F.lit(True))
            )
            joined = salted_join(rows, lookup_df, [domain], salt="*", how="left")
            return joined.fillna({"is_consumer": False})
    return rows.withColumn("is_consumer", F.col(domain).isin(list(domain_list)))


def clean_enrollments(
    raw: DataFrame,
    consumer_domains: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return typed rows with audience, activity and company. Keeps all rows, including duplicates.

    Persist the result when several jobs use it: with ``is_active`` precomputed, no metric needs a
    join.
    """
    typed = cast_cells(conform_schema(raw, ("row_id", *REQUIRED_COLUMNS)), settings)
    rows = flag_active(enrich_company(typed, consumer_domains, settings), settings)
    extra_cols = [
        rows[i] for i, name in enumerate(rows.columns) if name not in CLEANED_COLUMNS
    ]
    return rows.select(*CLEANED_COLUMNS, *extra_cols)
