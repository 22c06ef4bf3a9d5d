"""Build the five dashboard reports, each as a flat table and a JSON document.

A report consists of panels: small DataFrames that are computed once and reused for both outputs.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from rollbook.functions.nesting import JsonExpr, Layout, to_json_expr
from rollbook.functions.sql import aliased_columns, quoted
from rollbook.operators import (
    breakdowns,
    kpis,
    leaderboards,
    learners,
    series,
    zero_progress,
)
from rollbook.operators.cohorts import COHORTS
from rollbook.operators.companies import company_metrics
from rollbook.operators.periods import compare_periods
from rollbook.plans import layouts
from rollbook.settings import DEFAULT_SETTINGS, Settings
from rollbook.sources.scratch import materialize, run_concurrently

# Key columns that identify a row within a cohort, for each multi-row panel of the cohort report.
PANEL_KEYS = {
    "department_summary": ("department",),
    "department_monthly": ("department", "month_start"),
    "completion_histogram": ("bucket",),
    "role_summary": ("role",),
    "branch_distribution": ("branch",),
    "monthly_enrollments": ("month_start",),
    "monthly_completions": ("month_start",),
    "monthly_logins": ("month_start",),
    "top_courses": ("audience", "rank"),
    "top_companies": ("rank",),
    "top_users": ("rank",),
}


class Report(NamedTuple):
    """A report as a flat ``table`` and as a single-row ``document`` with a ``json`` column."""

    table: DataFrame
    document: DataFrame


def cohort_report(
    users: DataFrame,
    cohort_metrics: DataFrame,
    facet_counts: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> Report:
    """Build each cohort's month labels and its external, internal, profile and overall sections.

    The table has one row per cohort, ``panel``, ``item`` and ``measure``. Each input feeds several
    panels, so all inputs should be materialized.
    """
    panels = {
        "external_kpis": breakdowns.external_kpis(facet_counts),
        "internal_kpis": kpis.internal_kpis(cohort_metrics),
        "overall_kpis": kpis.overall_kpis(cohort_metrics),
        "profile_kpis": kpis.profile_kpis(cohort_metrics),
        "department_summary": breakdowns.department_summary(facet_counts),
        "department_monthly": series.department_monthly(facet_counts),
        "completion_histogram": kpis.completion_histogram(cohort_metrics),
        "role_summary": learners.role_summary(users, settings),
        "branch_distribution": breakdowns.branch_distribution(facet_counts),
        "monthly_enrollments": series.monthly_enrollments(facet_counts),
        "monthly_completions": series.monthly_completions(facet_counts),
        "monthly_logins": series.monthly_logins(facet_counts),
        "top_courses": breakdowns.top_courses(facet_counts),
        "top_companies": breakdowns.top_companies(facet_counts),
        "top_users": learners.top_users(users),
    }
    unioned_df = materialize(_union_panels(panels, ["cohort"]))
    values_sql = ", ".join(
        _panel_values_sql(name, panel) for name, panel in panels.items()
    )
    collected_df = _collect_panels(unioned_df, list(panels), ["cohort"])
    return Report(
        unioned_df.selectExpr("cohort", f"inline(coalesce({values_sql}))"),
        _build_keyed_document(collected_df, "cohort", COHORTS, layouts.COHORT_LAYOUT),
    )


def cohort_split_report(cohort_metrics: DataFrame) -> Report:
    """Report how many users returned after the platform migration."""
    split_df = kpis.cohort_split(cohort_metrics)
    return Report(split_df, _build_document(split_df, layouts.COHORT_SPLIT_LAYOUT))


def zero_progress_report(
    enrollments: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> Report:
    """Report never-started enrollments by ``section``: four KPIs plus the top courses and days."""
    counts = materialize(zero_progress.zero_progress_counts(enrollments))
    kpis_df = zero_progress.zero_progress_kpis(counts, settings)
    rankings_df = zero_progress.top_zero_progress_courses_and_days(counts)
    collected_df = _materialize_panels(
        {"kpis": kpis_df, "leaders": rankings_df}, keys=[]
    )
    table = (
        collected_df.selectExpr("inline(kpis)")
        .unpivot([], kpis_df.columns, "section", "figure")
        .selectExpr("section", "1 AS rank", "'' AS label", "figure")
        .union(collected_df.selectExpr("inline(leaders)").select(*rankings_df.columns))
    )
    return Report(table, _build_document(collected_df, layouts.ZERO_PROGRESS_LAYOUT))


def company_report(
    enrollments: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> Report:
    """Build company leaderboards per time window. The document also includes totals and insights."""
    metrics = materialize(company_metrics(enrollments, settings))
    leaderboards_df, totals = run_concurrently(
        lambda: materialize(leaderboards.build_company_leaderboards(metrics, settings)),
        lambda: materialize(leaderboards.company_totals(metrics, settings)),
    )
    insights = leaderboards.company_insights(leaderboards_df, totals)
    collected_df = _materialize_panels(
        {"boards": leaderboards_df, "totals": totals, "insights": insights},
        ["window_name"],
    )
    layout = layouts.COMPANY_WINDOW_LAYOUT
    return Report(
        leaderboards_df,
        _build_keyed_document(
            collected_df, "window_name", settings.window_names, layout
        ),
    )


def comparison_report(
    cohort_metrics: DataFrame,
    facet_counts: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> Report:
    """Compare each cohort's week, month and year with the prior period, and add its latest login."""
    as_of = settings.report_day
    comparisons_df = compare_periods(facet_counts, as_of, as_of).drop("as_of")
    collected_df = _materialize_panels(
        {"comparisons": comparisons_df, "visits": kpis.last_login(cohort_metrics)},
        ["cohort"],
    )
    return Report(
        collected_df.selectExpr(
            "cohort", "inline(comparisons)", "visits[0].last_login AS last_login"
        ),
        _build_keyed_document(
            collected_df,
            "cohort",
            ("all", "active", "legacy"),
            layouts.COMPARISON_LAYOUT,
        ),
    )


def _union_panels(panels: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union the panels, packing each row into a struct column (rank first) named after its panel."""
    struct_dfs = []
    for name, panel in panels.items():
        columns = sorted(
            (c for c in panel.columns if c not in keys), key=lambda c: c != "rank"
        )
        struct_dfs.append(
            panel.selectExpr(*keys, f"struct({', '.join(columns)}) AS {name}")
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), struct_dfs)


def _collect_panels(
    unioned_df: DataFrame, panel_names: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Group the unioned panels by key and collect each panel into a sorted array."""
    agg_exprs = {name: f"sort_array(collect_list({name}))" for name in panel_names}
    return unioned_df.groupBy(*keys).agg(*aliased_columns(**agg_exprs))


def _materialize_panels(
    panels: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Union, collect and materialize the panels, which must be bounded in size."""
    return materialize(_collect_panels(_union_panels(panels, keys), list(panels), keys))


def _panel_values_sql(name: str, panel: DataFrame) -> str:
    """Return SQL that unpivots a panel row into an array of structs, or null for other panels' rows."""
    keys = PANEL_KEYS.get(name, ())
    item_sql = " || '|' || ".join(f"string({name}.{key})" for key in keys) or "''"
    struct_exprs = []
    for column, dtype in panel.drop("cohort", *keys).dtypes:
        value = f"{name}.{column}"
        number, text = ("NULL", value) if dtype == "string" else (value, "NULL")
        struct_exprs.append(
            f"""struct('{name}' AS panel, {item_sql} AS item, '{column}' AS measure,
                       double({number}) AS number_value, string({text}) AS text_value)"""
        )
    return f"IF({name} IS NULL, NULL, array({', '.join(struct_exprs)}))"


def _build_document(df: DataFrame, layout: Layout) -> DataFrame:
    return df.selectExpr(f"{to_json_expr(layout)} AS json")


def _build_keyed_document(
    collected_df: DataFrame, key: str, key_values: Sequence[str], layout: Layout
) -> DataFrame:
    """Build a JSON document that maps each of ``key_values`` to an object with the given layout."""
    bodies_df = collected_df.selectExpr(key, f"{to_json_expr(layout)} AS body")
    fields = {
        value: JsonExpr(f"max(body) FILTER (WHERE {key} = {quoted(value)})")
        for value in key_values
    }
    return _build_document(bodies_df, fields)
