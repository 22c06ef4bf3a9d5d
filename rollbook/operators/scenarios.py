"""What-if analysis of how alternative settings would change the dashboard metrics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.cells import default_if_missing
from rollbook.functions.enrollment import (
    HAS_COMPANY,
    IS_NEVER_STARTED,
    on_cutover_day,
    has_activity_after_cutover,
)
from rollbook.functions.sql import create_values_df, aliased_columns, quoted, stack
from rollbook.functions.totals import sum_columns
from rollbook.operators.cleaning import (
    cell_readings,
    conform_schema,
    enrich_company,
    cast_cells,
)
from rollbook.schema import TIMESTAMP_COLUMNS
from rollbook.settings import Settings
from rollbook.sources.scratch import materialize

BASE_SCENARIO = "base"

_SCENARIO_DEPENDENT_COLUMNS = (*TIMESTAMP_COLUMNS, "is_internal")


def settings_impact(
    raw_df: DataFrame,
    base_settings: Settings,
    scenarios: Mapping[str, Settings],
    consumer_domains: DataFrame | None = None,
) -> DataFrame:
    """Return one row of metrics for ``base_settings`` and for each scenario, in two passes total.

    Scenarios may differ in staff domain, cutover, as-of date, recent window and time formats.
    ``moved_rows`` counts the rows whose cohort or audience would change.
    """
    if BASE_SCENARIO in scenarios:
        raise ValueError(f"the name {BASE_SCENARIO!r} is taken by the base settings")
    scenarios = {BASE_SCENARIO: base_settings, **scenarios}
    expanded_df = _expand_by_scenario(raw_df, scenarios, consumer_domains)

    def build_scenario_case(build_sql) -> str:
        cases = (
            f"WHEN {quoted(name)} THEN {build_sql(settings)}"
            for name, settings in scenarios.items()
        )
        return f"CASE scenario {' '.join(cases)} END"

    age_days = build_scenario_case(
        lambda settings: f"datediff(DATE '{settings.report_day}', date(enrollment_date))"
    )
    count_exprs = {
        "internal_rows": "count_if(is_internal)",
        "cutover_zero_progress": f"count_if({IS_NEVER_STARTED} AND {build_scenario_case(on_cutover_day)})",
        "week_enrollments": f"count_if({age_days} BETWEEN 0 AND 6)",
        "unreadable_times": " - ".join(
            ["sum(stated)", *(f"count({c})" for c in TIMESTAMP_COLUMNS)]
        ),
    }
    user_metrics = aliased_columns(
        **count_exprs,
        rows="count(*)",
        other_audience="count_if(is_internal != base_is_internal)",
        is_active=f"max({build_scenario_case(lambda settings: has_activity_after_cutover('last_access', settings))})",
        was_active=f"max({has_activity_after_cutover('base_last_access', base_settings)})",
        anchor="max(enrollment_date)",
    )
    scenario_metrics = aliased_columns(
        active_users="count_if(is_active)",
        moved_rows="sum(IF(is_active != was_active, rows, other_audience))",
        start=f"max(anchor) - make_dt_interval({build_scenario_case(lambda settings: settings.recent_days)})",
    )
    metrics_df = materialize(
        expanded_df.groupBy("scenario", "username")
        .agg(*user_metrics)
        .unionByName(
            create_values_df(raw_df.sparkSession, "scenario", [*scenarios]),
            allowMissingColumns=True,
        )
        .groupBy("scenario")
        .agg(*scenario_metrics, *sum_columns(*count_exprs))
    )
    window_metrics_df = (
        expanded_df.join(
            F.broadcast(metrics_df.select("scenario", "start")), "scenario"
        )
        .filter(f"{HAS_COMPANY} AND (start IS NULL OR enrollment_date >= start)")
        .groupBy("scenario")
        .agg(
            *aliased_columns(window_companies="count(DISTINCT company_enriched)"),
            F.count("*").alias("n"),
        )
    )
    return (
        metrics_df.join(window_metrics_df, "scenario", "left")
        .selectExpr(
            *(
                "scenario",
                "active_users",
                "internal_rows",
                "moved_rows",
                "cutover_zero_progress",
            ),
            *("week_enrollments", "window_companies", "n AS window_enrollments"),
            "unreadable_times",
        )
        .fillna(0)
    )


def _expand_by_scenario(
    raw_df: DataFrame,
    scenarios: Mapping[str, Settings],
    consumer_domains: DataFrame | None,
) -> DataFrame:
    """Return each row once per ``scenario``, parsed with that scenario's settings.

    Parsing expressions shared by several scenarios are evaluated only once.
    """
    alias_by_expr: dict[str, str] = {}
    scenario_rows = [
        [
            quoted(name),
            *(
                alias_by_expr.setdefault(exprs[c], f"_{len(alias_by_expr)}")
                for c in _SCENARIO_DEPENDENT_COLUMNS
            ),
        ]
        for name, exprs in zip(scenarios, map(cell_readings, scenarios.values()))
    ]
    base_settings = scenarios[BASE_SCENARIO]
    base_aliases = dict(zip(_SCENARIO_DEPENDENT_COLUMNS, scenario_rows[0][1:]))
    present_count_sql = " + ".join(
        default_if_missing(c, base_settings.missing_tokens, "1", "0")
        for c in TIMESTAMP_COLUMNS
    )
    parsed_df = conform_schema(raw_df).select(
        "*",
        *aliased_columns(
            stated=present_count_sql,
            **{alias: sql for sql, alias in alias_by_expr.items()},
        ),
    )
    return enrich_company(
        cast_cells(parsed_df, base_settings), consumer_domains, base_settings
    ).selectExpr(
        *("username", "status", "progress", "company_enriched", "stated"),
        *(f"{base_aliases[c]} AS base_{c}" for c in ("last_access", "is_internal")),
        stack(["scenario", *_SCENARIO_DEPENDENT_COLUMNS], scenario_rows),
    )
