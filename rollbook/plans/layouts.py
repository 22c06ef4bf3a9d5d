"""Layouts (keys and nesting) of the JSON documents consumed by the dashboard page.

Expressions reference report panels by name. Each panel is an array with one struct per row, sorted
by rank if it has one and by key otherwise, so all of a cohort's series align with its months.
"""

from rollbook.functions.nesting import (
    Layout,
    extract_struct_fields,
    filter_structs,
    structs_to_json_arrays,
)
from rollbook.operators.periods import COMPARED_COUNTS, COMPARISONS


def _top_courses_layout(audience: str) -> Layout:
    courses = filter_structs("top_courses", "audience", audience)
    return {
        "top_course_labels": f"{courses}.course",
        "top_course_vals": f"{courses}.completions",
    }


_EXTERNAL_LAYOUT = {
    **extract_struct_fields(
        "external_kpis",
        "total",
        "completed",
        "in_progress",
        "enrolled_only",
        "completion_rate",
        "unique_companies",
    ),
    "monthly_enroll": "monthly_enrollments.external_enrollments",
    "monthly_complete": "monthly_completions.external_completions",
    "monthly_inprog": "monthly_enrollments.external_in_progress",
    **_top_courses_layout("external"),
    "top_companies": structs_to_json_arrays(
        "top_companies", "company", "enrollments", "completions"
    ),
}

_INTERNAL_LAYOUT = {
    **extract_struct_fields(
        "internal_kpis",
        "total",
        "completed",
        "completion_rate",
        "unique_users",
        "avg_comp",
    ),
    "dept_names": "department_summary.department",
    "dept_enroll": "department_summary.enrollments",
    "dept_complete": "department_summary.completions",
    "dept_rates": "department_summary.rate",
    "dept_monthly": """transform(department_summary.department, name -> named_struct(
        'label', name,
        'data', filter(department_monthly, entry -> entry.department = name).enrollments))""",
    **_top_courses_layout("internal"),
}

_PROFILES_LAYOUT = {
    **extract_struct_fields(
        "profile_kpis", "total_users", "avg_completions", "mobile_pct", "mobile_yes"
    ),
    "dist_labels": "completion_histogram.label",
    "dist_vals": "completion_histogram.users",
    "title_group_labels": "role_summary.role",
    "title_group_users": "role_summary.users",
    "title_group_rates": "role_summary.rate",
    "title_groups_full": structs_to_json_arrays(
        "role_summary", "role", "users", "enrollments", "completions", "rate"
    ),
    "top_users": structs_to_json_arrays(
        "top_users", "username", "company", "job_title", "completions", "enrollments"
    ),
    "branch_labels": "branch_distribution.branch",
    "branch_vals": "branch_distribution.enrollments",
}

_OVERALL_LAYOUT = {
    **extract_struct_fields(
        "overall_kpis", "total", "completed", "unique_users", "completion_rate"
    ),
    "monthly_enroll": "monthly_enrollments.enrollments",
    "monthly_complete": "monthly_completions.completions",
    "monthly_logins": "monthly_logins.logins",
    **_top_courses_layout("all"),
    **extract_struct_fields("overall_kpis", "ext_total", "int_total"),
}

COHORT_LAYOUT: Layout = {
    "months": "monthly_enrollments.label",
    "ext": _EXTERNAL_LAYOUT,
    "int": _INTERNAL_LAYOUT,
    "profiles": _PROFILES_LAYOUT,
    "all": _OVERALL_LAYOUT,
}

COHORT_SPLIT_LAYOUT: Layout = {
    "lUsers": "legacy_users",
    "aUsers": "active_users",
    "tot": "total_users",
    "lPct": "legacy_pct",
}

ZERO_PROGRESS_LAYOUT: Layout = {
    "total": "kpis[0].total",
    "migDay": "kpis[0].cutover_day",
    "migPct": "kpis[0].cutover_pct",
    "bulkUsers": "kpis[0].bulk_users",
    "crsLabels": filter_structs("leaders", "section", "course") + ".label",
    "crsVals": filter_structs("leaders", "section", "course") + ".enrollments",
    "dtLabels": filter_structs("leaders", "section", "day") + ".label",
    "dtVals": filter_structs("leaders", "section", "day") + ".enrollments",
}

# Columns displayed for each company, by leaderboard.
LEADERBOARD_COLUMNS = {
    "by_users": ("company", "users", "rate"),
    "by_vol": ("company", "enrollments", "completions", "users"),
    "by_rate": ("company", "rate", "enrollments"),
    "by_intensity": ("company", "intensity", "users"),
    "recent": ("company", "users", "last_enrolled", "rate"),
}

COMPANY_WINDOW_LAYOUT: Layout = {
    "n_cos": "totals[0].companies",
    "total_users": "totals[0].total_users",
    "total_enroll": "totals[0].total_enrollments",
    "total_complete": "totals[0].total_completions",
    "rate": "totals[0].rate",
    **{
        board: structs_to_json_arrays(
            filter_structs("boards", "board", board), *columns
        )
        for board, columns in LEADERBOARD_COLUMNS.items()
    },
    "insights": "insights.sentence",
}

COMPARISON_LAYOUT: Layout = {
    **extract_struct_fields("visits", "last_login"),
    **{
        name: extract_struct_fields(
            filter_structs("comparisons", "comparison", name),
            "range_cur",
            "range_prior",
            *COMPARED_COUNTS,
        )
        for name in COMPARISONS
    },
}
