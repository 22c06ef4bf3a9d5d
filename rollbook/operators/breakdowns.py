"""Cohort enrollment breakdowns by department, course, company and branch, from facet counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.numbers import COMPLETION_RATE, percent
from rollbook.functions.totals import sum_columns
from rollbook.operators.cohorts import summarize_cohorts
from rollbook.operators.ordering import top_k, with_running_totals
from rollbook.operators.tallies import facet


def department_summary(facet_counts: DataFrame) -> DataFrame:
    """Return staff enrollments, completions and completion rate by cohort and department."""
    return (
        facet(facet_counts, "department")
        .groupBy("cohort", "department")
        .agg(*sum_columns("enrollments", "completions"))
        .withColumn("rate", F.expr(COMPLETION_RATE))
    )


def top_courses(facet_counts: DataFrame, k: int = 10, k_overall: int = 12) -> DataFrame:
    """Return each cohort's most completed courses: ``k`` per audience, ``k_overall`` combined."""
    counts = facet(facet_counts, "course").selectExpr(
        "cohort",
        "course",
        """stack(3, 'external', external_completions,
                    'internal', completions - external_completions,
                    'all', completions) AS (audience, completions)""",
    )
    order = [F.desc("completions"), "course"]
    return (
        top_k(
            counts.filter("completions > 0"),
            ["cohort", "audience"],
            order,
            max(k, k_overall),
        )
        .filter(f"rank <= IF(audience = 'all', {k_overall}, {k})")
        .select("cohort", "audience", "rank", "course", "completions")
    )


def company_counts(facet_counts: DataFrame) -> DataFrame:
    """Return external enrollments by cohort, company and status, treating ``''`` as a company."""
    return facet(facet_counts, "company").selectExpr(
        "cohort",
        "company",
        "enrollments",
        "completions",
        "external_in_progress AS in_progress",
        "external_enrolled_only AS enrolled_only",
    )


def external_kpis(facet_counts: DataFrame) -> DataFrame:
    """Return each cohort's external enrollments by status, completion rate and company count."""
    return summarize_cohorts(
        company_counts(facet_counts),
        total="sum(enrollments)",
        completed="sum(completions)",
        in_progress="sum(in_progress)",
        enrolled_only="sum(enrolled_only)",
        completion_rate=percent("sum(completions)", "sum(enrollments)"),
        unique_companies="count(company)",
    )


def top_companies(facet_counts: DataFrame, k: int = 15) -> DataFrame:
    """Return each cohort's top ``k`` companies by external enrollments."""
    order = [F.desc("enrollments"), "company"]
    return top_k(company_counts(facet_counts), ["cohort"], order, k).select(
        "cohort", "rank", "company", "enrollments", "completions"
    )


def branch_distribution(facet_counts: DataFrame) -> DataFrame:
    """Rank all platform branches by external enrollments within each cohort."""
    counts = facet(facet_counts, "branch").select("cohort", "branch", "enrollments")
    order = [F.desc("enrollments"), "branch"]
    return with_running_totals(counts, ["cohort"], order, {"rank": "1"}).selectExpr(
        "cohort", "branch", "int(rank) AS rank", "enrollments"
    )
