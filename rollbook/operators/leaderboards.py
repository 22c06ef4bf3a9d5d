"""Totals, leaderboards and insights for the company tab, from ``companies.company_metrics``."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.numbers import percent
from rollbook.functions.sql import create_values_df, aliased_columns, quoted, stack
from rollbook.operators.companies import METRICS
from rollbook.operators.ordering import top_k
from rollbook.settings import DEFAULT_SETTINGS, Settings


class _Insight(NamedTuple):
    """Template for an insight about a leaderboard's top company or a time window's ``totals``.

    All fields except ``source`` are SQL expressions.
    """

    source: str
    figure: str
    sentence: str
    enrollments: str = "NULL"


def _printf_sql(template: str, *args: str) -> str:
    return f"printf({quoted(template)}, {', '.join(args)})"


_INSIGHTS = (
    _Insight(
        "by_users",
        "double(users)",
        _printf_sql(
            "%s has the most learners: %,d, with %,d enrollments.",
            "company",
            "users",
            "enrollments",
        ),
        enrollments="enrollments",
    ),
    _Insight(
        "by_rate",
        "rate",
        _printf_sql(
            "%s has the best completion rate: %.1f%% of %,d enrollments.",
            "company",
            "rate",
            "enrollments",
        ),
        enrollments="enrollments",
    ),
    _Insight(
        "totals",
        "share",
        _printf_sql(
            "The five largest companies hold %.1f%% of all company enrollments.",
            "share",
        ),
    ),
    _Insight(
        "by_intensity",
        "intensity",
        _printf_sql(
            "%s takes the most courses: %.1f per learner.", "company", "intensity"
        ),
    ),
)


def company_totals(
    metrics_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per time window with totals and the top five companies' enrollment share.

    Users are counted once per company. The share is null if there are fewer than five companies.
    """
    windows_df = create_values_df(
        metrics_df.sparkSession, "window_name", settings.window_names
    )
    top_five_df = top_k(
        metrics_df, ["window_name"], [F.desc("enrollments")], 5
    ).selectExpr("window_name", "enrollments AS of_largest")
    share_sql = percent("sum(of_largest)", "sum(enrollments)")
    total_aggs = aliased_columns(
        companies="count(company)",
        total_users="ifnull(sum(users), 0)",
        total_enrollments="ifnull(sum(enrollments), 0)",
        total_completions="ifnull(sum(completions), 0)",
        rate=percent("sum(completions)", "sum(enrollments)"),
        top_five_share=f"IF(count(of_largest) = 5, {share_sql}, NULL)",
    )
    return (
        metrics_df.unionByName(top_five_df, allowMissingColumns=True)
        .unionByName(windows_df, allowMissingColumns=True)
        .groupBy("window_name")
        .agg(*total_aggs)
    )


def build_company_leaderboards(
    metrics_df: DataFrame, settings: Settings = DEFAULT_SETTINGS, k: int = 10
) -> DataFrame:
    """Build five top-``k`` leaderboards per time window, breaking ties by company name.

    ``by_rate`` and ``by_intensity`` only include companies that meet a minimum size. ``recent``
    repeats the recent window's ``by_users`` leaderboard in every window, with the last enrollment
    date added.
    """
    scores = {
        "by_users": "double(users)",
        "by_vol": "double(enrollments)",
        "by_rate": f"IF(enrollments >= {settings.min_enrollments_for_rate}, rate, NULL)",
        "by_intensity": f"IF(users >= {settings.min_users_for_intensity}, intensity, NULL)",
    }
    is_recent = (
        f"window_name = {quoted(settings.recent_window)} AND last_enrolled IS NOT NULL"
    )
    recent_score = f"IF({is_recent}, double(users), NULL)"
    leaderboard_specs = [
        *(("window_name", quoted(board), score) for board, score in scores.items()),
        *(
            (quoted(window), "'recent'", recent_score)
            for window in settings.window_names
        ),
    ]
    scored_df = metrics_df.selectExpr(
        stack(["window_name", "board", "score"], leaderboard_specs),
        "company",
        *METRICS,
        "last_enrolled",
    ).filter("score IS NOT NULL")
    return top_k(
        scored_df, ["window_name", "board"], [F.desc("score"), "company"], k
    ).selectExpr(
        "window_name",
        "board",
        "rank",
        "company",
        *METRICS,
        "IF(board = 'recent', date(last_enrolled), NULL) AS last_enrolled",
    )


def company_insights(leaderboards_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Generate up to four numbered insight sentences per time window.

    The inputs come from ``build_company_leaderboards`` and ``company_totals``.
    """
    columns = ["source", "insight", "figure", "enrollments", "sentence"]
    insight_rows = [
        (
            quoted(insight.source),
            number,
            insight.figure,
            insight.enrollments,
            insight.sentence,
        )
        for number, insight in enumerate(_INSIGHTS, start=1)
    ]
    shares_df = totals_df.selectExpr(
        "window_name", "'totals' AS board", "top_five_share AS share"
    )
    return (
        leaderboards_df.filter("rank = 1")
        .unionByName(shares_df, allowMissingColumns=True)
        .selectExpr("window_name", "board", "company", stack(columns, insight_rows))
        .filter("source = board AND figure IS NOT NULL")
        .select(
            "window_name", "insight", "company", "figure", "enrollments", "sentence"
        )
    )
