"""Models trained on the master table. Predictive models hold out the most recent months."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.enrollment import IS_COMPLETED
from rollbook.functions.times import start_of_day
from rollbook.models import company_effects, completion, forecast, roles, segments
from rollbook.models.lapse import predict_lapse_risk
from rollbook.models.recommendations import recommend_courses
from rollbook.queries.inputs import (
    FORECAST_START,
    HOLDOUT_START,
    DEFAULT_QUERY_SETTINGS,
    enriched_rows,
    resolve_output_dir,
    typed_rows,
)
from rollbook.settings import Settings


def course_adjusted_company_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Compute each company's completion index, adjusted for course mix and small sample sizes."""
    return company_effects.course_adjusted_company_rates(
        enriched_rows(spark, data_dir, settings)
    )


def completion_likelihood(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_QUERY_SETTINGS,
) -> DataFrame:
    """Train and publish a completion model; return each holdout enrollment's label and probability."""
    enrollments_df = enriched_rows(spark, data_dir, settings)
    model = completion.train_completion_model(enrollments_df, HOLDOUT_START, settings)
    completion.publish_model(model, resolve_output_dir(spark, output_dir))
    holdout_df = enrollments_df.filter(
        f"enrollment_date >= {start_of_day(HOLDOUT_START)}"
    )
    return completion.score_enrollments(model, holdout_df, settings).selectExpr(
        "row_id", f"{IS_COMPLETED} AS completed", "probability"
    )


def learner_lapse_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return each user's predicted risk of not enrolling for 180 days, with the actual outcome."""
    return predict_lapse_risk(typed_rows(spark, data_dir, settings), HOLDOUT_START)


def course_recommendations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Recommend five new courses for each user."""
    return recommend_courses(typed_rows(spark, data_dir, settings), HOLDOUT_START)


def learner_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Assign each external learner to one of five engagement segments."""
    return segments.segment_learners(typed_rows(spark, data_dir, settings))


def enrollment_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return forecast and actual enrollments per course for a three-month holdout period."""
    return forecast.forecast_enrollments(
        typed_rows(spark, data_dir, settings), FORECAST_START
    )


def infer_missing_roles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Predict a role family for each learner the job title rules cannot classify."""
    return roles.infer_missing_roles(typed_rows(spark, data_dir, settings), settings)
