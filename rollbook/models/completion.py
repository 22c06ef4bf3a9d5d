"""Completion prediction from features known at enrollment time.

A model is a stored table of ``(trait, value, weight)``. An enrollment's log odds are the sum of
the weights of its feature values, so values unseen in training contribute nothing.
"""

from datetime import date

import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.enrollment import IS_COMPLETED
from rollbook.functions.sql import aliased_columns
from rollbook.functions.times import start_of_day
from rollbook.models.training import (
    PRIOR_STRENGTH,
    fit_with_prior,
    with_smoothing_examples,
)
from rollbook.operators.rules import with_role
from rollbook.operators.skew import lookup_join, measure_table_size
from rollbook.settings import DEFAULT_SETTINGS, Settings
from rollbook.sources.scratch import materialize
from rollbook.sources.versions import publish_table, read_published

CATEGORICAL_FEATURES = ("course", "branch", "role", "is_internal")
COMPANY_COLUMN = "company_enriched"

# The day feature controls for past bulk enrollments, which would otherwise bias the affected
# courses' weights. It has no predictive value for later enrollments, so only training uses it.
_REGRESSION_FEATURES = (*CATEGORICAL_FEATURES, "day")


def train_completion_model(
    df: DataFrame, before: date, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a model to the enrollments made before the given day.

    A logistic regression learns one weight per course, branch and role. Company cardinality grows
    with the data, so company weights are computed in a table from the residuals (actual minus
    expected completions), shrunk by the same prior.
    """
    counts = materialize(
        with_role(
            df.filter(f"enrollment_date < {start_of_day(before)}"), settings=settings
        )
        .groupBy(
            *CATEGORICAL_FEATURES,
            COMPANY_COLUMN,
            *aliased_columns(day="date(enrollment_date)", done=IS_COMPLETED),
        )
        .count()
    )
    weights = materialize(_fit_regression(counts))
    residual_sum = "sum(count * (int(done) - probability))"
    hessian = f"sum(count * probability * (1 - probability)) + {PRIOR_STRENGTH}D"
    company_weights = (
        _with_probability(counts, weights, _REGRESSION_FEATURES)
        .groupBy(aliased_columns(trait=f"'{COMPANY_COLUMN}'", value=COMPANY_COLUMN))
        .agg(*aliased_columns(weight=f"{residual_sum} / ({hessian})"))
    )
    return materialize(weights.filter("trait != 'day'").union(company_weights))


def score_enrollments(
    model: DataFrame, df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add each enrollment's ``probability`` of completion. Unseen and null values are neutral."""
    scored = _with_probability(
        with_role(df, settings=settings), model, (*CATEGORICAL_FEATURES, COMPANY_COLUMN)
    )
    return scored.select(*df.columns, "probability")


def publish_model(model: DataFrame, root: str) -> None:
    """Save the model as the new version under ``root``."""
    publish_table(model, root)


def load_model(spark: SparkSession, root: str) -> DataFrame:
    """Load the latest model published under ``root``."""
    return read_published(spark, root)


def _fit_regression(counts: DataFrame) -> DataFrame:
    """Fit the regression, aggregating identical examples so cost does not grow with row count."""
    terms = ", ".join(
        f"'{feature}=' || string({feature})" for feature in _REGRESSION_FEATURES
    )
    examples = materialize(
        with_smoothing_examples(counts.withColumn("label", F.expr("double(done)")))
        .groupBy(*_REGRESSION_FEATURES, "label")
        .agg(*aliased_columns(weight="sum(ifnull(count, 1))"))
        .selectExpr(
            "label", "weight", f"array_compact(array('intercept=', {terms})) AS terms"
        )
    )
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=2**31 - 1
    )
    vectorizer = vectorizer.fit(examples)
    lr_model = fit_with_prior(vectorizer.transform(examples))
    weights = dict(zip(vectorizer.vocabulary, lr_model.coefficients.toArray().tolist()))
    weights["intercept="] += lr_model.intercept
    features, values = zip(*(term.split("=", 1) for term in weights))
    table = pa.table(
        {"trait": features, "value": values, "weight": list(weights.values())}
    )
    return counts.sparkSession.createDataFrame(table)


def _with_probability(
    df: DataFrame, model: DataFrame, features: tuple[str, ...]
) -> DataFrame:
    model_size = measure_table_size(model)
    intercept = model.filter("trait = 'intercept'").first().weight
    scored = df.withColumn("_odds", F.lit(intercept))
    for feature in features:
        weights = model.filter(model.trait == feature).selectExpr(
            "value _value", "weight _weight"
        )
        keyed = scored.withColumn("_value", F.col(feature).cast("string"))
        size = model_size if model_size.fits_broadcast else measure_table_size(weights)
        joined = lookup_join(keyed, weights, ["_value"], "*", size, how="left")
        scored = joined.select(
            *df.columns, F.expr("_odds + ifnull(_weight, 0) AS _odds")
        )
    return scored.select(*df.columns, F.expr("1 / (1 + exp(-_odds)) AS probability"))
