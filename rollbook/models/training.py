"""Shared training utilities for the classifiers."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame

from rollbook.errors import NotConvergedError
from rollbook.sources.scratch import materialize

# L2 regularization strength: shrinks a coefficient about as much as this many counterexamples.
PRIOR_STRENGTH = 5.0

TOLERANCE = 1e-4
GIVE_UP_AFTER = 10_000


def with_smoothing_examples(examples: DataFrame, labels: int = 2) -> DataFrame:
    """Append one example per ``label`` in ``range(labels)``, with all other columns null.

    Like add-one smoothing, this keeps the fit well defined when a class is absent or the input is
    empty.
    """
    label_ids = examples.sparkSession.range(0, labels, numPartitions=1)
    return examples.unionByName(
        label_ids.selectExpr("double(id) AS label"), allowMissingColumns=True
    )


def fit_until_converged(
    estimator: LogisticRegression, examples: DataFrame
) -> LogisticRegressionModel:
    """Fit until the loss converges, raising ``NotConvergedError`` at the iteration limit."""
    model = estimator.setTol(TOLERANCE).setMaxIter(GIVE_UP_AFTER).fit(examples)
    if model.summary.totalIterations >= GIVE_UP_AFTER:
        raise NotConvergedError(
            f"the fit has not settled after {GIVE_UP_AFTER} iterations"
        )
    return model


def fit_with_prior(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression of ``label`` on ``features``, weighted by ``weight``.

    The prior (L2 regularization) keeps rare categories from dominating the model.
    """
    examples = materialize(examples.select("label", "weight", "features"))
    reg_param = PRIOR_STRENGTH / examples.selectExpr("sum(weight)").first()[0]
    estimator = LogisticRegression(
        regParam=reg_param, standardization=False, weightCol="weight"
    )
    return fit_until_converged(estimator, examples)
