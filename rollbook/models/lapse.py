"""Lapse (churn) prediction: the risk that a learner makes no enrollment within a time horizon."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.enrollment import HAS_USER
from rollbook.functions.sql import aliased_columns
from rollbook.models.training import fit_until_converged, with_smoothing_examples
from rollbook.sources.scratch import materialize

# Per-user features, aggregated from the age in days of each enrollment.
_FEATURES = {
    "recency": "log1p(min(age) FILTER (WHERE age > 0))",
    "idle_years": "min(age) FILTER (WHERE age > 0) / 365",
    "tenure": "log1p(max(age))",
    "enrollments": "log1p(count_if(age > 0))",
    "last_quarter": "log1p(count_if(age BETWEEN 1 AND 90))",
    "last_year": "log1p(count_if(age BETWEEN 1 AND 365))",
}


def predict_lapse_risk(
    df: DataFrame, as_of: date, horizon_days: int = 180
) -> DataFrame:
    """Predict each existing user's ``risk`` of not enrolling within ``horizon_days`` of ``as_of``.

    The model is trained on a snapshot from one horizon earlier, whose labels are known by
    ``as_of``, so no future data leaks in. ``lapsed`` is the outcome observed so far in the input.
    """
    lapsed = f"NOT any(age BETWEEN {1 - horizon_days} AND 0)"
    snapshots = f"stack(2, false, age, true, age - {horizon_days}) AS (is_past, age)"
    user_features = materialize(
        df.filter(HAS_USER)
        .selectExpr(
            "username", f"datediff(DATE '{as_of}', date(enrollment_date)) AS age"
        )
        .selectExpr("username", snapshots)
        .groupBy("username", "is_past")
        .agg(*aliased_columns(**_FEATURES, lapsed=lapsed))
        .filter("recency IS NOT NULL")
    )
    examples = user_features.filter("is_past").selectExpr(
        *_FEATURES, "double(lapsed) AS label"
    )
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    examples = assembler.transform(with_smoothing_examples(examples).fillna(0.0))
    model = fit_until_converged(LogisticRegression(regParam=1e-3), examples)
    return model.transform(
        assembler.transform(user_features.filter("NOT is_past"))
    ).select(
        "username", "lapsed", vector_to_array(F.col("probability"))[1].alias("risk")
    )
