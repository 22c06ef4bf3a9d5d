"""Company completion rates adjusted for course difficulty.

An enrollment's outcome is modelled as the overall rate plus a company effect plus a course effect,
fitted by ridge regression. Given the course effects, each company effect has a closed form.
Substituting it leaves one equation per course, regardless of the number of companies:

    (diag(course row counts + penalty) - W^T W) @ effects = target

where ``W`` holds each company's row count per course, divided by sqrt(company row count + penalty).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.enrollment import HAS_COURSE, IS_COMPLETED
from rollbook.functions.sql import aliased_columns
from rollbook.operators.companies import company_scope
from rollbook.operators.cooccurrence import (
    MAX_DENSE_COURSES,
    CourseIndex,
    as_dense_matrix,
    cooccurrence,
)
from rollbook.operators.skew import lookup_join
from rollbook.sources.scratch import materialize

# The iterative solver stops once the error in every course effect is bounded by this value.
TOLERANCE = 1e-10


def course_adjusted_company_rates(
    df: DataFrame, penalty: float = 15.0, max_dense_courses: int = MAX_DENSE_COURSES
) -> DataFrame:
    """Compute each company's ``adjusted_index``: 100 is average, 110 is ten points above it.

    ``penalty`` acts as that many average enrollments, shrinking small companies towards the mean.
    Catalogs up to ``max_dense_courses`` are solved directly, larger ones iteratively with joins.
    """
    counts = materialize(
        company_scope(df.filter(HAS_COURSE))
        .groupBy(*aliased_columns(owner="company"), "course")
        .agg(*aliased_columns(n="count(*)", done=f"count_if({IS_COMPLETED})"))
    )
    companies = materialize(
        counts.groupBy("owner")
        .agg(
            *aliased_columns(
                enrollments="sum(n)",
                completions="sum(done)",
                mass=f"sum(n) + {penalty}D",
            )
        )
        .withColumn("mean", counts.selectExpr("sum(done) / sum(n)").scalar())
        .withColumn("raw_effect", F.expr("(completions - enrollments * mean) / mass"))
    )
    company_courses = lookup_join(counts, companies, ["owner"], salt="course")
    equation_terms = aliased_columns(
        diagonal=f"sum(n) + {penalty}D", target="sum(done - n * (mean + raw_effect))"
    )
    catalog = CourseIndex(company_courses.groupBy("course").agg(*equation_terms))
    weights = company_courses.selectExpr("owner", "course", "n / sqrt(mass) AS weight")
    if len(catalog) <= max_dense_courses:
        effects = _solve_directly(weights, catalog)
    else:
        effects = _solve_by_conjugate_gradients(materialize(weights), catalog, penalty)

    adjustments = (
        lookup_join(counts, effects, ["course"], salt="owner")
        .groupBy("owner")
        .agg(F.expr("sum(n * effect) AS from_courses"))
    )
    return companies.join(adjustments, "owner").selectExpr(
        "owner AS company",
        "enrollments",
        "completions",
        "100 * (1 + raw_effect - from_courses / mass) AS adjusted_index",
    )


def _solve_directly(weights: DataFrame, catalog: CourseIndex) -> DataFrame:
    courses = catalog.courses.toArrow().sort_by("number")
    gram_matrix = as_dense_matrix(cooccurrence(weights, catalog), len(courses))
    system_matrix = np.diag(courses["diagonal"].to_numpy()) - gram_matrix
    effects = np.linalg.solve(system_matrix, courses["target"].to_numpy())
    solution = pa.table({"course": courses["course"], "effect": effects})
    return weights.sparkSession.createDataFrame(solution)


def _solve_by_conjugate_gradients(
    weights: DataFrame, catalog: CourseIndex, penalty: float
) -> DataFrame:
    """Solve by Jacobi-preconditioned conjugate gradients, with vectors as columns of one table.

    Every eigenvalue is at least ``penalty``, so the error is at most the residual norm / penalty.
    """
    state = catalog.courses.selectExpr(
        "course", "diagonal", "0D AS effect", "target AS residual", "0D AS direction"
    )
    prev_rho = float("inf")
    while True:
        rho, residual_norm = state.selectExpr(
            "sum(residual * residual / diagonal)", "sqrt(sum(residual * residual))"
        ).first()
        if residual_norm / penalty <= TOLERANCE:
            return state.select("course", "effect")
        next_direction = F.col("residual") / F.col("diagonal") + F.col("direction") * (
            rho / prev_rho
        )
        state = materialize(
            _with_matvec_product(state.withColumn("direction", next_direction), weights)
        )
        step_size = rho / state.selectExpr("sum(direction * image)").first()[0]
        updates = {
            "effect": F.col("effect") + F.col("direction") * step_size,
            "residual": F.col("residual") - F.col("image") * step_size,
        }
        state = state.withColumns(updates).drop("image")
        prev_rho = rho


def _with_matvec_product(state: DataFrame, weights: DataFrame) -> DataFrame:
    """Add ``image``, the system matrix times ``direction``, without building the matrix."""
    per_company = materialize(
        lookup_join(
            weights, state.select("course", "direction"), ["course"], salt="owner"
        )
        .groupBy("owner")
        .agg(F.expr("sum(weight * direction) AS load"))
    )
    per_course = (
        lookup_join(weights, per_company, ["owner"], salt="course")
        .groupBy("course")
        .agg(F.expr("sum(weight * load) AS shared"))
    )
    product = F.expr("diagonal * direction - shared")
    return state.join(per_course, "course").withColumn("image", product).drop("shared")
