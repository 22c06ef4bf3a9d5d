"""Course recommendations using item-based collaborative filtering."""

import math
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.enrollment import HAS_PAIR
from rollbook.functions.sql import aliased_columns
from rollbook.functions.times import start_of_day
from rollbook.kernels import scoring
from rollbook.operators.cooccurrence import (
    MAX_DENSE_COURSES,
    CourseIndex,
    as_dense_matrix,
    cooccurrence,
)
from rollbook.operators.ordering import top_k
from rollbook.operators.skew import lookup_join
from rollbook.sources.scratch import materialize

ENROLLMENTS_PER_GROUP = 5_000_000

_TOP_K_SCHEMA = "owner string, rank int, number bigint, score double"


def recommend_courses(
    rows: DataFrame,
    cutoff_date: date,
    k: int = 5,
    max_dense_courses: int = MAX_DENSE_COURSES,
) -> DataFrame:
    """Return the top ``k`` courses that each user had not enrolled in before ``cutoff_date``.

    Course similarity is the cosine similarity of the courses' user sets. A candidate's score is the
    sum of its similarities to the user's courses. Ties are broken by popularity, so short lists are
    padded with popular courses.

    For catalogs of up to ``max_dense_courses`` courses, the similarity matrix is broadcast. Larger
    matrices are split into column blocks of at most ``max_dense_courses ** 2`` entries. Each
    learner is then scored only against blocks containing a co-occurring course or the most popular
    courses, and each group of learners receives only the similarities for its own courses.
    """
    prior_enrollments = rows.filter(
        f"{HAS_PAIR} AND enrollment_date < {start_of_day(cutoff_date)}"
    )
    history = materialize(
        prior_enrollments.selectExpr("username AS owner", "course").distinct()
    )
    catalog = CourseIndex(
        history.groupBy("course").count(), [F.desc("count"), "course"]
    )
    pair_counts = cooccurrence(history.withColumn("weight", F.lit(1)), catalog)
    learners = (
        catalog.translate(history, "course")
        .groupBy("owner")
        .agg(*aliased_columns(numbers="sort_array(collect_list(number))"))
    )
    if len(catalog) <= max_dense_courses:
        recommendations = _recommend_dense(learners, pair_counts, catalog, k)
    else:
        block_width = max(1, max_dense_courses**2 // len(catalog))
        num_groups = math.ceil(history.count() / ENROLLMENTS_PER_GROUP)
        recommendations = _recommend_blockwise(
            learners, pair_counts, catalog, k, block_width, num_groups
        )
    return catalog.translate(recommendations, "number").selectExpr(
        "owner AS username", "rank", "course", "score"
    )


def _recommend_dense(
    learners: DataFrame, pair_counts: DataFrame, catalog: CourseIndex, k: int
) -> DataFrame:
    counts = as_dense_matrix(pair_counts, len(catalog))
    similarities = counts / np.sqrt(np.outer(counts.diagonal(), counts.diagonal()))
    scorer = scoring.make_dense_scorer(
        learners.sparkSession.sparkContext.broadcast(similarities), k
    )
    return learners.mapInArrow(scorer, _TOP_K_SCHEMA)


def _recommend_blockwise(
    learners: DataFrame,
    pair_counts: DataFrame,
    catalog: CourseIndex,
    k: int,
    block_width: int,
    num_groups: int,
) -> DataFrame:
    user_counts = catalog.courses.selectExpr("number", "double(count)")
    similarities = materialize(
        pair_counts.filter("a != b")
        .join(user_counts.toDF("a", "users_a"), "a")
        .join(user_counts.toDF("b", "users_b"), "b")
        .withColumn("score", F.expr("total / sqrt(users_a * users_b)"))
        .selectExpr("stack(2, a, b, b, a) AS (number, candidate)", "score")
        .withColumn("strip", F.expr(f"candidate div {block_width}"))
    )
    learners = materialize(
        learners.withColumn("group", F.expr(f"pmod(hash(owner), {num_groups})"))
    )
    enrollments = learners.selectExpr("owner", "`group`", "explode(numbers) AS number")
    related_blocks = lookup_join(
        enrollments,
        similarities.select("number", "strip").distinct(),
        ["number"],
        salt="owner",
    )
    max_fallback_index = f"least(size(numbers) + {k}, {len(catalog)}) - 1"
    popular_blocks = learners.selectExpr(
        "owner", f"explode(sequence(0, ({max_fallback_index}) div {block_width}))"
    )
    learner_blocks = (
        related_blocks.select("owner", "strip").union(popular_blocks).distinct()
    )
    group_similarities = lookup_join(
        enrollments.select("group", "number").distinct(),
        similarities,
        ["number"],
        salt="`group`",
    )
    cogroup_keys = F.col("strip"), F.col("group")
    candidates = (
        learners.join(learner_blocks, "owner")
        .groupBy(*cogroup_keys)
        .cogroup(
            group_similarities.toDF(*group_similarities.columns).groupBy(*cogroup_keys)
        )
        .applyInArrow(
            scoring.make_block_scorer(len(catalog), block_width, k), _TOP_K_SCHEMA
        )
    )
    return materialize(top_k(candidates, ["owner"], [F.desc("score"), "number"], k))
