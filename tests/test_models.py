"""Validate models on holdout data or against a direct solution, and check for data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from rollbook import NotConvergedError
from rollbook.models import completion, training
from rollbook.models.company_effects import course_adjusted_company_rates
from rollbook.models.forecast import forecast_enrollments
from rollbook.models.lapse import predict_lapse_risk
from rollbook.models.recommendations import recommend_courses
from rollbook.models.roles import infer_missing_roles
from rollbook.models.segments import segment_learners
from rollbook.queries import all_queries, predictions
from rollbook.queries.inputs import (
    FORECAST_START,
    HOLDOUT_START,
    enriched_rows,
    typed_rows,
)
from tests import awkward
from tests.support import (
    assert_tables_equal,
    column_values,
    run_sql_definition,
    to_sorted_tuples,
    make_enriched_df,
)

SPLIT = datetime(2025, 9, 1)


@pytest.fixture(scope="module")
def dated(data_dir):
    """Return (username, course, enrollment_date) for sample rows with a non-null date."""
    rows = to_sorted_tuples(
        run_sql_definition(data_dir, "clean_enrollments"),
        "username",
        "course",
        "enrollment_date",
    )
    return [row for row in rows if row[2]]


def area_under_curve(labels_and_scores):
    labels, scores = map(np.array, zip(*labels_and_scores))
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    return (
        (ranks[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_saved_model_predicts_completions_without_target_leakage(
    spark, data_dir, dated, tmp_path
):
    scored = predictions.completion_likelihood(spark, data_dir, str(tmp_path)).toArrow()
    assert len(scored) == sum(enrolled_at >= SPLIT for *_, enrolled_at in dated)
    assert area_under_curve(to_sorted_tuples(scored, "completed", "probability")) >= 0.6

    holdout_df = enriched_rows(spark, data_dir).where("enrollment_date >= '2025-09-01'")
    unlabeled_df = holdout_df.drop(
        "status", "progress", "completion_date", "last_access"
    )
    rescored_df = completion.score_enrollments(
        completion.load_model(spark, str(tmp_path)), unlabeled_df
    )
    assert_tables_equal(
        rescored_df.select("row_id", "probability"), scored.drop_columns("completed")
    )


def test_completion_model_is_calibrated_and_handles_unseen_categories(spark):
    outcomes = {
        "Easy": ["Completed"] * 9 + [None],
        "Hard": ["Completed"] * 2 + [None] * 8,
    }
    train_rows = [
        {"course": c, "status": status}
        for c in outcomes
        for status in outcomes[c] * 200
    ]
    model = completion.train_completion_model(
        make_enriched_df(spark, *train_rows), HOLDOUT_START
    )
    test_df = make_enriched_df(
        spark, *({"course": course} for course in ("Easy", "Hard", "New", None))
    )
    p_easy, p_hard, p_unseen, p_null = column_values(
        completion.score_enrollments(model, test_df), "probability"
    )
    assert (p_easy, p_hard) == pytest.approx((0.9, 0.2), abs=0.01)
    assert p_hard < p_unseen == p_null < p_easy


def test_unseen_companies_and_enrollment_dates_do_not_affect_score_at_high_cardinality(
    spark,
):
    train_rows = [
        {"company": f"C{n % 20_000}", "status": "Completed" if n % 2 else None}
        | {"enrollment_date": f"2025-01-{1 + n % 7 % 3 + n % 2:02}"}
        for n in range(40_000)
    ]
    model = completion.train_completion_model(
        make_enriched_df(spark, *train_rows), HOLDOUT_START
    )
    days = pd.date_range("2025-01-01", periods=500)
    unseen_rows = [
        {"company": f"New {day}", "enrollment_date": str(day)} for day in days
    ]
    test_df = make_enriched_df(
        spark, {"company": "C0"}, {"company": "C1"}, *unseen_rows
    )
    p_low, p_high, *unseen_probs = column_values(
        completion.score_enrollments(model, test_df), "probability"
    )
    assert len(set(unseen_probs)) == 1
    assert p_low < unseen_probs[0] < p_high


@pytest.mark.parametrize(
    "name", ["completion_likelihood", "learner_lapse_risk", "infer_missing_roles"]
)
def test_training_converges_within_tolerance_or_raises(
    spark, data_dir, monkeypatch, name
):
    fitted_models = []
    original_fit = LogisticRegression.fit
    monkeypatch.setattr(
        LogisticRegression,
        "fit",
        lambda *args: fitted_models.append(original_fit(*args)) or fitted_models[-1],
    )
    all_queries()[name](spark, data_dir)
    *_, previous_loss, final_loss = losses = fitted_models[0].summary.objectiveHistory
    assert len(losses) < training.GIVE_UP_AFTER
    assert previous_loss - final_loss < training.TOLERANCE * losses[0]

    monkeypatch.setattr(training, "GIVE_UP_AFTER", 2)
    with pytest.raises(NotConvergedError):
        all_queries()[name](spark, data_dir)


def test_lapse_risk_is_predicted_without_future_data(spark, data_dir, dated):
    scored = to_sorted_tuples(predictions.learner_lapse_risk(spark, data_dir))
    known_users = {
        user for user, _, enrolled_at in dated if user and enrolled_at < SPLIT
    }
    retained_users = {
        user for user, _, enrolled_at in dated if 0 <= (enrolled_at - SPLIT).days < 180
    }
    assert [row[:2] for row in scored] == sorted(
        (user, user not in retained_users) for user in known_users
    )
    assert area_under_curve([row[1:] for row in scored]) >= 0.7

    history_df = typed_rows(spark, data_dir).where("enrollment_date < '2025-09-01'")
    rescored = to_sorted_tuples(
        predict_lapse_risk(
            history_df.select("username", "enrollment_date"), HOLDOUT_START
        )
    )
    assert [row[2] for row in rescored] == pytest.approx(
        [row[2] for row in scored], abs=1e-9
    )


def test_recommendations_outperform_popularity_baseline(spark, data_dir, dated):
    courses_by_user = defaultdict(set)
    holdout_pairs = set()
    for user, course, enrolled_at in filter(all, dated):
        if enrolled_at < SPLIT:
            courses_by_user[user].add(course)
        else:
            holdout_pairs.add((user, course))
    user_counts = Counter(
        course for courses in courses_by_user.values() for course in courses
    )
    popular_courses = sorted(
        user_counts, key=lambda course: (-user_counts[course], course)
    )
    baseline_pairs = {
        (u, c)
        for u in courses_by_user
        for c in [c for c in popular_courses if c not in courses_by_user[u]][:5]
    }

    recommendations = to_sorted_tuples(
        predictions.course_recommendations(spark, data_dir)
    )
    assert [row[:2] for row in recommendations] == [
        (u, rank) for u in sorted(courses_by_user) for rank in range(1, 6)
    ]
    assert recommendations == sorted(recommendations, key=lambda row: (row[0], -row[3]))
    recommended_pairs = {
        (user, course)
        for user, _, course, _ in recommendations
        if course not in courses_by_user[user]
    }
    assert len(recommended_pairs) == len(recommendations)
    assert len(recommended_pairs & holdout_pairs) > 1.5 * len(
        baseline_pairs & holdout_pairs
    )


@pytest.mark.parametrize("max_dense_courses", [10, 3])
def test_recommendations_fall_back_to_popularity_until_catalog_is_exhausted(
    spark, max_dense_courses
):
    histories = {"ada": "AB", "bob": "A", "cy": "C", "di": "CD", "ed": "C"}
    df = make_enriched_df(
        spark, *({"username": u, "course": c} for u in histories for c in histories[u])
    )
    recommendations = to_sorted_tuples(
        recommend_courses(df, HOLDOUT_START, 3, max_dense_courses)
    )
    courses_by_user = {
        user: "".join(row[2] for row in recommendations if row[0] == user)
        for user in histories
    }
    assert courses_by_user == {
        "ada": "CD",
        "bob": "BCD",
        "cy": "DAB",
        "di": "AB",
        "ed": "DAB",
    }
    assert [row[3] for row in recommendations if row[0] == "bob"] == pytest.approx(
        [0.5**0.5, 0, 0]
    )


def test_blockwise_recommendations_match_dense_scoring(spark, data_dir, monkeypatch):
    monkeypatch.setattr("rollbook.models.recommendations.ENROLLMENTS_PER_GROUP", 5_000)
    df = typed_rows(spark, data_dir)
    blockwise_df = recommend_courses(df, HOLDOUT_START, max_dense_courses=200)
    assert_tables_equal(blockwise_df, recommend_courses(df, HOLDOUT_START))


def ridge_indexes(rows, penalty=15):
    """Return company indexes from a closed-form ridge regression on all companies and courses."""
    companies, courses, statuses = map(pd.Series, zip(*rows))
    design_matrix = pd.concat(
        [pd.get_dummies(companies), pd.get_dummies(courses)], axis=1
    ).to_numpy(float)
    outcome = (statuses == "Completed").to_numpy(float)
    regularized_gram = design_matrix.T @ design_matrix + penalty * np.eye(
        design_matrix.shape[1]
    )
    effects = np.linalg.solve(
        regularized_gram, design_matrix.T @ (outcome - outcome.mean())
    )
    return dict(zip(sorted(set(companies)), 100 * (1 + effects)))


def test_adjusted_rates_match_ridge_solution(spark, data_dir):
    rows = to_sorted_tuples(
        run_sql_definition(data_dir, "company_rows"), "company", "course", "status"
    )
    result_df = predictions.course_adjusted_company_rates(spark, data_dir)
    expected = ridge_indexes([row for row in rows if row[1]])
    assert dict(
        to_sorted_tuples(result_df, "company", "adjusted_index")
    ) == pytest.approx(expected, abs=1e-8)


def test_large_catalog_solver_matches_ridge_solution(spark):
    rng = random.Random(8)
    outcomes = ["Completed", "Enrolled"]
    rows = [
        (rng.choice("XXXYZ"), rng.choice("AAB"), rng.choice(outcomes))
        for _ in range(200)
    ]
    rows += [("Alone", "C", "Completed")] * 30
    df = make_enriched_df(
        spark, *(dict(zip(("company", "course", "status"), row)) for row in rows)
    )
    result_df = course_adjusted_company_rates(df, max_dense_courses=0)
    indexes = dict(to_sorted_tuples(result_df, "company", "adjusted_index"))
    assert indexes == pytest.approx(ridge_indexes(rows), abs=1e-7)


def test_segments_are_compact_and_identical_learners_share_a_segment(spark, data_dir):
    learners_pdf = predictions.learner_segments(spark, data_dir).toArrow().to_pandas()
    external_pdf = (
        run_sql_definition(data_dir, "clean_enrollments")
        .to_pandas()
        .query("not is_internal")
    )
    by_user = external_pdf.assign(
        completed_share=external_pdf["status"] == "Completed",
        idle_share=(external_pdf["status"] == "Enrolled")
        & (external_pdf["progress"] == 0),
        mobile_share=external_pdf["mobile"] == "YES",
    ).groupby("username")
    expected_pdf = (
        by_user[list(learners_pdf.filter(like="_share"))]
        .mean()
        .assign(enrollments=by_user.size())
    )
    pd.testing.assert_frame_equal(
        learners_pdf.set_index("username").sort_index()[list(expected_pdf)],
        expected_pdf,
    )

    features = learners_pdf.drop(columns=["username", "segment"])
    features["enrollments"] = np.log(features["enrollments"])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(learners_pdf["segment"]).transform("mean")
    assert set(learners_pdf["segment"]) == set(range(5))
    assert ((features - centroids) ** 2).to_numpy().sum() <= 0.5 * (
        features**2
    ).to_numpy().sum()
    assert learners_pdf.groupby(list(features))["segment"].nunique().max() == 1


def test_segment_count_is_capped_by_distinct_feature_vectors(spark):
    df = make_enriched_df(
        spark, {}, {"username": "bob"}, {"username": "cy", "status": "Completed"}
    )
    (_, ada_segment), (_, bob_segment), (_, cy_segment) = to_sorted_tuples(
        segment_learners(df), "username", "segment"
    )
    assert ada_segment == bob_segment != cy_segment
    assert to_sorted_tuples(
        segment_learners(make_enriched_df(spark, {})), "segment"
    ) == [(0,)]


def test_forecast_outperforms_naive_last_month_baseline(spark, data_dir, dated):
    monthly_counts = Counter(
        (course, date(enrolled_at.year, enrolled_at.month, 1))
        for _, course, enrolled_at in dated
    )
    forecasts = to_sorted_tuples(predictions.enrollment_forecast(spark, data_dir))
    assert len(forecasts) == 3 * len(
        {c for c, month in monthly_counts if c and month < FORECAST_START}
    )
    assert all(
        actual == monthly_counts[course, month]
        for course, month, _, actual in forecasts
    )
    forecast_error = sum(abs(forecast - actual) for *_, forecast, actual in forecasts)
    naive_error = sum(
        abs(monthly_counts[course, date(2025, 11, 1)] - actual)
        for course, *_, actual in forecasts
    )
    assert forecast_error < 0.9 * naive_error


def test_forecast_ignores_bulk_enrollment_spikes_and_future_data(spark):
    steady_rows = [
        {"enrollment_date": str(day)}
        for day in pd.date_range("2025-01-01", "2025-11-30")
    ]
    spike_rows = [
        {"enrollment_date": day} for day in ("2025-11-20", "2025-12-01")
    ] * 1_000
    forecast_df = forecast_enrollments(
        make_enriched_df(spark, *steady_rows, *spike_rows), FORECAST_START
    )
    assert [row[2] for row in to_sorted_tuples(forecast_df)] == pytest.approx(
        [31, 31, 28], abs=2
    )


def test_new_course_forecast_uses_only_history_since_launch(spark):
    launch_dates = {"Old": "2023-01-01", "Young": "2025-08-15"}
    daily_rows = [
        {"course": course, "enrollment_date": str(day)}
        for course, launch_date in launch_dates.items()
        for day in pd.date_range(launch_date, "2025-11-30")
    ]
    forecast_df = forecast_enrollments(
        make_enriched_df(spark, *daily_rows), FORECAST_START, months=1
    )
    assert to_sorted_tuples(forecast_df, "course", "forecast") == [
        ("Old", 31),
        ("Young", 31),
    ]


def test_roles_are_inferred_from_misspelled_titles(spark, data_dir):
    # For about one in five learners, inject a synthetic typo into each title word of 4+ characters.
    misspelled_title = F.regexp_replace("job_title", r"\b(\w{3})(\w)", "$1$2$2")
    title_col = F.when(F.hash("username") % 5 == 0, misspelled_title).otherwise(
        F.col("job_title")
    )
    inferred_df = infer_missing_roles(
        typed_rows(spark, data_dir).withColumn("job_title", title_col)
    )
    true_roles = dict(
        to_sorted_tuples(
            run_sql_definition(data_dir, "role_enrollments"), "username", "role"
        )
    )
    is_correct = [
        suggested == true_roles[user]
        for user, suggested in to_sorted_tuples(
            inferred_df, "username", "suggested_role"
        )
        if true_roles[user] not in ("Other", "Not Specified")
    ]
    assert len(is_correct) > 100
    assert np.mean(is_correct) > 0.9


def test_non_english_titles_map_to_one_role_and_low_confidence_to_null(spark, data_dir):
    expected_roles = {
        "Аналитик": "Data / Analytics",
        "Analista de datos": "Data / Analytics",
        "Senior Ingénieur logiciel": "Developer / Engineer",
        "Softwareentwicklerin": "Developer / Engineer",
        "開発担当": "Developer / Engineer",
        "Arquitecta": "Architect",
    }
    # Assign each synthetic title to about 5% of learners, bucketed by username hash.
    title_col = F.coalesce(
        F.get(F.lit(list(expected_roles)), F.expr("pmod(hash(username), 20)")),
        "job_title",
    )
    inferred_df = infer_missing_roles(
        typed_rows(spark, data_dir).withColumn("job_title", title_col)
    )
    suggestions_by_title = defaultdict(set)
    for _, job_title, rule_role, suggested, confidence in to_sorted_tuples(inferred_df):
        suggestions_by_title[job_title if rule_role == "Other" else None].add(suggested)
        assert (suggested is None) == (confidence < 0.5)
    assert None in suggestions_by_title.pop(None)
    assert all(len(suggested) == 1 for suggested in suggestions_by_title.values())
    assert {title: suggestions_by_title[title] for title in expected_roles} == {
        t: {role} for t, role in expected_roles.items()
    }


def test_role_is_inferred_from_courses_when_title_is_uninformative(spark):
    labeled_rows = [
        {"username": f"{title}{n}", "job_title": title, "course": course}
        for title, course in [("Developer", "Builds"), ("Architect", "Design")]
        for n in range(40)
    ]
    unlabeled_rows = [
        {"course": "Builds"},
        {"username": "bob", "job_title": "設計者", "course": "Design"},
    ]
    inferred_df = infer_missing_roles(
        make_enriched_df(spark, *labeled_rows, *unlabeled_rows)
    )
    assert to_sorted_tuples(inferred_df, "username", "rule_role", "suggested_role") == [
        ("ada", "Not Specified", "Developer / Engineer"),
        ("bob", "Other", "Architect"),
    ]


@pytest.mark.parametrize(
    "name", [name for name in all_queries() if hasattr(predictions, name)]
)
def test_empty_master_returns_no_predictions(spark, tmp_path, name):
    input_dir = awkward.write(tmp_path, {"enrollments": [], "consumer_domains": []})
    assert all_queries()[name](spark, input_dir).collect() == []
