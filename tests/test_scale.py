"""Test the operators for large and skewed data against brute force, and check physical plans."""

import math
import random
import re
import subprocess
import sys
from collections import Counter, defaultdict
from datetime import datetime
from fractions import Fraction
from itertools import accumulate, combinations, pairwise

import pytest

from rollbook import RollbookError
from rollbook.functions.totals import min_of, row_count
from rollbook.operators import components
from rollbook.operators.changes import to_merged_schema, merge_updates
from rollbook.operators.cleaning import clean_enrollments
from rollbook.operators.courses import course_pairs
from rollbook.operators.cube import engagement_cube
from rollbook.operators.identity import company_name_near_matches
from rollbook.operators.ordering import (
    exact_quantiles,
    with_previous_value,
    with_running_totals,
)
from rollbook.operators.quality import enrollment_quality_audit
from rollbook.operators.skew import (
    SALT_COLUMN,
    file_block_salt,
    bloom_prefilter,
    lookup_join,
    with_salt,
    with_key_totals,
)
from rollbook.queries import all_queries
from rollbook.queries.inputs import consumer_domains, master, typed_rows
from rollbook.sources.scratch import get_scratch_dir
from rollbook.sources.tables import read_table
from tests import awkward
from tests.support import (
    DEFAULT_ROW,
    assert_tables_equal,
    run_sql_definition,
    make_input_df,
    make_raw_df,
    to_sorted_tuples,
    make_enriched_df,
)


@pytest.fixture(scope="module")
def skewed():
    """Return (row_id, key, value) rows, about half of which share one hot key."""
    rng = random.Random(2)
    keys = [rng.choice(["hot", f"k{rng.randrange(40)}"]) for _ in range(2_000)]
    return [(n * 100, key, rng.randrange(500)) for n, key in enumerate(keys)]


@pytest.fixture
def table(spark, skewed, as_if_large):
    return spark.createDataFrame(skewed, "row_id bigint, key string, value bigint")


@pytest.fixture
def groups(skewed):
    values_by_key = defaultdict(list)
    for _, key, value in skewed:
        values_by_key[key].append(value)
    return dict(sorted(values_by_key.items()))


def test_salting_spreads_hot_key_across_buckets(table, groups):
    bucket_sizes = Counter(
        to_sorted_tuples(with_salt(table, file_block_salt()), "key", SALT_COLUMN)
    )
    assert max(bucket_sizes.values()) < len(groups["hot"]) / 20


def test_key_totals_aggregate_across_all_salt_buckets(table, skewed, groups):
    aggregations = {"n": row_count(), "least": min_of("value")}
    result_df = with_key_totals(table, ["key"], aggregations, file_block_salt())
    assert to_sorted_tuples(result_df, "row_id", "n", "least") == [
        (row_id, len(groups[key]), min(groups[key])) for row_id, key, _ in skewed
    ]


def test_lookup_join_is_salted_when_too_large_to_broadcast(spark, table, skewed):
    joined_df = lookup_join(
        table, spark.createDataFrame([("hot",), ("k1",)], ["key"]), ["key"], "row_id"
    )
    assert to_sorted_tuples(joined_df, "row_id", "key", "value") == [
        r for r in skewed if r[1] in ("hot", "k1")
    ]
    assert not any(
        node.startswith("Broadcast")
        for node in find_sorts_and_exchanges(joined_df, "key:")
    )


def test_running_totals_accumulate_across_range_partitions(table, skewed, groups):
    per_key_df = with_running_totals(table, ["key"], ["row_id"], {"total": "value"})
    assert [
        row[-1] for row in to_sorted_tuples(per_key_df, "key", "row_id", "total")
    ] == [total for values in groups.values() for total in accumulate(values)]
    global_df = with_running_totals(table, [], ["row_id"], {"rank": "1"})
    assert to_sorted_tuples(global_df, "row_id", "rank") == [
        (row[0], n + 1) for n, row in enumerate(skewed)
    ]


def test_previous_value_crosses_block_boundaries(table, groups):
    lagged_df = with_previous_value(
        table, ["key"], "row_id div 1000", ["row_id"], "value"
    )
    assert [
        row[-1] for row in to_sorted_tuples(lagged_df, "key", "row_id", "previous")
    ] == [value for values in groups.values() for value in [None, *values[:-1]]]


def test_quantiles_are_exact(table, groups):
    quantiles = {"low": Fraction(1, 100), "median": Fraction(1, 2), "top": Fraction(1)}
    assert to_sorted_tuples(
        exact_quantiles(table, "key", "value", quantiles, bin_width=16)
    ) == [
        (
            key,
            *(
                sorted(values)[math.ceil(q * len(values)) - 1]
                for q in quantiles.values()
            ),
        )
        for key, values in groups.items()
    ]


def test_connected_components_converge_in_few_iterations_on_chains_and_stars(
    spark, monkeypatch
):
    contract_calls = []
    original_contract = components._contract
    monkeypatch.setattr(
        components,
        "_contract",
        lambda *args: contract_calls.append(1) or original_contract(*args),
    )
    chain = [f"chain{n:04}" for n in range(1_000)]
    shuffled_chain = [
        f"tangle{n}" for n in random.Random(4).sample(range(1_500), 1_500)
    ]
    spokes = [f"spoke{n}" for n in range(1_000)]
    edges = [
        *pairwise(chain),
        *(("hub", spoke) for spoke in spokes),
        ("x", "y"),
        ("y", "x"),
    ]
    edges += pairwise(shuffled_chain)
    random.Random(4).shuffle(edges)

    nodes_by_component = defaultdict(set)
    edges_df = spark.createDataFrame(edges, "a string, b string")
    for node, component in to_sorted_tuples(
        components.connected_components(edges_df, max_edges=400)
    ):
        nodes_by_component[component].add(node)
    expected = [{"x", "y"}, set(chain), {"hub", *spokes}, set(shuffled_chain)]
    assert sorted(nodes_by_component.values(), key=len) == expected
    assert 2 < len(contract_calls) < 12


def test_course_pairs_match_sql_definition_across_many_tiles(
    spark, data_dir, as_if_large
):
    pairs_df = course_pairs(typed_rows(spark, data_dir), tile=50)
    assert_tables_equal(pairs_df, run_sql_definition(data_dir, "course_pairs"))


def test_near_matches_are_exactly_the_pairs_at_edit_distance_one(spark):
    def is_edit_distance_one(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer)))

    rng = random.Random(6)
    names = [
        "".join(rng.choices("aé\U0001f600", k=rng.randint(4, 7))) for _ in range(500)
    ]
    names += ["x" * 3_000 + suffix for suffix in ("", "a", "b", "ab", "ba")]
    counts = Counter(name for name in names if len(name) >= 5)
    df = make_enriched_df(spark, *({"company": f" {name.upper()}"} for name in names))
    assert to_sorted_tuples(company_name_near_matches(df)) == [
        (a, b, counts[a], counts[b])
        for a, b in combinations(sorted(counts), 2)
        if is_edit_distance_one(a, b)
    ]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("cohort_split", {"username", "last_access"}),
        ("overall_kpis", {"username", "last_access", "email", "status"}),
        (
            "top_courses",
            {"row_id", "username", "last_access", "email", "status", "course"},
        ),
        (
            "company_metrics",
            {"username", "company", "email", "enrollment_date", "status"},
        ),
        ("course_transitions", {"username", "course", "enrollment_date"}),
    ],
)
def test_plans_prune_columns_and_avoid_python_udfs_and_cross_joins(
    spark, data_dir, capsys, name, columns
):
    all_queries()[name](spark, data_dir).explain("formatted")
    plan = capsys.readouterr().out
    read_schemas = ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert set(re.findall(r"(\w+):", read_schemas)) == columns
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("name", ["top_users", "top_courses", "company_top_learners"])
def test_leaderboards_apply_window_group_limit_before_shuffle(
    spark, data_dir, capsys, name
):
    all_queries()[name](spark, data_dir).explain()
    assert re.search("WindowGroupLimit .* Partial", capsys.readouterr().out)


def get_physical_plan(df):
    """Return the physical plan before AQE re-optimization, even if the query has already run."""
    plan = df._jdf.queryExecution().executedPlan()
    return plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan


def format_physical_plans(dfs):
    return "".join(get_physical_plan(df).toString() for df in dfs)


def operators(node):
    yield node
    for i in range(node.children().size()):
        yield from operators(node.children().apply(i))


def find_sorts_and_exchanges(df, column):
    """Return the Sort and Exchange plan nodes whose schema contains `column`, as strings."""
    return [
        node.toString()
        for node in operators(get_physical_plan(df))
        if re.search("Sort|Exchange", node.nodeName())
        and column in node.schema().catalogString()
    ]


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(100_000)
    lookup_df = spark.range(0, 100_000, 100)
    candidate_ids = {
        key for (key,) in to_sorted_tuples(bloom_prefilter(df, lookup_df, ["id"]))
    }
    assert candidate_ids >= set(range(0, 100_000, 100))
    assert len(candidate_ids) < 1_010


def collect_operator_metrics(df, metric, column=""):
    """Execute `df` and return `metric` for each operator that outputs `column`. AQE must be off."""
    df.collect()
    return [
        node.metrics().apply(metric).value()
        for node in operators(get_physical_plan(df))
        if node.metrics().contains(metric) and column in node.schema().catalogString()
    ]


def test_large_left_lookup_join_does_not_shuffle_unmatched_rows(
    spark, configure, as_if_large
):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(5_000).selectExpr("nullif(id, 7) AS key", "id AS payload")
    lookup_df = spark.range(0, 5_000, 100).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(df, lookup_df, ["key"], "payload", how="left")
    assert (
        sum(collect_operator_metrics(joined_df, "shuffleRecordsWritten", "payload:"))
        < 100
    )
    assert to_sorted_tuples(joined_df, "payload", "value") == [
        (n, None if n % 100 else -n) for n in range(5_000)
    ]


def test_left_lookup_join_is_exact_when_bloom_filter_is_saturated(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("rollbook.operators.skew.FILTER_WORDS", 1)
    df = spark.range(1_000).selectExpr("nullif(id, 0) AS key", "id AS payload")
    lookup_df = spark.range(0, 1_000, 2).selectExpr(
        "nullif(id, 0) AS key", "-id AS value"
    )
    joined_df = lookup_join(df, lookup_df, ["key"], "payload", how="left")
    non_null_key_rows = [(n, n, None if n % 2 else -n) for n in range(1, 1_000)]
    assert to_sorted_tuples(joined_df) == [(None, 0, None), *non_null_key_rows]


def test_large_merge_does_not_shuffle_unchanged_rows(spark, configure, as_if_large):
    configure({"spark.sql.adaptive.enabled": "false"})
    master_df = make_raw_df(
        spark, {}, {}, *({"username": f"user{n}"} for n in range(1_000))
    )
    update = {"update_id": 9, "exported_at": datetime(2026, 3, 1), **DEFAULT_ROW}
    merged_df = merge_updates(
        to_merged_schema(master_df),
        make_input_df(spark, "enrollment_updates", [update]),
    )
    assert (
        sum(collect_operator_metrics(merged_df, "shuffleRecordsWritten", "email:")) < 10
    )
    unchanged_rows = [("master", row_id, 0) for row_id in range(3, 1_003)]
    assert to_sorted_tuples(merged_df, "origin", "source_id", "replaced") == [
        *unchanged_rows,
        ("update", 9, 2),
    ]


def test_merge_is_exact_when_bloom_filter_is_saturated(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr("rollbook.operators.skew.FILTER_WORDS", 1)
    input_dir = awkward.write(tmp_path, awkward.tables())
    merged_df = all_queries()["enrollment_upsert"](spark, input_dir)
    assert_tables_equal(merged_df, run_sql_definition(input_dir, "enrollment_upsert"))


def test_cube_rolls_up_aggregated_cells_without_expanding_user_rows(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    rows = [
        {"username": f"user{n}", "branch": branch}
        for n in range(500)
        for branch in "AB"
    ]
    cube_df = engagement_cube(make_enriched_df(spark, *rows))
    assert max(collect_operator_metrics(cube_df, "numOutputRows")) == len(rows)
    assert set(to_sorted_tuples(cube_df, "branch", "enrollments", "users")) == {
        ("A", 500, 500),
        ("B", 500, 500),
        ("*", 1_000, 500),
    }


def test_audit_compares_full_rows_only_for_duplicate_candidates(
    spark, configure, as_if_large
):
    configure({"spark.sql.adaptive.enabled": "false"})
    # Spark's hash skips nulls, so these two distinct rows produce a hash collision.
    colliding_rows = [{"first_name": "Kim"}, {"last_name": "Kim"}]
    raw_df = make_raw_df(
        spark,
        {},
        *colliding_rows,
        {},
        {},
        *({"username": f"user{n}"} for n in range(1_000)),
    )
    audit_df = enrollment_quality_audit(raw_df)
    assert (
        sum(collect_operator_metrics(audit_df, "shuffleRecordsWritten", "email:")) <= 5
    )
    assert to_sorted_tuples(audit_df) == [(4, "repeat"), (5, "repeat")]


def test_dashboard_recompute_does_not_materialize_row_level_data(
    spark, data_dir, stored
):
    all_queries()["dashboard_recompute"](spark, data_dir)
    assert stored and not any("row_id" in df.columns for df in stored)
    assert not any(find_sorts_and_exchanges(df, "status:") for df in stored)


def test_flat_cohort_report_avoids_collect_list(spark, data_dir, stored):
    report_df = all_queries()["cohort_report"](spark, data_dir)
    intermediate_dfs = [df for df in stored if "json" not in df.columns]
    assert "collect_list" not in format_physical_plans([*intermediate_dfs, report_df])


@pytest.mark.parametrize(
    "name",
    ["period_counts", "comparison_report", "comparison_backfill", "week_over_week"],
)
def test_comparisons_scan_master_twice(spark, data_dir, stored, name):
    result_df = all_queries()[name](spark, data_dir)
    assert (
        len(
            re.findall(
                "FileScan parquet .*last_access",
                format_physical_plans([*stored, result_df]),
            )
        )
        == 2
    )


@pytest.mark.parametrize("name", ["top_users", "role_summary", "learner_profiles"])
def test_first_row_selection_avoids_full_sort(spark, data_dir, name):
    assert not find_sorts_and_exchanges(all_queries()[name](spark, data_dir), "status:")


def test_cleaning_codegen_stays_under_jit_method_size_limit(
    spark, data_dir, configure, capsys
):
    configure({"spark.sql.adaptive.enabled": "false"})
    clean_enrollments(
        master(spark, data_dir), consumer_domains(spark, data_dir)
    ).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8_000


def test_scratch_dir_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    with pytest.raises(RollbookError, match="spark.checkpoint.dir"):
        get_scratch_dir(spark)
