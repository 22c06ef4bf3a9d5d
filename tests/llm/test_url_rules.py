"""Tests for URL allow/block rule matching. All hosts are fictional."""

from random import Random

import pytest

from rollbook.llm.url_filter import Segmenter, UrlClassifier, judge_urls
from rollbook.llm.url_rules import UrlRule
from tests.llm.support import collect_sorted

EMPTY_CLASSIFIER = UrlClassifier(Segmenter({}), 0.0, {})
RULES_SCHEMA = "verdict string, host string, path string"


def address(rng):
    host = ".".join(rng.choices(["a", "B", "ab", "é"], k=rng.randint(1, 3)))
    return host, "".join(rng.choices(["/", "/x", "/😀"], k=rng.randint(0, 3)))


def classify_urls(spark, urls, rules):
    pages_df = spark.createDataFrame(
        list(enumerate(urls)), "page_id long, url string"
    ).coalesce(2)
    pages_df = pages_df.selectExpr(
        "*", "1 AS host", "2 AS RULE", "3 AS verdict", "4 AS domain"
    )
    result_df = judge_urls(pages_df, EMPTY_CLASSIFIER, rules)
    assert len(result_df.columns) == 9
    return collect_sorted(
        result_df.select("page_id", "host", "path", "rule", "verdict", "domain")
    )


def reference_winning_rule(rules, host, path):
    matches = [
        (len(domain + prefix), len(domain), verdict, domain.lower() + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain.lower()}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matches, default=("allow", None))
    return rule, verdict


@pytest.mark.parametrize("large", [False, True])
def test_rule_table_matches_rule_list_and_brute_force_reference(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = Random(1)
    rules = [UrlRule(rng.choice(["allow", "block"]), *address(rng)) for _ in range(40)]
    rules += [
        UrlRule("allow", "tie"),
        UrlRule("block", "TIE"),
        UrlRule("block", "any", ""),
    ]
    urls = [f"http://{''.join(address(rng))}?q" for _ in range(400)]
    urls += [None, "", "x://tie/", "x://any", "x://" + "a." * 5000 + "tie/"]
    rule_rows = [*rules[:-1] * 2, ("block", "any", None), ("block", None, "")]
    actual = classify_urls(
        spark,
        urls,
        spark.createDataFrame(list(map(tuple, rule_rows)), RULES_SCHEMA).coalesce(1),
    )
    assert actual == classify_urls(spark, urls, rules)
    assert [row[3:5] for row in actual] == [
        reference_winning_rule(rules, *row[1:3]) for row in actual
    ]
    assert len({row.rule for row in actual}) > 20


def test_host_with_many_rules_and_pages_avoids_join_explosion(spark):
    ids_df = spark.range(100_000)
    rules_df = ids_df.selectExpr(
        "'block' verdict", "'tube.test' host", "'/' || 2 * id || '/' path"
    )
    pages_df = ids_df.selectExpr(
        "id", "'https://m.tube.test/' || id || '/watch' AS url"
    )
    result_df = judge_urls(pages_df, EMPTY_CLASSIFIER, rules_df)
    assert result_df.filter("(verdict = 'block') = (id % 2 = 0)").count() == 100_000


def test_handles_empty_tables_and_rejects_unknown_verdicts(spark):
    assert classify_urls(spark, ["x://a/"], spark.createDataFrame([], RULES_SCHEMA))[0][
        3:5
    ] == (None, "allow")
    assert not classify_urls(
        spark, [], spark.sql("SELECT 'block' verdict, 'a' host, '/' path")
    )
    null_verdict_df = spark.sql("SELECT string(NULL) verdict, 'a' host, '/' path")
    for rules in ([UrlRule("deny", "a")], null_verdict_df):
        with pytest.raises(ValueError, match="verdict"):
            classify_urls(spark, [], rules)
