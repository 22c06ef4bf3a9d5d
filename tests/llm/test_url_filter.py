"""Tests for URL segmentation, classification and filtering. All hosts are fictional."""

from itertools import product

import pytest

from rollbook.llm import queries
from rollbook.llm.url_filter import (
    Segmenter,
    UrlRule,
    fit_segmenter,
    fit_url_classifier,
    judge_urls,
    label_by_keywords,
)
from tests.llm.support import (
    column_values,
    documents,
    collect_sorted,
    read_sample_rows,
    write_tables,
)

EXAMPLES_SCHEMA = "url string, blocked boolean"


def test_url_parsing_and_rule_matching(spark, tmp_path):
    cases = {
        "http://A.Com/X?q=/#f": ("a.com", "/X", "com/", "allow"),
        "http://m.example.com/en/1": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "s://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "://net/fr/a://b\nc": ("net", "/fr/a://b\nc", "net/fr/", "block"),
        "http://É.com?/en/": ("É.com", "", None, "allow"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://" + "z" * 20_000: ("z" * 20_000, "", None, "allow"),
    }
    rows = collect_sorted(
        queries.url_verdicts(spark, write_tables(tmp_path, pages=enumerate(cases)))
    )
    assert [row[1:5] for row in rows] == list(cases.values())


def test_blocks_concatenated_spam_hosts_and_allows_benign_hosts(
    spark, data_dir, tmp_path
):
    spam_urls = [
        "http://bestonlinecasino.org/en/1",
        "https://www.buycheappillsnow.info/",
    ]
    pages = [
        *read_sample_rows(data_dir, "pages"),
        *((-1 - n, url) for n, url in enumerate(spam_urls)),
    ]
    rows = collect_sorted(
        queries.url_verdicts(spark, write_tables(tmp_path, pages=pages))
    )
    assert [row.verdict for row in rows[:2]] == ["block", "block"]
    assert {
        row.verdict for row in rows[2:] if not row.rule and "-" not in row.host
    } == {"allow"}


def test_viterbi_finds_minimum_cost_segmentation():
    segmenter = Segmenter({"a": 4.0, "ab": 3.0, "ba": 2.5, "aba": 7.0, "bb": 9.0})

    def brute_force_cost(name):
        split_points = range(1, len(name) + 1)
        return min(
            (
                segmenter.cost(name[:i]) + brute_force_cost(name[i:])
                for i in split_points
            ),
            default=0,
        )

    for name in map("".join, product("abc", repeat=6)):
        words = segmenter.split(name)
        assert "".join(words) == name
        assert sum(map(segmenter.cost, words)) == pytest.approx(brute_force_cost(name))


def test_vocabulary_excludes_html_tags_and_hostnames(spark):
    texts = ["<p class=essexgarden>Essex garden.</p> essexgarden.example", None, ""] * 5
    segmenter = fit_segmenter(documents(spark, texts))
    assert segmenter.split("essexgardenclub") == ["essex", "garden", "club"]


def test_vocabulary_respects_size_limit_without_splitting_ties(spark):
    corpus_df = documents(spark, ["a A a b b c c d"])
    for size, words in ((2, "a"), (3, "abc"), (4, "abcd")):
        assert set(
            fit_segmenter(corpus_df, vocabulary_size=size, extra_words=()).costs
        ) == set(words)


@pytest.mark.parametrize("large", [False, True])
def test_tokens_and_verdicts_are_independent_of_vocabulary_size(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    corpus_df = documents(
        spark, ["the " * 9 + "wes tea club club wessex sherbet café 𐐨𐐩𐐪"]
    )
    urls = [
        "s://wessex.test/1",
        "s://sherbetclub/Caf%C3%A9tea#x",
        "s://sex/tea",
        "s://bet/the",
    ]
    urls += [
        "s://tea𐐨𐐩𐐪tea/wessex",
        "s://" + "wessextea" * 40,
        urls[0],
        "s://",
        "",
        None,
    ]
    pages_df = (
        documents(spark, urls)
        .coalesce(1)
        .selectExpr("*", "'x' AS address", "'x' AS splits")
    )

    def fit_and_classify(size):
        segmenter = fit_segmenter(corpus_df.coalesce(1), vocabulary_size=size)
        classifier = fit_url_classifier(
            label_by_keywords(pages_df, segmenter, url_col="text"), segmenter
        )
        return segmenter.cost("club"), collect_sorted(
            judge_urls(pages_df, classifier, url_col="text")
        )

    cost, rows = fit_and_classify(1)
    assert rows[0].tokens == ["host:wessex", "host:test"]
    assert [row.verdict for row in rows[:4]] == ["allow", "allow", "block", "block"]
    assert (cost, rows) == fit_and_classify(1000)


def test_naive_bayes_matches_hand_computed_probability(spark):
    rows = [
        ("s://winwin/", True),
        ("s://tea/win", False),
        ("s://teatea/", False),
        ("s://x", None),
    ]
    segmenter = Segmenter({"win": 1.0, "tea": 1.0})
    classifier = fit_url_classifier(
        spark.createDataFrame(rows, EXAMPLES_SCHEMA), segmenter, smoothing=3
    )
    (row,) = judge_urls(
        documents(spark, ["s://teawin/new"]), classifier, url_col="text"
    ).collect()
    odds = (2 / 3) * (0.5 / (3 / 4 + 0.5)) * ((1 + 0.5) / 0.5)
    assert row.tokens == ["host:tea", "host:win", "path:new"]
    assert row.block_probability == pytest.approx(odds / (1 + odds))


@pytest.mark.parametrize("large", [False, True])
def test_lookup_table_tokens_score_the_same_as_in_memory_tokens(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    urls = ["s://tea/cup", "s://teatea/", "s://tea/pot", "s://winwin/tea", "s://dice/"]
    examples_df = spark.createDataFrame(
        [(url, n > 2) for n, url in enumerate(urls)], EXAMPLES_SCHEMA
    )
    segmenter = Segmenter({"win": 1.0, "tea": 1.0})
    pages_df = documents(spark, [*urls, "s://dice/", "s://new/", "", None]).coalesce(1)
    pages_df = pages_df.selectExpr(
        "*", "'x' AS wording", "'x' AS evidence", "'x' AS token"
    )

    def fit_and_classify(max_common):
        classifier = fit_url_classifier(examples_df.coalesce(1), segmenter, max_common)
        assert len(classifier.evidence) <= max_common
        return collect_sorted(judge_urls(pages_df, classifier, url_col="text"))

    actual_rows = fit_and_classify(1)
    assert [row.verdict for row in actual_rows[3:6]] == ["block"] * 3
    for row, expected in zip(actual_rows, fit_and_classify(100), strict=True):
        approx_fields = {"block_probability": pytest.approx(expected.block_probability)}
        assert row.asDict() == expected.asDict() | approx_fields


def test_only_rules_block_without_training_data_and_block_wins_ties(spark):
    classifier = fit_url_classifier(
        spark.createDataFrame([], EXAMPLES_SCHEMA), Segmenter({})
    )
    rules = [UrlRule("allow", "a.org"), UrlRule("block", "a.org")]
    pages_df = documents(spark, ["s://a.org/", "s://b.org/"])
    assert column_values(
        judge_urls(pages_df, classifier, rules, url_col="text"), "verdict"
    ) == [
        "block",
        "allow",
    ]
