"""Longest-match lookup of URL rules, from a short list or a table of any size."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.expressions import ascii_lower, index_range, let, whole_text
from rollbook.operators.skew import broadcast_if_small, lookup_join, measure_table_size
from rollbook.sources.scratch import materialize, store

VERDICTS = ("allow", "block")
_INVALID_VERDICT_MESSAGE = "a rule's verdict must be 'allow' or 'block'"


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def match_rule_list(rules: Sequence[UrlRule]) -> Column:
    """Return the best matching ``(rule, verdict)`` for a row's ``host`` and ``path``, or null.

    Each rule is a branch of a single expression, which avoids a shuffle and is suitable for a few
    hundred rules.
    """
    if any(rule.verdict not in VERDICTS for rule in rules):
        raise ValueError(_INVALID_VERDICT_MESSAGE)
    normalized = [
        rule._replace(host=rule.host.encode().lower().decode()) for rule in rules
    ]
    ranked = sorted(
        normalized, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict)
    )[::-1]
    dotted_host = F.concat(F.lit("."), "host")
    path = F.col("path")
    cases = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            _rule_match_struct(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in ranked
    ]
    return F.coalesce(*cases, F.lit(None).cast("struct<rule string, verdict string>"))


def join_rule_table(
    pages: DataFrame, addresses: DataFrame, rules: DataFrame
) -> DataFrame:
    """Add the ``match_rule_list`` result as ``rule``, using a rule table (verdict, host, path).

    ``addresses`` holds the ``host`` and ``path`` of the same pages, from a cheaper query plan. A
    rule with a null host matches nothing, and one with a null path matches every path.
    """
    # Store the result so AQE can split the skewed partition of a frequent address.
    matches = store(
        _match_rules_by_address(
            materialize(addresses.distinct()), _validate_and_deduplicate_rules(rules)
        ),
        "url-winners",
    )
    join_condition = (pages["host"] == matches["host"]) & (
        pages["path"] == matches["path"]
    )
    joined = pages.drop("rule").join(
        broadcast_if_small(matches, measure_table_size(matches)), join_condition, "left"
    )
    return joined.drop(matches["host"], matches["path"])


def _rule_match_struct(rule: Column, verdict: Column) -> Column:
    return F.struct(rule.alias("rule"), verdict.alias("verdict"))


def _validate_and_deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Validate verdicts and keep one per ``domain`` and ``prefix``, preferring ``block``."""
    if not rules.filter(~whole_text("verdict").isin(*VERDICTS)).isEmpty():
        raise ValueError(_INVALID_VERDICT_MESSAGE)
    keys = ascii_lower(whole_text("host")).alias("domain"), whole_text("path").alias(
        "prefix"
    )
    deduplicated = (
        rules.dropna(subset="host")
        .groupBy(*keys)
        .agg(F.max("verdict").alias("verdict"))
    )
    return store(deduplicated, "url-rules")


def _match_rules_by_address(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` for each address that has a match.

    A host can have many rules and many pages, so joining on host alone would explode the row
    count. Instead, look up the rule prefix lengths for each of an address's domains, truncate its
    path to each length, and equi-join on domain and prefix.
    """
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 0

    def domain_suffixes(labels: Column) -> Column:
        levels = index_range(F.least(F.size(labels), F.lit(max_depth)))
        return F.transform(
            levels, lambda n: F.array_join(F.slice(labels, -n - 1, n + 1), ".")
        )

    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    address_domains = addresses.withColumn(
        "domain", F.explode(let(F.split("host", r"\."), domain_suffixes))
    )
    salt = "xxhash64(host, path)"
    candidates = (
        lookup_join(
            address_domains, store(prefix_lengths, "url-rule-lengths"), ["domain"], salt
        )
        .selectExpr("host", "path", "domain", "explode(lengths) AS n")
        .filter("n <= length(path)")
        .selectExpr("host", "path", "domain", "left(path, n) AS prefix")
    )
    rule_name = F.concat("domain", "prefix")
    longest_match = F.max_by(
        _rule_match_struct(rule_name, F.col("verdict")),
        F.array(F.length(rule_name), F.length("domain")),
    )
    matches = lookup_join(candidates, rules, ["domain", "prefix"], salt)
    return matches.groupBy("host", "path").agg(longest_match.alias("rule"))
