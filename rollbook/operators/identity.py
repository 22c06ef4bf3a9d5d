"""Entity resolution for learners and employers that reports count separately under each alias."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.enrollment import HAS_USER, IS_EXTERNAL, IS_LEARNER
from rollbook.functions.sql import aliased_columns, quoted
from rollbook.functions.text import email_domain, fold, strip
from rollbook.functions.totals import min_of, row_count
from rollbook.operators.cleaning import flag_consumer_domains
from rollbook.operators.components import connected_components
from rollbook.operators.ordering import top_k
from rollbook.operators.skew import with_key_totals
from rollbook.schema import PLACEHOLDERS
from rollbook.settings import DEFAULT_SETTINGS, Settings
from rollbook.sources.scratch import materialize


def learner_identity_groups(enrollments_df: DataFrame) -> DataFrame:
    """Assign each username to a group of accounts transitively linked by shared email addresses.

    Accounts that share an address are linked only to its smallest username rather than pairwise.
    Unlinked accounts are left out of the graph and form groups of one.
    """
    accounts_df = materialize(
        enrollments_df.filter(HAS_USER)
        .select("username", "email")
        .distinct()
        .selectExpr(
            "username", f"IF(contains(email, '@'), {fold('email')}, NULL) AS address"
        )
    )
    edges_df = (
        with_key_totals(
            accounts_df.dropna(), ["address"], {"b": min_of("username")}, "username"
        )
        .selectExpr("username AS a", "b")
        .filter("a != b")
    )
    group_aggs = {"group_name": min_of("node"), "group_size": row_count()}
    groups_df = with_key_totals(
        connected_components(edges_df), ["component"], group_aggs, salt="node"
    )
    return (
        accounts_df.select("username")
        .distinct()
        .join(groups_df.withColumnRenamed("node", "username"), "username", "left")
        .selectExpr(
            "username",
            "ifnull(group_name, username) AS group_name",
            "ifnull(group_size, 1) AS group_size",
        )
    )


def company_identity_groups(
    enrollments_df: DataFrame,
    consumer_domains: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Group user-entered company names and email domains that refer to the same employer.

    Each name is linked only to its most common domain by user count, and each domain to its most
    common name, so an outlier such as a contractor does not merge two employers.
    """
    user_companies_df = (
        enrollments_df.filter(IS_LEARNER)
        .select("username", "company", "email")
        .distinct()
        .select(
            "username",
            *aliased_columns(name=fold("company"), domain=strip(email_domain("email"))),
        )
    )
    candidate_edges_df = (
        flag_consumer_domains(
            materialize(user_companies_df), "domain", consumer_domains, settings
        )
        .filter(
            f"name NOT IN ({quoted(*map(str.lower, PLACEHOLDERS))}) AND domain != ''"
        )
        .filter("NOT is_consumer")
        .groupBy("name", "domain")
        .agg(*aliased_columns(users="count(DISTINCT username)"))
        .selectExpr("'name:' || name AS name", "'domain:' || domain AS domain", "users")
        .selectExpr("stack(2, name, domain, domain, name) AS (a, b)", "users")
    )
    members_df = connected_components(
        top_k(candidate_edges_df, ["a"], [F.desc("users"), "b"], 1)
    ).selectExpr(
        "component",
        "substring_index(node, ':', 1) AS kind",
        "substring(node, instr(node, ':') + 1) AS label",
    )
    group_aggs = {
        "group_name": min_of("IF(kind = 'name', label, NULL)"),
        "group_size": row_count(),
    }
    return with_key_totals(members_df, ["component"], group_aggs, salt="label").drop(
        "component"
    )


def company_name_near_matches(
    enrollments_df: DataFrame, min_length: int = 5
) -> DataFrame:
    """Return all pairs of company names with a Levenshtein distance of exactly 1.

    Such names share the prefix and suffix around a single inserted, deleted or substituted
    character. A hash of that prefix and suffix is the join key, so the only candidates are true
    matches and rare hash collisions. An exact distance check filters out the collisions.
    """
    names_df = materialize(
        enrollments_df.filter(IS_EXTERNAL)
        .groupBy("company_enriched")
        .count()
        .groupBy(aliased_columns(name=fold("company_enriched")))
        .agg(*aliased_columns(rows="sum(count)"))
        .withColumn("id", F.monotonically_increasing_id())
    ).filter(F.length("name") >= min_length)

    # Hash each character with its offset from the start (prefixes) or end (suffixes), so a running
    # XOR yields every prefix and suffix hash in one pass. An empty string marks the end of a name.
    position_window = "PARTITION BY id ORDER BY spot"
    position_hashes_df = (
        names_df.repartition("id")
        .selectExpr(
            "id", "length(name) AS n", "split(name, '') || array('') AS letters"
        )
        .selectExpr("id", "n", "posexplode(letters) AS (spot, letter)")
        .selectExpr(
            "id",
            "spot",
            "xxhash64(spot, letter) AS a",
            "xxhash64(spot - n, letter) AS b",
        )
        .selectExpr(
            *(
                "id",
                "b",
                f"lead(spot) OVER ({position_window}) IS NOT NULL AS has_character",
            ),
            f"bit_xor(a) OVER ({position_window}) ^ a AS prefix",
            f"bit_xor(b) OVER ({position_window} DESC) AS rest",
        )
    )
    deletion_keys_df = position_hashes_df.filter("has_character").selectExpr(
        "id", "xxhash64(prefix, rest ^ b)"
    )
    insertion_keys_df = position_hashes_df.selectExpr("id", "xxhash64(prefix, rest)")
    candidates_df = (
        deletion_keys_df.toDF("one", "surroundings")
        .join(
            deletion_keys_df.union(insertion_keys_df).toDF("other", "surroundings"),
            "surroundings",
        )
        .filter("one != other")
        .selectExpr("least(one, other) AS one", "greatest(one, other) AS other")
        .distinct()
    )
    name_lookup_df = names_df.select("id", F.struct("name", "rows"))
    return (
        candidates_df.join(name_lookup_df.toDF("one", "x"), "one")
        .join(name_lookup_df.toDF("other", "y"), "other")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        .filter(F.levenshtein("a.name", "b.name", threshold=1) == 1)
        .selectExpr(
            "a.name AS name_a",
            "b.name AS name_b",
            "a.rows AS rows_a",
            "b.rows AS rows_b",
        )
    )
