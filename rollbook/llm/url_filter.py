"""URL filtering with allow/block rules, falling back to a classifier on host and path tokens."""

import json
import math
import re
from collections import ChainMap
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.expressions import ascii_lower, whole_text
from rollbook.llm.tasks import (
    SliceReader,
    map_values_to_columns,
    map_slices_to_columns,
    map_partition_rows,
)
from rollbook.llm.url_rules import UrlRule, match_rule_list, join_rule_table
from rollbook.operators.skew import broadcast_if_small, lookup_join, measure_table_size
from rollbook.sources.scratch import materialize, store

MAX_WORD_LENGTH = 24

# Keywords that indicate a gambling, adult, pharma, advertising, fraud or piracy host.
BLOCKLIST_WORDS = """
    bet bets betting blackjack bookmaker casino casinos gambling jackpot lottery poker roulette
    slots adult camgirls erotic escort escorts hentai nude nudes porn porno sex xxx
    cialis pills steroids tramadol viagra
    ads adserver adtech clickbait doorway popunder popups linkfarm spam
    keylogger malware payday phishing ponzi scam
    crackz keygen torrent torrents warez
""".split()

# Neutral words common in host names, included so they are segmented whatever the corpus language.
HOST_WORDS = """
    app best big blog book buy cheap city cloud club code county daily data deal deals direct easy
    fast forum free game games get global group health home hot hub info library life live mail
    market media music my net new news now online open page play pro school science search service
    shop site star store tech the top travel university video web wiki win world www your zone
""".split()

_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Segmenter:
    """Unigram word segmenter. A known word's cost is its negative log probability.

    ``costs`` holds the common words and is shipped to executors; ``split`` and ``cost`` use only
    these. The remaining words are in the stored table ``rare`` (word, share), which can be any
    size. The URL tokenization functions join against that table, so they use the full model.
    """

    costs: Mapping[str, float]
    unknown_cost: float = 10.0
    letter_cost: float = 3.0
    rare: DataFrame | None = None

    def split(self, text: str) -> list[str]:
        """Return the Viterbi segmentation of ``text``. Ties prefer the longer last word."""
        best = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            starts = range(max(0, end - MAX_WORD_LENGTH), end)
            best.append(
                min(
                    (best[start][0] + self.cost(text[start:end]), start)
                    for start in starts
                )
            )
        words, end = [], len(text)
        while end:
            words.append(text[best[end][1] : end])
            end = best[end][1]
        return words[::-1]

    def cost(self, word: str) -> float:
        """Return the word's cost, or a length-based penalty if it is out of vocabulary."""
        return self.costs.get(word, self.unknown_cost + self.letter_cost * len(word))


@dataclass(frozen=True)
class UrlClassifier:
    """Multinomial naive Bayes model: prior log odds of blocking plus per-token log odds.

    ``evidence`` holds the common tokens and is shipped to executors. The remaining tokens are in
    the stored table ``rare`` (token, evidence), which can be any size. Unknown tokens are neutral.
    """

    segmenter: Segmenter
    prior: float
    evidence: dict[str, float]
    rare: DataFrame | None = None

    def common_odds(self, tokens: Sequence[str]) -> float:
        """Return the log odds of blocking a URL, using only the prior and common tokens."""
        return self.prior + sum(self.evidence.get(token, 0.0) for token in tokens)


def url_host(url: Column) -> Column:
    """Extract the host, ASCII-lowercased: from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path: everything after the host up to ``?`` or ``#``."""
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def fit_segmenter(
    texts: DataFrame,
    text_col: str = "text",
    vocabulary_size: int = 100_000,
    extra_words: Sequence[str] = (*BLOCKLIST_WORDS, *HOST_WORDS),
    extra_share: float = 2e-4,
) -> Segmenter:
    """Fit a unigram segmenter to the word counts of a plain-text or HTML corpus.

    At most ``vocabulary_size`` words, plus ``extra_words``, are collected to the driver. The rest
    stay in a table, so the limit does not affect how URLs are tokenized.

    HTML tags and dotted names are skipped, since a host name counted as a word would never be
    segmented. Each of ``extra_words`` gets a probability of at least ``extra_share``.
    """
    plain_text = F.regexp_replace(whole_text(text_col), "<[^<>]*+>", " ")
    word_pattern = rf"(?<![\p{{L}}./@])\p{{L}}{{1,{MAX_WORD_LENGTH}}}+(?!\.?\p{{L}})"
    words = texts.select(
        F.explode(F.regexp_extract_all(plain_text, F.lit(word_pattern), 0)).alias(
            "word"
        )
    )
    # Lowercasing is expensive, so aggregate first and apply it only to distinct words.
    cased_counts = words.groupBy("word").count()
    counts = materialize(
        cased_counts.groupBy(F.lower("word")).sum("count").toDF("word", "n")
    )
    # The smoothing term keeps word probabilities in a tiny corpus from approaching 1.
    total = (counts.agg(F.sum("n")).first()[0] or 0) + 1 / extra_share
    is_common = _is_most_frequent(counts, vocabulary_size) | F.col("word").isin(
        list(extra_words)
    )
    probs = {word: n / total for word, n in counts.filter(is_common).collect()}
    probs |= {word: max(probs.get(word, 0), extra_share) for word in extra_words}
    rare_df = counts.filter(~is_common).select(
        "word", (F.col("n") / total).alias("share")
    )
    rare = None if rare_df.isEmpty() else store(rare_df, "rare-words")
    return Segmenter({word: -math.log(prob) for word, prob in probs.items()}, rare=rare)


def label_by_keywords(
    pages: DataFrame,
    segmenter: Segmenter,
    keywords: Sequence[str] = BLOCKLIST_WORDS,
    url_col: str = "url",
) -> DataFrame:
    """Build weak labels ``(url, blocked)``: a URL is blocked if a host token is in ``keywords``.

    Use these when no better labels exist. A classifier trained on them also learns the words that
    co-occur with the keywords.
    """
    blocked_tokens = {f"host:{word}" for word in keywords}
    urls = pages.select(F.col(url_col).alias("url"))
    return _with_token_columns(
        urls,
        "url",
        segmenter,
        "blocked boolean",
        lambda t: (bool(blocked_tokens & {*t}),),
    )


def fit_url_classifier(
    examples: DataFrame,
    segmenter: Segmenter,
    max_common: int = 200_000,
    smoothing: float = 0.5,
) -> UrlClassifier:
    """Fit a naive Bayes classifier to all tokens in ``examples`` (url, blocked).

    At most ``max_common`` tokens are collected to the driver. The rest stay in a table, so the
    limit does not affect scores.

    The per-token pseudo-count ``smoothing`` is split in proportion to class size, so rare tokens
    are not biased towards the minority class. Unlabeled rows are ignored and duplicates are
    counted. With a single class only the prior is used; with no examples every URL is allowed.
    """
    examples = examples.select("url", F.col("blocked").cast("boolean")).dropna(
        subset="blocked"
    )
    tokenized = _with_token_columns(
        examples, "url", segmenter, "tokens array<string>", lambda t: (t,)
    )
    # Append an empty sentinel token to each example so the same pass also counts the classes.
    counts = materialize(
        tokenized.select(
            "blocked", F.explode(F.array_append("tokens", "")).alias("token")
        )
        .groupBy("token")
        .agg(
            F.count_if("blocked").alias("bad"),
            F.count_if(~F.col("blocked")).alias("good"),
        )
    )
    total_rows = counts.groupBy(F.col("token") == "").sum("bad", "good").collect()
    totals = {is_sentinel: (bad, good) for is_sentinel, bad, good in total_rows}
    bad_urls, good_urls = totals.get(True, (0, 0))
    bad_tokens, good_tokens = totals.get(False, (0, 0))
    evidence, rare = {}, None
    if bad_tokens and good_tokens:
        epsilon = smoothing / (bad_tokens + good_tokens)
        log_odds = F.log(
            (counts.bad / bad_tokens + epsilon) / (counts.good / good_tokens + epsilon)
        )
        tokens = counts.filter("token != ''").withColumn("n", counts.bad + counts.good)
        is_common = _is_most_frequent(tokens, max_common)
        columns = ["token", log_odds.alias("evidence")]
        evidence = dict(tokens.filter(is_common).select(columns).collect())
        rare_df = tokens.filter(~is_common).select(columns)
        rare = None if rare_df.isEmpty() else store(rare_df, "rare-tokens")
    return UrlClassifier(
        segmenter, math.log((bad_urls + 1) / (good_urls + 1)), evidence, rare
    )


def judge_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[UrlRule] | DataFrame = (),
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``tokens``, ``block_probability``, ``rule`` and ``verdict``.

    ``rules`` is a short list, or a table (verdict, host, path) of any size, such as a blocklist.
    In a table, a null host matches nothing and a null path matches every path. Host matching is
    ASCII case-insensitive.

    The longest matching rule wins; ties go to the longer host, then to ``block``. If no rule
    matches, a URL is blocked when its probability exceeds ``threshold``. A null URL, or one
    without ``://``, has an empty host and path and no tokens. Each input row, including
    duplicates, yields one output row. Output columns overwrite existing columns of the same name.
    """
    url = whole_text(url_col)
    address_cols = {"host": url_host(url), "path": url_path(url)}
    scored = _with_block_probability(pages, classifier, url_col).withColumns(
        address_cols
    )
    if isinstance(rules, DataFrame):
        with_rules = join_rule_table(
            scored, pages.withColumns(address_cols).select(*address_cols), rules
        )
    else:
        with_rules = scored.withColumn("rule", match_rule_list(rules))
    predicted = F.when(F.col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    best_match = F.col("rule")
    return with_rules.withColumns(
        {"rule": best_match.rule, "verdict": F.coalesce(best_match.verdict, predicted)}
    )


def _with_block_probability(
    pages: DataFrame, classifier: UrlClassifier, url_col: str
) -> DataFrame:
    """Add ``tokens`` and ``block_probability``, which holds log odds until the final sigmoid."""
    common_model = replace(classifier, segmenter=Segmenter({}), rare=None)
    score_col = "block_probability"
    schema = f"tokens array<string>, {score_col} double"
    scored = _with_token_columns(
        pages,
        url_col,
        classifier.segmenter,
        schema,
        lambda t: (t, common_model.common_odds(t)),
    )
    if classifier.rare is not None:
        tokens_hash = F.md5(F.array_join("tokens", " "))
        token_lists = materialize(
            scored.select(tokens_hash.alias("wording"), "tokens").distinct()
        )
        exploded = token_lists.select("wording", F.explode("tokens").alias("token"))
        rare_scores = lookup_join(
            exploded, classifier.rare, ["token"], "wording"
        ).groupBy("wording")
        # Store the result so AQE can split the skewed partition of a frequent token list.
        rare_scores = store(
            rare_scores.agg(F.sum("evidence").alias("evidence")), "rare-evidence"
        )
        scored = (
            scored.join(
                broadcast_if_small(rare_scores, measure_table_size(rare_scores)),
                tokens_hash == rare_scores.wording,
                "left",
            )
            .withColumn(
                score_col, F.col(score_col) + F.zeroifnull(rare_scores.evidence)
            )
            .drop(rare_scores.wording, rare_scores.evidence)
        )
    return scored.withColumn(score_col, 0.5 + 0.5 * F.tanh(F.col(score_col) / 2))


def _is_most_frequent(counts: DataFrame, limit: int) -> Column:
    """Return a predicate for at most ``limit`` top rows by ``n``, dropping ties across the cutoff.

    The cutoff comes from a histogram, since a plain top-k would make every task send k rows.
    """
    for n, num_rows in counts.groupBy("n").count().orderBy(F.desc("n")).take(limit + 1):
        if (limit := limit - num_rows) < 0:
            return F.col("n") > n
    return F.lit(True)


def _with_token_columns(
    df: DataFrame,
    url_col: str,
    segmenter: Segmenter,
    schema: str,
    derive_columns: Callable[[list[str]], tuple],
) -> DataFrame:
    """Add columns derived from each URL's tokens, which are prefixed ``host:`` or ``path:``."""
    common_segmenter = replace(segmenter, rare=None)

    def open_reader() -> SliceReader:
        cached_split = lru_cache(2**16)(common_segmenter.split)

        def tokenize(payload: str) -> list[str]:
            address, _, splits_json = payload.partition("#")
            splits = json.loads(splits_json) if splits_json else {}
            return [
                f"{component}:{word}"
                for component, run in _extract_letter_runs(address)
                for word in splits.get(run)
                or (cached_split if len(run) < 64 else common_segmenter.split)(run)
            ]

        return lambda batch: zip(
            *(derive_columns(tokenize(value)) for value in batch.to_pylist())
        )

    address = F.regexp_extract(whole_text(url_col), "://([^?#]*)", 1)
    if segmenter.rare is None:
        return map_slices_to_columns(df, address, schema, open_reader)
    key_col, splits_col = (
        name + "_" * max(map(len, df.columns)) for name in ("address", "splits")
    )
    splits_df = _rare_segmentations_by_address(
        df.select(address.alias("address")), segmenter
    ).toDF(key_col, splits_col)
    joined = df.join(
        broadcast_if_small(splits_df, measure_table_size(splits_df)),
        address == F.col(key_col),
        "left",
    )
    # An address never contains "#", so it is a safe delimiter.
    payload = F.concat_ws("#", address, splits_col)
    return map_slices_to_columns(joined, payload, schema, open_reader).drop(
        key_col, splits_col
    )


def _extract_letter_runs(address: str) -> Iterator[tuple[str, str]]:
    """Yield ``(component, run)`` for each run of letters in the host and path."""
    for component, text in zip(("host", "path"), address.split("/", 1)):
        for run in _LETTERS_PATTERN.findall(unquote(text).lower()):
            yield component, run


def _rare_segmentations_by_address(
    addresses: DataFrame, segmenter: Segmenter
) -> DataFrame:
    """Return addresses whose tokens depend on rare words, with the changed splits as JSON."""

    def extract_distinct_runs(address: str) -> tuple:
        return (sorted({run for _, run in _extract_letter_runs(address)}),)

    with_runs = map_values_to_columns(
        addresses.distinct(),
        F.col("address"),
        "names array<string>",
        extract_distinct_runs,
    )
    exploded = store(with_runs, "address-names").select(
        "address", F.explode("names").alias("name")
    )
    splits = _find_rare_segmentations(exploded.select("name").distinct(), segmenter)
    splits_json = F.to_json(
        F.map_from_entries(F.collect_set(F.struct("name", "words")))
    )
    by_address = lookup_join(exploded, splits, ["name"], "address").groupBy("address")
    # Store the result so AQE can split the skewed partition of a frequent address.
    return store(by_address.agg(splits_json.alias("splits")), "address-splits")


def _find_rare_segmentations(runs: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Return a stored table (name, words) of letter runs that rare words segment differently."""
    common_segmenter = replace(segmenter, rare=None)

    def resegment(rows: Iterator[tuple]) -> Iterator[tuple]:
        for run, probs in rows:
            rare_costs = {word: -math.log(prob) for word, prob in probs}
            words = replace(
                common_segmenter, costs=ChainMap(common_segmenter.costs, rare_costs)
            ).split(run)
            if words != common_segmenter.split(run):
                yield run, words

    # Key substrings by digest, since copying a long run into each row would take quadratic space.
    runs = runs.withColumn("digest", F.sha2("name", 256))
    windows = F.regexp_extract_all("name", F.lit(f"(?=(.{{1,{MAX_WORD_LENGTH}}}))"), 1)
    substrings = (
        runs.select("digest", F.explode(windows).alias("window"))
        .selectExpr("*", "explode(sequence(1, length(window))) AS letters")
        .selectExpr("digest", "left(window, letters) AS word")
    )
    matches = lookup_join(substrings, segmenter.rare, ["word"], "digest").groupBy(
        "digest"
    )
    rare_probs = matches.agg(
        F.map_from_entries(F.collect_set(F.struct("word", "share"))).alias("shares")
    )
    candidates = runs.join(rare_probs, "digest").select("name", "shares")
    return store(
        map_partition_rows(candidates, "name string, words array<string>", resegment),
        "splits",
    )
