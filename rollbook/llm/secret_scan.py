"""Secret detection and redaction using three fixed rules and formats learned from examples."""

import json
import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.expressions import hash_fraction, replace_spans, whole_text
from rollbook.llm.grammar import Automaton, infer_automaton
from rollbook.llm.specimens import generate_synthetic_examples
from rollbook.llm.tasks import map_values_to_columns, map_partition_rows
from rollbook.sources.scratch import materialize

RULE_KINDS = ("assign", "access", "hex")
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6
MIN_CANDIDATE_LENGTH = 16
MAX_FORMATS = 256
SECRETS_SCHEMA = "secrets array<struct<kind string, start int, end int, value_start int, score double>>"

_ASSIGNMENT_REGEX = re.compile(ASSIGNMENT_PATTERN, re.ASCII)
_RULE_REGEXES = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}
_CANDIDATE_REGEX = re.compile(f"[A-Za-z0-9+/_-]{{{MIN_CANDIDATE_LENGTH},}}")
_CANDIDATE_PART_REGEXES = (
    re.compile(f"[A-Za-z0-9_-]{{{MIN_CANDIDATE_LENGTH},}}"),
    re.compile(f"[A-Za-z0-9]{{{MIN_CANDIDATE_LENGTH},}}"),
)


class TokenFormat(NamedTuple):
    """A learned format, with observed bounds on length, distinct characters and bits per character."""

    name: str
    secret: bool
    automaton: Automaton
    shortest: int
    longest: int
    fewest_symbols: int
    worst_rate: float

    def bits(self, value: str) -> float:
        """Return the automaton's cost, plus two bits per factor of two outside the length range."""
        length_ratio = max(1, len(value) / self.longest, self.shortest / len(value))
        return self.automaton.bits(value) + 2 * math.log2(length_ratio)


def fit_formats(
    examples: DataFrame, max_examples: int = 500, min_examples: int = 20
) -> list[TokenFormat]:
    """Infer an automaton for each format in the labelled ``examples`` (format, secret, value).

    Formats that are not ``secret`` serve as negative examples. Each format is fitted within a
    single task, on a hash-based sample of at most ``max_examples`` distinct values. Rows with a
    null or an empty value, and formats with fewer than ``min_examples`` values, are ignored.
    """
    group_cols = ["format", "secret"]
    values = materialize(
        examples.select(*group_cols, "value").dropna().filter("value != ''").distinct()
    )
    format_counts = materialize(
        values.groupBy(group_cols).count().filter(F.col("count") >= min_examples)
    )
    if format_counts.count() > MAX_FORMATS:
        raise ValueError(f"the examples name more than {MAX_FORMATS} formats")
    sample_key = hash_fraction("value")
    sample = (
        values.join(F.broadcast(format_counts), group_cols)
        .filter(sample_key * F.col("count") <= 2 * max_examples)
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy(group_cols).orderBy(sample_key, "value")
            ),
        )
        .filter(F.col("place") <= max_examples)
        .select(*group_cols, "value")
        .sortWithinPartitions(group_cols)
    )
    schema = (
        "name string, secret boolean, states string, "
        "shortest int, longest int, fewest_symbols int, worst_rate double"
    )
    return [
        TokenFormat(name, secret, Automaton(json.loads(states)), *bounds)
        for name, secret, states, *bounds in sorted(
            map_partition_rows(sample, schema, _infer_formats).collect()
        )
    ]


def extract_corpus_examples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Extract weakly labelled training examples from a corpus.

    Long values that mix letters and digits and are assigned to a name such as ``token`` are
    labelled as secrets. Long lowercase words are labelled as non-secrets.
    """
    text = whole_text(text_col)
    assigned_values = F.regexp_extract_all(text, F.lit(ASSIGNMENT_PATTERN), 2)
    key_pattern = (
        f"^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9+/_-]{{{MIN_CANDIDATE_LENGTH},}}$"
    )
    keys = F.when(
        text.contains("=") | text.contains(":"),
        F.filter(assigned_values, lambda key: key.rlike(key_pattern)),
    )
    words = F.regexp_extract_all(
        text, F.lit(f" ([a-z]{{{MIN_CANDIDATE_LENGTH},64}}+)(?= )"), 1
    )
    labelled = F.stack(
        F.lit(2),
        F.lit("corpus_key"),
        F.lit(True),
        keys,
        F.lit("corpus_word"),
        F.lit(False),
        words,
    )
    return docs.select(labelled.alias("format", "secret", "values")).select(
        "format", "secret", F.explode("values").alias("value")
    )


def fit_corpus_formats(docs: DataFrame, text_col: str = "text") -> list[TokenFormat]:
    """Fit formats on synthetic examples of well-known formats and examples from the corpus."""
    return fit_formats(
        generate_synthetic_examples(docs.sparkSession).unionByName(
            extract_corpus_examples(docs, text_col)
        )
    )


def find_secrets(
    docs: DataFrame,
    formats: Sequence[TokenFormat],
    margin: float = 12.0,
    text_col: str = "text",
) -> DataFrame:
    """Add ``secrets``: code point spans ordered by start offset, with rule matches first on ties.

    Three rules always apply: ``assign`` (six or more characters assigned to a name such as
    ``password``; the span includes the name, and ``value_start`` is the offset of the value),
    ``access`` (an access key id) and ``hex`` (24 or more lowercase hex digits).

    In addition, every run of 16 or more key characters is scored against the secret formats whose
    bounds on distinct characters and bits per character it meets. It is reported under the most
    likely one if that format beats every non-secret format by at least ``margin`` bits. This
    log-likelihood ratio is its ``score``. A length outside a format's observed range is penalized,
    but does not exclude the format.

    Null or empty text yields no spans. Returns one row per input row, including duplicates, and
    overwrites any existing ``secrets`` column.
    """
    scanner = _SecretScanner(
        [fmt for fmt in formats if fmt.secret],
        [fmt for fmt in formats if not fmt.secret],
        margin,
    )
    return map_values_to_columns(
        docs, whole_text(text_col), SECRETS_SCHEMA, lambda text: (scanner.scan(text),)
    )


def redact_secrets(
    docs: DataFrame,
    formats: Sequence[TokenFormat],
    mark: str = "[REDACTED]",
    text_col: str = "text",
) -> DataFrame:
    """Run ``find_secrets`` and replace each secret value with ``mark``.

    Texts without secrets, including nulls, are left unchanged.
    """
    replacements = F.transform(
        "secrets",
        lambda span: F.struct(
            span.value_start.alias("start"),
            span.end.alias("end"),
            F.lit(mark).alias("mark"),
        ),
    )
    redacted = F.when(
        F.size("secrets") > 0, replace_spans(whole_text(text_col), replacements)
    )
    secrets_df = find_secrets(docs, formats, text_col=text_col)
    return secrets_df.withColumn(text_col, redacted.otherwise(F.col(text_col)))


def _infer_formats(examples: Iterator[tuple]) -> Iterator[tuple]:
    for group_key, rows in groupby(examples, key=lambda row: row[:2]):
        values = [row[2] for row in rows]
        automaton, lengths = infer_automaton(values), list(map(len, values))
        max_bits_per_char = max(automaton.bits(value) / len(value) for value in values)
        min_distinct_chars = min(len(set(value)) for value in values)
        yield *group_key, json.dumps(automaton.states), min(lengths), max(
            lengths
        ), min_distinct_chars, max_bits_per_char


@dataclass(frozen=True)
class _SecretScanner:
    secret: Sequence[TokenFormat]
    harmless: Sequence[TokenFormat]
    margin: float
    # Tolerance above the cost of a format's least likely example, in bits per character.
    leeway: float = 0.25
    # Baseline bits per character for an arbitrary string; caps the non-secret cost.
    noise_rate: float = 7.0

    def scan(self, text: str) -> list[tuple]:
        rule_spans, learned_spans = [], []
        if "=" in text or ":" in text:
            rule_spans += [
                ("assign", *match.span(), match.start(2), None)
                for match in _ASSIGNMENT_REGEX.finditer(text)
                if len(match[2]) >= MIN_ASSIGNED_LENGTH
            ]
        for candidate in _CANDIDATE_REGEX.finditer(text):
            rule_spans += [
                (kind, *match.span(), match.start(), None)
                for kind, regex in _RULE_REGEXES.items()
                for match in regex.finditer(text, *candidate.span())
            ]
            learned_spans += self._keys(
                text, *candidate.span(), _CANDIDATE_PART_REGEXES
            )
        return sorted(rule_spans + learned_spans, key=lambda span: span[1])

    def _keys(
        self, text: str, start: int, end: int, part_regexes: Sequence[re.Pattern]
    ) -> list[tuple]:
        """Match the candidate as a whole or by parts (e.g. path segments), whichever scores higher."""
        parts = part_regexes[0].finditer(text, start, end) if part_regexes else ()
        part_spans = [
            span
            for part in parts
            for span in self._keys(text, *part.span(), part_regexes[1:])
        ]
        name, score = self._judge(text[start:end])
        if score >= max(self.margin, sum(span[-1] for span in part_spans)):
            return [(name, start, end, start, score)]
        return part_spans

    def _judge(self, value: str) -> tuple[str, float]:
        """Return the most likely secret format and its margin in bits over the best non-secret one."""
        num_distinct_chars = len(set(value))
        matching_formats = [
            (bits, fmt.name)
            for fmt in self.secret
            if 2 * num_distinct_chars >= fmt.fewest_symbols
            and (bits := fmt.bits(value)) <= (fmt.worst_rate + self.leeway) * len(value)
        ]
        if not matching_formats:
            return "", -math.inf
        bits, name = min(matching_formats)
        non_secret_bits = [fmt.automaton.bits(value) for fmt in self.harmless]
        return name, min([self.noise_rate * len(value), *non_secret_bits]) - bits
