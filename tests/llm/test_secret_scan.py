"""All credentials in these tests are synthetic."""

import re
from base64 import urlsafe_b64encode
from random import Random
from uuid import UUID

import pytest

from rollbook.llm import queries
from rollbook.llm.grammar import infer_automaton
from rollbook.llm.secret_scan import (
    extract_corpus_examples,
    fit_corpus_formats,
    find_secrets,
    fit_formats,
    redact_secrets,
)
from rollbook.llm.specimens import BASE62, KEY_FORMATS, generate_synthetic_examples
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column_values,
    digest,
    documents,
    collect_sorted,
    read_sample_texts,
    write_tables,
)

RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)
TRICKY = [
    "token: token: abcdefgh and Password'  =  'hunter2.",
    "😀 ſecret=abcdefgh toKen=abcdefgh APIKEY:abcde api_key:abcdef",
    "xAKIA" + "Z" * 16 + " AKIA" + "Z" * 15 + " AKIAAKIA" + "0" * 30,
    "g" + "a" * 24 + "G " + "b" * 23 + " secret=" + "0123456789abcdef" * 2,
    "f" * 300_000 + " token=" * 20_000 + "lastvalue",
]


@pytest.fixture(scope="module")
def formats(spark):
    return fit_formats(generate_synthetic_examples(spark))


def reference_rule_matches(text):
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def test_report_matches_reference_regexes(spark, data_dir, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *TRICKY, *read_sample_texts(data_dir)]
    rows = collect_sorted(queries.secret_scan(spark, write_tables(tmp_path, texts)))
    for text, row in zip(texts, rows, strict=True):
        spans = reference_rule_matches(text)
        assert row.base_sha256 == digest(",".join(spans))
        assert list(row[1:4]) == [
            sum(s.startswith(rule[0]) for s in spans) for rule in RULES
        ]
        assert set(spans) <= set(row.spans.split(","))
        assert spans or not row.spans


def test_state_merging_infers_loop():
    rng = Random(1)
    examples = [
        "x" + "ab" * min(6, int(rng.expovariate(0.7))) + "y" for _ in range(2000)
    ]
    automaton = infer_automaton(examples)
    assert len(automaton.states[:-1]) == 4
    assert automaton.bits("x" + "ab" * 9 + "y") < automaton.bits("xbay")


def test_detects_and_classifies_unseen_keys(spark, formats):
    rng = Random(99)
    keys = [
        (
            name,
            rng.choice(prefixes)
            + "".join(rng.choices(alphabet, k=rng.choice(lengths))),
        )
        for name, (prefixes, alphabet, lengths) in KEY_FORMATS.items()
        for _ in range(50)
    ]
    docs = documents(spark, [f"é {key}." for _, key in keys])
    detections = list(zip(keys, column_values(find_secrets(docs, formats), "secrets")))
    hits = [
        (2, 2 + len(key)) in [s[1:3] for s in spans if s.score]
        for (_, key), spans in detections
    ]
    assert sum(hits) >= 0.95 * len(keys)
    for (name, _), spans in detections:
        assert KEY_FORMATS[name][0] == ("",) or name in {span.kind for span in spans}


def test_no_false_positives_on_key_like_strings(spark, formats):
    non_secrets = [
        "Donaudampfschifffahrtsgesellschaftskapitaen",
        "AbstractSingletonProxyFactoryBean XMLHttpRequestUploadEventTarget",
        "/usr/local/lib/python3/site-packages/numpy/random/bit_generator",
        "MAXIMUM_NUMBER_OF_RETRIES_BEFORE_GIVING_UP",
        "123e4567-e89b-12d3-a456-426614174000 31415926535897932384626-43383279502884197",
        "https://example.org/2024/05/why-we-moved-our-build-to-new-machines",
        "=" * 40 + "-" * 40 + " " + "Z" * 40,
    ]
    assert not any(
        column_values(find_secrets(documents(spark, non_secrets), formats), "secrets")
    )


def test_distinguishes_url_safe_tokens_from_uuids(spark, formats):
    rng = Random(4)
    tokens = [
        urlsafe_b64encode(rng.randbytes(size)).decode() for size in range(32, 128)
    ]
    uuids = [
        f"{prefix}{UUID(bytes=rng.randbytes(16), version=4)}"
        for prefix in ("", "job-") * 100
    ]
    detections = column_values(
        find_secrets(documents(spark, tokens + uuids), formats), "secrets"
    )
    coverage = [
        sum(s.end - s.start for s in spans) / len(key)
        for key, spans in zip(tokens, detections)
    ]
    assert sum(ratio >= 0.9 for ratio in coverage) >= 0.95 * len(tokens)
    assert not any(detections[len(tokens) :])


def test_fully_redacts_keys_outside_training_length_range(spark, formats):
    # These keys are synthetic test data.
    rng = Random(6)
    key_specs = [
        (BASE62 + extra, n) for extra in ("", "+/", "_-") for n in (172, 344, 5000)
    ]
    keys = ["".join(rng.choices(alphabet, k=n)) for alphabet, n in key_specs]
    keys.append("ghp_" + "".join(rng.choices(BASE62, k=18)))
    redacted_df = redact_secrets(
        documents(spark, [f"see {key} here" for key in keys]), formats
    )
    assert column_values(redacted_df, "text") == ["see [REDACTED] here"] * len(keys)


def test_extracts_assigned_keys_of_any_length_as_examples(spark):
    # These keys are synthetic test data.
    keys = ["".join(Random(n).choices(BASE62, k=n)) for n in (256, 257, 5000)]
    examples = extract_corpus_examples(
        documents(spark, [f"token={key}" for key in keys])
    )
    assert {row.value for row in examples.collect()} == set(keys)


def test_learns_key_format_from_corpus(spark):
    rng = Random(5)
    keys = ["acme-" + "".join(rng.choices("0123456789", k=14)) for _ in range(301)]
    docs = documents(spark, [f"see {keys[0]}", *(f"token={key}" for key in keys[1:])])
    spans = column_values(find_secrets(docs, fit_corpus_formats(docs)), "secrets")[0]
    assert [span[:3] for span in spans] == [("corpus_key", 4, 23)]


def test_redaction_masks_only_secret_values(spark, formats):
    key = "ghp_" + "".join(Random(3).choices(BASE62, k=36))
    texts = [
        f'😀 token = "{"0a1b" * 10}" and https://git.example/a/{key}/b',
        *EDGE_CASE_TEXTS,
    ]
    redacted_df = redact_secrets(documents(spark, texts), formats)
    expected = '😀 token = "[REDACTED]" and https://git.example/a/[REDACTED]/b'
    assert column_values(redacted_df, "text") == [expected, *EDGE_CASE_TEXTS]
    assert not any(column_values(find_secrets(redacted_df, formats), "secrets"))


def test_null_and_duplicate_examples_produce_no_formats(spark):
    rows = [
        (None, True, "a"),
        ("f", None, "a"),
        ("f", True, None),
        *[("f", True, "a")] * 50,
    ]
    assert not fit_formats(
        spark.createDataFrame(rows, generate_synthetic_examples(spark, 1).schema)
    )
