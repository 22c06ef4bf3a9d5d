"""All personal data here is made up, or a published example number."""

import re
from random import Random

from rollbook.llm import queries
from rollbook.llm.pii import find_pii, redact_personal_data
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column_values,
    digest,
    documents,
    collect_sorted,
    get_executed_plan,
    read_sample_texts,
    write_tables,
)


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def passes_luhn_check(digits):
    return (
        sum(sum(divmod(n * (1 + i % 2), 10)) for i, n in enumerate(digits[::-1])) % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda m: all(int(octet) <= 255 for octet in m.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 13 <= len(extract_digits(m)) <= 19
        and passes_luhn_check(extract_digits(m)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(extract_digits(m)) <= 15),
}


def reference_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_report_matches_reference_regexes(spark, data_dir, tmp_path):
    fragments = [
        *"a_@..+- (😀",
        "0",
        "25",
        "256",
        "1.",
        "1.2.",
        "4111",
        "0000000",
        "@b.c",
        "+4",
    ]
    fuzz_texts = [
        "".join(Random(seed).choices(fragments, k=400)) for seed in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.1.1.1 x@y.z " * 5000,
        *fuzz_texts,
        *read_sample_texts(data_dir),
    ]
    rows = collect_sorted(queries.personal_data(spark, write_tables(tmp_path, texts)))
    for text, row in zip(texts, rows, strict=True):
        spans = reference_spans(text)
        assert row.spans.startswith(",".join(spans))
        assert row.base_sha256 == digest(",".join(spans))
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_DETECTORS
        ]


def test_long_runs_avoid_stack_overflow_and_catastrophic_backtracking(spark):
    texts = [
        "7" * 500_000 + ".",
        "a" * 500_000 + " @",
        "1-" * 200_000,
        "x@y" + ".z" * 200_000,
    ]
    detections = column_values(find_pii(documents(spark, texts)), "personal_data")
    assert detections == [[], [], [], [("email", 0, 400_003, 0.85)]]


def test_checksums_validate_matches_and_context_adjusts_score(spark):
    cases = {
        "GB82 WEST 1234 5698 7654 32 BIC": [("iban", 0.85)],
        "my IBAN: DE89370400440532013000": [("iban", 1.0)],
        "GB83 WEST 1234 5698 7654 32": [],
        "Visa 4111 1111 1111 1111": [("card", 1.0)],
        "4111111111111111 is the tracking code": [("card", 0.55)],
        "Visa 4111 1111 1111 1112": [],
        "SSN 078-05-1120": [("ssn", 0.7)],
        "SSN 666-05-1120": [],
        "SSN" + " " * 40 + "078-05-1120": [],
        "call (212) 555-0100": [("local_number", 0.6)],
        "part 212-555-0100": [],
    }
    detections = column_values(find_pii(documents(spark, cases)), "personal_data")
    assert [
        [(span.kind, span.score) for span in spans] for spans in detections
    ] == list(cases.values())


def test_redaction_merges_overlapping_spans_without_python_udfs_or_shuffle(spark):
    texts = ["\ufeff😀 a@10.0.0.1\ufeff, +1 (212) 555-0100", *EDGE_CASE_TEXTS]
    redacted_df = redact_personal_data(documents(spark, texts))
    assert column_values(redacted_df, "text") == [
        "\ufeff😀 [EMAIL]\ufeff, [PHONE]",
        *EDGE_CASE_TEXTS,
    ]
    assert not re.search(
        "EvalPython|Arrow|Pandas|Exchange", get_executed_plan(redacted_df)
    )
