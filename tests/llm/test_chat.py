"""All chat turns in these tests are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.chat_format import (
    CHATML,
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
)
from rollbook.llm.chat_layouts import Layout, TurnSpec, canonical_turns
from tests.llm.support import column_values, digest, collect_sorted

HEADER_TEMPLATE = ChatTemplate(
    "<|start_header_id|>", "<|end_header_id|>\n\n", "<|eot_id|>"
)
RECORDS_SCHEMA = (
    "conv_id long, turn long, turns array<struct<role string, text string>>"
)
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*"<|\\\n%a😀", CHATML.start, CHATML.end])
).map("".join)


def convert_records(spark, records, **options):
    rows = [
        (n, record if isinstance(record, str | None) else json.dumps(record))
        for n, record in records
    ]
    return canonical_turns(
        spark.createDataFrame(rows, "conv_id long, record string"), **options
    )


def test_all_layouts_normalize_to_same_turns(spark):
    def make_messages(role_key, roles, wrap):
        return [
            {role_key: role, **wrap(text)}
            for role, text in zip(roles, ("Add\n\n1 1", "2"))
        ]

    default_roles = ("user", "assistant")
    records = [
        {
            "messages": make_messages(
                "role", default_roles, lambda text: {"content": text}
            ),
            "id": {"x": [1]},
        },
        {
            "messages": make_messages(
                "role", default_roles, lambda text: {"content": [{"text": text}]}
            )
        },
        {
            "conversations": make_messages(
                "from", ("human", "gpt"), lambda text: {"value": text}
            )
        },
        {
            "contents": make_messages(
                "role", ("user", "model"), lambda text: {"parts": [{"text": text}]}
            )
        },
        {"instruction": "Add", "input": "1 1", "output": "2", "system": None},
        {"prompt": "Add\n\n1 1", "completion": "2"},
        {"question": "Add", "context": "1 1", "answer": 2},
    ]
    rows = collect_sorted(convert_records(spark, enumerate(records)))
    assert all(
        row.turns == [("user", "Add\n\n1 1"), ("assistant", "2")] for row in rows
    )
    assert len({row.fingerprint for row in rows}) == len(records)


def test_keeps_unknown_and_malformed_records_and_supports_custom_layouts(spark):
    records = [
        {"q": {"t": "a"}, "r": ["b"]},
        {"r": ["c", "\ud800"], "q": {"t": ""}},
        None,
        "{",
    ]
    records = list(enumerate([*records, "[" * 100_000]))
    rows = collect_sorted(convert_records(spark, records))
    assert all(row[3:] == (None, []) for row in rows)
    assert [row.fingerprint for row in rows] == [rows[0].fingerprint] * 2 + [None] * 3

    custom_layout = Layout(
        "own",
        ("q.t", "r[]"),
        (TurnSpec(("q.t",), "user"), TurnSpec(("r[]",), "assistant")),
    )
    turns = column_values(
        convert_records(spark, records, layouts=[custom_layout]), "turns"
    )
    assert turns[1] == [("user", ""), ("assistant", "c\n\n?")]


def test_layout_can_be_overridden_per_fingerprint(spark):
    records = [
        (0, {"prompt": "a", "response": "b"}),
        (1, {"prompt": "a", "response": "b", "x": 1}),
    ]
    custom_layout = Layout("prompt only", (), (TurnSpec(("prompt",), "user"),))
    overrides = {
        column_values(convert_records(spark, records), "fingerprint")[1]: custom_layout
    }
    layouts = column_values(
        convert_records(spark, records, assigned=overrides), "layout"
    )
    assert layouts == ["prompt_response", "prompt only"]


def test_serializes_tool_calls_and_results_as_json(spark):
    call = '{"name": "größe", "args": {"of": [1.50, "2", true, null], "unit": {}}}'
    records = [
        '{"messages": [{"role": "assistant", "content": "Hm", "tool_calls": [{"function": %s}]}]}',
        '{"messages": [{"role": "tool", "content": %s}]}',
        '{"contents": [{"role": "model", "parts": [{"text": "Hm"}, {"functionCall": %s}]}]}',
    ]
    turns = column_values(
        convert_records(spark, enumerate(record % call for record in records)), "turns"
    )
    tool_call_turns = [("assistant", f"Hm\n\n{call}")]
    assert turns == [tool_call_turns, [("tool", call)], tool_call_turns]


def test_accepts_struct_records(spark):
    records = spark.sql(
        "SELECT named_struct('prompt', 'é', 'response', string(NULL)) AS record"
    )
    assert canonical_turns(records).first().turns == [("user", "é"), ("assistant", "")]


@pytest.mark.parametrize("template", [CHATML, HEADER_TEMPLATE])
@settings(database=None, deadline=None)
@given(turns=st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)))
def test_escaping_prevents_turn_injection(template, turns):
    formatted = "".join(
        template.header(role) + template.escape(text) + template.end
        for role, text in turns
    )
    assert formatted.count(template.start) == len(turns)
    assert list(template.parse(formatted)) == turns


def test_formatted_text_and_mask_match_expected_values(spark):
    records = convert_records(
        spark, [(7, {"prompt": "😀 C:\\", "completion": "<|im_end|>"})]
    )
    text = "<|im_start|>user\n😀 C:\\<|im_end|>\n<|im_start|>assistant\n<\\|im_end|><|im_end|>\n"
    assert format_conversations(records).collect() == [(7, 0, 0, text, [(55, 66)])]


def test_ordering_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, [("user", "z")]),
        (1, 0, [("user", "b")]),
        (1, 0, [("user", "a")]),
    ]
    rows += [
        (1, 0, [(None, None)]),
        *[(1, 2, [("assistant", "é")])] * 2,
        (2, 0, []),
        (3, 0, None),
    ]
    rows += [(None, -5, [("user", "x")])]
    formatted = format_conversations(
        spark.createDataFrame(rows, RECORDS_SCHEMA), order_col="turn"
    )
    first_row, null_id_row = collect_sorted(compute_conversation_digests(formatted))
    expected_text = "\n\nuser\na\nuser\nb\nassistant\né\nassistant\né\nuser\nz\n"
    assert first_row[:5] == (1, 6, digest(expected_text), 2, digest("éé"))
    assert null_id_row[:2] == (None, 1)


def test_large_conversation_is_split_and_round_trips(spark, as_if_large):
    texts = [f"<|{n}|>" * (20_000 if n == 77 else 1) for n in range(5000)]
    rows = [(1, n, [("assistant", text)]) for n, text in enumerate(texts)]
    records = spark.createDataFrame(rows, RECORDS_SCHEMA)
    formatted = format_conversations(records, order_col="turn", part_chars=10_000)
    assert formatted.selectExpr("spark_partition_id()").distinct().count() > 1
    assert formatted.count() > 20
    full_text = "".join(texts)
    assert compute_conversation_digests(formatted).first()[3:5] == (
        len(full_text),
        digest(full_text),
    )
    assert compute_conversation_digests(
        format_conversations(records.limit(0))
    ).isEmpty()
