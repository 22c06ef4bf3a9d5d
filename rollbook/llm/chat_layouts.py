"""Normalize chat records with different layouts into canonical turns.

A record's schema is the set of its leaf field paths, such as ``messages[].role``. The hash of that
set (the fingerprint) selects a layout, which specifies the paths of the roles and texts.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.llm.expressions import whole_text
from rollbook.llm.tasks import SliceReader, map_slices_to_columns

MAX_CACHED_SCHEMAS = 10_000
CANONICAL_SCHEMA = (
    "fingerprint string, layout string, turns array<struct<role string, text string>>"
)


@dataclass(frozen=True)
class TurnSpec:
    """Field paths for extracting a single turn, or one turn per element of a list.

    Attributes:
        text: Paths whose non-empty values are joined with blank lines. Objects, such as tool
            calls, are serialized as JSON.
        role: Default role, used when ``role_path`` is unset or has no value.
        role_path: Path to the role.
        each: Path to list elements that each produce a turn. If set, the other paths are relative
            to the element.
        optional: Whether to skip turns without text.
    """

    text: tuple[str, ...]
    role: str = ""
    role_path: str | None = None
    each: str | None = None
    optional: bool = False


@dataclass(frozen=True)
class Layout:
    """Turn mapping for records that contain all ``paths``. ``roles`` maps source role aliases."""

    name: str
    paths: tuple[str, ...]
    turns: tuple[TurnSpec, ...]
    roles: Mapping[str, str] = field(default_factory=dict)


class _RawNumber(str):
    """A JSON number kept as its original literal."""


_SYSTEM_TURN = TurnSpec(("system", "system_prompt"), "system", optional=True)
_MESSAGE_TEXT_PATHS = (
    "content",
    "content[].text",
    "text",
    "tool_calls[].function",
    "function_call",
)
_PART_TEXT_PATHS = ("parts[].text", "parts[].functionCall", "parts[].functionResponse")


def _prompt_response_layout(
    prompt_paths: tuple[str, ...], response_path: str
) -> Layout:
    turns = (
        _SYSTEM_TURN,
        TurnSpec(prompt_paths, "user"),
        TurnSpec((response_path,), "assistant"),
    )
    return Layout(
        f"{prompt_paths[0]}_{response_path}", (prompt_paths[0], response_path), turns
    )


# Layouts of common chat and instruction datasets, in order of precedence.
LAYOUTS = (
    Layout(
        "messages",
        ("messages[].role",),
        (
            _SYSTEM_TURN,
            TurnSpec(_MESSAGE_TEXT_PATHS, role_path="role", each="messages[]"),
        ),
    ),
    Layout(
        "speakers",
        ("conversations[].from", "conversations[].value"),
        (_SYSTEM_TURN, TurnSpec(("value",), role_path="from", each="conversations[]")),
        {"human": "user", "gpt": "assistant", "bot": "assistant"},
    ),
    Layout(
        "parts",
        ("contents[].role", "contents[].parts[].text"),
        (TurnSpec(_PART_TEXT_PATHS, role_path="role", each="contents[]"),),
        {"model": "assistant"},
    ),
    _prompt_response_layout(("instruction", "input"), "output"),
    _prompt_response_layout(("instruction", "context"), "response"),
    _prompt_response_layout(("prompt",), "completion"),
    _prompt_response_layout(("prompt",), "response"),
    _prompt_response_layout(("question", "context"), "answer"),
    _prompt_response_layout(("question",), "response"),
    Layout("single_turn", ("role", "text"), (TurnSpec(("text",), role_path="role"),)),
    Layout(
        "single_message",
        ("role", "content"),
        (TurnSpec(("content",), role_path="role"),),
    ),
)


def canonical_turns(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    record_col: str = "record",
    assigned: Mapping[str, Layout] | None = None,
) -> DataFrame:
    """Add each record's schema ``fingerprint``, its ``layout``, and its ``turns`` (role, text).

    A record is a JSON string or a struct. It uses the layout ``assigned`` to its fingerprint, or
    else the first layout whose paths are all in its schema, so extra fields are allowed. A null
    role or text becomes an empty string, and numbers keep their original formatting. Unmatched
    records are kept with a null ``layout`` and no turns; group them by ``fingerprint`` to find
    missing mappings. Null or malformed JSON also has a null fingerprint.

    Returns one row per input row, including duplicates. Output columns overwrite existing columns
    of the same name.
    """

    def create_reader() -> SliceReader:
        layout_cache: dict[str, Layout | None] = {}
        decoder = json.JSONDecoder(parse_int=_RawNumber, parse_float=_RawNumber)

        def resolve_layout(paths: set[str]) -> tuple[str, Layout | None]:
            fingerprint = xxhash.xxh3_128_hexdigest(json.dumps(sorted(paths)).encode())
            if fingerprint not in layout_cache:
                if len(layout_cache) >= MAX_CACHED_SCHEMAS:
                    layout_cache.clear()
                matches = (
                    layout for layout in layouts if paths.issuperset(layout.paths)
                )
                layout = (assigned or {}).get(fingerprint, next(matches, None))
                layout_cache[fingerprint] = layout and _prune_layout(layout, paths)
            return fingerprint, layout_cache[fingerprint]

        def parse_record(raw: str) -> tuple:
            try:
                record = decoder.decode(raw)
                fingerprint, layout = resolve_layout(set(field_paths(record)))
                turns = list(_extract_turns(record, layout)) if layout else []
            except (ValueError, RecursionError):
                return None, None, []
            return fingerprint, layout and layout.name, turns

        return lambda values: zip(*map(parse_record, values.to_pylist()))

    source = whole_text(record_col)
    if isinstance(records.select(record_col).schema[0].dataType, StructType):
        source = F.coalesce(
            F.to_json(record_col, {"ignoreNullFields": "false"}), F.lit("")
        )
    return map_slices_to_columns(records, source, CANONICAL_SCHEMA, create_reader)


def field_paths(value: Any, path: str = "") -> Iterator[str]:
    """Yield the path of every scalar or null value, using ``[]`` for list elements."""
    if isinstance(value, dict):
        for name, child in value.items():
            yield from field_paths(child, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for child in value:
            yield from field_paths(child, f"{path}[]")
    else:
        yield path


def _prune_layout(layout: Layout, paths: set[str]) -> Layout:
    """Return a copy of the layout without the text paths that are missing from the schema."""

    def filter_paths(turn: TurnSpec) -> Iterator[str]:
        for text in turn.text:
            prefix = (
                f"{turn.each}.{text}."
                if turn.each and text
                else f"{turn.each or text}."
            )
            if any(
                f"{path}.".startswith(prefix.replace(".[]", "[]")) for path in paths
            ):
                yield text

    return replace(
        layout,
        turns=tuple(
            replace(spec, text=(*filter_paths(spec),)) for spec in layout.turns
        ),
    )


def _extract_turns(record: Any, layout: Layout) -> Iterator[tuple[str, str]]:
    for turn in layout.turns:
        for element in _resolve_path(record, turn.each) if turn.each else [record]:
            text = "\n\n".join(
                part for path in turn.text for part in _extract_texts(element, path)
            )
            role_values = (
                _extract_texts(element, turn.role_path) if turn.role_path else []
            )
            role = role_values[0] if role_values else turn.role
            if text or not turn.optional:
                yield layout.roles.get(role, role), text


def _resolve_path(record: Any, path: str) -> list:
    values = [record]
    for segment in path.split("."):
        if name := segment.removesuffix("[]"):
            values = [value.get(name) for value in values if isinstance(value, dict)]
        if segment.endswith("[]"):
            values = [
                child for value in values if isinstance(value, list) for child in value
            ]
    return values


def _extract_texts(record: Any, path: str) -> list[str]:
    """Return the non-empty texts at ``path``.

    Lone surrogates are valid in JSON but cannot be encoded as UTF-8, so they become ``?``.
    """
    values = (
        "".join(_iter_json_chunks(v)) if isinstance(v, bool | dict) else v
        for v in _resolve_path(record, path)
    )
    return [
        v.encode(errors="replace").decode() for v in values if v and isinstance(v, str)
    ]


def _iter_json_chunks(value: Any) -> Iterator[str]:
    """Serialize a value as JSON in chunks, preserving the original number literals."""
    if not isinstance(value, dict | list):
        yield (
            value
            if isinstance(value, _RawNumber)
            else json.dumps(value, ensure_ascii=False)
        )
        return
    is_object = isinstance(value, dict)
    yield "{" if is_object else "["
    for i, member in enumerate(value):
        yield ", " if i else ""
        yield from _iter_json_chunks(member)
        if is_object:
            yield ": "
            yield from _iter_json_chunks(value[member])
    yield "}" if is_object else "]"
