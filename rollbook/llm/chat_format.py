"""Format canonical turns as training text with a loss mask, and parse that text back."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import groupby
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.tasks import map_partition_rows
from rollbook.operators.skew import broadcast_if_small, measure_table_size
from rollbook.sources.scratch import materialize

_ESCAPE_PATTERN = re.compile(r"<(?=\\*\|)")
_UNESCAPE_PATTERN = re.compile(r"<\\(?=\\*\|)")


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that renders a turn as ``start``, role, ``role_end``, text and ``end``.

    Control tokens begin with ``<|``. Text is escaped by inserting a backslash after every ``<``
    that is followed by zero or more backslashes and a ``|``. This prevents control token
    injection, is reversible, and leaves ordinary text unchanged. Roles are percent-encoded.
    """

    start: str = "<|im_start|>"
    role_end: str = "\n"
    end: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def __post_init__(self):
        if not (self.start.startswith("<|") and self.end.startswith("<|")):
            raise ValueError("start and end must begin with '<|'")
        if not self.role_end.startswith(("\n", "<|")):
            raise ValueError("role_end must begin with a line break or '<|'")

    def escape(self, text: str) -> str:
        """Escape any control tokens in the text."""
        return _ESCAPE_PATTERN.sub(r"<\\", text)

    def unescape(self, text: str) -> str:
        """Undo ``escape``."""
        return _UNESCAPE_PATTERN.sub("<", text)

    def header(self, role: str) -> str:
        """Return the header that precedes the text of a turn."""
        return self.start + quote(role) + self.role_end

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and unescaped text of each turn in a formatted string."""
        pos = 0
        while pos < len(formatted):
            if not formatted.startswith(self.start, pos):
                raise ValueError(f"no turn starts at character {pos}")
            role_end = formatted.index(self.role_end, pos + len(self.start))
            text_end = formatted.index(self.end, role_end + len(self.role_end))
            role = unquote(formatted[pos + len(self.start) : role_end])
            yield role, self.unescape(
                formatted[role_end + len(self.role_end) : text_end]
            )
            pos = text_end + len(self.end)


CHATML = ChatTemplate()


def format_conversations(
    records: DataFrame,
    template: ChatTemplate = CHATML,
    order_col: str | None = None,
    records_per_block: int = 1024,
    part_chars: int = 2**22,
) -> DataFrame:
    """Format the ``turns`` of each ``conv_id`` as rows of (conv_id, block, part, text, loss_spans).

    ``loss_spans`` holds the code point offsets (end exclusive) of each text of the trained role. A
    conversation may span several records, ordered by the numeric column ``order_col``. Nulls sort
    last, ties are broken by role and text, and duplicate records are kept. Records with a null
    ``conv_id`` form one conversation. Records without turns are dropped.

    A typical conversation produces one row. A very large one is partitioned into blocks of
    ``records_per_block`` order values, which are formatted in parallel, and a block starts a new
    part after ``part_chars`` characters. Splits only occur between turns, so concatenating the
    texts by block and part gives the full conversation.
    """
    position = F.col(order_col) if order_col else F.lit(0)
    block = F.coalesce(
        F.floor(position / records_per_block).cast("long"), F.lit(2**63 - 1)
    )
    sorted_df = (
        records.select(
            "conv_id", block.alias("block"), position.alias("place"), "turns"
        )
        .filter(F.size("turns") > 0)
        .repartition("conv_id", "block")
        .sortWithinPartitions("conv_id", "block", "place", "turns")
    )
    schema = (
        f"conv_id {sorted_df.dtypes[0][1]}, block long, part int, text string, "
        "loss_spans array<struct<start int, end int>>"
    )
    return map_partition_rows(
        sorted_df, schema, partial(_format_partition, template, part_chars)
    )


def compute_conversation_digests(
    formatted: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Compute counts and checksums of formatted conversations, for auditing against the source.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline.
    ``loss_sha256`` hashes the unescaped text within the loss spans. Single-part conversations are
    hashed without a shuffle. SHA-256 digests cannot be merged, so for multi-part conversations
    ``formatted`` is read again and one task streams each conversation's parts in order, holding
    one part in memory at a time.
    """
    parts = formatted.select("conv_id", "block", "part", "text", "loss_spans")
    schema = (
        f"conv_id {parts.dtypes[0][1]}, n_turns long, turns_sha256 string, loss_chars long, "
        "loss_sha256 string, formatted_chars long"
    )
    part_digests = materialize(
        map_partition_rows(
            parts, schema, partial(_digest_partition, template, slice(3))
        )
    )
    split_ids = (
        part_digests.groupBy(F.col("conv_id").alias("split_id"))
        .count()
        .filter("count > 1")
    )
    size = measure_table_size(split_ids)
    if not size.rows:
        return part_digests
    split_ids = broadcast_if_small(split_ids, size)
    join_condition = F.expr("conv_id <=> split_id")
    split_parts = parts.join(split_ids, join_condition, "semi").repartition("conv_id")
    split_parts = split_parts.sortWithinPartitions("conv_id", "block", "part")
    split_digests = map_partition_rows(
        split_parts, schema, partial(_digest_partition, template, slice(1))
    )
    return part_digests.join(split_ids, join_condition, "anti").union(split_digests)


def _format_partition(
    template: ChatTemplate, part_chars: int, records: Iterator[tuple]
) -> Iterator[tuple]:
    for key, block in groupby(records, key=lambda record: record[:2]):
        part, chunks, spans, length = 0, [], [], 0
        for turn in (turn for *_, turns in block for turn in turns):
            if length >= part_chars:
                yield *key, part, "".join(chunks), spans
                part, chunks, spans, length = part + 1, [], [], 0
            header = template.header(turn["role"] or "")
            text = template.escape(turn["text"] or "")
            if turn["role"] == template.trained_role:
                spans.append((length + len(header), length + len(header) + len(text)))
            chunks.append(header + text + template.end)
            length += len(chunks[-1])
        yield *key, part, "".join(chunks), spans


def _digest_partition(
    template: ChatTemplate, key: slice, parts: Iterator[tuple]
) -> Iterator[tuple]:
    for (conv_id, *_), group in groupby(parts, key=lambda part: part[key]):
        turns_hash = sha256()
        loss_hash = sha256()
        n_turns = 0
        loss_chars = 0
        total_chars = 0
        for *_, formatted, spans in group:
            total_chars += len(formatted)
            for role, text in template.parse(formatted):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in spans:
                loss_text = template.unescape(formatted[span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), total_chars
