"""Byte-level BPE encoding and decoding with a given vocabulary."""

import heapq
import json
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from rollbook.llm.expressions import whole_text
from rollbook.llm.tasks import SliceReader, map_slices_to_columns
from rollbook.llm.words import run_indices, run_starts

# Pre-tokenization pattern of byte-level tokenizers. Merges never cross word boundaries.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and numbers added after Unicode 16.0. The tokenizers library treats them as symbols,
# and our token ids must match its output.
NEWER_LETTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479
"""
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
SHORT_WORD_BYTES = 128
WORDS_AT_ONCE = 400_000
CHARACTERS_AT_ONCE = 100_000
NO_MERGE = 2**30 - 1

_SAFE_SPLIT_PATTERN = re.compile(r"\S(?=[ \n])")


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary.

    Attributes:
        tokens: The bytes of each token, indexed by token id.
        byte_ids: The token id of each single byte.
        merges: Rows of (left id, right id, merged id), ordered by rank.
        added: The ids of added tokens, such as end-of-text, which match anywhere in a text.
    """

    tokens: pa.Array
    byte_ids: Sequence[int]
    merges: np.ndarray
    added: dict[str, int]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a ``tokenizer.json`` file, defaulting to the 50k vocabulary in ``$TOKENIZER_DIR``.

    The file is only needed on the driver. Its truncation, padding and post-processing settings
    are ignored. Any other setting that would change the token ids is rejected.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
    spec = json.loads(
        Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        ).read_bytes()
    )
    if not _is_plain_byte_level(spec):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    ids = spec["model"]["vocab"]
    alphabet = _byte_alphabet()
    added = {token["content"]: token["id"] for token in spec["added_tokens"]}
    tokens = [b""] * (max((ids | added).values()) + 1)
    for token, token_id in (ids | added).items():
        in_alphabet = alphabet.keys() >= set(token)
        tokens[token_id] = (
            bytes(map(alphabet.get, token)) if in_alphabet else token.encode()
        )
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    )
    merges = np.array(
        [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32
    ).reshape(-1, 3)
    byte_ids = [ids[char] for char in alphabet]
    return Vocabulary(pa.array(tokens, pa.binary()), byte_ids, merges, added)


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    with_decoded: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, adding ``token_ids`` and ``n_tokens``. Null or empty text has no tokens.

    ``token_ids`` is an array, or a binary of little-endian uint32 values if ``packed`` is set. No
    special tokens are inserted, but added tokens that occur in the text are recognized.
    ``with_decoded`` also adds ``decoded``, as ``decode_tokens`` would, without a second round trip
    to Python. Returns one row per input row, including duplicates. Output columns overwrite
    existing columns of the same name.
    """

    def create_reader() -> SliceReader:
        encoder = Encoder(vocabulary)

        def encode_batch(texts: pa.Array) -> list:
            ids = encoder.encode(texts.to_pylist())
            columns = [
                _pack_token_ids(ids) if packed else ids,
                pc.list_value_length(ids),
            ]
            return (
                [*columns, _decode_token_ids(vocabulary, ids)]
                if with_decoded
                else columns
            )

        return encode_batch

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    schema += ", decoded string" if with_decoded else ""
    return map_slices_to_columns(docs, whole_text(text_col), schema, create_reader)


def decode_tokens(
    rows: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode packed or unpacked token ids, including added tokens, into a ``decoded`` column.

    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    packed = isinstance(rows.select(ids_col).schema[0].dataType, BinaryType)
    ids = F.coalesce(ids_col, F.lit(b"") if packed else F.array().cast("array<long>"))

    def decode_batch(values: pa.Array) -> list:
        return [
            _decode_token_ids(
                vocabulary, _unpack_token_ids(values.to_pylist()) if packed else values
            )
        ]

    return map_slices_to_columns(rows, ids, "decoded string", lambda: decode_batch)


class Encoder:
    """Batch BPE encoder that deduplicates words before applying merges."""

    def __init__(self, vocabulary: Vocabulary):
        left, right, self.merged_ids = vocabulary.merges.astype(np.int64).T
        self.rank_of = dict(zip((left << 32 | right).tolist(), range(len(left))))
        sorted_pairs = [*sorted(self.rank_of.items()), (2**63 - 1, NO_MERGE)]
        self.pairs, self.pair_ranks = np.array(sorted_pairs).T.copy()
        self.byte_ids = np.array(vocabulary.byte_ids, np.int32)
        self.added = vocabulary.added
        longest_first = map(re.escape, sorted(self.added, key=len, reverse=True))
        self.added_token = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self.word = regex.compile(WORD_PATTERN)
        ranges = re.sub(
            r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), NEWER_LETTERS
        )
        self.newer_letter = re.compile(f"[{ranges[0]}-{ranges[-1]}](?<=[{ranges}])")

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token ids of each text."""
        encoded, words, ends = [], [], [0]
        for text in texts:
            ends.append(ends[-1])
            for chunk in self._word_lists(text):
                if len(words) >= WORDS_AT_ONCE:
                    encoded.append(self.encode_words(words))
                    words = []
                words += chunk
                ends[-1] += len(chunk)
        ids_by_word = pa.concat_arrays([*encoded, self.encode_words(words)])
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(ends), ids_by_word.values
        )

    def _word_lists(self, text: str) -> Iterator[list[str]]:
        """Yield a text's words and added tokens in chunks, splitting only at word boundaries."""
        for i, segment in enumerate(self.added_token.split(text)):
            start = 0
            while boundary := _SAFE_SPLIT_PATTERN.search(
                segment, start + CHARACTERS_AT_ONCE
            ):
                yield self.find_words(segment[start : boundary.end()])
                start = boundary.end()
            yield [segment] if i % 2 else self.find_words(segment[start:])

    def find_words(self, text: str) -> list[str]:
        """Pre-tokenize a text into words, treating ``NEWER_LETTERS`` as symbols."""
        masked, n_replaced = self.newer_letter.subn("#", text)
        words = self.word.findall(masked, concurrent=False)
        if not n_replaced:
            return words
        return [
            text[start:end]
            for start, end in pairwise(accumulate(map(len, words), initial=0))
        ]

    def encode_words(self, words: Sequence[str]) -> pa.ListArray:
        """Return the token ids of each word, computed in place over its leading byte ids."""
        dict_array = pa.array(words, pa.string()).dictionary_encode()
        distinct = dict_array.dictionary
        lengths = pc.binary_length(distinct).to_numpy()
        starts = run_starts(lengths)
        counts = lengths.copy()
        ids = self.byte_ids[
            np.frombuffer(distinct.buffers()[2] or b"", np.uint8, lengths.sum())
        ]
        is_added = pc.is_in(distinct, pa.array(self.added.keys(), pa.string()))
        is_short = (lengths <= SHORT_WORD_BYTES) & ~is_added.to_numpy(
            zero_copy_only=False
        )
        counts[is_short] = self._merge_short(ids, starts[is_short], lengths[is_short])
        for i in np.flatnonzero(~is_short):
            view = ids[starts[i] : starts[i] + lengths[i]]
            word = distinct[i].as_py()
            parts = (
                [self.added[word]]
                if word in self.added
                else self.merge_long(view.tolist())
            )
            view[: len(parts)], counts[i] = parts, len(parts)
        word, pos = run_indices(counts)
        offsets = np.append(0, np.cumsum(counts))
        return pa.ListArray.from_arrays(offsets, ids[starts[word] + pos]).take(
            dict_array.indices
        )

    def _merge_short(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Apply merges to short words in place and return the token count of each word.

        Each word is a row of ``parts``, padded with -1 on both sides, and a row of ``ranks`` with
        one entry per boundary. Each iteration finds the lowest rank in every row, removes that
        boundary and recomputes the two adjacent ranks. Words with the same number of parts are
        processed in one vectorized step, longest first.
        """
        counts = np.zeros_like(lengths)
        max_len = lengths.max(initial=0)
        words = np.empty(0, np.int64)
        parts = np.empty((0, max_len + 2), np.int32)
        ranks = np.empty((0, max_len + 1), np.int32)
        for width in range(max_len, 0, -1):
            new_words = np.flatnonzero(lengths == width)
            columns = np.arange(width + 2)
            new_parts = np.full((len(new_words), width + 2), -1, np.int32)
            new_parts[:, 1:-1] = ids[starts[new_words, None] + columns[:width]]
            words = np.concatenate([words, new_words])
            parts = np.concatenate([parts, new_parts])
            ranks = np.concatenate(
                [ranks, self._ranks(new_parts[:, :-1], new_parts[:, 1:])]
            )

            pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(pos)), pos]
            done = min_rank == NO_MERGE
            ids[starts[words[done], None] + columns[:width]] = parts[done, 1:-1]
            counts[words[done]] = width

            keep_mask = (columns != pos[:, None]) & ~done[:, None]
            parts = parts[keep_mask].reshape(-1, width + 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(-1, width)
            words = words[~done]
            pos = pos[~done]
            rows = np.arange(len(parts))
            parts[rows, pos] = self.merged_ids[min_rank[~done]]
            for col in (pos - 1, pos):
                ranks[rows, col] = self._ranks(parts[rows, col], parts[rows, col + 1])
        return counts

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        idx = np.searchsorted(self.pairs, pairs)
        return np.where(
            self.pairs[idx] == pairs, self.pair_ranks[idx], NO_MERGE
        ).astype(np.int32)

    def merge_long(self, parts: list[int]) -> list[int]:
        """Apply merges to a long word using a heap and a linked list to avoid quadratic scans.

        The sentinel id -1 marks the end of the word and removed parts. It never merges.
        """
        parts = [*parts, -1]
        prev_pos = list(range(-1, len(parts)))
        next_pos = list(range(1, len(parts)))

        def get_rank(pos: int) -> int:
            return self.rank_of.get(parts[pos] << 32 | parts[next_pos[pos]], NO_MERGE)

        heap = sorted(get_rank(pos) << 32 | pos for pos in range(len(next_pos)))
        while heap and heap[0] >> 32 != NO_MERGE:
            min_rank, pos = divmod(heapq.heappop(heap), 2**32)
            if get_rank(pos) == min_rank:
                parts[pos], parts[next_pos[pos]] = int(self.merged_ids[min_rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for neighbour in (prev_pos[pos], pos):
                    if neighbour >= 0 and (new_rank := get_rank(neighbour)) != NO_MERGE:
                        heapq.heappush(heap, new_rank << 32 | neighbour)
        return [part for part in parts if part >= 0]


def _pack_token_ids(id_lists: pa.ListArray) -> list[bytes]:
    return [
        ids.astype("<u4").tobytes() for ids in id_lists.to_numpy(zero_copy_only=False)
    ]


def _unpack_token_ids(binaries: list[bytes]) -> pa.ListArray:
    if any(len(binary) % 4 for binary in binaries):
        raise ValueError("packed ids take four bytes each")
    offsets = np.cumsum([0, *map(len, binaries)]) // 4
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(binaries), "<i4"))


def _decode_token_ids(vocabulary: Vocabulary, id_lists: pa.ListArray) -> list[str]:
    ids = pc.fill_null(id_lists.flatten(), -1).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.tokens)))
    tokens = pc.fill_null(vocabulary.tokens.take(valid_ids), b"")
    grouped = pa.ListArray.from_arrays(
        pc.subtract(id_lists.offsets, id_lists.offsets[0]), tokens
    )
    return [
        raw.decode(errors="replace") for raw in pc.binary_join(grouped, b"").to_pylist()
    ]


def _byte_alphabet() -> dict[str, int]:
    """Map characters to bytes. Visible bytes represent themselves; the rest use U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    return {
        (
            chr(byte)
            if chr(byte).isprintable() and byte != ord(" ")
            else next(substitutes)
        ): byte
        for byte in range(256)
    }


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (spec.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not any(map(model.get, model_options))
        and not any(
            token.get(name) for token in spec["added_tokens"] for name in token_options
        )
    )
