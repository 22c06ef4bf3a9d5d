import os
import struct
from hashlib import sha256
from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollbook.llm import bpe, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column_values,
    digest,
    documents,
    collect_sorted,
    read_sample_texts,
    write_tables,
)

TRICKY = [
    "It's  they'LL \n\n  x\x1c\x85 \u2028 ²³ 1,000 <|endoftext|> <|endoftext|><|endoftext",
    "a" * 100_000,
    " " * 5_000 + "x",
    "".join(Random(1).choices("etaoinshr漢", k=100_000)),
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER_FILE))
    )


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary)


def packed(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def test_round_trip_report_matches_tokenizers_library(
    spark, data_dir, tmp_path, library
):
    texts = [*EDGE_CASE_TEXTS, *TRICKY, *read_sample_texts(data_dir)]
    rows = collect_sorted(
        queries.token_round_trip(spark, write_tables(tmp_path, texts))
    )
    encodings = library.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    for token_ids, row in zip(
        (encoding.ids for encoding in encodings), rows, strict=True
    ):
        decoded = library.decode(token_ids, skip_special_tokens=False)
        assert row[1:] == (
            len(token_ids),
            sha256(packed(token_ids)).hexdigest(),
            digest(decoded),
        )


def test_chunked_encoding_produces_same_token_ids(encoder, library, monkeypatch):
    monkeypatch.setattr(bpe, "WORDS_AT_ONCE", 50)
    monkeypatch.setattr(bpe, "CHARACTERS_AT_ONCE", 20)
    text = "".join(
        Random(2).choices([*"the'sé1.  \n\x1c\xa0", "<|endoftext|>"], k=5000)
    )
    assert encoder.encode(["", text, ""]).to_pylist() == [
        [],
        library.encode(text).ids,
        [],
    ]


def test_pre_tokenization_matches_library_across_code_points(encoder, library):
    code_points = [cp for cp in range(0x34000) if not 0xD800 <= cp < 0xE000]
    for prefix in "a1!":
        text = "".join(prefix + chr(cp) for cp in code_points)
        expected_words = [
            text[slice(*span)]
            for _, span in library.pre_tokenizer.pre_tokenize_str(text)
        ]
        assert not set(encoder.find_words(text)) ^ set(expected_words)


@settings(database=None, deadline=None)
@given(word=st.text("aeinrst é", max_size=60))
def test_rank_array_merge_matches_heap_merge(encoder, word):
    byte_ids = [int(encoder.byte_ids[byte]) for byte in word.encode()]
    assert encoder.encode_words([word]).to_pylist() == [encoder.merge_long(byte_ids)]


@pytest.mark.parametrize("as_binary", [False, True])
def test_decoding_restores_original_text(spark, vocabulary, as_binary):
    texts = [*EDGE_CASE_TEXTS, *TRICKY]
    encoded_df = bpe.encode_texts(documents(spark, texts), vocabulary, as_binary).drop(
        "text"
    )
    assert column_values(bpe.decode_tokens(encoded_df, vocabulary), "decoded") == [
        t or "" for t in texts
    ]


def test_decoding_arbitrary_ids_matches_library(spark, vocabulary, library):
    id_lists = [
        Random(n).choices([*range(300), 50_256, 60_000], k=n) for n in range(100)
    ]
    rows = list(enumerate([*id_lists, None, [None, -1, 64]]))
    rows = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    expected = library.decode_batch(id_lists, skip_special_tokens=False)
    assert column_values(bpe.decode_tokens(rows, vocabulary), "decoded") == [
        *expected,
        "",
        "a",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
