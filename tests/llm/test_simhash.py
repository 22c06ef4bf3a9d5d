import re
import struct
from collections import Counter
from itertools import combinations
from random import Random

import pytest
import xxhash

from rollbook.llm.simhash import (
    find_neighbor_pairs,
    with_neighbor_counts,
    with_fingerprint,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column_values,
    documents,
    get_executed_plan,
    sentence,
)

SPARK_SEED = 42


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def plain_simhash(text):
    word_hashes = [
        xxhash.xxh64_intdigest(w, SPARK_SEED)
        for w in (text or "").lower().encode().split()
    ]
    shingle_counts = Counter(
        tuple(word_hashes[i : i + 5])
        for i in range(max(len(word_hashes) - 4, bool(word_hashes)))
    )
    votes = [0] * 64
    for shingle, occurrences in shingle_counts.items():
        shingle_hash = SPARK_SEED
        for word_hash in shingle:
            shingle_hash = xxhash.xxh64_intdigest(
                struct.pack("<Q", word_hash), shingle_hash
            )
        for bit in range(64):
            votes[bit] += min(occurrences, 4) * (1 if shingle_hash >> bit & 1 else -1)
    return to_signed_int64(sum(1 << bit for bit in range(64) if votes[bit] > 0))


def test_fingerprints_match_reference_simhash(spark):
    texts = [*EDGE_CASE_TEXTS, *(sentence(n, n) for n in (4, 5, 6, 131, 132, 20_000))]
    texts.append("Again and again " * 500 + sentence(1, 30) * 3)
    fingerprints_df = with_fingerprint(documents(spark, texts))
    assert column_values(fingerprints_df, "fingerprint") == list(
        map(plain_simhash, texts)
    )
    assert not re.search(
        "EvalPython|Arrow|Pandas|Exchange", get_executed_plan(fingerprints_df)
    )


def test_small_edit_gives_small_hamming_distance(spark):
    texts = [
        sentence(1, 2000),
        sentence(1, 2000).upper() + " appended",
        sentence(2, 2000),
    ]
    base, edited, unrelated = column_values(
        with_fingerprint(documents(spark, texts)), "fingerprint"
    )
    assert distance(base, edited) <= 3 < 20 < distance(base, unrelated)


@pytest.mark.parametrize(
    ("radius", "blocks", "max_cell"), [(3, 6, 512), (3, 4, 7), (6, 8, 40)]
)
def test_neighbor_search_finds_exactly_the_pairs_within_radius(
    spark, radius, blocks, max_cell
):
    rng = Random(radius)
    centers = [0, 2**64 - 1, rng.getrandbits(64)]
    fingerprints = [
        to_signed_int64(
            center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
        for center in centers * 100
    ]
    docs = spark.createDataFrame(
        list(enumerate([*fingerprints, None])), "doc_id long, fingerprint long"
    )
    all_pairs = [
        (a, b, distance(a, b)) for a, b in combinations(sorted(set(fingerprints)), 2)
    ]
    pairs_df = find_neighbor_pairs(docs, radius, blocks, max_cell)
    assert sorted(pairs_df.collect()) == [
        pair for pair in all_pairs if pair[2] <= radius
    ]

    counts_df = with_neighbor_counts(
        docs.selectExpr("*", "'x' AS n_close"), radius, blocks, max_cell
    )
    expected_counts = [
        sum(distance(a, b) <= radius for b in fingerprints) - 1 for a in fingerprints
    ]
    assert column_values(counts_df.select("doc_id", "n_close"), "n_close") == [
        *expected_counts,
        0,
    ]


def test_empty_input_produces_no_pairs(spark):
    assert find_neighbor_pairs(with_fingerprint(documents(spark, []))).isEmpty()
