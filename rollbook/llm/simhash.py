"""SimHash fingerprints and the search for close ones, in native expressions only.

After Charikar (2002), and Manku, Jain and Das Sarma (2007).
"""

from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.expressions import index_range, let, whole_text, with_struct_fields
from rollbook.sources.scratch import store

FINGERPRINT_BITS = 64
MAX_CELL_SIZE = 512

# Eight counters of one byte share a long, and 127 votes keep even the highest from overflowing.
_BYTE_LSB_MASK = 0x0101010101010101
_MAX_HASHES_PER_CHUNK = 127


def with_fingerprint(
    docs: DataFrame,
    text_col: str = "text",
    name: str = "fingerprint",
    term_words: int = 5,
    max_weight: int = 4,
) -> DataFrame:
    """Add the 64-bit SimHash of each text as a long, without a shuffle.

    Terms are runs of ``term_words`` lower-cased words between white space; a shorter text is one
    term. A term's weight is how often it occurs, up to ``max_weight``, so that a repeated line
    cannot outvote the rest. On each bit, a term votes plus its weight where its hash has a 1 and
    minus where it has a 0. A tie gives 0, so a text without words, or null, has fingerprint 0.
    Each row, repeated or not, gives one row, and the result replaces any column of its name.
    """

    def terms(words: Column) -> Column:
        count = F.least(
            F.size(words), F.greatest(F.size(words) - term_words + 1, F.lit(1))
        )
        return F.transform(
            index_range(count),
            lambda i: F.xxhash64(*(F.get(words, i + n) for n in range(term_words))),
        )

    def ballots(ordered: Column) -> Column:
        return F.filter(
            ordered, lambda term, i: ~term.eqNullSafe(F.get(ordered, i - max_weight))
        )

    words = F.regexp_extract_all(F.lower(whole_text(text_col)), F.lit(r"\S+"), 0)
    hashes = let(F.transform(words, lambda word: F.xxhash64(word)), terms)
    fingerprint = let(let(F.sort_array(hashes), ballots), _majority_bits)
    return with_struct_fields(docs, F.struct(fingerprint), [name])


def hamming_distance(a: Column, b: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return F.bit_count(a.bitwiseXOR(b))


def hamming_similarity(a: Column, b: Column) -> Column:
    """The share of bits in which two fingerprints agree: about a half for unrelated texts."""
    return 1 - hamming_distance(a, b) / FINGERPRINT_BITS


def find_neighbor_pairs(
    docs: DataFrame, radius: int = 3, blocks: int = 6, max_cell: int = MAX_CELL_SIZE
) -> DataFrame:
    """All pairs ``(a, b, distance)`` of different fingerprints within ``radius`` bits, a < b.

    The ``fingerprint`` column tells which documents stand behind each. Nulls are close to nothing.
    The result is exact for any number of ``blocks`` above the radius. More of them make more
    tables with longer keys; the default 20 tables of about 32 bits suit billions of documents.
    """
    return (
        _find_neighbors(_count_by_fingerprint(docs), radius, blocks, max_cell)
        .select(
            F.col("fingerprint").alias("a"), F.explode("others.fingerprint").alias("b")
        )
        .filter("a < b")
        .withColumn("distance", hamming_distance(F.col("a"), F.col("b")))
    )


def with_neighbor_counts(
    docs: DataFrame, radius: int = 3, blocks: int = 6, max_cell: int = MAX_CELL_SIZE
) -> DataFrame:
    """Add ``n_close``: how many other rows have a ``fingerprint`` within ``radius`` bits.

    Copies and repeated rows count, but are never expanded into pairs. A null fingerprint gets 0.
    ``docs`` is read twice, so store it first.
    """
    prints = _count_by_fingerprint(docs)
    found = _find_neighbors(prints, radius, blocks, max_cell).select(
        "fingerprint",
        F.aggregate("others.copies", F.lit(0).cast("long"), lambda a, b: a + b),
    )
    totals = (
        prints.union(found)
        .groupBy("fingerprint")
        .agg((F.sum("copies") - 1).alias("n_close"))
    )
    # Stored, so that adaptive execution may split the partition of a much-copied fingerprint.
    joined = docs.drop("n_close").join(
        store(totals, "close-counts"), "fingerprint", "left"
    )
    return joined.withColumn("n_close", F.coalesce("n_close", F.lit(0)))


def table_masks(radius: int, blocks: int) -> list[int]:
    """The key bits of each table, as signed longs.

    ``radius`` differing bits leave at least ``blocks - radius`` blocks untouched, so there is a
    table for each choice of that many. Masking groups the same fingerprints as permuting those
    blocks to the front and sorting would.
    """
    if not 0 <= radius < blocks <= FINGERPRINT_BITS:
        raise ValueError("need 0 <= radius < blocks <= 64")
    edges = [2 ** (FINGERPRINT_BITS * block // blocks) for block in range(blocks + 1)]
    masks = map(
        sum,
        combinations([high - low for low, high in pairwise(edges)], blocks - radius),
    )
    return [
        mask - 2**FINGERPRINT_BITS if mask >= 2 ** (FINGERPRINT_BITS - 1) else mask
        for mask in masks
    ]


def _majority_bits(ballots: Column) -> Column:
    """The bits that are set in more than half of the hashes."""
    zero = F.lit(0).cast("long")

    def total(values: Column, shift: Column, mask: int) -> Column:
        def add(so_far: Column, value: Column) -> Column:
            return so_far + F.call_function(
                "shiftrightunsigned", value, shift
            ).bitwiseAND(mask)

        return F.aggregate(values, zero, add)

    def tally(start: Column) -> Column:
        last = F.least(start + _MAX_HASHES_PER_CHUNK, F.size(ballots)) - 1
        return let(
            F.transform(F.sequence(start, last), lambda i: ballots[i]),
            lambda some: F.transform(
                index_range(F.lit(8)), lambda bit: total(some, bit, _BYTE_LSB_MASK)
            ),
        )

    def decide(tallies: Column) -> Column:
        def set_if_won(bits: Column, bit: Column) -> Column:
            ayes = total(
                F.transform(tallies, lambda packed: packed[bit % 8]), bit - bit % 8, 255
            )
            won = (2 * ayes > F.size(ballots)).cast("long")
            return bits.bitwiseOR(F.call_function("shiftleft", won, bit))

        return F.aggregate(index_range(F.lit(FINGERPRINT_BITS)), zero, set_if_won)

    return let(
        F.transform(index_range(F.size(ballots), _MAX_HASHES_PER_CHUNK), tally), decide
    )


def _count_by_fingerprint(docs: DataFrame) -> DataFrame:
    prints = docs.select("fingerprint").dropna().groupBy("fingerprint")
    return store(prints.agg(F.count("*").alias("copies")), "fingerprints")


def _find_neighbors(
    prints: DataFrame, radius: int, blocks: int, max_cell: int
) -> DataFrame:
    """Rows of a ``fingerprint`` and some ``others`` close to it; each of those is in just one.

    A full bucket is cut into cells of about ``max_cell``, and each two cells meet in a row of
    their own, so no task has to hold a bucket. A pair counts in the first table that has it.
    """
    masks = F.array(*(F.lit(mask).cast("long") for mask in table_masks(radius, blocks)))
    bucket = ["table", "key"]
    entries = prints.select("*", F.posexplode(masks).alias("table", "mask")).withColumn(
        "key", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    shared = entries.groupBy(bucket).count().filter("count > 1")
    shared = shared.select(*bucket, F.ceil(F.col("count") / max_cell).alias("cells"))
    cells = (
        entries.join(store(shared, "buckets"), bucket)
        .groupBy(
            *bucket, "cells", F.pmod(F.xxhash64("fingerprint"), "cells").alias("own")
        )
        .agg(F.collect_list(F.struct("fingerprint", "copies")).alias("members"))
        .selectExpr(
            *bucket, "own", "explode(sequence(0, cells - 1)) AS other", "members"
        )
    )

    def is_new_neighbour(a: Column, b: Column) -> Column:
        agrees = F.transform(masks, lambda mask: a.bitwiseXOR(b).bitwiseAND(mask) == 0)
        first_here = F.array_position(agrees, True) == F.col("table") + 1
        return (hamming_distance(a, b) <= radius) & (a != b) & first_here

    def search(a: Column) -> Column:
        others = F.filter("visitors", lambda b: is_new_neighbour(a, b.fingerprint))
        return F.struct(a.alias("fingerprint"), others.alias("others"))

    visitors = cells.toDF(*bucket, "other", "own", "visitors").hint("merge")
    return (
        cells.join(visitors, [*bucket, "own", "other"])
        .select(F.inline(F.transform("members.fingerprint", search)))
        .filter(F.size("others") > 0)
    )
