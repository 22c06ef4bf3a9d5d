"""Skew-resistant joins and per-key aggregations.

A salt is any SQL expression that varies across the rows of a hot key. It is derived from the row
rather than generated randomly, so a retried task sends each row to the same partition.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.totals import Aggregates, aggregate_rows
from rollbook.sources.scratch import materialize

SALT_COLUMN = "_salt"
MAX_SALTS = 16_384
MAX_BROADCAST_BYTES = 32 * 2**20
FILTER_WORDS = 2**21


def file_block_salt(position_col: str = "row_id") -> str:
    """Return a salt expression that groups export rows into blocks of 4,096 by file position.

    A typical user's rows are contiguous and share one salt, so salting adds little overhead,
    while a shared login with millions of rows necessarily spans many blocks.
    """
    return f"shiftright({position_col}, 12)"


def with_salt(df: DataFrame, salt: str) -> DataFrame:
    """Add a salt column by hashing ``salt`` into one of ``MAX_SALTS`` buckets."""
    return df.withColumn(SALT_COLUMN, F.expr(f"pmod(hash({salt}), {MAX_SALTS})"))


def salted_totals(
    salted_df: DataFrame, keys: Sequence[str], aggregates: Aggregates
) -> DataFrame:
    """Aggregate ``with_salt`` output by key, repeating the totals for each salt the key has."""
    key_totals = {
        name: F.expr(
            f"{aggregate.function}({name}) OVER (PARTITION BY {', '.join(keys)})"
        )
        for name, aggregate in aggregates.items()
    }
    return (
        salted_df.groupBy(*keys, SALT_COLUMN)
        .agg(*aggregate_rows(aggregates))
        .withColumns(key_totals)
    )


def with_key_totals(
    df: DataFrame, keys: Sequence[str], aggregates: Aggregates, salt: str
) -> DataFrame:
    """Add per-key aggregates to each row; they are null where the key is null.

    Works like a window partitioned by the key, but no task has to hold all rows of a hot key.
    """
    df = with_salt(df, salt)
    return df.join(
        salted_totals(df, keys, aggregates), [*keys, SALT_COLUMN], "left"
    ).drop(SALT_COLUMN)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt: str,
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table of any size with few rows per key.

    Each lookup row is replicated only to the salts that occur for its key.
    """
    df = with_salt(df, salt)
    replicated_df = df.select(*keys, SALT_COLUMN).distinct().join(lookup_df, list(keys))
    return df.join(replicated_df, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


class TableSize(NamedTuple):
    """A table's row count and estimated size in bytes."""

    rows: int
    bytes: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.bytes <= MAX_BROADCAST_BYTES


def measure_table_size(df: DataFrame) -> TableSize:
    """Scan a materialized table to estimate its size: 8 bytes per field plus variable-length data."""
    row_bytes = F.lit(8 * (1 + len(df.columns))).cast("long")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.zeroifnull(F.octet_length(df[name]))
        elif "<" in dtype:
            row_bytes += F.zeroifnull(F.octet_length(df[name].cast("string"))) * 2
    return TableSize(*df.select(F.count("*"), F.zeroifnull(F.sum(row_bytes))).first())


def broadcast_if_small(df: DataFrame, size: TableSize) -> DataFrame:
    """Add a broadcast hint if ``size``, measured on ``df`` or a superset, is within the limit."""
    return F.broadcast(df) if size.fits_broadcast else df


def _bloom_word_and_mask(keys: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and its bit mask within that word."""
    word_index = F.pmod(F.xxhash64(*keys), F.lit(FILTER_WORDS)).alias("_word")
    key_hash = f"hash({', '.join(keys)})"
    return word_index, F.expr(
        f"shiftleft(1L, {key_hash}) | shiftleft(1L, shiftright({key_hash}, 6))"
    )


def bloom_prefilter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is in ``lookup_df``, plus some false positives, without shuffling ``df``.

    The lookup table can be any size: its keys are broadcast as a Bloom filter of at most
    ``FILTER_WORDS`` longs.
    """
    word_index, mask = _bloom_word_and_mask(keys)
    bloom_df = lookup_df.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    return (
        df.select("*", word_index)
        .join(F.broadcast(bloom_df), "_word")
        .filter(F.col("_bits").bitwiseAND(mask) == mask)
        .drop("_word", "_bits")
    )


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches without shuffling it.

    Possible matches pass the same test as in ``bloom_prefilter``. All rows with the same key end
    up in the same output. A key containing a null never matches.
    """
    word_index, mask = _bloom_word_and_mask(keys)
    bloom_df = materialize(
        lookup_df.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    )
    has_key = F.expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    might_match = has_key & F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    probed_df = df.select("*", word_index).join(F.broadcast(bloom_df), "_word", "left")
    candidates_df = probed_df.filter(might_match)
    unmatched_df = probed_df.filter(~might_match)
    return candidates_df.drop("_word", "_bits"), unmatched_df.drop("_word", "_bits")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt: str,
    size: TableSize | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join to a materialized lookup table, using a broadcast join if it is small, else a salted join.

    Salted inner and left joins shuffle only the rows that pass a Bloom filter. Pass ``size`` if
    the lookup table has already been measured.
    """
    if (size or measure_table_size(lookup_df)).fits_broadcast:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    if how == "left":
        candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_df, keys)
        joined_df = salted_join(candidates_df, lookup_df, keys, salt, how)
        return joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    if how == "inner":
        df = bloom_prefilter(df, lookup_df, keys)
    return salted_join(df, lookup_df, keys, salt, how)
