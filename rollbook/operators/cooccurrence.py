"""Course co-occurrence, computed as the product of a sparse matrix and its transpose.

The matrix has one row per owner (a user or a company) and one column per course. To avoid exploding
each owner into course pairs, the catalog is split into tiles and each owner's row into one short
vector per tile. Each task accumulates the outer products of those vectors in a fixed-size block, so
only partial sums are shuffled rather than individual pairs. An owner with many courses is spread
across many blocks, so this scales to any catalog size.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.sql import aliased_columns
from rollbook.functions.totals import sum_columns
from rollbook.kernels import block_products
from rollbook.operators.ordering import Order, with_running_totals
from rollbook.operators.skew import lookup_join, measure_table_size
from rollbook.sources.scratch import materialize

TILE = 1024

# Maximum catalog size for which the dense matrix (32 MiB) may be held in a single process.
MAX_DENSE_COURSES = 2048


class CourseIndex:
    """Materialized lookup table giving each course a zero-based ``number`` in the given order."""

    def __init__(self, courses: DataFrame, order: Order = ("course",)):
        indexed_df = with_running_totals(courses, [], order, {"number": "1"})
        self.courses = materialize(
            indexed_df.withColumn("number", F.expr("number - 1"))
        )
        self._size = measure_table_size(self.courses)

    def __len__(self) -> int:
        return self._size.rows

    def translate(self, entries_df: DataFrame, join_key: str) -> DataFrame:
        """Join owner entries to the index on ``course`` or ``number``, adding the other column."""
        lookup_df = self.courses.select("course", "number")
        return lookup_join(
            entries_df, lookup_df, [join_key], salt="owner", size=self._size
        )


def cooccurrence(
    entries_df: DataFrame, catalog: CourseIndex, tile_size: int = TILE
) -> DataFrame:
    """Sum ``weight`` products into ``total`` for course numbers ``a <= b`` that share an owner.

    ``entries_df`` must have one row per ``owner`` and ``course``, with a positive ``weight``.
    Courses missing from the catalog are ignored.
    """
    vectors_df = (
        catalog.translate(entries_df, "course")
        .groupBy("owner", *aliased_columns(tile=f"number div {tile_size}"))
        .agg(
            *aliased_columns(
                vector="collect_list(struct(number, double(weight) AS weight))"
            )
        )
    )
    if len(catalog) <= tile_size:
        blocks_df = vectors_df.select(
            aliased_columns(
                left_tile="tile", right_tile="tile", left="vector", right="vector"
            )
        )
    else:
        blocks_df = (
            vectors_df.toDF("owner", "left_tile", "left")
            .join(vectors_df.toDF("owner", "right_tile", "right"), "owner")
            .filter("left_tile <= right_tile")
            .repartition("owner", "left_tile", "right_tile")
            .sortWithinPartitions("left_tile", "right_tile")
            .drop("owner")
        )
    return (
        blocks_df.mapInArrow(
            block_products.make_product_summer(tile_size),
            "a bigint, b bigint, total double",
        )
        .groupBy("a", "b")
        .agg(*sum_columns("total"))
    )


def as_dense_matrix(pairs_df: DataFrame, size: int) -> np.ndarray:
    """Collect ``cooccurrence`` totals into a dense symmetric matrix on the driver.

    The caller must check that the catalog is small enough.
    """
    a, b, total = (
        column.to_numpy() for column in pairs_df.select("a", "b", "total").toArrow()
    )
    matrix = np.zeros((size, size))
    matrix[a, b] = matrix[b, a] = total
    return matrix
