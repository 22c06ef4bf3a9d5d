"""Top-k, running totals, lag and quantiles that avoid sorting a whole group in a single task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.skew import lookup_join
from rollbook.sources.scratch import materialize

Order = Sequence[Column | str]


def top_k(df: DataFrame, keys: Sequence[str], order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows per key in the given order, with a one-based ``rank``.

    Spark applies the limit before and after the shuffle, so each task sends at most ``k`` rows
    per key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    values: Mapping[str, str],
    agg_func: Literal["sum", "max"] = "sum",
) -> DataFrame:
    """Add the running sum or maximum of each SQL expression per key, including the current row.

    Rows are range-partitioned by ``keys`` and ``order`` and aggregated in parallel. Each partition
    is then offset by the aggregate of the preceding ones. At most one key carries over into each
    partition, so the broadcast offsets table has no more rows than there are shuffle partitions.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_columns = {name: f"_lift_{name}" for name in values}
    offsets_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(
            *(
                F.expr(f"{agg_func}({sql}) AS {offset_columns[name]}")
                for name, sql in values.items()
            )
        )
        .withColumns(
            {
                column: F.expr(f"{agg_func}({column})").over(preceding_window)
                for column in offset_columns.values()
            }
        )
        .dropna(how="all", subset=list(offset_columns.values()))
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    apply_offset = (
        F.greatest
        if agg_func == "max"
        else lambda local_total, offset: local_total + F.zeroifnull(offset)
    )
    running_columns = [
        apply_offset(
            F.expr(f"{agg_func}({sql})").over(running_window), offset_columns[name]
        ).alias(name)
        for name, sql in values.items()
    ]
    return partitioned_df.join(
        F.broadcast(offsets_df), [*keys, "_range"], "left"
    ).select(
        *(column for column in df.columns if column not in values), *running_columns
    )


def with_previous_value(
    df: DataFrame, keys: Sequence[str], block_expr: str, order: Order, value_column: str
) -> DataFrame:
    """Add ``previous``, the lag of ``value_column`` per key, which is null for the first row.

    ``value_column`` must not contain nulls. ``block_expr`` is a coarser form of ``order``, such as
    the date of a timestamp. The lag is computed within each block first, so only the first and last
    row of each block go into the window partition that spans the whole key.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    boundary_window = Window.partitionBy(*keys, "_inner_block").orderBy(*order)
    is_interior = F.isnotnull("previous") & F.isnotnull("_next")
    return (
        df.withColumn("_block", F.expr(block_expr))
        .withColumns(
            {
                "previous": F.lag(value_column).over(block_window),
                "_next": F.lead(value_column).over(block_window),
            }
        )
        .withColumn("_inner_block", F.when(is_interior, F.col("_block")))
        .withColumn(
            "previous",
            F.coalesce("previous", F.lag(value_column).over(boundary_window)),
        )
        .drop("_block", "_inner_block", "_next")
    )


def exact_quantiles(
    df: DataFrame,
    key: str,
    value_column: str,
    quantiles: Mapping[str, Fraction],
    bin_width: int,
) -> DataFrame:
    """Compute exact nearest-rank quantiles per key: the ``ceil(q * n)``-th smallest of ``n`` values.

    Values must be non-negative integers. A histogram locates the bin containing each quantile, and
    only the distinct values in those bins are sorted, at most ``bin_width`` per group. ``df`` should
    also have a column that uniquely identifies its rows, so that skewed bins can be salted.
    """
    binned_df = df.withColumn("bin", F.expr(f"{value_column} div {bin_width}"))
    cumulative_bin_count = F.sum("count").over(Window.partitionBy(key).orderBy("bin"))
    target_ranks = [
        F.struct(
            F.lit(name).alias("quantile"),
            F.expr(f"(n * {q.numerator} - 1) div {q.denominator} + 1 - below").alias(
                "place"
            ),
        )
        for name, q in quantiles.items()
    ]
    target_bins_df = materialize(
        binned_df.groupBy(key, "bin")
        .count()
        .withColumns(
            {
                "below": cumulative_bin_count - F.col("count"),
                "n": F.sum("count").over(Window.partitionBy(key)),
            }
        )
        .select(key, "bin", "count", F.inline(F.array(*target_ranks)))
        .filter(F.col("place").between(1, F.col("count")))
        .drop("count")
    )
    cumulative_value_count = F.sum("count").over(
        Window.partitionBy(key, "quantile").orderBy(value_column)
    )
    return (
        lookup_join(binned_df, target_bins_df, [key, "bin"], salt="*")
        .groupBy(key, "quantile", "place", value_column)
        .count()
        .withColumn("reached", cumulative_value_count >= F.col("place"))
        .filter("reached")
        .groupBy(key)
        .agg(
            *(
                F.min(F.when(F.col("quantile") == name, F.col(value_column))).alias(
                    name
                )
                for name in quantiles
            )
        )
    )
