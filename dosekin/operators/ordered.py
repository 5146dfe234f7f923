"""Ordered window calculations that scale to groups of any size.

A standard window sorts an entire group in one task. These operators range-partition the rows instead,
process each partition independently, and shuffle only one summary row per range to its group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dosekin.operators.keyed import lookup
from dosekin.sources.workspace import materialize


def add_running_total(
    rows: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[Column | str],
    weight: str,
) -> DataFrame:
    """Add ``total_before``, the sum of ``weight`` over the group's preceding rows, and ``group_total``.

    Rows must be unique on ``group_keys`` and ``order``, so aggregate the weights of tied rows first.
    """

    def sum_preceding_weights(window: WindowSpec) -> Column:
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(weight).over(preceding_frame), F.lit(0))

    partitioned = _partition_by_range(rows, [*group_keys, *order])
    group_window = Window.partitionBy(*group_keys)
    offsets = (
        partitioned.groupBy(*group_keys, "range_no")
        .agg(F.sum(weight).alias(weight))
        .select(
            *group_keys,
            "range_no",
            sum_preceding_weights(group_window.orderBy("range_no")).alias("offset"),
            F.sum(weight).over(group_window).alias("group_total"),
        )
    )
    range_window = Window.partitionBy(*group_keys, "range_no").orderBy(*order)
    return (
        lookup(partitioned, offsets, [*group_keys, "range_no"], match_nulls=True)
        .withColumn(
            "total_before", F.col("offset") + sum_preceding_weights(range_window)
        )
        .drop("range_no", "offset")
    )


def number_rows(
    rows: DataFrame, order: Sequence[str], output_column: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers as ``output_column``, starting at ``first``. Rows must be unique on ``order``."""
    running_counts = add_running_total(
        rows.withColumn("one", F.lit(1)), [], order, "one"
    )
    return running_counts.withColumn(output_column, F.col("total_before") + first).drop(
        "one", "total_before", "group_total"
    )


def add_next_row(rows: DataFrame, group_keys: Sequence[str], order: str) -> DataFrame:
    """Add ``next``: the group's following row as a struct, or null for its last row.

    Rows must be unique on ``group_keys`` and ``order``.
    """
    row = F.struct(
        order, *(name for name in rows.columns if name not in (*group_keys, order))
    )
    partitioned = _partition_by_range(rows, [*group_keys, order])
    next_range_starts = (
        partitioned.groupBy(*group_keys, "range_no")
        .agg(F.min(row).alias("head"))
        .withColumn(
            "head",
            F.lead("head").over(Window.partitionBy(*group_keys).orderBy("range_no")),
        )
    )
    range_window = Window.partitionBy(*group_keys, "range_no").orderBy(order)
    return (
        lookup(
            partitioned,
            next_range_starts.dropna(subset="head"),
            [*group_keys, "range_no"],
            match_nulls=True,
        )
        .withColumn("next", F.coalesce(F.lead(row).over(range_window), "head"))
        .drop("range_no", "head")
    )


def exact_median(rows: DataFrame, group_keys: Sequence[str], value: str) -> DataFrame:
    """Compute each group's ``n_values``, ``minimum``, ``median`` and ``maximum`` for non-null values.

    Avoids Spark's built-in exact ``median``, which holds all of a group's values in one task's memory.
    """
    value_counts = rows.groupBy(*group_keys, value).agg(F.count("*").alias("n_values"))
    n_preceding = F.col("total_before")
    midpoint = F.col("group_total") / 2
    spans_midpoint = midpoint.between(n_preceding, n_preceding + F.col("n_values"))
    return (
        add_running_total(value_counts, group_keys, [value], "n_values")
        .groupBy(*group_keys)
        .agg(
            F.sum("n_values").alias("n_values"),
            F.min(value).alias("minimum"),
            F.avg(F.when(spans_midpoint, F.col(value))).alias("median"),
            F.max(value).alias("maximum"),
        )
    )


def _partition_by_range(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    # Range boundaries are sampled, so materialize the partition IDs to keep them stable downstream.
    partitioned = rows.repartitionByRange(*order).withColumn(
        "range_no", F.spark_partition_id()
    )
    return materialize(partitioned, "ranges")
