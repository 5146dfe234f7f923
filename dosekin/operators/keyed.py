"""Skew-resistant joins and per-key row selection."""

import functools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Broadcast threshold: this many short keys take a few tens of MB.
FEW_KEYS = 1_000_000
# Target partition size: sorting this many rows of a few short strings takes about 100 MB.
ROWS_PER_TASK = 500_000


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``table`` to ``rows`` so that adaptive query execution (AQE) can split hot keys.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. Joining an aggregate back on its grouping
    key violates the first condition, and grouping on the join key afterwards violates the second.
    Either leaves the hot key in one task. Null-safe equality partitions differently from a plain key,
    so adding it forces dedicated shuffles for the join. A small side is still broadcast.

    Consecutive lookups on the same keys would reuse a shuffle, so join their lookup tables first.
    Null keys match each other only if ``match_nulls`` is set.
    """
    key_aliases = {key: f"lookup_{key}" for key in keys}
    operators = ("<=>",) if match_nulls else ("=", "<=>")
    join_condition = " AND ".join(
        f"`{key}` {operator} `{key_aliases[key]}`"
        for operator in operators
        for key in keys
    )
    return rows.join(
        table.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    ).drop(*key_aliases.values())


def large(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the input, regardless of its current size.

    Spark estimates size from compressed bytes and could otherwise collect millions of rows on the driver to broadcast.
    """
    return table.hint("merge")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Column | str, **totals: Column
) -> DataFrame:
    """Keep the row with the smallest ``order`` for each key, adding any named aggregates in ``totals``.

    Rows are partially aggregated before the shuffle. ``order`` must be non-null and must not tie
    between distinct rows with the same key.
    """
    value_columns = [
        name for name in rows.columns if name not in keys and name not in totals
    ]
    return (
        rows.select(
            "*", (F.col(order) if isinstance(order, str) else order).alias("row_order")
        )
        .groupBy(*keys)
        .agg(
            *(
                F.expr(f"min_by(`{name}`, row_order) AS `{name}`")
                for name in value_columns
            ),
            *(aggregate.alias(name) for name, aggregate in totals.items()),
        )
    )


def greatest_per_key(rows: DataFrame, key: str, *within: str) -> DataFrame:
    """Keep the greatest row per non-null ``key`` and any ``within`` columns. Output is partitioned by ``key``.

    The partition count scales with the row count to bound each task's sort. Hot keys that could fill a
    partition are pre-aggregated before the shuffle. Materialize ``rows`` first, as it is scanned several times.
    """

    def select_max_rows(df: DataFrame) -> DataFrame:
        max_row = F.max(F.struct(df.drop(key, *within).columns)).alias("greatest")
        return (
            df.groupBy(key, *within)
            .agg(max_row)
            .select(key, *within, "greatest.*")
            .select(df.columns)
        )

    n_partitions = math.ceil(rows.count() / ROWS_PER_TASK)
    keyed_rows = rows.filter(F.isnotnull(key))
    if n_partitions < 2:
        return select_max_rows(keyed_rows.repartition(key))
    (hot_keys,) = keyed_rows.freqItems(
        [key], support=max(1 / n_partitions, 1e-4)
    ).first()
    is_hot_key = F.col(key).isin(hot_keys)
    keyed_rows = keyed_rows.filter(~is_hot_key).union(
        select_max_rows(keyed_rows.filter(is_hot_key))
    )
    return select_max_rows(
        keyed_rows.repartition(
            max(n_partitions, rows.sparkSession.sparkContext.defaultParallelism), key
        )
    )


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Column | str, count: int
) -> DataFrame:
    """Keep the first ``count`` rows by ``order`` for each key.

    Spark pushes the rank limit below the shuffle, so a hot key's window receives at most
    ``count`` rows from each map task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    return (
        rows.withColumn("place", row_number)
        .filter(F.col("place") <= count)
        .drop("place")
    )


def most_frequent(value: str, count: str) -> Column:
    """Aggregate to the non-null ``value`` with the highest ``count``, breaking ties by smallest value."""
    return F.min_by(
        value, F.when(F.col(value).isNotNull(), F.struct(-F.col(count), value))
    )


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if there are none."""
    value_column = F.col(value) if isinstance(value, str) else value
    return F.coalesce(
        F.sum(value_column if condition is None else F.when(condition, value_column)),
        F.lit(0),
    )


def union_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Union tables by column name, recording each row's table name in ``target``."""
    tagged_tables = (
        rows.withColumn("target", F.lit(name)) for name, rows in tables.items()
    )
    return functools.reduce(
        functools.partial(DataFrame.unionByName, allowMissingColumns=True),
        tagged_tables,
    )
