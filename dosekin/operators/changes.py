"""Operations on weighted *changes*: rows whose ``weight`` counts the copies inserted or, if negative, deleted.

A table is the sum of all its changes, regardless of ordering or batching. An incrementally maintained
result therefore supports retractions and always matches a full recomputation.
"""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosekin.operators.keyed import lookup

WEIGHT = "weight"

# Rows with a weight above this threshold are expanded across multiple tasks.
COPIES_PER_BLOCK = 1 << 16


def negate_changes(changes: DataFrame) -> DataFrame:
    """Negate the weights to produce the retractions of ``changes``."""
    return changes.withColumn(WEIGHT, -F.col(WEIGHT))


def consolidate_changes(*changes: DataFrame) -> DataFrame:
    """Union the changes, sum the weights of identical rows and drop rows with a net weight of zero."""
    combined = functools.reduce(DataFrame.unionByName, changes)
    return (
        combined.groupBy(combined.drop(WEIGHT).columns)
        .agg(F.sum(WEIGHT).alias(WEIGHT))
        .filter(F.col(WEIGHT) != 0)
    )


def join_weighted(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` and multiply the weights. For a left join, ``right`` must be a full table without retractions."""
    joined = lookup(left, right.withColumnRenamed(WEIGHT, "other_weight"), keys, how)
    return joined.withColumn(
        WEIGHT, F.col(WEIGHT) * F.coalesce("other_weight", F.lit(1))
    ).drop("other_weight")


def expand_weighted_rows(changes: DataFrame) -> DataFrame:
    """Consolidate the changes and repeat each row with a positive net weight that many times."""
    consolidated = consolidate_changes(changes)
    weight = F.col(WEIGHT)
    block_size = F.lit(COPIES_PER_BLOCK)
    blocks = (
        consolidated.filter(weight > block_size)
        .withColumn("n_left", F.explode(F.sequence(weight, F.lit(1), -block_size)))
        .repartition("n_left")
        .withColumn(WEIGHT, F.least("n_left", block_size))
        .drop("n_left")
    )
    all_blocks = consolidated.filter(weight.between(1, block_size)).unionByName(blocks)
    return all_blocks.withColumn(WEIGHT, F.explode(F.sequence(F.lit(1), weight))).drop(
        WEIGHT
    )
