"""Iteratively split oversized groups of lines that share a segment, using only built-in Spark functions.

Lines generated from one template share every segment outside its variable fields. However, *any*
partition into ``max_edits + 1`` segments leaves one segment intact. An oversized group is therefore
segmented again, per line length, at split points that evenly distribute the positions where two sampled
lines differ. Text common to the group has no effect, and each new segment covers part of the variable text.

A groups DataFrame has one row per ``key`` and line, with the line's position (``place``) and ``length``.
``is_indexed`` is true if the key is one of the line's own segments; other lines only probe for it. If two
near duplicates share a group with the earlier one indexed, the same holds in at least one of its subgroups.
"""

import functools
import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosekin.functions.reuse import let
from dosekin.llm.edit_distance import characters
from dosekin.operators.keyed import lookup
from dosekin.sources.workspace import materialize, materialize_with_metrics

# Indexed-line counts above which a group is split: for initial groups, and for subgroups of an accepted split.
CROWD, SMALL_CROWD = 128, 8
# Approximate cost of a row in comparisons, and the largest fraction of the original cost an accepted split may leave.
ROW_COST, MAX_SHARE_LEFT = 64, 0.75
# A rejected split is reverted and its threshold grows by this factor. Groups still above it retry with a new sample.
MAX_SPLIT_RETRIES = 4


def with_group_sizes(groups: DataFrame) -> DataFrame:
    """Add ``n_lines`` and ``n_indexed``, dropping groups that have no pairs to compare."""
    return lookup(
        groups.drop("n_lines", "n_indexed"),
        _compute_group_sizes(groups),
        ["key"],
        "inner",
    )


def split_oversized_groups(
    groups: DataFrame, lines: DataFrame, max_edits: int
) -> DataFrame:
    """Split groups until they are small enough or splitting no longer saves enough work.

    ``lines`` maps each ``place`` to its ``line``. The result includes the counts from :func:`with_group_sizes`.
    """
    is_oversized = F.col("n_indexed") > F.col("crowd")
    final_groups = []
    groups = with_group_sizes(groups).withColumn("crowd", F.lit(CROWD).cast("long"))
    for attempt in itertools.count():
        groups, (n_oversized_rows,) = materialize_with_metrics(
            groups, "line_groups", F.count_if(is_oversized)
        )
        final_groups.append(groups.filter(~is_oversized))
        if not n_oversized_rows:
            return functools.reduce(DataFrame.unionByName, final_groups).drop("crowd")
        groups = _split_groups(groups.filter(is_oversized), lines, max_edits, attempt)


def _split_groups(
    crowds: DataFrame, lines: DataFrame, max_edits: int, attempt: int
) -> DataFrame:
    """Split each oversized group if that reduces its cost enough; otherwise keep it and raise its threshold."""
    length = F.col("length")
    length_diff = F.col("length") - F.col("cut_length")
    probe_keys, index_keys = [], []
    for segment in range(max_edits + 1):
        # At least one segment stays intact with at most one edit per segment before it, and likewise after it.
        n_after, (start, end) = max_edits - segment, (
            F.col("cuts")[segment + side] for side in (0, 1)
        )
        for offset in range(-min(segment, n_after), min(segment, n_after) + 1):
            shift = F.lit(offset) if segment <= n_after else length_diff + offset
            substring = F.substring("line", start + shift + 1, end - start)
            key = F.xxhash64("parent", "cut_length", F.lit(segment), substring)
            probe_keys.append(
                F.when(
                    (F.abs(shift) <= segment) & (F.abs(length_diff - shift) <= n_after),
                    key,
                )
            )
            index_keys += [key] * (offset == 0)

    subgroups = materialize(
        crowds.withColumn(
            "cut_length", F.explode(F.sequence(length - max_edits, length + max_edits))
        )
        .transform(
            lookup,
            _choose_split_points(crowds, lines, max_edits, attempt),
            ["key", "cut_length"],
            "inner",
        )
        .withColumns(
            {"parent": F.col("key"), "parent_cost": _estimate_comparison_cost()}
        )
        .transform(lookup, lines, ["place"], "inner")
        .withColumn(
            "own_keys",
            F.when(F.col("is_indexed") & (length_diff == 0), F.array(*index_keys)),
        )
        .withColumn("key", F.explode(F.array_distinct(F.array(*probe_keys))))
        .filter(F.isnotnull("key"))
        .withColumn(
            "is_indexed", F.array_contains("own_keys", F.col("key")).eqNullSafe(True)
        )
        .select(
            *crowds.drop("n_lines", "n_indexed", "crowd").columns,
            "parent",
            "parent_cost"
        ),
        "group_parts",
    )
    sizes = materialize(
        _compute_group_sizes(subgroups, "parent", "parent_cost"), "part_sizes"
    )
    rejected_splits = (
        sizes.groupBy("parent", "parent_cost")
        .agg(F.sum(_estimate_comparison_cost()).alias("cost"))
        .filter(F.col("cost") > MAX_SHARE_LEFT * F.col("parent_cost"))
        .select("parent")
    )
    accepted_sizes = lookup(sizes, rejected_splits, ["parent"], "left_anti").drop(
        "parent", "parent_cost"
    )
    accepted_subgroups = lookup(
        subgroups.drop("parent", "parent_cost"), accepted_sizes, ["key"], "inner"
    )
    return (
        lookup(crowds, rejected_splits.toDF("key"), ["key"], "left_semi")
        .withColumn("crowd", F.greatest("crowd", F.lit(CROWD)) * MAX_SPLIT_RETRIES)
        .unionByName(accepted_subgroups.withColumn("crowd", F.lit(SMALL_CROWD)))
    )


def _choose_split_points(
    crowds: DataFrame, lines: DataFrame, max_edits: int, attempt: int
) -> DataFrame:
    """Return all segment boundaries (``cuts``), starting at 0, per key and indexed line length (``cut_length``)."""
    length = F.col("cut_length")
    sample_hash = F.xxhash64(F.lit(attempt), "key", "place")

    def compute_boundaries(positions: Column) -> Column:
        def compute_boundary(index: int) -> Column:
            diff_quantile = F.get(
                positions,
                (F.size(positions).cast("long") * index / (max_edits + 1)).cast("int"),
            )
            even_split = (length.cast("long") * index / (max_edits + 1)).cast("int")
            return F.when(F.size(positions) > max_edits, diff_quantile).otherwise(
                even_split
            )

        return F.array(
            F.lit(0), *map(compute_boundary, range(1, max_edits + 1)), length
        )

    char_matches = F.zip_with(
        characters(F.col("one")),
        characters(F.col("other")),
        lambda left, right: left == right,
    )
    diff_positions = F.array_compact(
        F.transform(
            char_matches, lambda is_match, position: F.when(~is_match, position)
        )
    )
    return (
        crowds.filter("is_indexed")
        .groupBy("key", F.col("length").alias("cut_length"))
        .agg(
            F.array(
                F.min_by("place", sample_hash), F.max_by("place", sample_hash)
            ).alias("drawn")
        )
        .select("key", length, F.explode("drawn").alias("place"))
        .transform(lookup, lines, ["place"], "inner")
        .groupBy("key", length)
        .agg(F.min("line").alias("one"), F.max("line").alias("other"))
        .select(
            "key",
            length,
            let(
                F.when(F.col("one") != F.col("other"), diff_positions),
                compute_boundaries,
            ).alias("cuts"),
        )
    )


def _compute_group_sizes(groups: DataFrame, *extra_keys: str) -> DataFrame:
    counts = F.count("*").alias("n_lines"), F.count_if("is_indexed").alias("n_indexed")
    return (
        groups.groupBy("key", *extra_keys)
        .agg(*counts)
        .filter("n_lines > 1 AND n_indexed > 0")
    )


def _estimate_comparison_cost() -> Column:
    return F.col("n_lines").cast("double") * (F.col("n_indexed") + ROW_COST)
