"""Realign CSV records whose values were shifted into the wrong columns by unquoted commas.

Records that match their header's field count are used to profile each column's values and value
patterns. A record with too many fields is split into one span of consecutive fields per column,
using the Viterbi algorithm to find the most likely segmentation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosekin.functions.csv_text import fields
from dosekin.operators.keyed import lookup
from dosekin.sources.workspace import materialize

# Weight of a pattern match and smoothing term for unseen values, both relative to an exact value match.
SHAPE_WEIGHT, UNSEEN_WEIGHT = 1e-3, 1e-6
# Encode numbers as 9, uppercase words as A and other words as a, then collapse consecutive identical symbols.
PATTERN_SYMBOLS = (
    (r"\d++(?:\.\d++)?|\.\d++", "9"),
    (r"\p{Lu}++", "A"),
    (r"A?\p{Ll}\p{L}*+", "a"),
    (r"(\w)(?: \1)++", "$1"),
)


def realign_records(
    records: DataFrame, keys: Sequence[str], max_surplus: int
) -> DataFrame:
    """Return each record that has too many fields with its most likely ``values`` and ``joined`` column names.

    ``records`` has the unparsed ``record``, its ``n_fields`` and its file's ``headings``, and is scanned
    several times. ``n_unfamiliar`` counts values whose pattern was never seen in their column. The cost
    is quadratic in a record's surplus fields; above ``max_surplus``, all three result columns are null.
    """
    surplus = F.col("surplus")
    before = F.col("before")
    after = F.col("after")
    parsed = records.withColumns(
        {
            "fields": fields(F.col("record")),
            "surplus": F.expr("n_fields - size(headings)"),
        }
    )
    aligned = parsed.filter(surplus == 0).select(
        F.inline(F.arrays_zip("headings", "fields")).alias("heading", "value")
    )
    value_counts = materialize(
        aligned.groupBy("heading", "value").agg(F.count("*").alias("n_equal")),
        "column_values",
    )
    pattern_counts = value_counts.groupBy(
        "heading", _encode_value_pattern().alias("shape")
    ).agg(F.sum("n_equal").alias("n_alike"))

    # A column's span is identified by the cumulative number of surplus fields consumed at its start and end.
    score = F.log(
        F.zeroifnull("n_equal") + F.zeroifnull("n_alike") * SHAPE_WEIGHT + UNSEEN_WEIGHT
    )
    span = F.struct(
        "column",
        after,
        before,
        score.alias("score"),
        F.isnull("n_alike").alias("is_unfamiliar"),
    )
    scored = (
        parsed.filter(surplus.between(1, max_surplus))
        .select(
            *keys,
            "fields",
            surplus,
            F.posexplode("headings").alias("column", "heading"),
        )
        .withColumn("after", F.explode(F.sequence(F.lit(0), surplus)))
        .withColumn("before", F.explode(F.sequence(F.lit(0), after)))
        .select(
            *keys,
            "column",
            "heading",
            before,
            after,
            _join_fields(F.col("column"), before, after).alias("value"),
        )
        .withColumn("shape", _encode_value_pattern())
        .transform(lookup, value_counts, ["heading", "value"])
        .transform(lookup, pattern_counts, ["heading", "shape"])
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(span)).alias("runs"))
    )
    return (
        parsed.filter(surplus > 0)
        .join(scored, list(keys), "left")
        .withColumn("path", F.when(F.isnotnull("runs"), _find_best_path()))
        .select(
            *records.columns,
            F.transform(
                "path", lambda x: _join_fields(x["column"], x["before"], x["after"])
            ).alias("values"),
            F.transform(
                F.filter("path", lambda x: x["before"] < x["after"]),
                lambda x: F.col("headings")[x["column"]],
            ).alias("joined"),
            F.array_size(F.filter("path", lambda x: x["is_unfamiliar"])).alias(
                "n_unfamiliar"
            ),
        )
    )


def _find_best_path() -> Column:
    """Find the Viterbi path through the sorted ``runs``, one span per column. Ties assign surplus to later columns."""
    states = F.sequence(F.lit(0), F.col("surplus"))

    def triangular_number(n: Column) -> Column:
        return F.shiftright(n * (n + 1), 1)

    def update_paths(best_paths: Column, column_index: Column) -> Column:
        def extend_path(before: Column, after: Column) -> Column:
            span = F.col("runs")[
                column_index * triangular_number(F.col("surplus") + 1)
                + triangular_number(after)
                + before
            ]
            return F.struct(
                (best_paths[before]["cost"] - span["score"]).alias("cost"),
                F.array_append(best_paths[before]["path"], span).alias("path"),
            )

        return F.transform(
            states,
            lambda after: F.array_min(
                F.transform(
                    F.sequence(F.lit(0), after),
                    lambda before: extend_path(before, after),
                )
            ),
        )

    def init_path(n_consumed: Column) -> Column:
        cost = F.when(n_consumed == 0, 0.0).otherwise(float("inf"))
        return F.struct(cost.alias("cost"), F.slice("runs", 1, 0).alias("path"))

    column_indices = F.sequence(F.lit(0), F.size("headings") - 1)
    return F.aggregate(column_indices, F.transform(states, init_path), update_paths)[
        F.col("surplus")
    ]["path"]


def _join_fields(column_index: Column, before: Column, after: Column) -> Column:
    return F.array_join(
        F.slice("fields", column_index + before + 1, after - before + 1), ","
    )


def _encode_value_pattern() -> Column:
    """Encode ``value`` using ``PATTERN_SYMBOLS``, then deduplicate and sort its semicolon-separated items."""
    encoded = F.col("value")
    for pattern, symbol in PATTERN_SYMBOLS:
        encoded = F.regexp_replace(encoded, pattern, symbol)
    return F.array_join(F.array_sort(F.array_distinct(F.split(encoded, "; "))), "; ")
