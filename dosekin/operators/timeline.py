"""Operators for periodic snapshot tables, such as catalog releases and quarterly pricing."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Calendar:
    """A table's sorted publication dates. A step is the 1-based index of a date.

    There is one date per publication, regardless of table size. The dates are used as literals so that
    filters push down to the scan, and their count bounds every per-key history collected in this module.
    """

    column: str
    days: tuple[datetime.date, ...]

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Calendar":
        date_rows = df.select(column).dropna().distinct().collect()
        return cls(column, tuple(sorted(day for (day,) in date_rows)))

    def latest(self, back: int = 0) -> Column:
        """Return the latest date, or the date ``back`` steps before it; null if there is none."""
        return F.lit(self.days[-1 - back] if back < len(self.days) else None).cast(
            "date"
        )

    def is_latest(self, back: int = 0) -> Column:
        return F.col(self.column) == self.latest(back)

    def includes(self) -> Column:
        """Check whether a row, typically from another table, falls on a publication date."""
        return F.col(self.column).isin(*self.days)

    def step(self) -> Column:
        """Return the 1-based index of the row's date."""
        return F.array_position(self._array(), F.col(self.column)).cast("int")

    def day(self, step: Column) -> Column:
        """Return the date at ``step``, or null if it is out of range."""
        return F.get(self._array(), step - 1)

    def in_force(self, as_of_date: Column) -> Column:
        """Return the latest publication date on or before ``as_of_date``."""
        return F.array_max(
            F.filter(
                self._array(), lambda publication_date: publication_date <= as_of_date
            )
        )

    def _array(self) -> Column:
        return F.lit([day.isoformat() for day in self.days]).cast("array<date>")


def filter_latest_date(df: DataFrame, column: str) -> DataFrame:
    """Filter to the rows with the latest publication date."""
    return df.filter(Calendar.of(df, column).is_latest())


def pair_consecutive_states(
    df: DataFrame, key: str, value: Column, calendar: Calendar
) -> DataFrame:
    """Pair each key's values on each date with its values on the previous date, in a single shuffle.

    Returns ``key``, the calendar's date column, and the sorted distinct ``old`` and ``new`` values.
    The calendar's first date is excluded, as are dates on which both arrays are empty.
    """
    history_entry = F.struct(calendar.step().alias("step"), value.alias("value"))
    histories = df.groupBy(key).agg(
        F.sort_array(F.collect_set(history_entry)).alias("history")
    )
    steps_to_compare = F.array_union(
        "history.step", F.transform("history.step", lambda step: step + 1)
    )
    step = F.col("step")

    def get_values_at(target_step: Column) -> Column:
        return F.filter("history", lambda entry: entry["step"] == target_step)["value"]

    return (
        histories.select(key, "history", F.explode(steps_to_compare).alias("step"))
        .filter(step.between(2, len(calendar.days)))
        .select(
            key,
            calendar.day(step).alias(calendar.column),
            get_values_at(step - 1).alias("old"),
            get_values_at(step).alias("new"),
        )
    )


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Find the maximal runs of consecutive publication dates per combination of ``keys`` (gaps and islands).

    Returns ``keys``, ``first_day``, ``n_days`` and ``next_day`` (the date after the run, or null).
    """
    steps_by_key = df.groupBy(*keys).agg(
        F.sort_array(F.collect_set(calendar.step())).alias("steps")
    )
    run_starts = F.filter("steps", lambda step: ~F.array_contains("steps", step - 1))
    run_ends = F.filter("steps", lambda step: ~F.array_contains("steps", step + 1))
    first_step = F.col("first")
    last_step = F.col("last")
    return steps_by_key.select(
        *keys, F.inline(F.arrays_zip(run_starts, run_ends)).alias("first", "last")
    ).select(
        *keys,
        calendar.day(first_step).alias("first_day"),
        (last_step - first_step + 1).cast("bigint").alias("n_days"),
        calendar.day(last_step + 1).alias("next_day"),
    )
