"""Tests for incrementally maintaining prices as billing rows are inserted, updated and deleted."""

import datetime
import random
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dosekin.errors import InputError
from dosekin.operators import changes
from dosekin.plans.statements import build_statement
from dosekin.sources.schemas import STATUSES
from dosekin.sources.store import StoredTable
from dosekin.streaming.feeds import ChangeFeed
from dosekin.streaming.ledger import (
    price_corrections,
    read_prices_at_revision,
    stream_merged_prices,
)
from tests.expected import assert_matches_sql, assert_same_rows
from tests.tables import make_arrow_table, make_df, write_tables

JAN = datetime.date(2026, 1, 1)
APR = datetime.date(2026, 4, 1)


def make_billing_tables(
    packages: list[tuple], limits: list[tuple], statuses: list[tuple] = ()
) -> dict[str, list[tuple]]:
    """Build one quarter's billing tables from ``(code, ndc)``, ``(code, limit)`` and ``(code, status)`` pairs."""
    return {
        "billing_crosswalk": [(code, JAN, None, ndc) for code, ndc in packages],
        "billing_limit": [
            (row_id, code, JAN, limit) for row_id, (code, limit) in enumerate(limits)
        ],
        "billing_status": [(code, JAN, status) for code, status in statuses],
    }


def make_random_tables(rng: random.Random) -> dict[str, list[tuple]]:
    """Generate low-cardinality billing tables, so that rows repeat and consecutive snapshots overlap."""

    def make_rows(count: int, *choices: list) -> list[tuple]:
        return [tuple(map(rng.choice, choices)) for _ in range(count)]

    key_choices = ["J1", "J1", "J2", " J2", None], [JAN, APR]
    return {
        "billing_crosswalk": make_rows(
            30, *key_choices, ["Zolamine", None], ["a", "a ", "b", None]
        ),
        "billing_limit": make_rows(
            12, [1], *key_choices, [1.06, 2.0, float("nan"), None]
        ),
        "billing_status": make_rows(5, *key_choices, ["K", "N", None]),
    }


@pytest.mark.together
def test_each_revision_matches_full_recompute_and_supports_time_travel(spark, tmp_path):
    rng = random.Random(3)
    output = str(tmp_path / "output")
    snapshots = [
        make_random_tables(rng),
        make_random_tables(rng),
        {},
        make_random_tables(rng),
    ]
    snapshot_dirs = [
        write_tables(tmp_path / f"state_{index}", **snapshot)
        for index, snapshot in enumerate(snapshots)
    ]
    for snapshot, snapshot_dir, n_batches in zip(
        snapshots, snapshot_dirs, (1, 2, 1, 1)
    ):
        prices = stream_merged_prices(
            spark, write_tables(tmp_path / "tables", **snapshot), output, n_batches
        )
        assert_matches_sql(prices, build_statement("merge_pricing"), snapshot_dir)
    for revision, snapshot_dir in enumerate(snapshot_dirs):
        assert_matches_sql(
            read_prices_at_revision(spark, output, revision),
            build_statement("merge_pricing"),
            snapshot_dir,
        )


@pytest.mark.together
def test_corrections_list_packages_whose_max_limit_changed(spark, tmp_path):
    packages = [
        ("J1", "a"),
        ("J1", None),
        ("J2", "b"),
        ("J3", "c"),
        ("J4", "d"),
        ("J5", "e"),
    ]
    first = make_billing_tables(
        packages, [("J1", 1.0), ("J2", 2.0), ("J3", 3.0), ("J3", 9.0), ("J5", 5.0)]
    )
    second = make_billing_tables(
        packages, [("J1", 1.5), ("J3", 9.0), ("J4", None), ("J5", 5.0)], [("J5", "K")]
    )
    third = make_billing_tables(
        packages[1:], [("J1", 1.5), ("J3", 3.0), ("J4", None), ("J5", 5.0)]
    )
    output = str(tmp_path / "output")
    for snapshot in (first, first, second, third):
        stream_merged_prices(
            spark, write_tables(tmp_path / "tables", **snapshot), output, n_batches=1
        )
    assert_same_rows(
        price_corrections(spark, output),
        [
            (1, JAN, "J1", "a", "repriced", 1.0, 1.5),
            (1, JAN, "J1", None, "repriced", 1.0, 1.5),
            (1, JAN, "J2", "b", "withdrawn", 2.0, None),
            (1, JAN, "J4", "d", "priced", None, None),
            (2, JAN, "J1", "a", "withdrawn", 1.5, None),
            (2, JAN, "J3", "c", "repriced", 9.0, 3.0),
        ],
    )


def test_interrupted_revision_is_not_visible_until_next_run_completes_it(
    spark, tmp_path, stop_after_commit
):
    def run_stream(limit: float, packages: str):
        snapshot = make_billing_tables(
            [("J1", ndc) for ndc in packages], [("J1", limit)]
        )
        return stream_merged_prices(
            spark, write_tables(tmp_path / "tables", **snapshot), output, n_batches=1
        )

    output = str(tmp_path / "output")
    run_stream(1.0, "a")
    # Fail after four commits: two change feed polls, the ledger and the first of the three state tables.
    stop_after_commit(4)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        run_stream(2.0, "ab")
    assert price_corrections(spark, output).isEmpty()
    with pytest.raises(InputError, match="has no revision 1"):
        read_prices_at_revision(spark, output, 1)

    assert_same_rows(
        run_stream(3.0, "ab").select("ndc", "payment_limit"), [("a", 3.0), ("b", 3.0)]
    )
    expected_corrections = [
        (1, JAN, "J1", "a", "repriced", 1.0, 3.0),
        (1, JAN, "J1", "b", "priced", None, 3.0),
    ]
    assert_same_rows(price_corrections(spark, output), expected_corrections)


class StatusFeedHarness:
    """Run a change feed over a directory of status files, with each row specified by its status letter."""

    def __init__(self, spark, root: Path, suffix: str = "parquet"):
        self._spark = spark
        self._root = root
        self._suffix = suffix
        self._streamed = set()
        (root / "status files").mkdir()

    def changes_after(
        self, files: dict[str, str | None], prefix: str = ""
    ) -> dict[str, int]:
        """Write each file (or delete it if None), poll the feed and return the new change weights by status."""
        write = pyarrow.csv.write_csv if self._suffix == "csv" else pq.write_table
        for name, statuses in files.items():
            file = self._root / "status files" / f"{name}.{self._suffix}"
            if statuses is None:
                file.unlink()
            else:
                write(
                    make_arrow_table(
                        STATUSES.ddl, [("J1", JAN, status) for status in statuses]
                    ),
                    file,
                )
        ChangeFeed(self._spark, STATUSES, str(self._root / "output"), 2).look_at(
            f"{prefix}{self._root}/status files"
        )
        new_files = (
            set(self._root.glob("output/_feeds/*/changes/*/part-*")) - self._streamed
        )
        self._streamed |= new_files
        return {
            row["si"]: row["weight"]
            for file in new_files
            for row in pq.read_table(file).to_pylist()
        }


@pytest.mark.together
@pytest.mark.parametrize("suffix", ["parquet", "csv"])
def test_change_feed_emits_only_net_inserts_and_deletes(spark, tmp_path, suffix):
    harness = StatusFeedHarness(spark, tmp_path, suffix)
    assert harness.changes_after({"a": "KKG", "b": "E"}) == {"K": 2, "G": 1, "E": 1}
    assert harness.changes_after({"a": None, "b": None, "compacted": "EGKK"}) == {}
    assert harness.changes_after({"compacted": "GKSSS"}) == {"E": -1, "K": -1, "S": 3}
    assert harness.changes_after({"compacted": None}) == {"G": -1, "K": -1, "S": -3}


@pytest.mark.together
def test_deleting_landing_files_does_not_retract_rows(spark, tmp_path):
    harness = StatusFeedHarness(spark, tmp_path)
    assert harness.changes_after({}, "landing:") == {}
    assert harness.changes_after({"a": "K", "b": "G"}, "landing:") == {"K": 1, "G": 1}
    assert harness.changes_after({"a": None, "b": "EE"}, "landing:") == {
        "G": -1,
        "E": 2,
    }


@pytest.mark.together
def test_change_feed_diffs_catalog_table_snapshots_and_reports_missing_input(
    spark, tmp_path
):
    feed = ChangeFeed(spark, STATUSES, str(tmp_path), 1)
    file_counts = []
    for statuses in ("KG", "GK", "KE"):
        make_df(
            spark, STATUSES.ddl, [("J1", JAN, status) for status in statuses]
        ).createOrReplaceTempView("followed")
        location, n_new_files = feed.look_at("table:followed")
        file_counts.append(n_new_files)
    assert file_counts == [1, 0, 1]
    assert_same_rows(
        spark.read.parquet(location).select("si", "weight"),
        [("K", 1), ("G", 1), ("G", -1), ("E", 1)],
    )
    with pytest.raises(InputError, match="billing_status: .*nowhere does not exist"):
        feed.look_at(f"{tmp_path}/nowhere")


def test_poll_interrupted_before_commit_is_discarded(spark, tmp_path, monkeypatch):
    def fail_merge(*_) -> None:
        raise RuntimeError("stopped for the test")

    harness = StatusFeedHarness(spark, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped for the test"
    ):
        patch.setattr(StoredTable, "merge", fail_merge)
        harness.changes_after({"a": "K"})
    assert harness.changes_after({"a": None}) == {}


def test_expands_high_weight_rows_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(changes, "COPIES_PER_BLOCK", 4)
    weights = [("a", 9), ("b", 8), ("c", 4), (None, 7), (None, -2), ("d", 1), ("d", -1)]
    expanded_df = changes.expand_weighted_rows(
        make_df(spark, "name string, weight bigint", weights)
    )
    assert_same_rows(
        expanded_df.groupBy("name").count(), [("a", 9), ("b", 8), ("c", 4), (None, 5)]
    )
