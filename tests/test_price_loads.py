"""Deliveries that are loaded run after run, and the jobs that follow the loaded tables."""

from pathlib import Path

import pytest

from dosekin.errors import InputError, OutputError
from dosekin.plans.pricing.jobs import (
    load_price_deliveries,
    merge_pricing,
    upsert_payment_limits,
)
from dosekin.streaming.ledger import price_corrections, stream_merged_prices
from dosekin.streaming.prices import stream_price_join
from tests.expected import assert_same_rows
from tests.tables import (
    CROSSWALK_HEADER,
    LIMIT_HEADER,
    STATUS_HEADER,
    make_report_file,
    write_tables,
)

JAN = "2026-01-01"
APR = "2026-04-01"
EARLIER = "2025-10-01"
ORIGINAL_LIMIT_ROW = (7, "J0", EARLIER, 1.0)


def make_delivery(number: int, quarter: str, day: int, *codes: str) -> tuple:
    """One package and a limit of ``number`` for each code, and a footnote without one."""
    crosswalk = make_report_file(
        9, CROSSWALK_HEADER, *(f"{code},,,11111-0001-01" for code in codes), ",Footnote"
    )
    limits = make_report_file(9, LIMIT_HEADER, *(f"{code},,{number}" for code in codes))
    return (
        number,
        quarter,
        f"2026-05-{day:02d} 00:00:00",
        crosswalk,
        limits,
        make_report_file(5, STATUS_HEADER),
    )


INITIAL_DELIVERIES = [
    make_delivery(1, JAN, 10, "J1", "J2"),
    make_delivery(2, APR, 11, "J1"),
    (9, APR, "2026-05-01 00:00:00"),
]
LATE = make_delivery(3, JAN, 1, "J2", "J3")
REVISED = make_delivery(4, JAN, 20, "J1")


@pytest.fixture
def tables(tmp_path) -> Path:
    return tmp_path / "tables"


@pytest.fixture
def load(spark, tmp_path, tables):
    def run(
        deliveries: list[tuple], limits: tuple = (ORIGINAL_LIMIT_ROW,)
    ) -> list[tuple]:
        source = write_tables(
            tmp_path / "source", price_delivery=deliveries, billing_limit=limits
        )
        postings = load_price_deliveries(spark, source, str(tables)).filter(
            "target = 'billing_limit'"
        )
        return sorted(
            postings.select("limit_row", "hcpcs_code", "delivery_id").collect()
        )

    return run


def snapshot_file_mtimes(folder: Path) -> set[tuple]:
    return {
        (file.relative_to(folder), file.stat().st_mtime_ns)
        for file in folder.rglob("*")
        if file.is_file()
    }


def test_postings_keep_their_numbers_and_only_touched_quarters_are_rewritten(
    load, tables
):
    postings = load(INITIAL_DELIVERIES)
    assert postings == [(7, "J0", None), (8, "J1", 1), (9, "J2", 1), (10, "J1", 2)]
    before = snapshot_file_mtimes(tables)
    assert (
        load(INITIAL_DELIVERIES) == postings and snapshot_file_mtimes(tables) == before
    )

    assert load([LATE, *INITIAL_DELIVERIES]) == [*postings, (12, "J3", 3)]
    touched = {
        file.parts[:2]
        for file, _ in snapshot_file_mtimes(tables) ^ before
        if file.parts[0] != "records"
    }
    assert touched == {
        (name, f"effective_date={JAN}")
        for name in ("billing_crosswalk", "billing_limit", "quarantine")
    }


def test_jobs_that_follow_the_tables_equal_a_fresh_run_or_fail_by_name(
    spark, load, tables, tmp_path
):
    def follow(job):
        return job(spark, str(tables), str(tmp_path / job.__name__), n_batches=1)

    load(INITIAL_DELIVERIES)
    assert [
        follow(job).count() for job in (stream_price_join, upsert_payment_limits)
    ] == [3, 4]
    load([LATE])
    for job in (stream_price_join, upsert_payment_limits):
        assert_same_rows(follow(job), job(spark, str(tables), n_batches=1).collect())
    load([REVISED])
    with pytest.raises(
        InputError, match="1 rows of .*billing_limit have changed or gone"
    ):
        follow(stream_price_join)


def test_the_ledger_takes_back_the_price_that_a_later_delivery_replaces(
    spark, load, tables, tmp_path
):
    output = str(tmp_path / "ledger")
    for deliveries in (INITIAL_DELIVERIES, [LATE, REVISED]):
        load(deliveries)
        prices = stream_merged_prices(spark, str(tables), output, n_batches=1)
    assert_same_rows(prices, merge_pricing(spark, str(tables)).collect())
    corrections = price_corrections(spark, output).select(
        "hcpcs_code", "change", "old_limit", "new_limit"
    )
    assert_same_rows(
        corrections, [("J1", "repriced", 1.0, 4.0), ("J3", "priced", None, 3.0)]
    )
    read_again = spark.read.parquet(f"{output}/_feeds/billing_limit/copies/1")
    assert {str(row.effective_date) for row in read_again.collect()} == {JAN}


def test_a_stopped_rewrite_is_finished_and_changed_originals_are_followed(
    load, tables, stop_after_commit
):
    stop_after_commit(5)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        load(INITIAL_DELIVERIES)
    delivered = [(8, "J1", 1), (9, "J2", 1), (10, "J1", 2)]
    assert load([]) == [(7, "J0", None), *delivered]
    assert load([], limits=[(5, "J5", APR), (6, "J6", None)]) == [
        (5, "J5", None),
        (6, "J6", None),
        *delivered,
    ]
    with pytest.raises(InputError, match="limit_row 9 was given to a delivered limit"):
        load([], limits=[(9, "J9", APR)])

    (tables / f"billing_limit/effective_date={APR}/notes.txt").write_text("keep me")
    with pytest.raises(OutputError, match="not an earlier output"):
        load([])


def test_empty_tables_are_stored_so_that_the_quarterly_jobs_read_them(
    spark, load, tables
):
    assert load([], limits=()) == [] and merge_pricing(spark, str(tables)).isEmpty()
