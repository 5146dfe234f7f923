"""Tests for raw pricing reports, published prices and stored payment limits."""

import csv
import datetime
import io
import re
from collections import defaultdict

import pytest

from dosekin.errors import InputError
from dosekin.plans.pricing import jobs
from dosekin.plans.statements import build_statement
from dosekin.sources.report_files import read_report_files
from dosekin.sources.schemas import LIMITS
from dosekin.sources.store import StoredTable
from dosekin.streaming.prices import stream_price_deliveries
from tests import odd_tables
from tests.expected import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    read_csv_parts,
)
from tests.tables import read_rows, write_tables

NULL_MARKERS = ("", "N/A", "NA", "NULL")


class ReferenceDelivery:
    """Reference implementation that parses and joins a delivery using Python's CSV reader and nested loops."""

    def __init__(self, row: dict):
        self.id = row["delivery_id"]
        self.date = row["effective_date"]
        self.received_at = row["received_at"]
        crosswalk_header = f"_{self.date.year}_CODE,Short Description,NDC2,Drug Name,PKG SIZE,PKG QTY,BILLUNITSPKG"
        self.checks, self.records = [], {}
        self._read("crosswalk", row["crosswalk_csv"], 9, crosswalk_header.split(","))
        self._read("limit", row["limit_csv"], 9, ["HCPCS Code", "Payment Limit"])
        self._read("status", row["status_csv"], 5, ["HCPCS Code", "SI"])

    def _read(
        self, name: str, data: bytes | None, header_record_no: int, columns: list[str]
    ) -> None:
        records = [
            record
            for record in csv.reader(
                io.StringIO((data or b"").decode("latin-1"), newline="")
            )
            if record
        ]
        header, *body = records[header_record_no - 1 :] or [[]]
        if n_missing := len(set(columns) - set(header)):
            self.checks.append(
                (
                    self.id,
                    name,
                    "absent" if data is None else "bad_header",
                    n_missing,
                    None,
                )
            )
            return
        self.checks.append((self.id, name, "ok", 0, len(body)))
        rows = (
            {key: cell for key, cell in zip(header, cells) if cell not in NULL_MARKERS}
            for cells in body
        )
        self.records[name] = [[row.get(column) for column in columns] for row in rows]

    @property
    def is_refused(self) -> bool:
        return len(self.records) < 3

    def crosswalk(self) -> list[tuple]:
        return [
            (*(cell and cell.strip() for cell in cells[:4]), *map(number, cells[4:]))
            for cells in self.records.get("crosswalk", [])
        ]

    def prices(self) -> list[tuple]:
        if self.is_refused:
            return []
        return [
            (
                self.id,
                *crosswalk_row,
                limit,
                limit and round(limit / 1.06 * 1000) / 1000,
                status,
                self.date,
            )
            for crosswalk_row in self.crosswalk()
            if crosswalk_row[0] is not None
            for limit in [
                number(cell)
                for code, cell in self.records["limit"]
                if code == crosswalk_row[0]
            ]
            for status in [
                cell
                for code, cell in self.records["status"]
                if code == crosswalk_row[0]
            ]
            or [None]
        ]


def number(cell: str | None) -> float | None:
    return (
        float(cell)
        if re.fullmatch(r" *[-+]?[\d.]+(e[-+]?\d+)? *", cell or "", re.IGNORECASE)
        else None
    )


@pytest.fixture(params=["generated", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def deliveries(folder) -> list[ReferenceDelivery]:
    return [ReferenceDelivery(row) for row in read_rows(folder, "price_delivery")]


@pytest.fixture
def report_files(tmp_path) -> list[str]:
    files = {
        "crosswalk": odd_tables.CROSSWALK_FILE,
        "limit": odd_tables.LIMIT_FILE,
        "status": odd_tables.STATUS_FILE,
    }
    for name, content in files.items():
        (tmp_path / f"{name}.csv").write_bytes(content)
    return [str(tmp_path / f"{name}.csv") for name in files]


def test_validates_report_layouts(spark, folder, deliveries):
    expected = [check for delivery in deliveries for check in delivery.checks]
    assert_same_rows(jobs.check_price_reports(spark, folder), expected)


def test_crosswalk_reader_skips_preamble(spark, folder, deliveries):
    expected = [
        (d.id, record_no, *row)
        for d in deliveries
        for record_no, row in enumerate(d.crosswalk(), 1)
    ]
    assert_same_rows(jobs.read_crosswalk_files(spark, folder), expected)


def test_merges_valid_deliveries_and_rejects_invalid_ones(
    spark, folder, deliveries, tmp_path
):
    expected = [price for delivery in deliveries for price in delivery.prices()]
    assert_same_rows(jobs.merge_pricing_files(spark, folder, str(tmp_path)), expected)
    assert len(read_csv_parts(tmp_path / "prices")) == len(expected)
    assert {
        int(row["delivery_id"]): row["reason"]
        for row in read_csv_parts(tmp_path / "refused")
    } == {
        delivery.id: ", ".join(
            f"{name}: {outcome}"
            for _, name, outcome, *_ in delivery.checks
            if outcome != "ok"
        )
        for delivery in deliveries
        if delivery.is_refused
    }


def test_streamed_deliveries_replace_older_prices(spark, folder, deliveries, tmp_path):
    latest = {}
    for delivery in sorted(deliveries, key=lambda d: (d.received_at, d.id)):
        sorted_prices = sorted(
            delivery.prices(), key=lambda price: (price[8] is not None, price[8])
        )
        for _, code, _, ndc, *_, limit, asp, _, date in sorted_prices:
            if ndc is not None:
                latest[date, code, ndc] = (delivery.id, limit, asp)
    assert_same_rows(
        stream_price_deliveries(spark, folder, str(tmp_path)),
        [key + row for key, row in latest.items()],
    )
    quarantine_df = StoredTable(
        spark, str(tmp_path / "quarantine"), "delivery_id bigint"
    ).read()
    assert_same_rows(
        quarantine_df,
        [(delivery.id,) for delivery in deliveries if delivery.is_refused],
    )


def test_finds_limits_revised_by_later_deliveries(spark, folder, deliveries):
    limit_history = defaultdict(dict)
    for delivery in sorted(
        (d for d in deliveries if not d.is_refused), key=lambda d: (d.received_at, d.id)
    ):
        limits = (
            (code, number(cell)) for code, cell in delivery.records["limit"] if code
        )
        for code, limit in sorted(
            limits, key=lambda entry: (entry[1] is not None, entry[1])
        ):
            limit_history[delivery.date, code][delivery.id] = limit
    expected = [
        (
            *key,
            delivery_id,
            limit,
            latest_id,
            latest,
            latest / limit if limit and latest is not None else None,
        )
        for key, limits_by_delivery in limit_history.items()
        for latest_id, latest in [*limits_by_delivery.items()][-1:]
        for delivery_id, limit in limits_by_delivery.items()
        if limit != latest
    ]
    assert expected
    assert_same_rows(jobs.revised_limits(spark, folder), expected)


def test_loads_out_of_order_deliveries_once_after_restart(
    spark, folder, deliveries, tmp_path, stop_after_commit
):
    latest = {}
    for d in sorted(
        (d for d in deliveries if not d.is_refused), key=lambda d: (d.received_at, d.id)
    ):
        records = [
            ("billing_crosswalk", code, ndc, size, None, None)
            for code, _, ndc, _, size, *_ in d.crosswalk()
        ]
        records += [
            ("billing_limit", code, None, None, number(cell), None)
            for code, cell in d.records["limit"]
        ]
        records += [
            ("billing_status", code, None, None, None, cell)
            for code, cell in d.records["status"]
        ]
        rows_by_key = defaultdict(list)
        for record in filter(lambda record: record[1], records):
            rows_by_key[d.date, record[:3]].append((d.id, *record))
        latest |= rows_by_key

    output = str(tmp_path / "tables")
    subset_path = str(tmp_path / "some")
    spark.read.parquet(f"{folder}/price_delivery.parquet").filter(
        "delivery_id % 2 = 0"
    ).write.parquet(subset_path)
    stop_after_commit(1)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        jobs.load_price_deliveries(
            spark, {"price_delivery": subset_path, "*": folder}, output
        )
    loaded_df = jobs.load_price_deliveries(spark, folder, output)
    added_df = loaded_df.dropna(subset="delivery_id")
    columns = [
        "delivery_id",
        "target",
        "hcpcs_code",
        "ndc2",
        "pkg_size",
        "payment_limit",
        "si",
    ]
    assert_same_rows(
        added_df.select(columns), [row for rows in latest.values() for row in rows]
    )

    source_tables = [
        read_rows(folder, f"billing_{name}")
        for name in ("limit", "crosswalk", "status")
    ]
    row_ids = [
        row.limit_row for row in added_df.filter("target = 'billing_limit'").collect()
    ]
    assert len(set(row_ids)) == len(row_ids) and min(row_ids) > max(
        row["limit_row"] for row in source_tables[0]
    )
    assert loaded_df.filter("delivery_id IS NULL").count() == sum(
        map(len, source_tables)
    )
    assert len(read_csv_parts(tmp_path / "tables/refused")) == sum(
        d.is_refused for d in deliveries
    )
    assert (
        jobs.merge_pricing(spark, output).count()
        > jobs.merge_pricing(spark, folder).count()
    )


def test_merges_report_files_and_warns_about_malformed_codes(
    spark, report_files, tmp_path, caplog
):
    jobs.merge_pricing_reports(
        spark, *report_files, datetime.date(2026, 4, 1), str(tmp_path / "prices")
    )
    output_rows = read_csv_parts(tmp_path / "prices")
    assert sorted(
        (row["hcpcs_code"], row["ndc"], row["asp"], row["status_indicator"])
        for row in output_rows
    ) == [
        ("J1", "11111-0001-01", "10.0", "K"),
        ("J2", "1111-0001-02", "0.943", ""),
        ("J2", "1111-0001-02", "1.887", ""),
        ("J5", "", "", "G"),
        ("Q3", "GRAFT-7", "100.0", ""),
        ("Q3", "GRAFT-7", "100.0", "N "),
    ]
    assert {row["effective_start_date"] for row in output_rows} == {"2026-04-01"}
    assert [
        record.args for record in caplog.records if record.levelname == "WARNING"
    ] == [(3, ["1111-0001-02"])]


def test_rejects_wrong_year_or_missing_files(spark, report_files, tmp_path):
    with pytest.raises(InputError, match="crosswalk: bad_header"):
        jobs.merge_pricing_reports(
            spark, *report_files, datetime.date(2027, 1, 1), str(tmp_path / "prices")
        )
    with pytest.raises(InputError, match="nowhere.csv"):
        jobs.merge_pricing_reports(
            spark,
            *report_files[:2],
            str(tmp_path / "nowhere.csv"),
            datetime.date(2026, 1, 1),
        )
    assert not (tmp_path / "prices").exists()


def test_markup_is_configurable(spark, odd):
    prices_df = jobs.merge_pricing(spark, odd, markup=1.0).filter(
        "payment_limit = 10.6"
    )
    assert {row.asp for row in prices_df.collect()} == {5.3}


def test_report_reader_avoids_single_partition_and_binary_file_scans(
    spark, report_files, capsys
):
    for report_df in read_report_files(spark, report_files, datetime.date(2026, 4, 1)):
        report_df.explain()
    assert not re.search("SinglePartition|binaryFile", capsys.readouterr().out)


@pytest.mark.parametrize("last_commit", [1, 2])
def test_upserts_out_of_order_limits_once_after_restart(
    spark, odd, tmp_path, stop_after_commit, last_commit
):
    output = str(tmp_path / "stored")
    jobs.upsert_payment_limits(
        spark,
        write_tables(tmp_path / "some", billing_limit=odd_tables.LIMITS[::-2]),
        output,
    )
    stop_after_commit(last_commit)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        jobs.upsert_payment_limits(spark, odd, output, n_batches=2)
    assert_matches_sql(
        jobs.upsert_payment_limits(spark, odd, output),
        build_statement("upsert_payment_limits"),
        odd,
    )
    assert_same_rows(
        StoredTable(spark, f"{output}/quarantine", LIMITS.ddl)
        .read()
        .select("limit_row"),
        [(13,)],
    )


def test_price_quantile_rank_error_is_within_half_a_percent(spark, folder):
    groups = defaultdict(list)
    with connect_duckdb(folder) as conn:
        for *_, asp, status, date in conn.sql(
            f"FROM ({build_statement('merge_pricing')}) WHERE isfinite(asp)"
        ).fetchall():
            groups[date, status].append(asp)
    estimates = jobs.approx_price_quantiles(spark, folder).collect()
    assert_same_rows(
        [row[:3] for row in estimates],
        [(*key, len(values)) for key, values in groups.items()],
    )
    for date, status, n_rows, *quantiles in estimates:
        values = groups[date, status]
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in values
            assert (
                sum(value < quantile for value in values)
                <= (probability + 0.005) * n_rows
            )
            assert (
                sum(value <= quantile for value in values)
                >= (probability - 0.005) * n_rows
            )
