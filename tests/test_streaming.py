"""Tests that streaming results are independent of arrival order, batching and restarts."""

from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dosekin.cli import JOBS
from dosekin.errors import InputError
from dosekin.plans.statements import build_statement
from dosekin.sources.store import StoredTable
from dosekin.streaming.listings import stream_directory_upsert, stream_listing_counts
from dosekin.streaming.prices import stream_price_deliveries
from tests.expected import assert_matches_sql, assert_same_rows
from tests.odd_tables import EDGE_CASE_TABLES
from tests.tables import TABLES, make_arrow_table, make_df


def write_landing_files(
    folder: Path, table_names: list[str], part: int, suffix: str = "parquet"
) -> dict[str, Path]:
    """Write one of three interleaved slices of each table to its landing folder."""
    write = pyarrow.csv.write_csv if suffix == "csv" else pq.write_table
    for name in table_names:
        (folder / name).mkdir(exist_ok=True)
        write(
            make_arrow_table(TABLES[name].ddl, EDGE_CASE_TABLES[name][part::3]),
            folder / name / f"{part}.{suffix}",
        )
    return {name: folder / name for name in table_names}


@pytest.mark.parametrize(
    ("name", "streamed", "last_commit"),
    [
        ("stream_directory_upsert", ["drug_package"], 3),
        ("stream_listing_counts", ["drug_package"], 3),
        ("stream_recode_alerts", ["catalog_release"], 2),
        ("stream_price_join", ["billing_crosswalk", "billing_limit"], 5),
    ],
)
@pytest.mark.parametrize("suffix", ["parquet", "csv"])
def test_stream_recovers_from_mid_batch_failure_and_ingests_new_files(
    spark, odd, tmp_path, stop_after_commit, name, streamed, last_commit, suffix
):
    write_landing_files(tmp_path, streamed, 2, suffix)
    source = {**write_landing_files(tmp_path, streamed, 0, suffix), "*": odd}
    output = str(tmp_path / "output")
    stop_after_commit(last_commit)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        JOBS[name](spark, source, output)

    write_landing_files(tmp_path, streamed, 1, suffix)
    assert_matches_sql(JOBS[name](spark, source, output), build_statement(name), odd)


def test_deliveries_are_processed_exactly_once_across_restart(
    spark, odd, tmp_path, stop_after_commit
):
    single_batch_rows = stream_price_deliveries(spark, odd, n_batches=1).collect()
    stop_after_commit(3)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        stream_price_deliveries(spark, odd, str(tmp_path))
    assert_same_rows(
        stream_price_deliveries(spark, odd, str(tmp_path)), single_batch_rows
    )
    assert_same_rows(
        StoredTable(spark, str(tmp_path / "quarantine"), "delivery_id bigint").read(),
        [(4,), (5,), (6,)],
    )


@pytest.mark.together
def test_rows_with_invalid_ndc_or_missing_product_are_quarantined_once(
    spark, odd, tmp_path
):
    for _ in range(2):
        stream_directory_upsert(spark, odd, str(tmp_path), n_batches=2)
    quarantine = StoredTable(
        spark, str(tmp_path / "quarantine"), "package_row bigint, reason string"
    )
    assert quarantine.batches == ["0", "1"]
    assert_same_rows(
        quarantine.read(),
        [(15, "no_product"), (17, "no_product"), (18, "bad_ndc"), (19, "bad_ndc")],
    )


@pytest.mark.together
def test_stream_starts_with_empty_landing_folder(spark, odd, tmp_path):
    (tmp_path / "drug_package").mkdir()
    source = {"drug_package": tmp_path / "drug_package", "*": odd}
    output = str(tmp_path / "output")
    assert stream_directory_upsert(spark, source, output).isEmpty()
    for part in range(3):
        write_landing_files(tmp_path, ["drug_package"], part)
    listings_df = stream_directory_upsert(spark, source, output, n_batches=1)
    assert_matches_sql(listings_df, build_statement("stream_directory_upsert"), odd)


@pytest.mark.parametrize("kind", ["table", "file", "folder"])
def test_stream_ingests_new_rows_and_rejects_changes_to_existing_rows(
    spark, odd, tmp_path, kind
):
    ddl = TABLES["drug_package"].ddl
    rows = EDGE_CASE_TABLES["drug_package"]
    output = str(tmp_path / "output")
    file = tmp_path / "landing" / "rows.parquet"
    file.parent.mkdir()
    source = {
        "drug_package": {
            "table": "table:arriving",
            "file": file,
            "folder": file.parent,
        }[kind]
    }

    def overwrite_and_run(source_rows: list[tuple]):
        make_df(spark, ddl, source_rows).createOrReplaceTempView("arriving")
        pq.write_table(make_arrow_table(ddl, source_rows), file)
        return stream_listing_counts(spark, source, output, n_batches=1)

    overwrite_and_run(rows[::2])
    assert_matches_sql(
        overwrite_and_run(rows), build_statement("stream_listing_counts"), odd
    )
    with pytest.raises(InputError, match="changed"):
        overwrite_and_run(rows[1:])


@pytest.mark.together
def test_stream_ingests_deliveries_appended_to_orc_folder(spark, odd, tmp_path):
    source = {"price_delivery": tmp_path / "landing"}
    output = str(tmp_path / "output")
    for part in range(2):
        deliveries_df = make_df(
            spark,
            TABLES["price_delivery"].ddl,
            EDGE_CASE_TABLES["price_delivery"][part::2],
        )
        deliveries_df.write.orc(str(tmp_path / "landing"), mode="append")
        prices_df = stream_price_deliveries(spark, source, output, n_batches=1)
    assert_same_rows(
        prices_df, stream_price_deliveries(spark, odd, n_batches=1).collect()
    )


@pytest.mark.together
@pytest.mark.parametrize(
    ("name", "streamed"),
    [
        ("stream_directory_upsert", ["drug_package"]),
        ("stream_listing_counts", ["drug_package"]),
        ("stream_recode_alerts", ["catalog_release"]),
        ("stream_price_deliveries", ["price_delivery"]),
        ("stream_price_join", ["billing_crosswalk", "billing_limit"]),
    ],
)
def test_stream_ingests_only_new_rows_from_overwritten_table(
    spark, odd, tmp_path, name, streamed
):
    source = {**{table: tmp_path / table for table in streamed}, "*": odd}
    output = str(tmp_path / "output")

    def overwrite_and_run(row_slice: slice):
        for table in streamed:
            df = make_df(spark, TABLES[table].ddl, EDGE_CASE_TABLES[table][row_slice])
            df.coalesce(2).write.parquet(str(source[table]), mode="overwrite")
        return JOBS[name](spark, source, output, n_batches=1)

    overwrite_and_run(slice(None, None, 2))
    assert_same_rows(
        overwrite_and_run(slice(None)), JOBS[name](spark, odd, n_batches=1).collect()
    )
    with pytest.raises(
        InputError, match=f"1 rows of {source[streamed[0]]} have changed or gone"
    ):
        overwrite_and_run(slice(1, None))


class PackageStreamHarness:
    """Run the listing count stream over package files specified as strings with one digit per row."""

    def __init__(self, spark, root: Path, suffix: str):
        self._spark = spark
        self._root = root
        self._suffix = suffix
        (root / "new files").mkdir()

    def count_after(self, file_changes: dict[str, str | None], prefix: str = "") -> int:
        """Write the files (None deletes a file), run the stream and return its cumulative row count."""
        for name, digits in file_changes.items():
            file = self._root / "new files" / f"{name}.{self._suffix}"
            ddl = "ndcpackagecode string, listed_at timestamp_ntz, productndc string, packagedescription string"
            table = make_arrow_table(
                ddl,
                [
                    (f"11111-0001-0{digit}", "2025-01-01 00:00:00")
                    for digit in digits or ""
                ],
            )
            if digits is None:
                file.unlink()
            elif self._suffix == "csv":
                pyarrow.csv.write_csv(table, file)
            else:
                pq.write_table(
                    table.append_column("package_row", [list(map(int, digits))]), file
                )
        source = {"drug_package": f"{prefix}{self._root}/new files"}
        return (
            stream_listing_counts(
                self._spark, source, str(self._root / "output"), n_batches=1
            )
            .first()
            .n_rows
        )


@pytest.mark.together
@pytest.mark.parametrize("suffix", ["parquet", "csv"])
def test_stream_distinguishes_file_compaction_from_cleanup(spark, tmp_path, suffix):
    harness = PackageStreamHarness(spark, tmp_path, suffix)
    assert harness.count_after({"a": "112", "b": "3"}) == 4
    assert harness.count_after({"a": None, "b": None, "compacted": "431211"}) == 6
    assert harness.count_after({"compacted": None, "c": "56"}) == 8
    with pytest.raises(InputError, match="give it as landing:"):
        harness.count_after({"c": None, "d": "67"})
    assert harness.count_after({}, prefix="landing:") == 10


def test_uncommitted_ingestion_is_discarded_on_restart(spark, tmp_path, monkeypatch):
    def fail_merge(*_) -> None:
        raise RuntimeError("stopped for the test")

    harness = PackageStreamHarness(spark, tmp_path, "parquet")
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped for the test"
    ):
        patch.setattr(StoredTable, "merge", fail_merge)
        harness.count_after({"a": "12"})
    assert harness.count_after({"a": None, "b": "123"}) == 3


@pytest.mark.together
def test_landing_prefix_streams_in_place_and_allows_duplicate_rows(spark, tmp_path):
    harness = PackageStreamHarness(spark, tmp_path, "parquet")
    assert harness.count_after({"part-1": "12"}, prefix="landing:") == 2
    assert harness.count_after({"part-1": None, "part-2": "12"}, prefix="landing:") == 4
    assert not (tmp_path / "output" / "_backlog").exists()
    with pytest.raises(InputError, match="part-2.parquet has changed"):
        harness.count_after({"part-2": "123"}, prefix="landing:")


@pytest.mark.together
def test_stream_rejects_table_overwritten_with_disjoint_rows(spark, tmp_path):
    harness = PackageStreamHarness(spark, tmp_path, "parquet")
    harness.count_after({"part-1": "12"})
    with pytest.raises(InputError, match="2 rows of .* have changed or gone"):
        harness.count_after({"part-1": None, "part-2": "34"})
