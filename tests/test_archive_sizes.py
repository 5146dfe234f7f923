"""Tests for partition sizing in the archive jobs. All catalogs are synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from dosekin.operators import keyed
from dosekin.plans.releases.jobs import (
    ArchivedCatalog,
    add_releases,
    diff_archive,
    diff_catalogs,
)
from tests.expected import assert_same_rows

HEADER = "ndc,equivalence_code,supplier,description,strength,measure"
CODES = [f"11111-{number:04d}-01" for number in range(4000)]
ROWS_PER_TASK = 200


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, configure):
    monkeypatch.setattr(keyed, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    configure({"spark.sql.shuffle.partitions": "2"})


def write_archive(folder: Path, *releases: list[str]) -> list[ArchivedCatalog]:
    """Write one CSV file per monthly release and return the archive entries."""
    archive = []
    for month, records in enumerate(releases, 1):
        (path := folder / f"{month}.csv").write_text("\n".join([HEADER, *records]))
        archive.append(ArchivedCatalog(str(path), date(2025, month, 1)))
    return archive


def max_rows_per_task(df: DataFrame) -> int:
    return max(pq.read_metadata(path).num_rows for path in df.inputFiles())


def test_change_log_partitions_scale_with_archive_size(spark, tmp_path):
    archive = write_archive(
        tmp_path, *([f"{ndc},{code},,,," for ndc in CODES] for code in "xy")
    )
    changes_df = diff_archive(spark, archive, str(tmp_path / "out"))
    assert_same_rows(
        changes_df.select("ndc", "old_value", "new_value"),
        [(ndc, "x", "y") for ndc in CODES],
    )
    assert max_rows_per_task(changes_df) <= ROWS_PER_TASK


def test_change_log_matches_pairwise_diffs_with_added_and_removed_packages(
    spark, tmp_path
):
    releases = [
        [
            f"{CODES[n]},{code},,text {month // 2},{month},mg"
            for n in range(16)
            if n >> month & 1
        ]
        for month, code in enumerate(("x", "y", "N/A", "y"))
    ]
    releases[1] += [
        f"{CODES[15]},z,,other,,",
        f"{CODES[15]},a,,other,,",
        "NULL,x,,,,",
    ] * ROWS_PER_TASK
    archive = write_archive(tmp_path, *releases, [])
    expected = [
        (new.release_date, *change)
        for old, new in zip(archive, archive[1:])
        for change in diff_catalogs(spark, old.location, new.location).collect()
    ]
    assert {change[2] for change in expected} == {
        "added",
        "deprecated",
        "recoded",
        "redescribed",
    }
    assert_same_rows(diff_archive(spark, archive), expected)


def test_add_releases_partitions_scale_with_release_size(spark, tmp_path):
    duplicates = [f"{CODES[0]},y,,,,", "N/A,z,,,,"] * 2 * ROWS_PER_TASK
    archive = write_archive(tmp_path, [f"{ndc},x,,,," for ndc in CODES] + duplicates)
    history_df = add_releases(spark, archive, str(tmp_path / "out"))
    assert_same_rows(
        history_df.select("ndc", "equivalence_code"),
        [(CODES[0], "y")] + [(ndc, "x") for ndc in CODES[1:]],
    )
    assert max_rows_per_task(history_df) <= 1.5 * ROWS_PER_TASK
