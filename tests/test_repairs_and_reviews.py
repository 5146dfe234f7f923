"""Tests for concept map repairs and match accuracy estimates against hand-computed results."""

import logging

import pytest

from dosekin.plans.catalog.jobs import build_catalog
from dosekin.plans.review.jobs import match_accuracy
from dosekin.plans.statements import build_statement
from dosekin.plans.terminology.jobs import apply_link_repairs
from tests.expected import assert_matches_sql, assert_same_rows, short_code
from tests.tables import make_directory_tables, write_tables


def test_link_repairs_recode_peer_packages_and_are_idempotent(spark, tmp_path, caplog):
    stale = "11111-0000-00"
    peer = "11111-0000-01"
    mislinked = "11111-0001-00"
    vial = "10 mL in 1 VIAL"
    unchanged_links = [(None, None), ("99999-0000-00", 200), ("99999-0000-00", 200)]
    source = write_tables(
        tmp_path / "in",
        **make_directory_tables(
            ({}, vial, 2), ({"substance": "KETRAL", "brand": "Ketra"}, vial, 1)
        ),
        ndc_map=[
            ("11111.000.00", 100),
            (stale, 100),
            ("11111000100", 100),
            *unchanged_links,
        ],
        concept_name=[(1, 9, "RXNORM", "IN", "zolamine")],
        concept_relation=[
            (1, 100, 200, "reformulation_of", "RXNORM"),
            (2, 200, 9, "ingredient_of", "RXNORM"),
        ],
    )
    old, new, fallback = (
        short_code(f"{drug}INJECTABLE50.0") for drug in ("10", "20", "KETRAL")
    )
    with caplog.at_level(logging.INFO, "dosekin"):
        affected_df = apply_link_repairs(spark, source, str(tmp_path / "out"))
    assert_same_rows(
        affected_df,
        [
            (stale, [100], [200], old, new, True),
            (peer, [], [], old, new, True),
            (mislinked, [100], [], old, fallback, True),
        ],
    )
    assert "recodes 3 packages" in caplog.text
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/changes")),
        [
            ("11111.000.00", 100, stale, 200, ["recovered_ndc", "replaced_concept"]),
            (stale, 100, stale, 200, ["replaced_concept"]),
            ("11111000100", 100, "11111000100", 200, ["replaced_concept", "removed"]),
        ],
    )
    repaired_source = {"*": source, "ndc_map": str(tmp_path / "out/ndc_map")}
    assert_matches_sql(
        spark.read.parquet(repaired_source["ndc_map"]),
        build_statement("repaired_links"),
        source,
    )
    codes_df = build_catalog(spark, repaired_source).select("ndc", "equivalence_code")
    assert_same_rows(codes_df, [(stale, new), (peer, new), (mislinked, fallback)])
    assert apply_link_repairs(spark, repaired_source, str(tmp_path / "again")).isEmpty()
    assert spark.read.parquet(str(tmp_path / "again/changes")).isEmpty()


def test_accuracy_uses_latest_verdicts_weighted_by_route(spark, tmp_path):
    sample = [("a", "b", "ORAL", 3.0), ("c", "d", "ORAL", 3.0), ("e", "f", "ORAL", 3.0)]
    sample += [("g", "h", None, 1.0), ("i", "j", "OTIC", 50.0)]
    verdicts = [
        ("a", "b", "2026-01-01", False),
        ("b", "a", "2026-02-01", True),
        ("a", "b", "2026-03-01", None),
    ]
    verdicts += [
        ("c", "d", "2026-01-01", True),
        ("d", "c", "2026-01-01", False),
        ("g", "h", None, False),
    ]
    source = write_tables(
        tmp_path,
        sampled_pairs=sample,
        verdicts=[*verdicts, ("i", "a", "2026-01-01", True)],
    )
    estimates = match_accuracy(
        spark, f"{source}/sampled_pairs.parquet", f"{source}/verdicts.parquet"
    ).collect()
    assert {row[:2]: row[2:] for row in estimates} == {
        ("route", "ORAL"): (3, 2, 1, 0.5, pytest.approx(0.09453, abs=1e-5)),
        ("route", None): (1, 1, 0, 0.0, 0.0),
        ("route", "OTIC"): (1, 0, 0, None, None),
        ("all", None): (5, 3, 1, 0.45, pytest.approx(0.08952, abs=1e-5)),
    }


def test_accuracy_is_null_for_empty_sample(spark, empty):
    accuracy_df = match_accuracy(
        spark, f"{empty}/sampled_pairs.parquet", f"{empty}/verdicts.parquet"
    )
    assert_same_rows(accuracy_df, [("all", None, 0, 0, 0, None, None)])
