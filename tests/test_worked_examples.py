"""Tests against hand-computed results, to catch bugs shared by a job and its reference SQL."""

import logging
import math
import statistics
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from dosekin.cli import JOBS
from tests.expected import assert_same_rows, short_code
from tests.tables import make_directory_tables, make_product, write_tables

JAN = date(2025, 1, 1)
APR = date(2025, 4, 1)
JUL = date(2025, 7, 1)
P1, P2, P3, P4, P5, P6, P7, P8, P9 = (f"22222-0001-0{i}" for i in range(1, 10))
INVALID_NDC = "222-1"

# Package NDC -> (supplier, code in each of the three releases). "-" means absent and "?" means a null code.
CODES = {
    P1: ("Acme", "aaa"),
    P2: ("Best", "aab"),
    P3: ("Acme", "cdb"),
    P4: (None, "a-a"),
    P5: ("Best", "aa-"),
    P6: ("Solo", "e??"),
    P7: ("Acme", "--b"),
    P8: ("Acme", "-b-"),
    P9: ("Best", "-ag"),
    INVALID_NDC: ("Solo", "--F"),
}
MARKET_TABLES = {
    "catalog_release": [
        (
            ndc,
            day,
            None if code == "?" else code,
            supplier,
            {(P1, JUL): "Y", (INVALID_NDC, JUL): ""}.get((ndc, day), "X"),
        )
        for ndc, (supplier, codes) in [*CODES.items(), (P7, CODES[P7])]
        for day, code in zip((JAN, APR, JUL), codes)
        if code != "-"
    ],
    "drug_package": [
        (1, None, P2, None, "2020-01-01", "2020-06-30"),
        (2, None, "22222-001-03", None, "2020-07-01", "2020-12-31"),
        (3, None, P7, None, "2021-01-01", "2021-01-01", "Y"),
        (4, None, P7, None, "2021-01-02", None),
        (5, None, P1, None, "2022-01-02", "2021-01-01"),
        (6, None, P4, None, "2022-01-01", "2022-01-01"),
        (7, None, P9, None, "2025-01-01", "2025-07-01"),
    ],
    "billing_crosswalk": [
        (code, quarter, None, ndc, None, *sizes)
        for code, quarter, ndc, *sizes in [
            ("J1", APR, P1, 10, 1, 5),
            ("J1", APR, P2, 10, 1, 10),
            ("J1", APR, P5, 0, 1, 10),
            (" J1", JUL, P1, 10, 1, 5),
            ("J1", JUL, P2, 10, 1, 10),
            ("J2", JUL, P2, 10, 1, 15),
            ("J2", JUL, P3, 5, 2, 5),
            ("J3", JUL, P9, 1, 1, 1),
            ("J9", JUL, INVALID_NDC, 1, 1, 1),
        ]
    ],
    "billing_limit": [
        (1, "J1", JAN, 2.0),
        (2, "J1", APR, 2.0),
        (3, "J1", JUL, 4.0, "2025-07-09"),
        (4, "J1", JUL, 3.0, "2025-07-01"),
        (5, "J2", JAN, 1.0),
        (6, "J2", JUL, 2.0),
        (7, "J3 ", JUL, 5.0),
        (8, "J4", APR, 4.0),
        (9, "J4", JUL, 2.0),
    ],
    "billing_status": [("J2", JUL, "K")],
}
MARKET_RESULTS = {
    "find_alternatives": [
        (P1, "a", 0, 0, []),
        (P4, "a", 1, 1, [P1]),
        (P2, "b", 2, 1, [P3]),
        (P3, "b", 1, 1, [P2]),
        (P7, "b", 1, 1, [P2]),
        (P9, "g", 0, 0, []),
        (INVALID_NDC, "F", 0, 0, []),
    ],
    "class_suppliers": [
        ("a", 2, 1, "Acme", 1.0),
        ("b", 3, 2, "Acme", 5 / 9),
        ("g", 1, 1, "Best", 1.0),
        ("F", 1, 1, "Solo", 1.0),
    ],
    "supplier_exit_impact": [
        ("Acme", 3, 2, 1, 1, 1),
        ("Best", 2, 2, 1, 1, 1),
        ("Solo", 1, 1, 1, 1, 0),
    ],
    "deprecated_replacements": [
        (P5, APR, "a", 2, P1, False),
        (P6, JAN, "e", 0, None, False),
        (P8, APR, "b", 3, P3, True),
    ],
    "class_market_periods": [
        ("a", date(2022, 1, 1), date(2022, 1, 1), 1),
        ("b", date(2020, 1, 1), date(2020, 12, 31), 2),
        ("b", date(2021, 1, 2), None, 1),
        ("g", JAN, JUL, 1),
    ],
    "class_shortage_risk": [("b", 1, 1, 1, 1, None, 2), ("g", 1, 1, 0, 0, JUL, 1)],
    "check_releases": [
        (JAN, 6, 6, 3, 0, 0, 0, 0),
        (APR, 7, 7, 3, 0, 1, 0, 0),
        (JUL, 9, 8, 4, 1, 1, 1, 1),
    ],
    "release_churn": [(APR, JAN, 2, 2, 1, 3, 0, 0.75), (JUL, APR, 3, 2, 3, 1, 1, 0.25)],
    "class_transitions": [
        (APR, "c", "d", "renamed", 1, 1.0),
        (JUL, "a", "b", "moved", 1, 1 / 3),
        (JUL, "a", "g", "split", 1, 1 / 3),
        (JUL, "d", "b", "merged", 1, 1.0),
    ],
    "code_history": [
        *[(P1, JAN, None, "a", 3), (P2, JAN, JUL, "a", 2), (P2, JUL, None, "b", 1)],
        *[(P3, JAN, APR, "c", 1), (P3, APR, JUL, "d", 1), (P3, JUL, None, "b", 1)],
        *[(P4, JAN, APR, "a", 1), (P4, JUL, None, "a", 1), (P5, JAN, JUL, "a", 2)],
        *[(P6, JAN, APR, "e", 1), (P7, JUL, None, "b", 1), (P8, APR, JUL, "b", 1)],
        *[
            (P9, APR, JUL, "a", 1),
            (P9, JUL, None, "g", 1),
            (INVALID_NDC, JUL, None, "F", 1),
        ],
    ],
    "sequential_codes": [
        *[("a", 1, JAN, True), ("c", 2, JAN, False), ("e", 3, JAN, False)],
        *[
            ("b", 4, APR, True),
            ("d", 5, APR, False),
            ("F", 6, JUL, True),
            ("g", 7, JUL, True),
        ],
    ],
    "code_lineage": [
        *((code, "a", 5, 8) for code in "abcdg"),
        ("e", "e", 1, 1),
        ("F", "F", 1, 1),
    ],
    "package_prices": [
        (APR, P1, "J1", 10.0, 1.0, 1),
        (APR, P2, "J1", 20.0, 2.0, 1),
        (JUL, P1, "J1", 20.0, 2.0, 1),
        (JUL, P2, "J2", 30.0, 3.0, 2),
        (JUL, P3, "J2", 10.0, 1.0, 1),
    ],
    "cheapest_alternative": [
        (P1, "a", 2.0, P1, 2.0, 1.0, 1),
        (P2, "b", 3.0, P3, 1.0, 1 / 3, 2),
        (P3, "b", 1.0, P3, 1.0, 1.0, 2),
    ],
    "class_prices_as_of": [
        (APR, "a", APR, 2, 1.0, 1.5, 2.0),
        (JUL, "a", JUL, 1, 2.0, 2.0, 2.0),
        (JUL, "b", JUL, 2, 1.0, 2.0, 3.0),
    ],
    "infer_billing_codes": [(P4, "a", "J1", 1, 1, 1.0), (P7, "b", "J2", 2, 2, 1.0)],
    "crosswalk_changes": [
        (JUL, P2, "reassigned", ["J1"], ["J1", "J2"]),
        (JUL, P3, "added", [], ["J2"]),
        (JUL, P5, "removed", ["J1"], []),
        (JUL, P9, "added", [], ["J3"]),
        (JUL, INVALID_NDC, "added", [], ["J9"]),
    ],
    "price_changes": [
        ("J1", APR, JAN, 2.0, 2.0, 1.0, 1),
        ("J1", JUL, APR, 4.0, 2.0, 2.0, 1),
        ("J2", JUL, JAN, 2.0, 1.0, 2.0, 1),
        ("J4", JUL, APR, 2.0, 4.0, 0.5, 3),
    ],
    "price_periods": [
        *[("J1", JAN, date(2025, 6, 30), 2.0), ("J1", JUL, None, 4.0)],
        *[
            ("J2", JAN, date(2025, 3, 31), 1.0),
            ("J2", JUL, None, 2.0),
            ("J3 ", JUL, None, 5.0),
        ],
        *[("J4", APR, date(2025, 6, 30), 4.0), ("J4", JUL, None, 2.0)],
    ],
    "pricing_join_audit": [
        (APR, "J1", 3, 1, 0, 0, 3, "ok"),
        (JUL, "J1", 2, 2, 0, 0, 4, "multiplied"),
        (JUL, "J2", 2, 1, 1, 0, 2, "ok"),
        (JUL, "J3", 1, 0, 0, 1, 0, "padded_key"),
        (JUL, "J9", 1, 0, 0, 0, 0, "unpriced"),
    ],
}


def ndc(product: int, package: int = 0) -> str:
    return f"11111-{product:04d}-{package:02d}"


# Tests tie-breaking: the first listing has a two-way concept tie at the listing, brand and substance levels.
VOTE_TABLES = {
    **make_directory_tables(
        ({}, "1 mL in 1 VIAL", 1),
        ({"brand": "ZOLEX"}, "1 mL in 1 VIAL", 1),
        ({"brand": "Other"}, "1 mL in 1 VIAL", 1),
        ({"brand": "Third"}, "1 mL in 1 VIAL", 1),
        ({"brand": "Third"}, "2 mL in 1 VIAL", 1),
        ({"substance": "ZAP", "brand": "Zap", "schedule": "CII"}, "3 mL in 1 VIAL", 2),
        ({"substance": "ZAP", "brand": "Zip", "schedule": "CIII"}, "3 mL in 1 VIAL", 1),
        ({"substance": "TRACE", "strength": ".001"}, "1 mL in 1 VIAL", 1),
    ),
    "ndc_map": [
        *[(ndc(0), 130), (ndc(0), 120), (ndc(1), 119), (ndc(3), 500), (ndc(4), 500)],
        *[(ndc(5), 210), (ndc(5, 1), 210), (ndc(6), 209)],
    ],
    "catalog_release": [
        (ndc(product), JAN, code) for product, code in zip([0, 1, 2, 5, 6], "xxxyy")
    ],
}
VOTE_RESULTS = {
    "resolve_concepts": [
        (ndc(0), 120, 119, 119, 120, 12),
        (ndc(1), 119, 119, 119, 119, 11),
        (ndc(2), None, None, 119, 119, 11),
        (ndc(3), 500, 500, 119, 500, 50),
        (ndc(4), 500, 500, 500, 500, 50),
        (ndc(5), 210, 210, 210, 210, 21),
        (ndc(5, 1), 210, 210, 210, 210, 21),
        (ndc(6), 209, 209, 210, 210, 21),
        (ndc(7), None, None, None, None, None),
    ],
    "class_conflicts": [
        ("21INJECTABLE15.0", 3, 1, 1, 2, False),
        ("TRACEINJECTABLE0.0", 1, 1, 1, 0, True),
    ],
    "concept_code_spread": [(500, 2, 2, 2, 1, "50INJECTABLE10.0", 0.5)],
    "concept_match_rate": [("INJECTABLE", 9, 4, 2, 1, 0.25, 0.5)],
    "class_agreement": [("INJECTABLE", 5, 2, 4, 2, 0.5, 1.0)],
    "review_sample": [
        (sampled_ndc, partner_ndc, key, "INJECTABLE", 1.0)
        for key, ndcs in {
            "11INJECTABLE5.0": [ndc(1), ndc(2)],
            "21INJECTABLE15.0": [ndc(5), ndc(5, 1), ndc(6)],
        }.items()
        for sampled_ndc, partner_ndc in zip(ndcs, ndcs[1:] + ndcs[:1])
    ],
}

RULE_TABLES = {
    **make_directory_tables(
        ({"strength": "100"}, "1 mL in 1 VIAL", 1),
        ({"strength": "104"}, "1 mL in 1 VIAL", 2),
        ({"strength": "108", "brand": "Solo"}, "1 mL in 1 VIAL", 2),
        ({"strength": "111", "brand": "SOLO"}, "1 mL in 1 VIAL", 3),
    ),
    "substance_rule": [
        (1, "strength", "ZOLAMINE", 111, None, 120),
        (2, "strength", "ZOLAMINE", 111, None, 110),
        (3, "brand", "solo"),
        (4, "fill", "ZOLAMINE", 7, None, 8),
    ],
}
RULE_RESULTS = {
    "rule_usage": [
        (1, "strength", 3, 1),
        (2, "strength", 0, 0),
        (3, "brand", 5, 2),
        (4, "fill", 0, 0),
    ],
    "override_candidates": [
        ("ZOLAMINE", "INJECTABLE", "mg/", 100.0, 104.0, 1, 2, 104.0),
        ("ZOLAMINE", "INJECTABLE", "mg/", 104.0, 108.0, 2, 2, 104.0),
    ],
}

PATCHES = "25 PATCH in 1 BOX / 72 h in 1 PATCH"
POWDER = "500 mg in 1 VIAL"
BAGS = "2 BAG in 1 CASE / 1 L in 1 BAG"
SIZE_TABLES = {
    **make_directory_tables(
        ({}, PATCHES, 3), ({}, POWDER, 4), ({}, BAGS, 2), ({}, "a box", 1)
    ),
    "billing_crosswalk": [
        ("J1", JUL, None, package_ndc, None, size, quantity)
        for package_ndc, size, quantity in [
            *[(ndc(0), 72, 25), (ndc(0, 1), 1, 25), (ndc(0, 2), 72, 30)],
            *[
                (ndc(1), 500, 1),
                (ndc(1, 1), 0.5, 1),
                (ndc(1, 2), 1, 1),
                (ndc(1, 3), 400, 1),
            ],
            *[("11111-002-00", 1000, 2), ("11111000201", 500, 2), (ndc(3), 9, 9)],
        ]
    ],
}
SIZE_RESULTS = {
    "package_size_conflicts": [
        (ndc(0, 2), "J1", 2160.0, 1800.0, PATCHES),
        (ndc(1, 3), "J1", 400.0, 500.0, POWDER),
        (ndc(2, 1), "J1", 1000.0, 2000.0, BAGS),
    ]
}

# Concept 10 contains only the labeled ingredient; concept 20 also contains a second ingredient.
LINK_TABLES = {
    "drug_product": [make_product(1, "1", substance="ZOLAMINE SODIUM; KETRAL")],
    "drug_package": [
        (1, "1", "1234-5678-91", "1 mL in 1 VIAL"),
        (2, "1", "12345-678-91", "1 mL in 1 VIAL"),
    ],
    "ndc_map": [
        ("01234567891", 10),
        ("01234567891", 20),
        ("12345067891", 20),
        *[("1234567891", 10)] * 2,
        ("123", 10),
    ],
    "concept_name": [
        (1, 1, "RXNORM", "IN", "zolamine"),
        (2, 2, "RXNORM", "IN", "Ketral Oxide"),
    ],
    "concept_relation": [
        (n, *edge, "ingredient_of", "RXNORM")
        for n, edge in enumerate([(10, 1), (20, 1), (20, 2)])
    ],
    "billing_crosswalk": [
        ("J1", JUL, None, " 12345 678 91"),
        ("Q1", JUL, None, "GRAFT"),
    ],
    "catalog_release": [
        ("01234-5678-91", JUL, "a", "Acme"),
        ("12345-0678-91", JUL, "a", "Best"),
    ],
}
LINK_RESULTS = {
    "recover_ndcs": [
        ("terminology", "1234567891", 2, ["01234-5678-91", "12345-0678-91"], None),
        ("terminology", "123", 1, [], None),
        ("crosswalk", "12345 678 91", 1, ["12345-0678-91"], "12345-0678-91"),
    ],
    "wrong_ingredient_links": [
        ("01234-5678-91", 20, "ZOLAMINE SODIUM; KETRAL", True, ["Ketral Oxide"], 10),
        ("12345-0678-91", 20, "ZOLAMINE SODIUM; KETRAL", True, ["Ketral Oxide"], None),
    ],
    "ingredient_exposure": [(1, "zolamine", 2, 1, 2), (2, "Ketral Oxide", 2, 1, 2)],
}

EXAMPLES = [
    (MARKET_TABLES, MARKET_RESULTS),
    (VOTE_TABLES, VOTE_RESULTS),
    (RULE_TABLES, RULE_RESULTS),
    (SIZE_TABLES, SIZE_RESULTS),
    (LINK_TABLES, LINK_RESULTS),
]
EXPECTED = {name: rows for _, expected in EXAMPLES for name, rows in expected.items()}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all example jobs concurrently, since jobs this small are latency-bound."""
    futures = {}
    with ThreadPoolExecutor(max_workers=6) as pool:
        for tables, expected in EXAMPLES:
            folder = write_tables(tmp_path_factory.mktemp("example"), **tables)
            for name in expected:
                futures[name] = pool.submit(
                    lambda job, source: job(spark, source).collect(), JOBS[name], folder
                )
        yield futures


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_computed_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])


def test_colliding_equivalence_keys_are_written_to_output(spark, tmp_path):
    substances = ["Z3899", "Z57065", "ZOLAMINE"]
    source = write_tables(
        tmp_path,
        **make_directory_tables(
            *(({"substance": name}, "1 mL in 1 VIAL", 2) for name in substances)
        ),
    )
    assert max(
        JOBS["code_collisions"](spark, source, str(tmp_path / "keys")).collect()
    ) == (7, 3, 2, 1, 4)
    colliding_keys = [f"{name}INJECTABLE5.0" for name in substances[:2]]
    collisions_df = spark.read.parquet(str(tmp_path / "keys")).select(
        "equivalence_key", "equivalence_code"
    )
    assert_same_rows(
        collisions_df, [(key, short_code(colliding_keys[0])) for key in colliding_keys]
    )


def test_rejects_are_quarantined_with_their_source_columns(spark, tmp_path):
    tables = make_directory_tables(
        ({}, "1 mL in 1 VIAL", 1),
        ({}, None, 1),
        ({"strength": "trace"}, "1 mL in 1 VIAL", 1),
    )
    tables["drug_package"] += [
        (3, "11111-0000", "11111-000-00", "a"),
        (4, "9", ndc(9), "b"),
        (5, "9", "1", "c"),
    ]
    JOBS["directory_rejects"](
        spark, write_tables(tmp_path, **tables), str(tmp_path / "quarantine")
    )
    columns = [
        "package_row",
        "productndc",
        "ndcpackagecode",
        "packagedescription",
        "reason",
    ]
    reasons = ["no_packaging", "bad_strength", "duplicate", "no_product", "bad_ndc"]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).select(columns)
    assert_same_rows(
        quarantine_df,
        [(*row, reason) for row, reason in zip(tables["drug_package"][1:], reasons)],
    )


def test_models_log_holdout_metrics(spark, generated, caplog):
    caplog.set_level(logging.INFO, "dosekin")
    form_predictions = [
        row for row in JOBS["learn_dose_forms"](spark, generated).collect() if row.label
    ]
    n_correct = sum(row.predicted_form == row.label for row in form_predictions)
    assert caplog.records[-1].args[1:3] == (n_correct, len(form_predictions))

    forecasts = [
        row
        for row in JOBS["forecast_payment_limits"](spark, generated).collect()
        if row.actual_limit
    ]
    for prediction_col, logged_error in zip(
        ("predicted_limit", "last_limit"), caplog.records[-1].args, strict=True
    ):
        errors = [
            abs(math.log(row[prediction_col] / row.actual_limit)) for row in forecasts
        ]
        assert logged_error == pytest.approx(statistics.median_low(errors))
