"""Tests for name-based suggestions and inference jobs, with predictions evaluated on held-out rows."""

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dosekin.operators import corrections, matching, predictions
from dosekin.operators.directory import conform_directory
from dosekin.operators.timeline import Calendar
from dosekin.plans.inference import jobs
from dosekin.plans.statements import build_statement
from dosekin.sources.schemas import LIMITS, NDC_MAP, PACKAGES, PRODUCTS, RELEASES, RULES
from dosekin.sources.tables import read_table, read_tables
from tests.expected import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.tables import make_directory_tables, make_df, write_tables


def most_common_labels(examples) -> dict:
    counts = defaultdict(Counter)
    for key, label in examples:
        counts[key][label] += 1
    return {
        key: min(labels, key=lambda label: (-labels[label], label))
        for key, labels in counts.items()
    }


def test_suggests_best_match_among_many_names_for_one_substance(spark, tmp_path):
    rng = random.Random(9)

    def make_random_form() -> str:
        form_words = rng.sample(
            ["oral", "tablet", "coated", "solution", "mg"], rng.randrange(4)
        )
        return " ".join(
            [*form_words, *map(str, rng.sample(range(150), rng.randrange(3)))]
        )

    tables = make_directory_tables(
        *(
            ({"form": make_random_form(), "route": None}, "1 VIAL in 1 BOX", 1)
            for _ in range(200)
        )
    )
    names = [
        (index, index, "RXNORM", "SCD", f"zolamine {make_random_form()}")
        for index in range(400)
    ]
    input_dir = write_tables(tmp_path, **tables, concept_name=names)
    assert_matches_sql(
        jobs.suggest_concepts(spark, input_dir),
        build_statement("suggest_concepts"),
        input_dir,
    )


@pytest.mark.parametrize("n_words, most_pairs", [((3, 4), 0.03), ((2, 4, 4, 10), 0.25)])
def test_candidate_pairs_keep_best_match_and_stay_bounded_with_common_tokens(
    spark, n_words, most_pairs
):
    rng = random.Random(3)
    token_lists = [
        ["z", *sorted(f"w{n}" for n in rng.sample(range(40), rng.choice(n_words)))]
        for _ in range(1200)
    ]
    products = spark.createDataFrame(
        [(["z"], tokens) for tokens in token_lists[:600]], matching.PROFILE_COLUMNS
    ).distinct()
    names = [
        (["z"], tokens, index, index, "")
        for index, tokens in enumerate(token_lists[600:])
    ]
    candidates = defaultdict(set)
    names = spark.createDataFrame(names, ["substance_words", *matching.NAME_COLUMNS])
    for row in matching.generate_candidate_pairs(products, names).collect():
        candidates[frozenset(row.product_words)].add(row.rxaui)
    for product_tokens in map(frozenset, token_lists[:600]):
        scores = [
            len(product_tokens.intersection(name)) / len(product_tokens.union(name))
            for name in token_lists[600:]
        ]
        assert scores.index(max(scores)) in candidates[product_tokens]
    assert sum(map(len, candidates.values())) < most_pairs * 600 * 600


def test_dose_form_predictions_beat_form_only_baseline(spark, generated):
    with connect_duckdb(generated) as conn:
        listings = conn.sql(
            f"""SELECT ndc, form, dose_form, dose_form IS NOT NULL AND product_row % 5 <> 0
                FROM ({build_statement("conform_directory")}) JOIN ({build_statement("resolve_concepts")}) USING (ndc)
                LEFT JOIN ({build_statement("concept_dose_forms")}) USING (rxcui)"""
        ).fetchall()
    baseline = most_common_labels(
        (form, label) for _, form, label, in_training in listings if in_training
    )
    test_rows = [
        (ndc, form, label)
        for ndc, form, label, in_training in listings
        if not in_training
    ]

    predicted = jobs.learn_dose_forms(spark, generated).collect()
    assert_same_rows(
        [row[:2] for row in predicted], [(ndc, label) for ndc, _, label in test_rows]
    )
    assert {row.predicted_form for row in predicted} <= {
        label for *_, label, in_training in listings if in_training
    }
    n_errors = sum(row.predicted_form != row.label for row in predicted if row.label)
    assert n_errors <= 0.7 * sum(
        baseline.get(form) != label for _, form, label in test_rows if label
    )


def test_dose_form_model_excludes_held_out_labels_and_handles_unseen_features(spark):
    listings = make_df(
        spark,
        "ndc string, product_row bigint, rxcui bigint, form string, route string, container string, unit string",
        [
            ("trained", 1, 1, "TABLET"),
            ("held out", 5, 2, "CREAM"),
            ("unlabelled", 2, None, "CREAM"),
            ("blank", 3),
        ],
    )
    labels = make_df(
        spark,
        "rxcui bigint, dose_form string",
        [(1, "Oral Tablet"), (2, "Topical Cream")],
    )
    assert_same_rows(
        predictions.learn_dose_forms(listings, labels),
        [
            ("held out", "Topical Cream", "Oral Tablet"),
            ("unlabelled", None, "Oral Tablet"),
            ("blank", None, "Oral Tablet"),
        ],
    )


def test_provisional_codes_beat_description_match_baseline(spark, generated):
    with connect_duckdb(generated) as conn:
        packages = conn.sql(f"""SELECT ndc, lower(description), equivalence_code,
                       NOT EXISTS (FROM catalog_release AS r WHERE r.ndc = l.ndc AND r.release_date < l.release_date)
                FROM ({build_statement("latest_catalog")}) AS l""").fetchall()
    train_rows = [
        (text, code) for _, text, code, is_new in packages if code and not is_new
    ]
    baseline = most_common_labels(train_rows)
    known_codes = {code for _, code in train_rows}
    test_rows = [
        (ndc, text, code)
        for ndc, text, code, is_new in packages
        if is_new and text and code in known_codes
    ]

    rows = jobs.learn_provisional_codes(spark, generated).collect()
    predicted = {row.ndc: row.predicted_code for row in rows}
    assert_same_rows(
        [row[:2] for row in rows],
        [(ndc, code) for ndc, _, code, is_new in packages if is_new],
    )
    assert set(predicted.values()) <= known_codes | {None}
    n_errors = sum(predicted[ndc] != code for ndc, _, code in test_rows)
    assert n_errors <= 0.5 * sum(
        baseline.get(text) != code for _, text, code in test_rows
    )


def test_reworded_package_gets_existing_code_without_label_leakage(spark):
    existing_packages = [
        ("1", "small", None, "ALPHA SODIUM AND BETA 5MG/ML INJ 2ML", "5", "mg/mL"),
        ("2", "large", None, "ALPHA SODIUM AND BETA 5MG/ML INJ 10ML", "5", "mg/mL"),
    ]
    rows = [
        (ndc, day, *rest)
        for ndc, *rest in existing_packages
        for day in ("2025-01-01", "2025-02-01")
    ]
    rows.append(
        (
            "3",
            "2025-02-01",
            "own",
            None,
            "Beta, Alpha .05G/10Ml Injection 10Ml",
            ".05",
            "g/10mL",
        )
    )
    rows.append(("4", "2025-02-01"))
    predicted = predictions.learn_provisional_codes(make_df(spark, RELEASES.ddl, rows))
    assert_same_rows(
        predicted, [("3", "own", "large", False), ("4", None, None, False)]
    )


def test_forecasts_beat_last_limit_baseline_without_target_leakage(spark, generated):
    forecasts = jobs.forecast_payment_limits(spark, generated).collect()

    def median_log_error(column: str) -> float:
        return statistics.median(
            abs(math.log(row[column] / row.actual_limit))
            for row in forecasts
            if row.actual_limit
        )

    assert median_log_error("predicted_limit") <= 0.7 * median_log_error("last_limit")
    limits_df = read_table(spark, generated, LIMITS)
    masked_limit = F.when(
        ~Calendar.of(limits_df, "effective_date").is_latest(), F.col("payment_limit")
    )
    masked_forecasts = predictions.forecast_payment_limits(
        limits_df.withColumn("payment_limit", masked_limit)
    )
    assert_same_rows(
        masked_forecasts,
        [(code, last, None, predicted) for code, last, _, predicted in forecasts],
    )


def test_forecasts_extrapolate_trend_across_gaps_and_stay_finite(spark):
    series = {
        "steady": [1, 2, 4, 8, 16],
        "gaps": [1, 0, 9, None, None],
        "wild": [1e-300, 1e300],
        "new": [None, None, None, None, 5],
    }
    rows = [
        (code, f"202{offset}-01-01", limit)
        for code, limits in series.items()
        for offset, limit in enumerate(limits)
    ]
    limits_df = make_df(
        spark, LIMITS.ddl, [(row_id, *row) for row_id, row in enumerate(rows)]
    )
    forecasts = predictions.forecast_payment_limits(limits_df)
    assert_same_rows(
        forecasts,
        [
            ("steady", 8.0, 16.0, 16.0),
            ("gaps", 9.0, None, 81.0),
            ("wild", 1e300, None, 1e300),
        ],
    )


def test_recovers_held_out_manual_rules(spark, generated):
    with connect_duckdb(generated) as conn:
        held_out = conn.sql(
            f"""SELECT rule_kind, applies_to, from_value, to_value
                FROM substance_rule JOIN ({build_statement("rule_usage")}) USING (rule_id, rule_kind)
                WHERE rule_id % 2 = 0 AND from_value IS NOT NULL AND n_packages > 0"""
        ).fetchall()
    packages, products, rules, ndc_map = read_tables(
        spark, generated, PACKAGES, PRODUCTS, RULES, NDC_MAP
    )
    learned = corrections.learn_correction_rules(
        conform_directory(packages, products), rules.filter("rule_id % 2 = 1"), ndc_map
    ).collect()
    assert len(held_out) >= 10
    assert len({row[:4] for row in learned} & set(held_out)) >= 0.7 * len(held_out)
    assert not {row[:3] for row in learned} & {
        (kind, substance, target) for kind, substance, _, target in held_out
    }


def test_rules_are_not_proposed_for_distant_covered_or_separately_mapped_values(
    spark, tmp_path
):
    tables = make_directory_tables(
        ({"strength": "5"}, "10 mL in 1 VIAL", 4),
        ({"strength": "4.9"}, "10 mL in 1 VIAL", 1),
        ({"strength": "5.1"}, "10.2 mL in 1 VIAL", 1),
        ({"strength": "6"}, "9.9 mL in 1 VIAL", 1),
        ({"strength": "trace", "unit": None}, None, 1),
        ({"substance": None}, "10.1 mL in 1 VIAL", 1),
    )
    ndc_map = [("11111-0000-00", 100), ("11111-0001-00", 200), ("11111-0002-00", 101)]
    input_dir = write_tables(
        tmp_path,
        **tables,
        ndc_map=ndc_map,
        substance_rule=[(1, "fill", "ZOLAMINE", 9.9, None, 20)],
    )
    assert_same_rows(
        jobs.learn_correction_rules(spark, input_dir).select(
            "rule_kind", "applies_to", "from_value", "to_value"
        ),
        [("strength", "ZOLAMINE", 5.1, 5.0), ("fill", "ZOLAMINE", 10.2, 10.0)],
    )


def test_learns_from_manual_rules_to_prefer_round_over_frequent_values(spark, tmp_path):
    tables = make_directory_tables(
        ({}, "29.6 mL in 1 BOTTLE", 3), ({}, "30 mL in 1 BOTTLE", 1)
    )
    rules = [
        (rule_id, "fill", f"DRUG {rule_id}", 14.2, None, 15) for rule_id in range(4)
    ]
    learned = jobs.learn_correction_rules(
        spark, write_tables(tmp_path, **tables, substance_rule=rules)
    )
    assert_same_rows(learned, [("fill", "ZOLAMINE", 29.6, 30.0, 3, 1, 0, 1 / 3)])


def test_preview_counts_packages_recoded_by_high_confidence_rules(spark, tmp_path):
    tables = make_directory_tables(
        ({}, "30 mL in 1 BOTTLE", 8),
        ({}, "29.6 mL in 1 BOTTLE", 2),
        ({}, "60 mL in 1 BOTTLE", 1),
        ({"strength": "trace"}, None, 1),
        ({"substance": "UNMAPPED"}, "30 mL in 1 BOTTLE", 1),
        ({"substance": "UNMAPPED"}, "29.6 mL in 1 BOTTLE", 1),
    )
    input_dir = write_tables(
        tmp_path, **tables, ndc_map=[("11111-0000-00", 100), ("11111-0001-00", 100)]
    )
    assert_same_rows(
        jobs.preview_correction_rules(spark, input_dir), [("ZOLAMINE", 12, 2, 3, 2)]
    )


def test_biosimilars_share_a_code_but_other_strengths_and_drugs_do_not(spark, tmp_path):
    # The drug names are made up for the test.
    vial = "1 mL in 1 VIAL"
    tables = make_directory_tables(
        ({"substance": "ZOLIMUMAB", "application": "BLA1"}, vial, 1),
        ({"substance": "Zolimumab-abcd", "strength": ".005", "unit": "g/mL"}, vial, 1),
        ({"substance": None}, vial, 1),
        ({"substance": "ZOLIMUMAB-WXYZ", "strength": "10"}, vial, 1),
        ({"substance": "ZOLIMUMAB-WXYZ"}, "1 mL in 1 SYRINGE", 1),
        (
            {
                "substance": "ZEPARIN SODIUM; ZOLASE",
                "strength": "1; 2",
                "unit": "[iU]/mL; mg/mL",
            },
            vial,
            1,
        ),
        (
            {
                "substance": "ZOLASE; ZEPARIN SODIUM",
                "strength": "2; 1",
                "unit": "mg/mL; [iU]/mL",
            },
            vial,
            1,
        ),
        ({"substance": "ZOLAMINE", "brand": "Other"}, vial, 1),
        ({"substance": "ZOLIMUMAB", "strength": "trace"}, vial, 1),
    )
    ndc_map = [("11111-0000-00", 100), ("11111-0001-00", 200), ("11111-0002-00", 200)]
    groups = defaultdict(list)
    for row in sorted(
        jobs.match_biologics(
            spark, write_tables(tmp_path, **tables, ndc_map=ndc_map)
        ).collect()
    ):
        groups[
            row.biologic_code, row.core_substance, row.evidence, row.n_classes
        ].append(int(row.ndc[6:10]))
    assert [(*group[1:], members) for group, members in groups.items()] == [
        ("ZOLIMUMAB", "licence", 2, [0, 1, 2]),
        ("ZOLIMUMAB", "name", 1, [3]),
        ("ZOLIMUMAB", "name", 1, [4]),
        ("ZEPARIN SODIUM; ZOLASE", "unit", 2, [5, 6]),
    ]


def test_other_molecules_salts_and_plants_are_not_biosimilars(spark, tmp_path):
    iu_fields = {"unit": "[iU]/mL"}
    products = [
        {"substance": "INTERFERON-ALFA"},
        {"substance": "INTERFERON-BETA"},
        {"substance": "HEPARIN CALCIUM", **iu_fields},
        {"substance": "HEPARIN SODIUM", **iu_fields},
        {"substance": "ALDESLEUKIN"},
        {"substance": "PENICILLIN G POTASSIUM", "application": "ANDA1", **iu_fields},
        {"substance": "PENICILLIN G SODIUM", "application": "ANDA2", **iu_fields},
        {"substance": "PUMPKIN SEED"},
    ]
    tables = make_directory_tables(
        *((fields, "1 mL in 1 VIAL", 1) for fields in products)
    )
    matched = sorted(
        jobs.match_biologics(spark, write_tables(tmp_path, **tables)).collect()
    )
    assert [row.core_substance for row in matched] == [
        fields["substance"] for fields in products[:5]
    ]
    assert len({row.biologic_code for row in matched}) == 5
