"""Edge-case rows for every input table. All drugs, companies, codes and prices are synthetic."""

from math import inf, nan

from tests.tables import (
    CROSSWALK_HEADER,
    LIMIT_HEADER,
    STATUS_HEADER,
    make_product,
    make_report_file,
)

NBSP = "\N{NO-BREAK SPACE}"
R1 = "2024-08-06"
R2 = "2025-01-01"
R3 = "2025-02-04"
R4 = "2025-05-06"
Q1 = "2024-07-01"
Q2 = "2024-10-01"
Q3 = "2025-01-01"
Q4 = "2025-07-01"
VIAL = "10 mL in 1 VIAL"
BOX = f"25 VIAL in 1 BOX (1-1-1) / {VIAL}"
TABLET = ("TABLET", "ORAL")
A, B, C, D, E, F = (f"11111-0001-0{number}" for number in range(1, 7))

PRODUCTS = [
    make_product(
        2, "11111-001", strength="6", supplier="Acme Labs, Inc.", schedule="CIII"
    ),
    make_product(1, "11111-001", supplier="ACME LABS INC", schedule="CIII"),
    make_product(
        3,
        "2222-0002",
        strength=".05",
        unit="g/10mL",
        brand="ZOLEX",
        supplier="Acme Lab Inc",
        schedule="CI",
    ),
    make_product(
        4,
        "33333-0003",
        strength="4.99",
        brand=None,
        generic=None,
        supplier="Acme Labs Inc.",
    ),
    make_product(
        5,
        "44444-004",
        "AL; BE HYDROCHLORIDE",
        "325; 2",
        "mg/1; ug/1",
        *TABLET,
        "o'duo-2go",
        "Be, and Al",
    ),
    make_product(
        6,
        "44444-005",
        "ALPHA; BETA; GAMMA",
        "1;2",
        "mg/1; meq ;mg/1",
        *TABLET,
        "",
        "one, two and three",
    ),
    make_product(7, "44444-006", None, None, None, None, None, None, None, None),
    make_product(8, "44444-007", strength="trace", supplier="AB"),
    make_product(9, "44444-008", unit="mg/0mL", supplier="A.B."),
    make_product(
        10,
        "44444-009",
        "RULINE",
        "20.65",
        "mg/mL",
        "SOLUTION",
        "AURICULAR (OTIC)",
        "SoloBrand",
    ),
    make_product(
        11,
        "44444-010",
        "RULINE",
        "20",
        "2meq/4.8mL/h",
        "SOLUTION",
        "INTRADERMAL; SUBCUTANEOUS",
    ),
    make_product(12, None),
    make_product(13, "44444-011", strength="5.2", supplier="Acme Labs Inc X"),
    make_product(14, "44444-011", strength="5.2", supplier="Acme Labs Inc X"),
    make_product(
        15,
        "44444-012",
        "",
        "1E2;",
        ".mg/.;",
        "GAS",
        "RESPIRATORY (INHALATION)",
        "Éther",
        "ÉTHER",
    ),
    make_product(16, "44444-013", "OTHERINE", "50", "[iU]/1", brand="Otherex"),
]

PACKAGES = [
    (
        2,
        "11111-001",
        A,
        "1 mL in 1 VIAL",
        "2020-01-01",
        "2020-01-31",
        "N",
        "2025-01-06 00:00:00",
    ),
    (
        1,
        "11111-001",
        "11111-001-01",
        BOX,
        "2020-02-01",
        "2020-03-01",
        None,
        "2025-01-05 23:59:59",
    ),
    (
        3,
        "11111-001",
        "11111-001-02",
        "10 mL in 1 SYRINGE, GLASS",
        "2020-03-03",
        None,
        "N",
        "2025-01-07 10:00:00",
    ),
    (
        4,
        "11111-001",
        "011111000103",
        "10 mL in 1 AUTO-INJECTOR",
        "2020-03-02",
        "2020-03-02",
        "Y",
    ),
    (
        5,
        "2222-0002",
        "2222-0002-01",
        f"{VIAL}, SINGLE-DOSE",
        "2021-01-01",
        "2020-01-01",
        "N",
        "2025-02-01 00:00:00",
    ),
    (6, "33333-0003", "33333-0003-1", VIAL, None, None, "N", "2025-01-08 00:00:00"),
    (
        7,
        "44444-004",
        "44444-004-30",
        "3 BLISTER in 1 BOX / 10 TABLET, COATED in 1 BLISTER",
    ),
    (
        8,
        "44444-005",
        "44444-005-30",
        "1 KIT in 1 KIT * 2 B12 STRIP in 1 BOX * .5 g in 1 TUBE",
    ),
    (9, "44444-006", "44444-006-01", "AS DIRECTED"),
    (10, "44444-007", "44444-007-01", VIAL),
    (11, "44444-008", "44444-008-01", VIAL),
    (12, "44444-009", "44444-009-01", "0 mL in 1 BOTTLE"),
    (13, "44444-010", "44444-010-01", "2.5 BOTTLE in 1 BOX / 119 mL in 1 BOTTLE"),
    (14, "11111-001", "11111-001-04", None, "2019-01-01", "2019-12-30"),
    (15, "99999-999", "11111-001-05", VIAL),
    (16, "11111-001", "11111-001-05", "5 PATCH in 1 BOX / 72 h in 1 PATCH"),
    (17, None, "55555-555-55", ""),
    (18, "11111-001", None, VIAL, None, None, None, "2025-01-07 00:00:00"),
    (19, "11111-001", "1-1-1", " 4 VIAL in 1 BOX"),
    (
        20,
        "11111-001",
        "1234567890",
        "9999999999 BOX in 1 CASE / 9999999999 VIAL in 1 BOX",
    ),
    (21, "44444-011", "44444-011-01", VIAL),
    (22, "44444-012", " 44444-012-01", "1 L in 1 CYLINDER"),
    (23, "44444-013", "44444-013-01", "1 VIAL in 1 BOX"),
    (
        24,
        "11111-001",
        "11111000102",
        VIAL,
        "2030-01-01",
        "2030-01-02",
        "N",
        "2025-01-12 12:00:00",
    ),
]

NDC_MAP = [
    ("11111000101", 1555),
    ("11111000101", 1010),
    ("011111000101", 1555),
    (A, 1555),
    (A, None),
    (B, 1010),
    (C, 1020),
    (D, 1010),
    (D, 1005),
    ("02222000201", 1009),
    ("44444001301", 1011),
    ("44444000701", 1030),
    ("77777000101", 1030),
    ("77777000101", 1040),
    (None, 1050),
    ("123", 1060),
]

NAMES = [
    (2, 500, "RXNORM", "DF", "Second Name"),
    (1, 500, "RXNORM", "DF", "Injection"),
    (3, 600, "RXNORM", "DFG", "Injectable Product"),
    (
        4,
        1020,
        "RXNORM",
        "SBD",
        "10 ML zolamine hydrochloride 5.0 MG/ML Injection [Zolex]",
    ),
    (5, 1009, "RXNORM", "SCD", "zolamine 5 MG/ML Injection"),
    (6, 1011, "RXNORM", "SBD", None),
    (7, 1011, "RXNORM", "SBD", "never chosen"),
    (
        8,
        1011,
        "RXNORM",
        "SCD",
        "3-Bead 24 HR alpha 325 MG / beta hydrochloride 2 MCG Oral Tablet",
    ),
    (9, 1030, "OTHER", "SCD", "zolamine"),
    (10, 1040, "RXNORM", "SCD", ""),
    (11, 700, "RXNORM", "IN", "zolamine"),
    (12, 1040, "RXNORM", "IN", None),
    (13, 1041, "RXNORM", "SCD", "Injection ZOLAMINE mg ML 5"),
    (14, 800),
]

RELATIONS = [
    (2, 1010, 501, "dose_form_of", "RXNORM"),
    (1, 1010, 500, "dose_form_of", "RXNORM"),
    (3, 1009, 500, "dose_form_of", "RXNORM"),
    (4, 1009, 500, "dose_form_of", "RXNORM"),
    (5, 1011, None, "dose_form_of", "RXNORM"),
    (6, 1011, 500, "dose_form_of", "RXNORM"),
    (7, None, 500, "dose_form_of", "RXNORM"),
    (8, 500, 600, "inverse_isa", "RXNORM"),
    (9, 600, 601, "inverse_isa", "OTHER"),
    (10, 601, 500, "inverse_isa", None),
    (11, 601, 601, "inverse_isa", "RXNORM"),
    (12, 1010, 1020, "tradename_of", "RXNORM"),
    (13, 1009, 1020, "tradename_of", "OTHER"),
    (14, 1020, 1010, "has_tradename", "RXNORM"),
    (15, 1010, 700, "ingredient_of", "RXNORM"),
    (16, 700, 1040, "constitutes", "RXNORM"),
    (17, 1005, None, "reformulation_of", "RXNORM"),
    (18, 1005, 1006, "reformulation_of", "RXNORM"),
    (19, 1006, 1010, "reformulation_of", "RXNORM"),
    (20, 1030, 1031, "reformulation_of", "RXNORM"),
    (21, 1031, 1031, "reformulation_of", "RXNORM"),
    (22, 1031, 1010, "reformulation_of", "RXNORM"),
    (23, 1, 2),
]

RULES = [
    (1, "strength", "RULINE", 20.65, None, None),
    (3, "strength", "RULINE", 20.65, None, 21.0),
    (2, "strength", "RULINE", 20.65, None, 20.0),
    (4, "strength", "RULINE", 20.0, None, 19.5),
    (5, "denominator", "RULINE", 4.8, None, 5.0),
    (6, "fill", "RULINE", 119.0, None, 120.0),
    (7, "unit", "RULINE", None, "meq", 74.5, None),
    (8, "unit", "ZOLAMINE", None, "g", 3.0, "kg"),
    (9, "strength", "ALPHA", 325.0, None, 300.0),
    (10, "brand", "solobrand"),
    (11, "brand", "solobrand"),
    (12, "unknown", "ZOLAMINE", 5.0, None, 7.0),
]

RELEASES = [
    (A, R1, "aaa", "Acme", "ZOLAMINE 5MG/ML INJECTION 10ML", "5", "mg/mL"),
    (A, R2, "bbb", "Acme", "ZOLAMINE 5MG/ML INJECTION 10ML", "5", "mg/mL"),
    (A, R3, "aaa", "Acme", None),
    (A, R4, "aaa", "Acme", "ZOLAMINE 5MG/ML INJECTION 10ML", "5", "mg/mL"),
    (A, R4, "aaa", "Acme", "ZOLAMINE 5MG/ML INJECTION 10ML", "5", "mg/mL"),
    (B, R4, "aaa", None, None),
    (B, R3, "ccc", "acme", None),
    (B, R1, "aaa", "acme", ""),
    (C, R1, "aaa", "Bolt"),
    (C, R2, "aaa", "Bolt"),
    (C, R3, None, "Bolt", "x"),
    (C, R4, "aaa", "Bolt", "aaaa"),
    (D, R3, "ccc", "Bolt", "x"),
    (D, R4, "AAA", "Bolt", "Zolamine 5mg/ml injection 10ml."),
    (E, R3, "aaa", "Bolt", "x", "1", "mg"),
    (E, R4, None, "Bolt", "y"),
    (F, R1, "ddd", None, "x"),
    (F, R2, "eee", None, "x"),
    ("bad", R4, "illegal", None, "AAA"),
    ("", R4, "", "", "ab"),
    ("uncoded", R3, None, None, "x"),
]

CROSSWALK = [
    (f" J1{NBSP}", Q1, "\tZolamine ", f"{A} ", " Zolex", 10.0, 25.0, 50.0),
    ("J1", Q2, None, A, None, 10.0, 25.0, 50.0),
    ("J1", Q2, None, A, None, 10.0, 25.0, 50.0),
    ("J1", Q2, None, C, None, 1.0, 1.0, 3.0),
    ("J2", Q2, None, A, None, 10.0, 25.0, 5.0),
    ("J1", Q3, None, A, None, 1.0, 1.0, 1.0),
    ("J1", Q3, None, None, None, 1.0, 1.0, 1.0),
    ("J1", Q3, None, " ", None, 1.0, 1.0, 1.0),
    ("J1", Q3, None, "1111-0001-01", None, nan, 1.0, 1.0),
    ("Q1", Q3, None, "GRAFT-7", None, 1.0, 0.0, 1.0),
    ("j1", Q3, None, B, None, 1.0, 1.0, inf),
    (None, Q3, None, B),
    ("J3", Q3, None, B),
    ("J1", Q4, None, A, None, 2.0, 1.0, 1.0),
    ("J2", Q4, None, A, None, 2.0, 1.0, 1.0),
    ("J2", Q4, None, C, None, 2.0, 1.0, 1.0),
]

LIMITS = [
    (1, "J1", Q1, 10.6, "2024-06-01 00:00:00"),
    (3, "J1", Q2, 10.6, "2024-09-02 00:00:00"),
    (2, "J1", Q2, 99.0, "2024-09-02 00:00:00"),
    (40, "J1", Q2, 98.0, None),
    (5, "J1", Q3, 21.2),
    (6, "J1", Q4, 10.6),
    (7, "J2", Q1, 1.0),
    (8, "J2", Q2, 0.0),
    (9, "J2", Q3, nan),
    (10, "J2", Q4, 0.5),
    (11, "Q1", Q3, None),
    (12, "J3 ", Q3, 1.0),
    (13, None, Q3, 1.0),
]

STATUSES = [
    ("J1", Q1, "K"),
    ("J1", Q1, "G "),
    (" J1", Q2, "K"),
    ("Q1", Q3, None),
    (None, Q3, "N"),
]

CROSSWALK_FILE = make_report_file(
    9,
    CROSSWALK_HEADER,
    f' J1{NBSP},"Zolamine, ""é""\r\nnew",Acme,{A},5" tube, +1.5e1 ,NA,.5,surplus',
    "",
    ",,,,",
    "J2,N/A,,1111-0001-02, ,1d,NaN,0x1",
    "Q3,NULL,,GRAFT-7",
    "J4,unpriced,,22222-0002-01",
    "J5",
    "* Footnote",
    newline="\r\n",
)
LIMIT_FILE = make_report_file(
    9, LIMIT_HEADER, "J1,,10.6", "J2,,1", "J2,,2", "Q3,,106", "J4 ,,1", "J5,,N/A", ",,3"
)
STATUS_FILE = make_report_file(
    5, STATUS_HEADER, "J1,,K", "Q3,,N ", "Q3,,", "J4,,K", "J5,,G"
)
SHUFFLED_LIMIT_FILE = make_report_file(9, '"Payment Limit",HCPCS Code', "5.3,J1")
EMPTY_STATUS_FILE = make_report_file(5, STATUS_HEADER)

DELIVERIES = [
    (1, "2026-01-01", "2026-01-09 00:00:00", CROSSWALK_FILE, LIMIT_FILE, STATUS_FILE),
    (
        2,
        "2026-01-01",
        "2026-01-09 00:00:00",
        CROSSWALK_FILE,
        SHUFFLED_LIMIT_FILE,
        STATUS_FILE,
    ),
    (
        3,
        "2026-01-01",
        "2026-01-01 00:00:00",
        CROSSWALK_FILE,
        make_report_file(9, LIMIT_HEADER, "J2,,50"),
        EMPTY_STATUS_FILE,
    ),
    (4, "2026-01-01", "2026-02-01 00:00:00", CROSSWALK_FILE, LIMIT_FILE, None),
    (5, "2027-01-01", "2026-02-01 00:00:00", CROSSWALK_FILE, LIMIT_FILE, STATUS_FILE),
    (
        6,
        "2026-01-01",
        "2026-02-01 00:00:00",
        b"",
        make_report_file(8, LIMIT_HEADER, "J1,,1"),
        make_report_file(5, "HCPCS Code,SI "),
    ),
]

EDGE_CASE_TABLES = {
    "drug_product": PRODUCTS,
    "drug_package": PACKAGES,
    "ndc_map": NDC_MAP,
    "concept_name": NAMES,
    "concept_relation": RELATIONS,
    "substance_rule": RULES,
    "catalog_release": RELEASES,
    "billing_crosswalk": CROSSWALK,
    "billing_limit": LIMITS,
    "billing_status": STATUSES,
    "price_delivery": DELIVERIES,
}
