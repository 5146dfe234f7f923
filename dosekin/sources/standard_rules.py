"""Default correction rules for the public FDA directory, used by builds without custom rules."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dosekin.sources.schemas import RULES

# Values that some labelers report with different precision, or as salt instead of base:
# (rule kind, full substance name, reported value, corrected value).
VALUE_RULES = (
    ("strength", "ACETAMINOPHEN", 650, 649.6),
    ("strength", "ACETIC ACID", 20.65, 20),
    ("strength", "APRACLONIDINE HYDROCHLORIDE", 5.75, 5),
    ("strength", "BENZOYL PEROXIDE; CLINDAMYCIN PHOSPHATE", 12, 10),
    ("strength", "BETAMETHASONE DIPROPIONATE; CLOTRIMAZOLE", 0.64, 0.5),
    ("strength", "BROMFENAC SODIUM", 1.035, 0.9),
    ("strength", "BUPIVACAINE HYDROCHLORIDE; EPINEPHRINE BITARTRATE", 0.0091, 0.005),
    ("strength", "CASPOFUNGIN ACETATE", 5, 50 / 10.8),
    ("strength", "CASPOFUNGIN ACETATE", 7, 70 / 10.8),
    ("strength", "CEFAZOLIN SODIUM", 225, 500 / 2.2),
    ("strength", "CLOBETASOL PROPIONATE", 0.4625, 0.5),
    ("strength", "DEFEROXAMINE MESYLATE", 95, 2000 / (2000.04 / 95)),
    (
        "strength",
        "DEXTROSE MONOHYDRATE; POTASSIUM CHLORIDE; SODIUM CHLORIDE",
        0.745,
        0.75,
    ),
    ("strength", "DEXTROSE MONOHYDRATE; POTASSIUM CHLORIDE; SODIUM CHLORIDE", 2.25, 2),
    ("strength", "DEXTROSE MONOHYDRATE; POTASSIUM CHLORIDE; SODIUM CHLORIDE", 2.98, 3),
    ("strength", "GEMCITABINE HYDROCHLORIDE", 1, 50 / 52.6),
    ("strength", "GEMCITABINE HYDROCHLORIDE", 38, 2000 / 52.6),
    ("strength", "KETOTIFEN FUMARATE", 0.35, 0.25),
    ("strength", "LEVOTHYROXINE SODIUM", 0.175, 0.18),
    ("strength", "METHYLPHENIDATE", 1.6, 15 / 9),
    ("strength", "METHYLPHENIDATE", 2.2, 20 / 9),
    ("strength", "NEOSTIGMINE METHYLSULFATE", 1.02, 1),
    ("strength", "OMEPRAZOLE MAGNESIUM", 20.6, 20),
    ("strength", "POTASSIUM CHLORIDE", 7.46, 7.45),
    ("strength", "POTASSIUM CHLORIDE", 40, 3000 / 74.5),
    ("strength", "POTASSIUM CHLORIDE", 600, 596),
    ("strength", "POTASSIUM CHLORIDE", 750, 745),
    ("denominator", "CICLOPIROX", 0.96, 1),
    ("denominator", "GEMCITABINE HYDROCHLORIDE", 26.3, 50 / 52.6 * 26.3),
    ("denominator", "POTASSIUM CHLORIDE", 1.54, 1.5),
    (
        "denominator",
        "SODIUM PHOSPHATE, DIBASIC, UNSPECIFIED FORM; SODIUM PHOSPHATE, MONOBASIC, UNSPECIFIED FORM",
        118,
        133,
    ),
    ("denominator", "SULFACETAMIDE; SULFUR", 473.2, 473.2 / 473),
    (
        "fill",
        "ACETAMINOPHEN; DEXTROMETHORPHAN HYDROBROMIDE; DOXYLAMINE SUCCINATE",
        236,
        237,
    ),
    ("fill", "BACITRACIN", 28, 30),
    ("fill", "BACITRACIN", 28.4, 30),
    ("fill", "BACITRACIN ZINC", 28.35, 28),
    ("fill", "CASPOFUNGIN ACETATE", 10, 10.8),
    ("fill", "CHOLESTYRAMINE", 239.6, 239.4),
    ("fill", "CLOTRIMAZOLE", 28, 30),
    ("fill", "CLOTRIMAZOLE", 28.35, 30),
    ("fill", "DEFEROXAMINE MESYLATE", 5.3, 500 / 95),
    ("fill", "DEFEROXAMINE MESYLATE", 21.1, 21.053),
    ("fill", "DEXTROMETHORPHAN HYDROBROMIDE; GUAIFENESIN", 236, 237),
    ("fill", "GUAIFENESIN", 237, 236),
    ("fill", "HYDROCORTISONE", 28, 30),
    ("fill", "HYDROCORTISONE", 28.35, 30),
    ("fill", "HYDROCORTISONE", 28.4, 30),
    ("fill", "HYDROCORTISONE", 118, 120),
    ("fill", "HYDROCORTISONE", 553.6, 554),
    ("fill", "HYDROCORTISONE ACETATE; LIDOCAINE HYDROCHLORIDE", 28.35, 28.3),
    ("fill", "LIDOCAINE", 28, 30),
    ("fill", "LIDOCAINE", 28.35, 30),
    ("fill", "LIDOCAINE HYDROCHLORIDE", 28.35, 28.3),
    ("fill", "METRONIDAZOLE", 59.7, 59),
    ("fill", "MICONAZOLE NITRATE", 28, 30),
    ("fill", "SUCRALFATE", 414, 420),
    ("fill", "SULFACETAMIDE SODIUM", 473, 480),
    ("fill", "SULFACETAMIDE SODIUM; SULFUR", 170.3, 170),
    ("fill", "TOBRAMYCIN SULFATE", 50, 30),
    ("fill", "UREA", 198.4, 198),
)

# Substance-specific unit conversions: (substance, reported unit, conversion factor, target unit).
UNIT_RULES = (
    ("POTASSIUM CHLORIDE", "meq", 74.5, "mg"),
    ("SODIUM CHLORIDE", "meq", 58.5, "mg"),
    ("BLEOMYCIN SULFATE", "[iU]", 1 / 1000, "[USP'U]"),
    ("HUMAN RHO(D) IMMUNE GLOBULIN", "[iU]", 1 / 5000, "mg"),
    ("PETROLATUM", "[USP'U]", 1000, "mg"),
)

# Lowercase names of brands that get their own equivalence classes.
BRAND_RULES = ("solu-medrol",)


def build_standard_rules(spark: SparkSession) -> DataFrame:
    """Build a ``substance_rule`` DataFrame from the default rules."""
    rules = [
        *(
            (kind, name, float(from_value), None, float(to_value), None)
            for kind, name, from_value, to_value in VALUE_RULES
        ),
        *(
            ("unit", name, None, from_unit, float(factor), to_unit)
            for name, from_unit, factor, to_unit in UNIT_RULES
        ),
        *(("brand", brand, None, None, None, None) for brand in BRAND_RULES),
    ]
    rows = [
        dict(zip(RULES.columns, (rule_id, *rule)))
        for rule_id, rule in enumerate(rules, 1)
    ]
    # Unlike a list, an Arrow table gives Spark a size estimate, so joins broadcast it in the initial plan.
    return spark.createDataFrame(pa.Table.from_pylist(rows), RULES.ddl)
