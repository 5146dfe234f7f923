"""Assign shared codes to biologics that the catalog separates because of manufacturer-specific names.

``ADALIMUMAB`` and ``ADALIMUMAB-ADAZ`` are different substances and concepts, but share a core name.
A shared code marks candidates for substitution; it is not a regulatory determination of interchangeability.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosekin.functions import codes
from dosekin.functions.strength import LIST_SEPARATOR
from dosekin.functions.text import trim_unicode
from dosekin.operators.keyed import first_per_key, lookup
from dosekin.operators.review import filter_coded_listings
from dosekin.sources.workspace import materialize

# Application number prefixes for biologics licences and generic small molecules, respectively.
LICENCE_PREFIX, GENERIC_PREFIX = "BLA", "ANDA"

# International nonproprietary name (INN) suffixes and full names that identify proteins.
NAME_STEMS = "ACEPT ACOG ERCEPT GRASTIM KINRA LEUKIN MAB MOSTIM OCOG PLOSTIM POETIN TEPLASE TROPIN".split()
WHOLE_NAMES = ("EPOETIN", "INSULIN", "INTERFERON", "PEGINTERFERON")

# Units of biological activity.
ACTIVITY_UNITS = ("[IU]", "[USP'U]")

# Four-letter suffix that identifies the manufacturer. Greek letters are excluded: they denote a different molecule.
MANUFACTURER_SUFFIX = r"-(?!ALFA|BETA|IOTA|ZETA)[A-Z]{4}\b"

# Salts and qualifiers that follow a name without changing the active molecule.
SALT_WORDS = (
    "ACETATE",
    "CALCIUM",
    "DIBASIC",
    "HYDROCHLORIDE",
    "POTASSIUM",
    "RECOMBINANT",
    "SODIUM",
    "SULFATE",
)


def normalize_ingredient_name(name: Column, is_protein: Column) -> Column:
    """Trim and uppercase an ingredient name. For proteins, also strip the manufacturer suffix and trailing salts.

    Only proteins are stripped: antibiotics and vitamins also use activity units, but their salts are different drugs.
    """
    normalized = F.upper(trim_unicode(name))
    salt_pattern = rf"(?:,? (?:{'|'.join(SALT_WORDS)}))+\z"
    return F.when(
        is_protein,
        F.regexp_replace(
            F.regexp_replace(normalized, MANUFACTURER_SUFFIX, ""), salt_pattern, ""
        ),
    ).otherwise(normalized)


def match_biologics(listings: DataFrame) -> DataFrame:
    """Assign a shared ``biologic_code`` to classes with the same core names, amounts and presentation.

    Expects keyed listings with ``unit_text`` and ``application_number``. Whole classes are merged by majority
    vote of their listings, so packages that share a catalog code also share a biologic code. A merged group
    is biologic if any member has a biologic licence, name or unit; ``evidence`` records which.
    """
    is_protein = F.col("evidence").isin("licence", "name")
    annotated = (
        filter_coded_listings(listings)
        .withColumn("evidence", _get_biologic_evidence())
        .withColumn(
            "core_names",
            F.transform(
                F.split("substance", ";"),
                lambda name: normalize_ingredient_name(name, is_protein),
            ),
        )
        .select(
            "ndc",
            "equivalence_key",
            F.array_join(F.sort_array("core_names"), LIST_SEPARATOR).alias(
                "core_substance"
            ),
            _build_biologic_key().alias("biologic_key"),
            "evidence",
        )
        .transform(materialize, "biologic_listings")
    )
    votes = annotated.groupBy("equivalence_key", "biologic_key", "core_substance").agg(
        F.count("biologic_key").alias("n_votes"), F.min("evidence").alias("evidence")
    )
    sort_key = F.struct(-F.col("n_votes"), "biologic_key", "core_substance")
    classes = first_per_key(
        votes, ["equivalence_key"], sort_key, evidence=F.min("evidence")
    )
    groups = (
        classes.groupBy("biologic_key")
        .agg(F.min("evidence").alias("evidence"), F.count("*").alias("n_classes"))
        .dropna(subset="evidence")
    )
    biologic_classes = lookup(
        classes.drop("evidence"), groups, ["biologic_key"], how="inner"
    ).select(
        "equivalence_key",
        codes.equivalence_code("equivalence_key").alias("equivalence_code"),
        codes.equivalence_code("biologic_key").alias("biologic_code"),
        "core_substance",
        "evidence",
        "n_classes",
    )
    members = annotated.select("ndc", "equivalence_key")
    return lookup(members, biologic_classes, ["equivalence_key"], how="inner").drop(
        "equivalence_key"
    )


def _build_biologic_key() -> Column:
    """Build an equivalence key variant that uses core names, ignores ingredient order and includes units."""
    ingredients = F.arrays_zip(
        "core_names",
        F.split("strength_key", LIST_SEPARATOR).cast("array<double>").alias("amount"),
        F.split(F.upper("unit_text"), LIST_SEPARATOR).alias("unit"),
    )
    presentation = F.struct(
        F.sort_array(ingredients).alias("ingredients"),
        "form_class",
        F.when(
            F.col("container").isin(*codes.DISTINCT_CONTAINERS), F.col("container")
        ).alias("container"),
        F.when(
            F.col("dosage_form").isin(*codes.DISTINCT_DOSAGE_FORMS),
            F.col("dosage_form"),
        ).alias("form"),
    )
    return F.when(
        F.isnotnull("substance"), F.to_json(presentation, {"ignoreNullFields": "true"})
    )


def _get_biologic_evidence() -> Column:
    """Return the evidence that a listing is biologic, or null. Labels sort alphabetically from strongest to weakest."""
    stems = "|".join(NAME_STEMS)
    names = "|".join(WHOLE_NAMES)
    has_protein_name = F.upper("substance").rlike(
        rf"(?:[A-Z]{{2}}(?:{stems})|\b(?:{names}))\b"
    )
    has_activity_unit = F.exists(
        F.lit(list(ACTIVITY_UNITS)), lambda unit: F.upper("unit_text").contains(unit)
    )
    return (
        F.when(F.col("application_number").startswith(LICENCE_PREFIX), "licence")
        .when(F.col("application_number").startswith(GENERIC_PREFIX), None)
        .when(has_protein_name, "name")
        .when(has_activity_unit, "unit")
    )
