"""Propose source data corrections for NDCs and concept links, and build the corrected NDC map."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosekin.functions.codes import equivalence_code
from dosekin.functions.ndc import normalize_ndc, possible_ndcs, normalize_ndc_or_null
from dosekin.functions.text import words
from dosekin.operators.catalog import CatalogInputs, attach_equivalence_keys
from dosekin.operators.concepts import (
    attach_chosen_concept,
    collect_candidate_lists,
    deduplicate_candidates,
)
from dosekin.operators.hierarchy import (
    find_concept_ingredients,
    resolve_current_concepts,
)
from dosekin.operators.keyed import large, lookup, most_frequent
from dosekin.operators.pricing import clean_crosswalk, has_malformed_ndc
from dosekin.operators.terminology import concept_dose_forms
from dosekin.sources.workspace import materialize


def recover_ndcs(
    packages: DataFrame, ndc_map: DataFrame, crosswalk: DataFrame | None = None
) -> DataFrame:
    """Find candidate directory packages for each malformed NDC, and set ``ndc`` if exactly one matches."""
    malformed = ndc_map.filter(normalize_ndc_or_null("ndc").isNull()).select(
        F.lit("terminology").alias("origin"), "ndc"
    )
    if crosswalk is not None:
        malformed_crosswalk = clean_crosswalk(crosswalk).filter(has_malformed_ndc())
        malformed = malformed.union(
            malformed_crosswalk.select(F.lit("crosswalk"), "ndc")
        )
    directory_ndcs = packages.select(
        normalize_ndc_or_null("ndcpackagecode").alias("reading")
    ).distinct()
    return (
        malformed.filter("ndc != ''")
        .groupBy("origin", F.col("ndc").alias("raw_ndc"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn("reading", F.explode_outer(possible_ndcs("raw_ndc")))
        .transform(
            lookup,
            directory_ndcs.withColumn("candidate", F.col("reading")),
            ["reading"],
        )
        .groupBy("origin", "raw_ndc", "n_rows")
        .agg(F.sort_array(F.collect_set("candidate")).alias("candidates"))
        .withColumn(
            "ndc", F.when(F.array_size("candidates") == 1, F.array_min("candidates"))
        )
    )


def wrong_ingredient_links(
    candidates: DataFrame, listings: DataFrame, ingredients: DataFrame
) -> DataFrame:
    """Find candidate concepts with an ingredient whose tokens do not all appear in the listing's substance."""
    checked = _check_ingredients(candidates, listings, ingredients)
    checked = materialize(
        checked.select(
            "ndc", "rxcui", "substance", "chosen", "foreign_ingredients", "support"
        ),
        "checked_links",
    )
    is_match = F.array_size("foreign_ingredients") == 0
    replacements = (
        checked.filter(is_match)
        .groupBy("ndc")
        .agg(most_frequent("rxcui", "support").alias("better_rxcui"))
    )
    return checked.filter(~is_match).drop("support").join(replacements, "ndc", "left")


def repair_links(inputs: CatalogInputs, listings: DataFrame) -> DataFrame:
    """Return every NDC map row as ``old_ndc`` and ``old_rxcui``, with its corrected ``ndc`` and ``rxcui``.

    ``repairs`` lists the corrections applied, in this order: ``recovered_ndc``, ``replaced_concept``, and
    ``removed`` if the resulting link has an ingredient missing from the listing's substance.
    """
    packages, _, _, ndc_map, relations, names = inputs
    recovered = recover_ndcs(packages, ndc_map).selectExpr(
        "raw_ndc AS old_ndc", "ndc AS recovered"
    )
    # Materialize the few corrections so Spark knows their size and broadcasts them instead of shuffling the map.
    recovered = materialize(recovered.dropna(), "recovered_ndcs")
    current_concepts = resolve_current_concepts(relations).selectExpr(
        "rxcui AS old_rxcui", "current_rxcui"
    )
    updated = materialize(
        lookup(
            ndc_map.selectExpr("ndc AS old_ndc", "rxcui AS old_rxcui"),
            recovered,
            ["old_ndc"],
        )
        .transform(lookup, current_concepts, ["old_rxcui"])
        .withColumns(
            {
                "ndc": F.coalesce("recovered", "old_ndc"),
                "rxcui": F.coalesce("current_rxcui", "old_rxcui"),
            }
        ),
        "updated_map",
    )
    invalid_links = (
        _check_ingredients(
            deduplicate_candidates(updated),
            listings,
            find_concept_ingredients(updated, relations, names),
        )
        .filter(F.array_size("foreign_ingredients") > 0)
        .selectExpr("ndc AS conformed", "rxcui", "true AS is_wrong")
    )
    invalid_links = materialize(invalid_links, "wrong_links")
    repair_columns = {
        "recovered_ndc": "recovered",
        "replaced_concept": "current_rxcui",
        "removed": "is_wrong",
    }
    repairs = F.array_compact(
        F.array(
            *(
                F.when(F.isnotnull(column), repair)
                for repair, column in repair_columns.items()
            )
        )
    )
    flagged = lookup(
        updated.withColumn("conformed", normalize_ndc("ndc")),
        invalid_links,
        ["conformed", "rxcui"],
    )
    return flagged.select(
        "old_ndc", "old_rxcui", "ndc", "rxcui", repairs.alias("repairs")
    )


def compare_maps(
    inputs: CatalogInputs, listings: DataFrame, new_map: DataFrame
) -> DataFrame:
    """Find listings whose concepts or class code change under ``new_map``, recomputing all concept votes.

    ``listings`` must be materialized with the ``rxcuis`` from the NDC map in ``inputs``.
    """
    dose_forms = materialize(
        concept_dose_forms(inputs.relations, inputs.names), "dose_forms"
    )
    relinked = materialize(
        listings.drop("rxcuis").join(
            large(collect_candidate_lists(new_map)), "ndc", "left"
        ),
        "relinked",
    )

    def compute_keys(linked: DataFrame, side: str) -> DataFrame:
        keyed = attach_equivalence_keys(
            attach_chosen_concept(linked), dose_forms, inputs.rules
        )
        return keyed.selectExpr(
            "ndc",
            f"coalesce(rxcuis, array()) AS {side}_rxcuis",
            f"equivalence_key AS {side}_key",
        )

    return (
        compute_keys(listings, "old")
        .join(compute_keys(relinked, "new"), "ndc")
        .filter("old_rxcuis != new_rxcuis OR NOT old_key <=> new_key")
        .withColumns(
            {
                "old_code": equivalence_code("old_key"),
                "new_code": equivalence_code("new_key"),
            }
        )
        .selectExpr(
            "ndc",
            "old_rxcuis",
            "new_rxcuis",
            "old_code",
            "new_code",
            "NOT old_code <=> new_code AS recoded",
        )
        .filter("old_rxcuis != new_rxcuis OR recoded")
    )


def _check_ingredients(
    links: DataFrame, listings: DataFrame, ingredients: DataFrame
) -> DataFrame:
    """Add the listing's ``substance`` and the concept's ``foreign_ingredients``, dropping links that cannot be checked."""
    concept_ingredients = (
        ingredients.select(
            "rxcui",
            F.struct("ingredient", words("ingredient").alias("words")).alias("named"),
        )
        .filter(F.array_size("named.words") > 0)
        .groupBy("rxcui")
        .agg(F.sort_array(F.collect_set("named")).alias("ingredients"))
    )
    substances = listings.select("ndc", "substance").filter(
        F.array_size(words("substance")) > 0
    )
    unmatched = F.filter(
        "ingredients", lambda x: F.array_size(F.array_except(x["words"], "label")) > 0
    )
    checked = lookup(
        links.join(large(substances), "ndc"),
        large(concept_ingredients),
        ["rxcui"],
        how="inner",
    )
    return checked.withColumn("label", words("substance")).withColumn(
        "foreign_ingredients", unmatched["ingredient"]
    )
