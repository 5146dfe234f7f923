"""Traversals of the terminology's concept graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosekin.functions.ndc import normalize_ndc_or_null
from dosekin.operators.concepts import deduplicate_candidates
from dosekin.operators.graphs import group_by_shared_keys, shortest_paths
from dosekin.operators.keyed import lookup
from dosekin.operators.terminology import (
    lookup_first_name,
    lookup_first_target,
    get_mapped_concepts,
    select_relations,
)
from dosekin.sources.workspace import materialize

# Relation types traversed from a drug to its ingredients.
INGREDIENT_RELATIONS = (
    "has_tradename",
    "constitutes",
    "ingredient_of",
    "reformulation_of",
)


def concept_ancestors(relations: DataFrame) -> DataFrame:
    """Find each concept's ancestors across all vocabularies, with the shortest distance to each."""
    edges = relations.filter(F.col("rela") == "inverse_isa").selectExpr(
        "rxcui1 AS source", "rxcui2 AS target", "true AS wanted"
    )
    return shortest_paths(edges).selectExpr(
        "source AS rxcui", "target AS ancestor_rxcui", "distance"
    )


def find_concept_ingredients(
    ndc_map: DataFrame, relations: DataFrame, names: DataFrame
) -> DataFrame:
    """Find all ingredients reachable from each mapped concept, including itself if it is an ingredient."""
    ingredients = lookup_first_name(names, "IN", "target", "ingredient")
    edges = (
        select_relations(relations, *INGREDIENT_RELATIONS)
        .selectExpr("rxcui1 AS source", "rxcui2 AS target")
        .transform(
            lookup, ingredients.selectExpr("target", "true AS wanted"), ["target"]
        )
        .fillna({"wanted": False})
    )
    self_paths = ingredients.selectExpr("target AS source", "target", "0 AS distance")
    return (
        shortest_paths(edges)
        .unionByName(self_paths)
        .withColumnRenamed("source", "rxcui")
        .transform(lookup, get_mapped_concepts(ndc_map), ["rxcui"], how="left_semi")
        .transform(lookup, ingredients, ["target"])
        .selectExpr("rxcui", "target AS ingredient_rxcui", "ingredient", "distance")
    )


def resolve_current_concepts(relations: DataFrame) -> DataFrame:
    """Resolve reformulated concepts to their current concept by following first successors, flagging cycles."""
    relations_with_target = relations.filter(F.isnotnull("rxcui2"))
    successors = materialize(
        lookup_first_target(
            relations_with_target, "reformulation_of", "source", "target"
        ),
        "successors",
    )
    superseded = successors.selectExpr("source AS target", "false AS wanted")
    edges = lookup(successors, superseded, ["target"]).fillna({"wanted": True})
    return (
        successors.select("source")
        .join(shortest_paths(edges), "source", "left")
        .selectExpr(
            "source AS rxcui",
            "target AS current_rxcui",
            "distance AS n_steps",
            "target IS NULL AS in_cycle",
        )
    )


def find_stale_mappings(ndc_map: DataFrame, relations: DataFrame) -> DataFrame:
    """Find package codes mapped to reformulated concepts, flagging those also mapped to the current concept."""
    mappings = deduplicate_candidates(ndc_map)
    existing_mappings = mappings.selectExpr(
        "ndc", "rxcui AS current_rxcui", "true AS already_linked"
    )
    return (
        lookup(mappings, resolve_current_concepts(relations), ["rxcui"], how="inner")
        .transform(lookup, existing_mappings, ["ndc", "current_rxcui"])
        .fillna({"already_linked": False})
        .select("ndc", "rxcui", "current_rxcui", "already_linked")
    )


def group_ambiguous_concepts(ndc_map: DataFrame) -> DataFrame:
    """Group concepts that are directly or transitively connected by shared package codes."""
    mappings = ndc_map.select(
        normalize_ndc_or_null("ndc").alias("ndc"), "rxcui"
    ).dropna()
    return group_by_shared_keys(mappings, member="rxcui", key="ndc").withColumnsRenamed(
        {"root": "group_rxcui", "n_members": "n_concepts", "n_keys": "n_ndcs"}
    )
