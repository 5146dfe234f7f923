"""Drug terminology lookups, deduplicated to one row per concept before joining to packages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosekin.operators.keyed import first_per_key, lookup

# Other vocabularies reuse the same relation and term types with different meanings.
VOCABULARY = "RXNORM"


def select_relations(relations: DataFrame, *relation_types: str) -> DataFrame:
    """Filter to RxNorm relations of the given types."""
    return relations.filter(
        (F.col("sab") == VOCABULARY) & F.col("rela").isin(*relation_types)
    )


def select_concepts(names: DataFrame, *term_types: str) -> DataFrame:
    """Filter to RxNorm concept names of the given term types."""
    return names.filter((F.col("sab") == VOCABULARY) & F.col("tty").isin(*term_types))


def get_mapped_concepts(ndc_map: DataFrame) -> DataFrame:
    """Return the distinct concepts that at least one NDC maps to."""
    return ndc_map.select("rxcui").filter(F.col("rxcui").isNotNull()).distinct()


def lookup_first_target(
    relations: DataFrame, relation_type: str, source_col: str, target_col: str
) -> DataFrame:
    """Return each concept's first relation of the given type, as ``source_col`` and ``target_col``."""
    edges = first_per_key(
        select_relations(relations, relation_type), ["rxcui1"], "relation_row"
    )
    return edges.filter(F.col("rxcui1").isNotNull()).select(
        F.col("rxcui1").alias(source_col), F.col("rxcui2").alias(target_col)
    )


def lookup_first_name(
    names: DataFrame, term_type: str, concept_col: str, name_col: str
) -> DataFrame:
    """Return each concept's first name of the given term type, as ``concept_col`` and ``name_col``."""
    deduplicated = first_per_key(select_concepts(names, term_type), ["rxcui"], "rxaui")
    return deduplicated.select(
        F.col("rxcui").alias(concept_col), F.col("str").alias(name_col)
    )


def lookup_dose_form(relations: DataFrame, names: DataFrame) -> DataFrame:
    """Look up each concept's dose form."""
    edges = lookup_first_target(relations, "dose_form_of", "rxcui", "dose_form_rxcui")
    return lookup(
        edges,
        lookup_first_name(names, "DF", "dose_form_rxcui", "dose_form"),
        ["dose_form_rxcui"],
    )


def lookup_dose_form_group(relations: DataFrame, names: DataFrame) -> DataFrame:
    """Look up each dose form's group, defined as its first parent."""
    edges = lookup_first_target(
        relations, "inverse_isa", "dose_form_rxcui", "group_rxcui"
    )
    return lookup(
        edges,
        lookup_first_name(names, "DFG", "group_rxcui", "dose_form_group"),
        ["group_rxcui"],
    )


def lookup_brand_name(relations: DataFrame, names: DataFrame) -> DataFrame:
    """Look up each concept's trade name: the branded name of its first ``tradename_of`` target."""
    edges = lookup_first_target(relations, "tradename_of", "rxcui", "trade_rxcui")
    return lookup(
        edges, lookup_first_name(names, "SBD", "trade_rxcui", "trade"), ["trade_rxcui"]
    )


def concept_dose_forms(relations: DataFrame, names: DataFrame) -> DataFrame:
    """Return each concept's dose form and group, using the first relation even if its target has no name."""
    dose_forms = lookup_first_name(names, "DF", "dose_form_rxcui", "dose_form").join(
        lookup_dose_form_group(relations, names), "dose_form_rxcui", "full"
    )
    return lookup(
        lookup_first_target(relations, "dose_form_of", "rxcui", "dose_form_rxcui"),
        dose_forms,
        ["dose_form_rxcui"],
    )


def lookup_description(
    concepts: DataFrame, relations: DataFrame, names: DataFrame
) -> DataFrame:
    """Look up each distinct concept's display name, preferring trade, then its own branded, then generic."""
    name_lookups = {
        "trade": lookup_brand_name(relations, names),
        "branded": lookup_first_name(names, "SBD", "rxcui", "branded"),
        "generic": lookup_first_name(names, "SCD", "rxcui", "generic"),
    }
    for name_lookup in name_lookups.values():
        concepts = concepts.join(name_lookup, "rxcui", "left")
    origin = F.coalesce(
        *(F.when(F.col(name).isNotNull(), name) for name in name_lookups)
    )
    return concepts.select(
        "rxcui", F.coalesce(*name_lookups).alias("description"), origin.alias("origin")
    )


def build_concept_facts(
    ndc_map: DataFrame, relations: DataFrame, names: DataFrame
) -> DataFrame:
    """Build the catalog's lookup of dose form, dose form group and description for each mapped concept."""
    return (
        lookup_description(get_mapped_concepts(ndc_map), relations, names)
        .join(concept_dose_forms(relations, names), "rxcui", "left")
        .select(
            "rxcui",
            "dose_form",
            "dose_form_group",
            F.col("description").alias("concept_text"),
        )
    )
