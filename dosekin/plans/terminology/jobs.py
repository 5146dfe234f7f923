"""Jobs for concept names, concept relations and the NDC-to-concept mapping."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosekin.errors import InputError
from dosekin.functions.descriptions import standardize_description
from dosekin.operators import hierarchy, quality, repairs, terminology
from dosekin.operators.catalog import materialize_listings
from dosekin.operators.concepts import build_concept_candidates
from dosekin.operators.keyed import union_tables
from dosekin.operators.ordered import number_rows
from dosekin.plans.inputs import read_catalog_inputs
from dosekin.sources.files import SharedPath
from dosekin.sources.origins import FILE, PLACE
from dosekin.sources.outputs import resolve_output_location, write_table
from dosekin.sources.rxnorm import RRF_FILES, read_checked_lines
from dosekin.sources.schemas import CONCEPT_NAMES, CONCEPT_RELATIONS, NDC_MAP
from dosekin.sources.tables import Source, read_table, read_tables
from dosekin.sources.workspace import materialize, materialize_result

logger = logging.getLogger(__name__)


def load_terminology(
    spark: SparkSession, release: str, output: str | None = None
) -> DataFrame:
    """Load a monthly release's pipe-delimited files into the three tables that a catalog build reads.

    ``release`` is the directory containing the files. The tables are written under ``output``, along with
    a ``quarantine`` table for lines with the wrong field count or a non-numeric ID. ``relation_row`` is the
    line number. Returns all loaded rows, with their table name in ``target``.
    """
    tables = (CONCEPT_NAMES, CONCEPT_RELATIONS, NDC_MAP)
    files = {table.name: f"{release}/{RRF_FILES[table.name][0]}" for table in tables}
    if missing := [
        file for file in files.values() if not SharedPath(spark, file).exists()
    ]:
        raise InputError(f"no such release file: {', '.join(missing)}")
    lines = {
        table.name: read_checked_lines(spark, table, files[table.name])
        for table in tables
    }
    output = resolve_output_location(spark, output, "terminology", lines.values())
    lines[CONCEPT_RELATIONS.name] = number_rows(
        lines[CONCEPT_RELATIONS.name], [FILE, PLACE], "relation_row"
    )
    write_table(
        union_tables(lines)
        .filter("reason IS NOT NULL")
        .select("target", "line", "reason"),
        f"{output}/quarantine",
    )
    valid_dfs = {
        table.name: lines[table.name].filter("reason IS NULL").select(*table.columns)
        for table in tables
    }
    written_df = union_tables(
        {name: write_table(df, f"{output}/{name}") for name, df in valid_dfs.items()}
    )
    return written_df.select("target", *written_df.drop("target").columns)


def concept_dose_forms(spark: SparkSession, source: Source) -> DataFrame:
    """Look up each concept's dose form and dose form group.

    Returns one row per concept that has a dose form edge, with the IDs and names of the form and its first
    parent. Values missing from the terminology are null.
    """
    return terminology.concept_dose_forms(
        *read_tables(spark, source, CONCEPT_RELATIONS, CONCEPT_NAMES)
    )


def concept_descriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Select each mapped concept's display name, preferring trade, then branded, then generic names.

    ``origin`` records which type was used. A generic concept that has a trade name is shown under that name.
    """
    ndc_map, relations, names = read_tables(
        spark, source, NDC_MAP, CONCEPT_RELATIONS, CONCEPT_NAMES
    )
    return terminology.lookup_description(
        terminology.get_mapped_concepts(ndc_map), relations, names
    )


def standardize_descriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Normalize every branded and generic drug name to the catalog's standard format.

    Abbreviates hydrochloride, normalizes unit casing, moves a leading size or duration after the
    strength and separates ingredients with semicolons.
    """
    drugs = terminology.select_concepts(
        read_table(spark, source, CONCEPT_NAMES), "SBD", "SCD"
    )
    return drugs.select(
        "rxaui", "rxcui", standardize_description("str").alias("description")
    )


def check_terminology(spark: SparkSession, source: Source) -> DataFrame:
    """Count the duplicate, incomplete, ambiguous and unnamed edges that a build would traverse.

    Returns one row per edge type. ``n_ambiguous`` counts concepts with multiple targets (the build uses
    the first); ``n_unnamed`` counts edges whose target concept has no name.
    """
    return quality.check_terminology(
        *read_tables(spark, source, CONCEPT_RELATIONS, CONCEPT_NAMES)
    )


def concept_ancestors(spark: SparkSession, source: Source) -> DataFrame:
    """List all ancestors of each concept, for rolling packages up to groups and classes.

    Returns one row per concept and ancestor, with the number of edges between them. Concepts in a cycle are
    ancestors of each other, but never of themselves.
    """
    return hierarchy.concept_ancestors(read_table(spark, source, CONCEPT_RELATIONS))


def concept_ingredients(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each mapped concept to its active ingredients, to identify products affected by a recall.

    Returns one row per concept and ingredient reachable through generic names, components and
    reformulations, with the shortest path length in edges.
    """
    return hierarchy.find_concept_ingredients(
        *read_tables(spark, source, NDC_MAP, CONCEPT_RELATIONS, CONCEPT_NAMES)
    )


def current_concepts(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each reformulated concept to its current concept, and flag cycles.

    Returns one row per concept that has a successor. If the chain reaches a cycle, ``in_cycle`` is set and
    there is no current concept.
    """
    return hierarchy.resolve_current_concepts(
        read_table(spark, source, CONCEPT_RELATIONS)
    )


def stale_mappings(spark: SparkSession, source: Source) -> DataFrame:
    """List the NDCs that are still mapped to a reformulated concept, with its replacement.

    Returns one row per stale link. If the replacement is ``already_linked``, the stale link can simply be
    dropped. A cyclic reformulation chain has no replacement.
    """
    return hierarchy.find_stale_mappings(
        *read_tables(spark, source, NDC_MAP, CONCEPT_RELATIONS)
    )


def wrong_ingredient_links(spark: SparkSession, source: Source) -> DataFrame:
    """Find packages linked to a concept with an ingredient that is not on their label.

    If such a link is ``chosen``, the package can get another drug's description and code. Returns one row
    per link, with its ``foreign_ingredients`` and the best-supported candidate that has none.
    """
    packages, products, rules, ndc_map, relations, names = read_catalog_inputs(
        spark, source
    )
    listings = materialize_listings(packages, products, rules)
    ingredients = hierarchy.find_concept_ingredients(ndc_map, relations, names)
    return repairs.wrong_ingredient_links(
        build_concept_candidates(listings, ndc_map), listings, ingredients
    )


def apply_link_repairs(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a corrected NDC-to-concept mapping and return the packages whose links or code change.

    Recovers malformed NDCs where unambiguous, replaces reformulated concepts with their current ones, then
    removes links with an ingredient that is not on the label. Writes two tables under ``output``:
    ``ndc_map``, ready for ``build_catalog``, and ``changes``, the affected rows with their repairs. Votes are
    counted across the whole table, so a package can be ``recoded`` even if its own links are unchanged.
    """
    inputs = read_catalog_inputs(spark, source)
    output = resolve_output_location(spark, output, "link_repairs", inputs)

    def repair_and_compare() -> DataFrame:
        listings = materialize_listings(
            inputs.packages, inputs.products, inputs.rules, ndc_map=inputs.ndc_map
        )
        repaired_links = materialize(
            repairs.repair_links(inputs, listings), "repaired_links"
        )
        write_table(
            repaired_links.filter(F.array_size("repairs") > 0), f"{output}/changes"
        )
        retained_links = repaired_links.filter(
            ~F.array_contains("repairs", "removed")
        ).select(*NDC_MAP.columns)
        return repairs.compare_maps(
            inputs, listings, write_table(retained_links, f"{output}/{NDC_MAP.name}")
        )

    affected_packages = materialize_result(repair_and_compare, "relinked_packages")
    logger.info(
        "The corrected map in %s recodes %d packages",
        output,
        affected_packages.filter("recoded").count(),
    )
    return affected_packages


def ambiguous_concept_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group concepts into connected components linked by shared NDCs.

    Returns one row per mapped concept. Each group is identified by its lowest concept ID. Large groups
    show where concept selection depends most on voting.
    """
    return hierarchy.group_ambiguous_concepts(read_table(spark, source, NDC_MAP))
