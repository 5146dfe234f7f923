"""Input readers shared across job packages."""

from pyspark.sql import SparkSession

from dosekin.operators.catalog import CatalogInputs
from dosekin.sources.schemas import (
    CONCEPT_NAMES,
    CONCEPT_RELATIONS,
    NDC_MAP,
    PACKAGES,
    PRODUCTS,
    RULES,
    Table,
)
from dosekin.sources.tables import Source, read_tables


def read_catalog_inputs(
    spark: SparkSession, source: Source, packages: Table = PACKAGES
) -> CatalogInputs:
    """Read the six catalog input tables, validating all of them before processing starts."""
    tables = (packages, PRODUCTS, RULES, NDC_MAP, CONCEPT_RELATIONS, CONCEPT_NAMES)
    return CatalogInputs(*read_tables(spark, source, *tables))
