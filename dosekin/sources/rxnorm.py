"""Read the raw pipe-delimited files of an RxNorm release."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosekin.sources.origins import with_origin
from dosekin.sources.schemas import Table

# The source file and published column order for each terminology table.
RRF_FILES = {
    "concept_name": (
        "RXNCONSO.RRF",
        "rxcui lat ts lui stt sui ispref rxaui saui scui sdui sab tty code str srl suppress cvf",
    ),
    "concept_relation": (
        "RXNREL.RRF",
        "rxcui1 rxaui1 stype1 rel rxcui2 rxaui2 stype2 rela rui srui sab sl dir rg suppress cvf",
    ),
    "ndc_map": (
        "RXNSAT.RRF",
        "rxcui lui sui rxaui stype code atui satui atn sab atv suppress cvf",
    ),
}


def read_rrf(spark: SparkSession, table_name: str, location: str) -> DataFrame:
    """Read one release file as string columns. Package codes come from the attributes named ``NDC``."""
    _, layout = RRF_FILES[table_name]
    schema = ", ".join(f"`{column}` string" for column in layout.split())
    df = spark.read.csv(location, schema=schema, sep="|", quote="")
    if table_name == "ndc_map":
        return df.filter(F.col("atn") == "NDC").select(
            F.col("atv").alias("ndc"), "rxcui"
        )
    return df


def read_checked_lines(spark: SparkSession, table: Table, location: str) -> DataFrame:
    """Parse each ``line`` of a release file into the table's columns, with source metadata and a ``reason`` if invalid.

    Non-NDC attributes are filtered out, unless the line is too malformed to identify the attribute.
    """
    layout = RRF_FILES[table.name][1].split()
    fields = {
        name: F.nullif(F.get("fields", index), F.lit(""))
        for index, name in enumerate(layout)
    }
    is_malformed = (F.array_size("fields") != len(layout) + 1) | ~F.col(
        "line"
    ).endswith("|")
    lines = with_origin(spark.read.text(location)).withColumnRenamed("value", "line")
    lines = lines.withColumn("fields", F.split("line", r"\|"))
    if table.name == "ndc_map":
        lines, fields["ndc"] = (
            lines.filter(is_malformed | (fields["atn"] == "NDC")),
            fields["atv"],
        )
    typed_columns = {
        name: fields[name].try_cast(data_type)
        for name, data_type in table.columns.items()
        if name in fields
    }
    has_invalid_id = F.greatest(
        *(
            fields[name].isNotNull() & value.isNull()
            for name, value in typed_columns.items()
        )
    )
    reason = F.when(is_malformed, "field_count").when(has_invalid_id, "bad_id")
    return lines.withColumns({**typed_columns, "reason": reason}).drop("fields")
