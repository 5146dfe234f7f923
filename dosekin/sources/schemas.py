"""Schema definitions for all input tables."""

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Table:
    """The schema of an input table.

    ``optional`` columns load as null when missing from a source. ``position`` names the column that
    defines row order; rows in text files without it are numbered in file order.
    """

    name: str
    columns: dict[str, str]
    optional: frozenset[str] = frozenset()
    position: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def requiring(self, *columns: str) -> "Table":
        """Return a copy of this schema with the given optional columns marked as required."""
        return replace(self, optional=self.optional - set(columns))

    def without(self, *columns: str) -> "Table":
        """Return a copy of this schema without the given columns."""
        remaining_columns = {
            name: data_type
            for name, data_type in self.columns.items()
            if name not in columns
        }
        return replace(
            self,
            columns=remaining_columns,
            position=None if self.position in columns else self.position,
        )


PACKAGES = Table(
    "drug_package",
    {
        "package_row": "bigint",
        "productndc": "string",
        "ndcpackagecode": "string",
        "packagedescription": "string",
        "startmarketingdate": "date",
        "endmarketingdate": "date",
        "sample_package": "string",
        "listed_at": "timestamp_ntz",
    },
    optional=frozenset(
        {"startmarketingdate", "endmarketingdate", "sample_package", "listed_at"}
    ),
    position="package_row",
)

PRODUCTS = Table(
    "drug_product",
    {
        "product_row": "bigint",
        "productndc": "string",
        "producttypename": "string",
        "proprietaryname": "string",
        "nonproprietaryname": "string",
        "dosageformname": "string",
        "routename": "string",
        "applicationnumber": "string",
        "labelername": "string",
        "substancename": "string",
        "active_numerator_strength": "string",
        "active_ingred_unit": "string",
        "deaschedule": "string",
    },
    optional=frozenset({"producttypename"}),
    position="product_row",
)

NDC_MAP = Table("ndc_map", {"ndc": "string", "rxcui": "bigint"})

CONCEPT_NAMES = Table(
    "concept_name",
    {
        "rxaui": "bigint",
        "rxcui": "bigint",
        "sab": "string",
        "tty": "string",
        "str": "string",
    },
)

CONCEPT_RELATIONS = Table(
    "concept_relation",
    {
        "relation_row": "bigint",
        "rxcui1": "bigint",
        "rxcui2": "bigint",
        "rela": "string",
        "sab": "string",
    },
    position="relation_row",
)

RULES = Table(
    "substance_rule",
    {
        "rule_id": "bigint",
        "rule_kind": "string",
        "applies_to": "string",
        "from_value": "double",
        "from_unit": "string",
        "to_value": "double",
        "to_unit": "string",
    },
    position="rule_id",
)

OLD_CATALOG = Table(
    "old_catalog",
    {
        "ndc": "string",
        "equivalence_code": "string",
        "description": "string",
        "strength": "string",
        "measure": "string",
    },
)
NEW_CATALOG = replace(OLD_CATALOG, name="new_catalog")
PUBLISHED_CATALOG = Table("catalog", {**OLD_CATALOG.columns, "supplier": "string"})
COUNTED_CATALOG = Table(
    "catalog",
    {"ndc": "string", "equivalence_code": "string", "package_count": "bigint"},
)

PURCHASES = Table(
    "purchases",
    {"ndc": "string", "purchase_date": "date", "packages": "double", "total": "double"},
)
ORDERS = Table(
    "package_orders",
    {"order_id": "string", "order_date": "date", "ndc": "string", "packages": "double"},
    optional=frozenset({"order_id"}),
)
SUBSTITUTIONS = Table(
    "substitutions", {"ordered_ndc": "string", "received_ndc": "string"}
)

SAMPLE = Table(
    "sampled_pairs",
    {
        "ndc": "string",
        "partner_ndc": "string",
        "dosage_route": "string",
        "weight": "double",
    },
)
VERDICTS = Table(
    "verdicts",
    {
        "ndc": "string",
        "partner_ndc": "string",
        "verdict_date": "date",
        "interchangeable": "boolean",
    },
)

RELEASES = Table(
    "catalog_release",
    {
        "ndc": "string",
        "release_date": "date",
        "equivalence_code": "string",
        "supplier": "string",
        "description": "string",
        "strength": "string",
        "measure": "string",
    },
)

CROSSWALK = Table(
    "billing_crosswalk",
    {
        "hcpcs_code": "string",
        "effective_date": "date",
        "short_description": "string",
        "ndc2": "string",
        "drug_name": "string",
        "pkg_size": "double",
        "pkg_qty": "double",
        "billunitspkg": "double",
        "labeler_name": "string",
    },
    optional=frozenset({"labeler_name"}),
)

LIMITS = Table(
    "billing_limit",
    {
        "limit_row": "bigint",
        "hcpcs_code": "string",
        "effective_date": "date",
        "payment_limit": "double",
        "posted_at": "timestamp_ntz",
    },
    position="limit_row",
)

STATUSES = Table(
    "billing_status", {"hcpcs_code": "string", "effective_date": "date", "si": "string"}
)

DELIVERIES = Table(
    "price_delivery",
    {
        "delivery_id": "bigint",
        "effective_date": "date",
        "received_at": "timestamp_ntz",
        "crosswalk_csv": "binary",
        "limit_csv": "binary",
        "status_csv": "binary",
    },
)
