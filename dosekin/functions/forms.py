"""Normalize dosage forms, routes and containers to the categories relevant for substitution."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dosekin.functions.reuse import built_once
from dosekin.functions.text import title_case

# Route priority order: a product with multiple routes is assigned the first match.
LEADING_ROUTES = ("INTRAMUSCULAR", "EPIDURAL", "INTRAVENOUS", "INFILTRATION")

# Routes that classify a product as injectable regardless of its dosage form.
INJECTION_ROUTES = (
    "EPIDURAL",
    "INFILTRATION",
    "INTRACAVERNOUS",
    "INTRADERMAL",
    "INTRAMUSCULAR",
    "INTRATHECAL",
    "INTRAVENOUS",
    "INTRAVENTRICULAR",
    "INTRAVESICAL",
    "INTRAVITREAL",
    "PARENTERAL",
    "PERINEURAL",
    "SUBCUTANEOUS",
)

# Routes that map to a dedicated form class.
ROUTE_CLASSES = {
    "AURICULAR (OTIC)": "OTIC",
    "IRRIGATION": "IRRIGATION",
    "OPHTHALMIC": "OPHTHALMIC",
}

# Terminology dose forms that do not specify a container.
GENERIC_INJECTIONS = ("Injectable Solution", "Injectable Suspension", "Injection")

# Form classes that are published as the route without a terminology lookup.
ACCEPTED_ROUTES = (
    "BUCCAL",
    "CHEWABLE",
    "DENTAL",
    "DISINTEGRATING ORAL",
    "DRUG IMPLANT",
    "GRANULE",
    "INHALANT",
    "INJECTABLE",
    "INTRAPERITONEAL",
    "INTRATRACHEAL",
    "IRRIGATION",
    "LOZENGE",
    "MEDICATED PAD OR TAPE",
    "MOUTHWASH",
    "MUCOSAL",
    "NASAL",
    "OPHTHALMIC",
    "ORAL",
    "ORAL CREAM",
    "ORAL FILM",
    "ORAL FOAM",
    "ORAL GEL",
    "ORAL LIQUID",
    "ORAL OINTMENT",
    "ORAL PASTE",
    "ORAL POWDER",
    "ORAL SPRAY",
    "OTIC",
    "PASTE",
    "PELLET",
    "PILL",
    "PYELOCALYCEAL",
    "RECTAL",
    "SHAMPOO",
    "SOAP",
    "SUBLINGUAL",
    "TOOTHPASTE",
    "TOPICAL",
    "TRANSDERMAL",
    "URETHRAL",
    "VAGINAL",
)


def simplify_container(container: str) -> Column:
    """Drop qualifiers: ``VIAL, SINGLE-DOSE`` is a ``VIAL``."""
    return F.substring_index(container, ",", 1)


@built_once
def simplify_form(form: str) -> Column:
    """Normalize all injection forms to ``INJECTABLE``."""
    return F.when(F.col(form).contains("INJECT"), "INJECTABLE").otherwise(F.col(form))


@built_once
def simplify_route(route: str) -> Column:
    """Reduce a route list to its highest-priority match in ``LEADING_ROUTES``, or leave it unchanged."""
    route_matches = (
        F.when(F.col(route).contains(name), name) for name in LEADING_ROUTES
    )
    return F.coalesce(*route_matches, route)


@built_once
def form_class(simple_form: str, simple_route: str, container: str) -> Column:
    """Derive the coarse class within which packages are compared. Route rules take precedence over the form."""
    route = F.col(simple_route)
    return F.coalesce(
        F.when(
            (F.col(container) == "INJECTION") | route.isin(*INJECTION_ROUTES),
            "INJECTABLE",
        ),
        F.when(route.contains("INHALATION"), "INHALANT"),
        *(
            F.when(route == name, route_class)
            for name, route_class in ROUTE_CLASSES.items()
        ),
        simple_form,
    )


@built_once
def resolve_dosage_form(dose_form: str, container: str) -> Column:
    """Return the terminology dose form, or the container if the form is null or a generic injection."""
    is_specific = ~F.col(dose_form).isin(*GENERIC_INJECTIONS)
    return F.when(is_specific, F.col(dose_form)).otherwise(title_case(container))


@built_once
def resolve_route(own_class: str, dose_form_group: str) -> Column:
    """Return the form class if it is an accepted route; otherwise prefer the terminology group, if present."""
    group, suffix = F.col(dose_form_group), " Product"
    prefix_length = F.length(group) - F.when(
        group.contains(suffix), len(suffix)
    ).otherwise(0)
    accepted_route = F.when(F.col(own_class).isin(*ACCEPTED_ROUTES), F.col(own_class))
    return F.coalesce(accepted_route, F.upper(F.left(group, prefix_length)), own_class)
