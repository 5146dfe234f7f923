"""Resolve each listing to a terminology concept by table-wide voting.

Votes are aggregated and joined back instead of using a window function because the data is skewed:
a single concept or peer group can hold a large share of all listings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosekin.functions.ndc import normalize_ndc
from dosekin.operators.keyed import large, lookup, most_frequent
from dosekin.sources.workspace import materialize

PRESENTATION_COLUMNS = ("form_class", "strength_key")


def deduplicate_candidates(ndc_map: DataFrame) -> DataFrame:
    """Return distinct, non-null ``(ndc, rxcui)`` links, normalizing NDCs so that format variants count once."""
    links = ndc_map.select(normalize_ndc("ndc").alias("ndc"), "rxcui")
    return links.filter(
        F.col("ndc").isNotNull() & F.col("rxcui").isNotNull()
    ).distinct()


def attach_concepts(listings: DataFrame, links: DataFrame) -> DataFrame:
    """Join profiled listings to deduplicated ``links`` and materialize one narrow row per listing and concept."""
    return materialize(
        links.join(listings.select("ndc", *PRESENTATION_COLUMNS), "ndc"), "candidates"
    )


def collect_candidate_lists(ndc_map: DataFrame) -> DataFrame:
    """Collect the candidate concepts of each linked ``ndc`` into ``rxcuis``, in ascending order."""
    return (
        deduplicate_candidates(ndc_map)
        .groupBy("ndc")
        .agg(F.sort_array(F.collect_set("rxcui")).alias("rxcuis"))
    )


def attach_support(
    candidates: DataFrame, output_filter: Column | None = None
) -> DataFrame:
    """Add ``support``: the number of candidates with the same concept and presentation.

    ``output_filter`` limits the rows returned, but support is always counted over all candidates.
    """
    keyed = candidates.withColumn("claim", _build_peer_group_key("rxcui"))
    support = keyed.groupBy("claim").agg(F.count("*").alias("support"))
    scored_candidates = lookup(
        keyed if output_filter is None else keyed.filter(output_filter),
        large(support),
        ["claim"],
    )
    return scored_candidates.selectExpr(
        "ndc", "rxcui", "coalesce(support, 0) AS support"
    )


def choose_concept(scored_candidates: DataFrame) -> DataFrame:
    """Select the candidate with the highest support for each NDC, breaking ties by lowest ID."""
    return scored_candidates.groupBy("ndc").agg(
        most_frequent("rxcui", "support").alias("rxcui")
    )


def build_concept_candidates(listings: DataFrame, ndc_map: DataFrame) -> DataFrame:
    """Return all candidate concepts for each listing, with their ``support`` and a ``chosen`` flag."""
    scored_candidates = attach_support(
        attach_concepts(listings, deduplicate_candidates(ndc_map))
    )
    chosen = choose_concept(scored_candidates).withColumnRenamed("rxcui", "winner")
    return scored_candidates.join(chosen, "ndc").select(
        "ndc", "rxcui", "support", (F.col("rxcui") == F.col("winner")).alias("chosen")
    )


def attach_chosen_concept(listings: DataFrame) -> DataFrame:
    """Add ``rxcui``: the chosen candidate concept, or null if there is none.

    Expects materialized listings with ``rxcuis`` from :func:`collect_candidate_lists`. Only listings with
    multiple candidates are shuffled. The result is as cheap to reread as ``listings``.
    """
    is_ambiguous = F.isnotnull("rxcuis") & (F.array_size("rxcuis") > 1)
    candidates = listings.withColumn("is_contested", is_ambiguous).withColumn(
        "rxcui", F.explode("rxcuis")
    )
    chosen = choose_concept(attach_support(candidates, F.col("is_contested")))
    disambiguated = materialize(
        listings.filter(is_ambiguous).join(large(chosen), "ndc"), "contested"
    )
    return (
        listings.filter(~is_ambiguous)
        .withColumn("rxcui", F.get("rxcuis", 0))
        .unionByName(disambiguated)
    )


def choose_consensus_concept(
    votes: DataFrame, group_col: str, concept_col: str, output_col: str
) -> DataFrame:
    """Select, from each peer group's concepts, the one that is most frequent in the whole table.

    Each row of ``votes`` is weighted by ``n_listings``.
    """
    frequencies = votes.groupBy(concept_col).agg(F.sum("n_listings").alias("frequency"))
    return (
        lookup(votes, large(frequencies), [concept_col], how="inner")
        .groupBy(group_col)
        .agg(most_frequent(concept_col, "frequency").alias(output_col))
    )


def resolve_concepts(listings: DataFrame, show_brand_vote: bool = False) -> DataFrame:
    """Add ``resolved_rxcui`` and ``concept_bucket`` to linked listings using peer group consensus.

    Listings with the same presentation vote on a concept first by brand, then by substance. The consensus
    fills in a missing ``rxcui``. Related concepts have nearby IDs and so usually share a bucket of ten;
    an ID ending in 9 is replaced by the consensus if that falls in the next bucket. Listings without a
    strength do not vote. ``listings`` is read several times, so materialize it first.

    All eligible listings vote, but only those the consensus can change are shuffled for the join.
    ``show_brand_vote`` adds the results of both votes, ``brand_rxcui`` and ``substance_rxcui``, to every listing.
    """
    peer_keys = {
        "brand_peers": _build_peer_group_key("lower_brand"),
        "substance_peers": _build_peer_group_key("substance"),
    }
    has_strength = F.isnotnull("strength_key")
    eligible = listings.filter(has_strength).withColumn("lower_brand", F.lower("brand"))
    counts = eligible.groupBy(
        *PRESENTATION_COLUMNS, "lower_brand", "substance", "rxcui"
    ).agg(F.count("*").alias("n_listings"))
    brand_votes = materialize(counts, "votes").withColumn(
        "brand_peers", peer_keys["brand_peers"]
    )
    brand_consensus = large(
        choose_consensus_concept(brand_votes, "brand_peers", "rxcui", "brand_rxcui")
    )
    substance_votes = materialize(
        lookup(brand_votes, brand_consensus, ["brand_peers"], how="inner")
        .groupBy(
            *(f"brand_peers.{name}" for name in PRESENTATION_COLUMNS),
            "substance",
            "brand_rxcui",
        )
        .agg(F.sum("n_listings").alias("n_listings")),
        "second_votes",
    ).withColumn("substance_peers", peer_keys["substance_peers"])
    substance_consensus = materialize(
        choose_consensus_concept(
            substance_votes, "substance_peers", "brand_rxcui", "substance_rxcui"
        ),
        "consensus",
    )

    rxcui = F.col("rxcui")
    consensus = F.col("substance_rxcui")
    is_bucket_end = F.abs(rxcui % 10) == 9
    crosses_bucket = is_bucket_end & F.try_subtract(consensus, rxcui).between(1, 10)
    to_resolve = eligible.withColumns(peer_keys)
    to_resolve = (
        lookup(to_resolve, brand_consensus, ["brand_peers"])
        if show_brand_vote
        else to_resolve.filter(rxcui.isNull() | is_bucket_end)
    )
    passthrough = listings.filter(
        ~has_strength if show_brand_vote else ~has_strength | ~is_bucket_end
    )
    resolved = (
        lookup(to_resolve, large(substance_consensus), ["substance_peers"])
        .drop(*peer_keys, "lower_brand")
        .unionByName(passthrough, allowMissingColumns=True)
        .withColumn(
            "resolved_rxcui",
            F.when(rxcui.isNull() | crosses_bucket, consensus).when(
                has_strength, rxcui
            ),
        )
        .withColumn("concept_bucket", F.expr("resolved_rxcui DIV 10"))
    )
    return resolved if show_brand_vote else resolved.drop("substance_rxcui")


def _build_peer_group_key(group_col: Column | str) -> Column:
    """Build a peer group key from ``group_col`` and the presentation columns.

    The struct makes comparisons of its fields null-safe. Listings without a strength get a null key.
    """
    return F.when(
        F.isnotnull("strength_key"), F.struct(group_col, *PRESENTATION_COLUMNS)
    )
