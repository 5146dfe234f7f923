"""Validate package substitutions and find substitutes for unavailable packages.

``listings`` is the output of :func:`dosekin.operators.catalog.build_keyed_listings`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosekin.functions.codes import key_parts
from dosekin.functions.numbers import is_positive
from dosekin.operators.catalog import KEY_COLUMNS
from dosekin.operators.keyed import large, lookup
from dosekin.operators.purchases import match_ndcs
from dosekin.operators.supply import extract_marketing_spans
from dosekin.sources.workspace import materialize, materialize_with_metrics

# Columns that determine the substitute for an ordered package.
DEMAND_KEY = ["equivalence_key", "package_count"]
DAILY_DEMAND_KEY = [*DEMAND_KEY, "day"]


def check_pairs(pairs: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each distinct pair with its ``n_lines``, its ``verdict``, and the key parts that differ."""
    parts = key_parts(*KEY_COLUMNS)
    entry = F.struct("ndc", *(part.alias(name) for name, part in parts.items()))
    entries = materialize(listings.select("ndc", entry.alias("entry")), "key_parts")

    ordered = F.col("ordered")
    received = F.col("received")
    # Rebuild each key by concatenating its parts, to avoid carrying it through the joins.
    ordered_key, received_key = (
        F.concat(*(side[name] for name in parts)) for side in (ordered, received)
    )
    verdict = (
        F.when(
            F.coalesce(ordered["ndc"], "ordered_ndc")
            == F.coalesce(received["ndc"], "received_ndc"),
            "same",
        )
        .when(ordered_key == received_key, "interchangeable")
        .when(ordered_key != received_key, "different")
        .otherwise("unknown")
    )
    is_different = F.col("verdict") == "different"
    differences = F.array(
        *(
            F.when(is_different & (ordered[name] != received[name]), name)
            for name in parts
        )
    )
    pair_counts = pairs.groupBy("ordered_ndc", "received_ndc").agg(
        F.count("*").alias("n_lines")
    )
    # Identical raw NDCs skip the listing lookup, since it cannot change their verdict.
    is_identical = F.expr("ordered_ndc <=> received_ndc")
    return (
        pair_counts.filter(~is_identical)
        .transform(match_ndcs, "ordered_ndc", entries, "ordered")
        .transform(match_ndcs, "received_ndc", entries, "received")
        .unionByName(pair_counts.filter(is_identical), allowMissingColumns=True)
        .withColumn("verdict", verdict)
        .select(
            "ordered_ndc",
            "received_ndc",
            "n_lines",
            "verdict",
            F.array_compact(differences).alias("differences"),
        )
    )


def get_order_reject_reason() -> Column:
    """Return the reject reason for an order line, or null if it is valid."""
    return (
        F.when(F.isnull("ndc"), "no_ndc")
        .when(F.isnull("order_date"), "no_date")
        .when(~is_positive("packages").eqNullSafe(True), "bad_quantity")
    )


def fill_orders(
    orders: DataFrame, listings: DataFrame, directory_packages: DataFrame
) -> DataFrame:
    """Add each line's ``outcome``, ``supplied_ndc`` and ``supplied_packages``. Listings need ``package_count``."""
    # Keep one span per package and start day, which bounds the array size regardless of the row count.
    ndc_spans = (
        extract_marketing_spans(directory_packages)
        .groupBy("ndc", "start")
        .agg(F.max("stop").alias("stop"))
        .groupBy("ndc")
        .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )
    eligible_key = F.when(F.col("package_count") > 0, F.col("equivalence_key")).alias(
        "equivalence_key"
    )
    catalog = materialize(
        listings.select("ndc", eligible_key, "package_count").join(
            ndc_spans, "ndc", "full"
        ),
        "on_sale",
    )

    day = F.unix_date("order_date")
    is_available = F.exists(
        "entry.spans", lambda span: day.between(span["start"], span["stop"])
    ).eqNullSafe(True)
    order_lines, (first_day, last_day) = materialize_with_metrics(
        match_ndcs(
            orders, "ndc", catalog.select("ndc", F.struct(catalog.columns)), "entry"
        )
        .withColumns({"day": day, "is_available": is_available})
        .select(
            *orders.columns,
            "day",
            "is_available",
            "entry.equivalence_key",
            "entry.package_count",
        ),
        "order_lines",
        F.zeroifnull(F.min("day")),
        F.zeroifnull(F.max("day")),
    )
    needs_substitute = (
        ~F.col("is_available") & F.isnotnull("equivalence_key") & F.isnotnull("day")
    )
    spans = materialize(
        _filter_candidate_spans(catalog, first_day, last_day), "competing_spans"
    )
    timelines = _build_offer_timelines(
        order_lines.filter(needs_substitute), spans, first_day, last_day
    )
    changes_to_date = F.filter("timeline", lambda item: item["day"] <= F.col("day"))
    with_offers = (
        lookup(order_lines.filter(needs_substitute), large(timelines), DEMAND_KEY)
        .select(
            *order_lines.columns,
            F.try_element_at(changes_to_date, F.lit(-1))["offer"].alias("offer"),
        )
        .unionByName(order_lines.filter(~needs_substitute), allowMissingColumns=True)
    )

    quantity = F.col("packages") * F.col("package_count") / F.col("offer.count")
    # Doubles beyond 2^53 are already integers and could overflow ceil.
    rounded_quantity = F.when(
        quantity < 2**53, F.ceil(quantity).cast("double")
    ).otherwise(quantity)
    outcome = (
        F.when(F.col("is_available"), "as_ordered")
        .when(F.isnull("offer"), "unfilled")
        .otherwise("substituted")
    )
    return with_offers.select(
        *orders.drop("packages").columns,
        F.col("packages").alias("ordered_packages"),
        outcome.alias("outcome"),
        F.expr("if(is_available, ndc, offer.ndc) AS supplied_ndc"),
        F.when(F.col("is_available"), F.col("packages"))
        .otherwise(rounded_quantity)
        .alias("supplied_packages"),
    )


def _filter_candidate_spans(
    catalog: DataFrame, first_day: int, last_day: int
) -> DataFrame:
    """Return the spans that could supply a substitute, clipped to the date range.

    A package on sale for the whole range always outranks higher NDCs of its class and count, so those are pruned.
    """
    spans = (
        catalog.dropna(subset="equivalence_key")
        .select("ndc", *DEMAND_KEY, F.inline("spans"))
        .withColumns(
            {
                "start": F.greatest("start", F.lit(first_day)),
                "stop": F.least("stop", F.lit(last_day)),
            }
        )
        .filter("start <= stop")
    )
    full_range_spans = spans.filter(
        (F.col("start") == first_day) & (F.col("stop") == last_day)
    )
    cutoffs = full_range_spans.groupBy(DEMAND_KEY).agg(F.min("ndc").alias("steady_ndc"))
    return (
        lookup(spans, large(cutoffs), DEMAND_KEY)
        .filter("steady_ndc IS NULL OR ndc <= steady_ndc")
        .drop("steady_ndc")
    )


def _build_offer_timelines(
    order_lines: DataFrame, spans: DataFrame, first_day: int, last_day: int
) -> DataFrame:
    """Build a ``timeline`` of offer changes for each class and package count in ``order_lines``.

    An offer can only change when a package in the class enters or leaves the market, so offers are computed for
    those days and the first order day, regardless of the number of lines. A timeline has at most one entry per day.
    """
    change_days = (
        spans.withColumn("day", F.explode(F.array("start", F.col("stop") + 1)))
        .filter(F.col("day").between(first_day + 1, last_day))
        .groupBy("equivalence_key")
        .agg(F.collect_set("day").alias("turns"))
    )
    later_days = F.coalesce(
        F.filter("turns", lambda day: day.between(F.col("since") + 1, F.col("until"))),
        F.array(),
    )
    daily_demand = (
        order_lines.groupBy(DEMAND_KEY)
        .agg(F.min("day").alias("since"), F.max("day").alias("until"))
        .transform(lookup, large(change_days), ["equivalence_key"])
        .select(
            *DEMAND_KEY,
            F.explode(F.array_append(later_days, F.col("since"))).alias("day"),
        )
    )
    changes = F.filter(
        "timeline",
        lambda item, index: ~item["offer"].eqNullSafe(
            F.get("timeline", index - 1)["offer"]
        ),
    )
    return (
        _nearest_offers(materialize(daily_demand, "needs"), spans, first_day, last_day)
        .groupBy(DEMAND_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("day", "offer"))).alias("timeline"))
        .withColumn("timeline", changes)
    )


def _nearest_offers(
    needs: DataFrame, spans: DataFrame, first_day: int, last_day: int
) -> DataFrame:
    """Add ``offer``: the same-class package on sale that day with the closest count, then lowest NDC, or null.

    Avoids a range join by bucketing days into power-of-two blocks, as in a segment tree. A span splits into at
    most two blocks of each size, a day falls in one block of each size, and a block keeps one package per count.
    """
    max_level = (last_day - first_day).bit_length()
    block_sizes = F.explode(F.lit([1 << level for level in range(max_level + 1)]))
    start = F.col("start") - first_day
    end = F.when(F.col("stop") < last_day, F.col("stop") + 1 - first_day).otherwise(
        1 << max_level
    )
    low = F.ceil(start / F.col("n_days"))
    high = F.floor(end / F.col("n_days"))
    blocks = F.array(F.when(low % 2 == 1, low), F.when(high % 2 == 1, high - 1))
    offers_by_block = (
        spans.withColumn("n_days", block_sizes)
        .filter(low < high)
        .withColumn("block", F.explode(F.array_compact(blocks)))
        .groupBy(
            "equivalence_key", "n_days", "block", F.col("package_count").alias("count")
        )
        .agg(F.min("ndc").alias("ndc"))
        .groupBy("equivalence_key", "n_days", "block")
        .agg(F.collect_list(F.struct("ndc", "count")).alias("offers"))
    )

    def build_sort_key(offer: Column) -> Column:
        count_diff = F.abs(offer["count"] - F.col("package_count"))
        return F.struct(
            count_diff.alias("gap"),
            offer["ndc"].alias("ndc"),
            offer["count"].alias("count"),
        )

    return (
        needs.withColumn("n_days", block_sizes)
        .withColumn("block", F.floor((F.col("day") - first_day) / F.col("n_days")))
        .join(large(offers_by_block), ["equivalence_key", "n_days", "block"])
        .select(
            *DAILY_DEMAND_KEY,
            F.array_min(F.transform("offers", build_sort_key)).alias("offer"),
        )
        .unionByName(needs, allowMissingColumns=True)
        .groupBy(DAILY_DEMAND_KEY)
        .agg(F.min("offer").alias("offer"))
    )
