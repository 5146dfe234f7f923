"""Mix sources to target weights by entropy balancing (Hainmueller 2012), using only built-in Spark functions.

Each document gets a sampling *rate*: its expected number of copies in the mix. Among all rates that meet
every source's target word count, these minimize the relative entropy to one copy each. They have the
form ``min(max_copies, exp(tilt * size))``, where each source's tilt minimizes a convex dual whose gradient
is the source's expected word count minus its target. Long documents are therefore the first to be dropped
when a source is downsampled, and the first to be repeated when it is upsampled.

Documents with the same source and size share a rate, so Newton's method and the rounding run over these
*strata*. A source's number of strata is bounded by the word count of its longest document. Texts are
read once and never shuffled, and only scalars are collected to the driver, however many sources there are.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosekin.functions.numbers import is_positive
from dosekin.llm.documents import (
    DOC_KEY,
    id_and_text,
    select_with_doc_key,
    attach_document_rows,
)
from dosekin.llm.words import NOT_SPACE_PATTERN
from dosekin.operators.keyed import lookup
from dosekin.operators.ordered import add_running_total
from dosekin.sources.workspace import (
    release_materialized,
    materialize,
    materialize_with_metrics,
)

STRATUM_KEY = ["source", "size"]

# Rates have converged once within this fraction of the target plus this many words. Rounding absorbs the residual.
RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-3
# Bisection alone reaches the floating-point precision of a tilt in fewer iterations.
MAX_ITERATIONS = 100


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix with ``share`` times the corpus word count and at most ``max_copies`` of any document.

    ``seed`` determines which documents of the same source and size have their rate rounded up.
    """

    share: float = 1.0
    max_copies: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.share < float("inf") or self.max_copies < 1:
            raise ValueError(
                "share must be finite and not negative, and max_copies at least 1"
            )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` per document.

    ``docs`` must have a ``source`` column, which ``weights`` maps to a ``weight``. Null is treated as a
    regular source. Sources without a positive weight are excluded from the mix, and multiple weights for
    a source are summed. Sizes count words delimited by ASCII whitespace. Each target is capped at
    ``max_copies`` times its source's size, and the excess is redistributed to other sources by weight.

    ``copies`` is the rate rounded up or down, so that a source misses its target by at most half a
    document, and usually by half a short one. Ties are broken deterministically by a hash of id and
    text. A null or empty text has no words and gets one copy if its source is included. Duplicate
    rows are counted separately. A long text is held in memory only while its words are counted.
    """
    return _build_mix_plan(docs, weights, config).drop(*DOC_KEY)


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Resample documents to the copy counts from :func:`plan_mix`, preserving all columns.

    Rows with the same id and text have their copies summed and are represented by the row whose JSON sorts first.
    """
    totals = F.count("*").alias("n_rows"), F.sum("copies").alias("copies")
    sampled = attach_document_rows(
        docs,
        _build_mix_plan(docs, weights, config)
        .groupBy(DOC_KEY)
        .agg(*totals)
        .filter("copies > 0"),
    )
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _build_mix_plan(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    doc_id, text = id_and_text()
    size = (
        F.zeroifnull(F.regexp_count(text, F.lit(NOT_SPACE_PATTERN)))
        .cast("long")
        .alias("size")
    )
    doc_sizes = materialize(select_with_doc_key(docs, doc_id, _source(), size), "sizes")
    strata = materialize(
        doc_sizes.groupBy(STRATUM_KEY).agg(F.count("*").alias("n_docs")), "cells"
    )
    sources = _solve_tilts(
        strata, _allocate_source_targets(strata, weights, config), config
    )
    stratum_rates = lookup(strata, sources, ["source"], match_nulls=True).withColumn(
        "rate", _sampling_rate(config)
    )
    rounded = _round_stratum_rates(stratum_rates).select(
        *STRATUM_KEY, "source_size", "target", "rate", "n_up"
    )

    sample_hash = F.xxhash64(F.lit(config.seed), *DOC_KEY)
    ranked = add_running_total(
        doc_sizes.withColumns({"lot": sample_hash, "one": F.lit(1)}),
        STRATUM_KEY,
        ["lot", *DOC_KEY],
        "one",
    )
    release_materialized(doc_sizes)
    copies = F.floor("rate") + (F.col("total_before") < F.col("n_up")).cast("long")
    return lookup(ranked, rounded, STRATUM_KEY, match_nulls=True).select(
        *DOC_KEY,
        "doc_id",
        *STRATUM_KEY,
        "source_size",
        "target",
        "rate",
        copies.alias("copies")
    )


def _allocate_source_targets(
    strata: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's ``source_size``, ``target`` and document size statistics.

    ``shortest``, ``typical`` and ``longest`` are the nonzero minimum, word-weighted mean and maximum size.
    """
    size = F.col("size")
    words = F.col("n_docs") * F.col("size")
    weight = F.col("weight")
    valid_weights = weights.select(_source(), weight.cast("double")).filter(
        is_positive("weight")
    )
    sources = strata.groupBy("source").agg(
        F.sum(words).alias("source_size"),
        F.min(F.nullifzero(size)).alias("shortest"),
        F.try_divide(_exact_sum(words.cast("double") * size), F.sum(words)).alias(
            "typical"
        ),
        F.max(size).alias("longest"),
    )
    source_weights = valid_weights.groupBy("source").agg(
        _exact_sum(weight).alias("weight")
    )
    weighted_sources = lookup(
        sources, source_weights, ["source"], match_nulls=True
    ).fillna(0, "weight")
    sources, (n_words,) = materialize_with_metrics(
        weighted_sources, "sources", F.sum("source_size")
    )

    cap = F.col("source_size").cast("double") * config.max_copies
    allocation, prev_n_capped = F.lit(0.0), -1
    while True:
        is_capped = (weight > 0) & (allocation >= cap)
        totals = (
            F.count_if(is_capped),
            _exact_sum(F.when(is_capped, cap)),
            _exact_sum(F.when(~is_capped, weight)),
        )
        n_capped, capped_words, uncapped_weight = sources.agg(*totals).first()
        if not uncapped_weight or n_capped <= prev_n_capped:
            return sources.withColumn("target", F.least(allocation, cap)).drop("weight")
        allocation = (
            weight * (config.share * n_words - (capped_words or 0)) / uncapped_weight
        )
        prev_n_capped = n_capped


def _solve_tilts(strata: DataFrame, sources: DataFrame, config: MixConfig) -> DataFrame:
    """Solve for the ``tilt`` of each source whose target is strictly between zero and its cap.

    ``low`` and ``high`` bracket the root. If the rate cap distorts the dual so that a Newton step
    would leave the bracket, the solver falls back to bisection.
    """
    tilt, low, high, target, residual = map(
        F.col, ("tilt", "low", "high", "target", "surplus")
    )
    needs_tilt = (target > 0) & (target < F.col("source_size") * config.max_copies)
    log_ratio = F.when(needs_tilt, F.log(target / F.col("source_size")))
    bounds = (log_ratio / F.col("shortest"), log_ratio / F.col("longest"))
    initial_state = {
        "tilt": log_ratio / F.col("typical"),
        "low": F.least(*bounds),
        "high": F.greatest(*bounds),
        "is_open": needs_tilt,
    }
    state, (n_unconverged,) = materialize_with_metrics(
        sources.withColumns(initial_state), "tilts", F.count_if("is_open")
    )

    expected_words = F.col("n_docs") * F.col("size") * F.col("rate")
    newton_tilt = tilt - F.try_divide(residual, "curvature")
    next_tilt = F.when(
        (low < newton_tilt) & (newton_tilt < high), newton_tilt
    ).otherwise(F.signum(high) * F.sqrt(low * high))
    is_unconverged = F.coalesce(
        F.abs(residual) > target * RELATIVE_TOLERANCE + ABSOLUTE_TOLERANCE, F.lit(False)
    )
    for _ in range(MAX_ITERATIONS):
        if not n_unconverged:
            break
        derivatives = (
            lookup(
                strata, state.filter("is_open"), ["source"], "inner", match_nulls=True
            )
            .withColumn("rate", _sampling_rate(config))
            .groupBy("source", "target")
            .agg(
                (_exact_sum(expected_words) - target).alias("surplus"),
                _exact_sum(
                    F.when(
                        F.col("rate") < config.max_copies,
                        expected_words * F.col("size"),
                    )
                ).alias("curvature"),
            )
            .drop("target")
        )
        next_state = (
            lookup(state, derivatives, ["source"], match_nulls=True)
            .withColumn("is_open", is_unconverged)
            .withColumn("low", F.when(residual < 0, tilt).otherwise(low))
            .withColumn("high", F.when(residual > 0, tilt).otherwise(high))
            .withColumn("tilt", F.when(is_unconverged, next_tilt).otherwise(tilt))
            .drop("surplus", "curvature")
        )
        prev_state = state
        state, (n_unconverged,) = materialize_with_metrics(
            next_state, "tilts", F.count_if("is_open")
        )
        release_materialized(prev_state)
    return state


def _sampling_rate(config: MixConfig) -> Column:
    max_rate = F.lit(float(config.max_copies))
    return (
        F.when(F.col("target") == 0, 0.0)
        .when(F.col("size") == 0, 1.0)
        .when(F.col("tilt").isNull(), max_rate)
        .otherwise(F.least(max_rate, F.exp(F.col("tilt") * F.col("size"))))
    )


def _round_stratum_rates(stratum_rates: DataFrame) -> DataFrame:
    """Add ``n_up``, the number of documents in each stratum whose rate is rounded up.

    Fractional rates are rounded cumulatively in descending size order, which preserves the size
    distribution. Any remaining word surplus or shortfall is then corrected in ascending size order.
    """
    size, n_up, fractions, shortfall = map(
        F.col, ("size", "n_up", "fractions", "missing")
    )
    source_window = Window.partitionBy("source")
    running_total = F.col("so_far")
    size_desc_window = source_window.orderBy(size.desc())
    sampled_words = (F.floor("rate") * F.col("n_docs") + n_up) * size
    n_adjustable = (
        F.when(shortfall < 0, n_up)
        .when(fractions > 0, F.col("n_docs") - n_up)
        .otherwise(0)
    )
    residual = (
        F.abs(shortfall)
        - F.sum(n_adjustable * size).over(source_window.orderBy(size))
        + n_adjustable * size
    )
    n_adjusted = F.least(
        n_adjustable, F.greatest(F.floor(F.try_divide(residual, size) + 0.5), F.lit(0))
    )
    return (
        stratum_rates.withColumn(
            "fractions",
            ((F.col("rate") - F.floor("rate")) * F.col("n_docs")).cast(
                "decimal(27, 12)"
            ),
        )
        .withColumn("so_far", F.sum(fractions).over(size_desc_window))
        .withColumn(
            "n_up",
            (F.round(running_total) - F.round(running_total - fractions)).cast("long"),
        )
        .withColumn(
            "missing", F.col("target") - F.sum(sampled_words).over(source_window)
        )
        .withColumn("n_up", n_up + F.signum(shortfall).cast("long") * n_adjusted)
    )


def _source() -> Column:
    return F.col("source").cast("string").alias("source")


def _exact_sum(value: Column) -> Column:
    """Sum as decimals so that, unlike a sum of doubles, the result does not depend on row order."""
    return F.sum(value.cast("decimal(38, 14)")).cast("double")
