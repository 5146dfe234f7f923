"""Prune candidate sets that share a prefix shingle using overlap bounds, without computing intersections.

If that shingle is the rarest that two sets share, only their ``max_overlap`` most frequent shingles can
overlap. A set's *slack* (``spare``) is how many of those can be missing from an equal-sized set that still
matches. Two sets match only if those shingles have no more differences than their combined slack. Every match
therefore includes a set with non-negative slack, the join's *index side* (host). Other sets are only needed
on the *probe side* (guest).

Near duplicates just below the threshold have little slack. When many share a shingle, the shingle hash range
is split into one more fragment than the combined slack, so at least one fragment must be identical in both
sets (Deng, Li, Wen and Feng 2015). The two slack values and that fragment's content then form the join key.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosekin.llm.batches import Batches, Columns, flatten_lists, map_batches, mix64
from dosekin.llm.words import row_sums
from dosekin.operators.keyed import lookup
from dosekin.sources.workspace import materialize, materialize_with_metrics

# Low-slack sets join on fragments if a shingle indexes more than this many of them outside its largest component.
CROWD = 64
# A set is low-slack if it has at least this many shingles per unit of slack. Smaller fragments are not selective enough.
TIGHTNESS = 32

# Maps a DataFrame of ``set_id`` to each set's shared ``shingle`` rows with their ``max_overlap``.
ShingleRanker = Callable[[DataFrame], DataFrame]

_BUCKET_ENTRY_COLUMNS = ["set_id", "size", "max_overlap", "component", "in_largest"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if the Jaccard similarity of their shingles is at least ``min_percent``."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingles need a word, and min_percent must be between 1 and 100"
            )

    def is_reached(self, overlap: Column, total_size: Column) -> Column:
        """Return whether two sets meet the similarity threshold, given their overlap and the sum of their sizes."""
        return (100 + self.min_percent) * overlap >= self.min_percent * total_size

    def is_reachable(self, n_shared: Column, size: Column) -> Column:
        """Return whether a set could meet the similarity threshold by sharing ``n_shared`` shingles with another."""
        return 100 * n_shared >= self.min_percent * size

    def spare(self, max_overlap: Column, size: Column) -> Column:
        """Return a set's slack, quantized to few values such that two sets' sum still bounds their differences."""
        scale = 100 + self.min_percent
        rounded = F.floor(
            (2 * scale * max_overlap - 4 * self.min_percent * size + scale)
            / (2 * scale)
        )
        unit = F.pow(2, F.greatest(F.length(F.bin(F.abs(rounded))) - 3, F.lit(0)))
        return (F.ceil(rounded / unit) * unit).cast("long")


def assign_join_buckets(
    prefixes: DataFrame, rank_shingles: ShingleRanker, config: SimilarityConfig
) -> DataFrame:
    """Bucket sets so that any matching pair that differs in ``component`` shares a ``key`` on opposite join sides.

    ``is_host`` marks index-side rows, and ``n_hosts`` and ``n_guests`` count each key's index and probe rows.
    Sets in a shingle's largest component are never paired with each other.
    """
    candidates, (has_skew,) = materialize_with_metrics(
        _filter_candidate_prefixes(prefixes, config), "entrants", F.bool_or("crowds")
    )
    bucket_entries = candidates.selectExpr(
        *_BUCKET_ENTRY_COLUMNS,
        "shingle AS venue",
        "spare >= 0 AND NOT crowds AS hosts",
        "true AS visits",
    )
    if has_skew:
        bucket_entries = bucket_entries.unionByName(
            materialize(
                _bucket_by_fragments(candidates.filter("crowds"), rank_shingles),
                "visits",
            )
        )

    def build_assignment(
        is_index_side: bool, for_largest: Column, condition: Column
    ) -> Column:
        return F.when(
            condition,
            F.struct(
                F.xxhash64("venue", for_largest).alias("key"),
                F.lit(is_index_side).alias("is_host"),
            ),
        )

    assignments = F.array(
        build_assignment(True, F.col("in_largest"), F.col("hosts")),
        build_assignment(False, F.lit(False), F.col("visits")),
        build_assignment(False, F.lit(True), F.col("visits") & ~F.col("in_largest")),
    )
    keyed_entries = bucket_entries.select(
        *_BUCKET_ENTRY_COLUMNS[:-1], F.inline(assignments)
    ).filter(F.isnotnull("key"))
    joinable_buckets = (
        keyed_entries.groupBy("key")
        .agg(
            F.count_if("is_host").alias("n_hosts"),
            F.count_if(~F.col("is_host")).alias("n_guests"),
            (F.min("component") < F.max("component")).alias("is_mixed"),
        )
        .filter("n_hosts > 0 AND n_guests > 0 AND is_mixed")
    )
    return lookup(keyed_entries, joinable_buckets.drop("is_mixed"), ["key"], "inner")


def _filter_candidate_prefixes(
    prefixes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep prefix entries whose shingle spans multiple components and has an index-side set that could match.

    Adds the slack as ``spare``, and a ``crowds`` flag for low-slack entries of a skewed shingle.
    """
    slack = F.col("spare")
    is_index_side = F.col("spare") >= 0
    is_low_slack = F.col("spare") * TIGHTNESS <= F.col("size")
    entries = prefixes.withColumn(
        "spare", config.spare(F.col("max_overlap"), F.col("size"))
    )
    largest_component = F.max(F.struct("n_sets", "component", "n_tight_hosts"))
    shingle_stats = (
        entries.groupBy("shingle", "component")
        .agg(
            F.count("*").alias("n_sets"),
            F.count_if(is_index_side & is_low_slack).alias("n_tight_hosts"),
            F.min(F.when(is_index_side, F.col("size"))).alias("smallest_host"),
            F.max(slack).alias("most_spare"),
        )
        .groupBy("shingle")
        .agg(
            F.count("*").alias("n_components"),
            largest_component["component"].alias("largest"),
            (F.sum("n_tight_hosts") - largest_component["n_tight_hosts"] > CROWD).alias(
                "is_crowded"
            ),
            F.min("smallest_host").alias("smallest_host"),
            F.max("most_spare").alias("most_spare"),
        )
        .filter("n_components > 1")
    )
    return (
        lookup(entries, shingle_stats, ["shingle"], "inner")
        .filter(config.is_reached(F.col("max_overlap"), F.expr("size + smallest_host")))
        .filter("spare + most_spare >= 0")
        .withColumns(
            {
                "in_largest": F.expr("component = largest"),
                "crowds": F.col("is_crowded") & is_low_slack,
            }
        )
        .select(*_BUCKET_ENTRY_COLUMNS, "shingle", "spare", "crowds")
    )


def _bucket_by_fragments(
    skewed_entries: DataFrame, rank_shingles: ShingleRanker
) -> DataFrame:
    """Emit a bucket key (``venue``) per entry, compatible slack value, and fragment for their combined slack."""

    def compute_signatures(batches: Batches) -> Columns:
        for batch in batches:
            (shingles, offsets), (ranks, _) = flatten_lists(
                batch["shingles"]
            ), flatten_lists(batch["ranks"])
            for row, requests in enumerate(batch["requests"]):
                span, requests = slice(offsets[row], offsets[row + 1]), requests.values
                bounds, n_fragments = (
                    requests.field(name).to_numpy()
                    for name in ("max_overlap", "n_fragments")
                )
                signatures = [
                    _hash_fragments(shingles[span][ranks[span] <= m], n)
                    for m, n in zip(bounds, n_fragments)
                ]
                repeated = requests.take(
                    np.repeat(np.arange(len(requests)), n_fragments)
                )
                yield *repeated.flatten(), np.concatenate(signatures).view(np.int64)

    slack_values = skewed_entries.groupBy("shingle").agg(
        F.collect_set("spare").alias("spares")
    )
    requests = (
        lookup(skewed_entries, slack_values, ["shingle"], "inner")
        .withColumn("other", F.explode("spares"))
        .filter("spare + other >= 0")
        .selectExpr(
            *_BUCKET_ENTRY_COLUMNS,
            "xxhash64(shingle, greatest(spare, other), least(spare, other)) AS venue",
            "spare >= other AS hosts",
            "spare <= other AS visits",
            "spare + other + 1 AS n_fragments",
        )
    )
    by_set = (
        rank_shingles(skewed_entries.select("set_id").distinct())
        .groupBy("set_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("shingle", "max_overlap"))).alias(
                "ranked"
            )
        )
        .join(
            requests.groupBy("set_id").agg(
                F.collect_list(F.struct("*")).alias("requests")
            ),
            "set_id",
        )
        .selectExpr(
            "ranked.shingle AS shingles", "ranked.max_overlap AS ranks", "requests"
        )
    )
    with_signatures = map_batches(
        by_set,
        compute_signatures,
        requests.withColumn("signature", F.col("venue")).schema,
    )
    return with_signatures.withColumn("venue", F.xxhash64("venue", "signature")).drop(
        "n_fragments", "signature"
    )


def _hash_fragments(shingles: np.ndarray, n_fragments: int) -> np.ndarray:
    """Hash each fragment's index and content. ``shingles`` must be sorted in ascending order."""
    fragments = ((shingles >> 32) + (1 << 31)) * n_fragments >> 32
    sums = row_sums(
        shingles.view(np.uint64), np.searchsorted(fragments, np.arange(n_fragments + 1))
    )
    return sums ^ mix64(np.arange(n_fragments, dtype=np.uint64))
