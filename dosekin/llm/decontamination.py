"""Detect benchmark contamination with a prefix-filtered set similarity join (Xiao, Wang, Lin and Yu 2008).

A benchmark *window* is a set of shingles with their offsets. Sorted by ascending corpus frequency, its
first few shingles form the *prefix*: every occurrence must contain at least one of them. Only prefix
shingles are joined with the document shingles. Each match gives a candidate position for the window;
if the window fits within the document there, it is verified word by word against that span.

Texts are scanned once and never shuffled. A size-capped Bloom filter keeps only shingles that may be
in the benchmark, so the join input scales with the amount of contamination rather than the corpus size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosekin.llm.batches import (
    Batches,
    Columns,
    chunks,
    list_array,
    map_batches,
    offsets_of,
    concat_ranges,
)
from dosekin.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    drop_documents,
    id_and_text,
    select_with_doc_key,
    merge_spans,
)
from dosekin.llm.words import ALPHANUMERIC, shingle_hashes, shingle_starts, split_words
from dosekin.operators.keyed import lookup
from dosekin.sources.workspace import (
    release_materialized,
    materialize,
    materialize_with_metrics,
)

# The Bloom filter grows with the benchmark up to 32 MB. Past that, false positives rise, but the join drops them.
FILTER_BITS_PER_SHINGLE = 64
MAX_FILTER_BITS = 1 << 28


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a benchmark item in a document.

    Each item is split into sliding windows of ``window_words`` words; a shorter item is a single window.
    A window matches when at least ``min_percent`` percent of its shingles (``shingle_words`` words each)
    appear at their expected offsets. A value of 100 requires an exact word match regardless of shingle
    size; lower values allow word substitutions.
    """

    window_words: int = 10
    shingle_words: int = 5
    min_percent: int = 100

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "shingles must fit into windows, and min_percent must be between 1 and 100"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find occurrences of benchmark items (``item_id``, ``text``) in each document.

    Returns ``doc_id``, ``n_words``, ``spans`` and ``item_ids`` per document. ``spans`` holds the merged
    word ranges (``start``, ``end``) covered by matches, and ``item_ids`` the distinct matching item ids
    as sorted strings. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

    Items with no words never match. Items with a null id contribute to ``spans`` but not ``item_ids``.
    Each task uses about 30 bytes of memory per byte of its longest text.
    """
    windows = _build_windows(benchmark, config)
    scanned, occurrences = _find_occurrences(docs, windows, config)
    matched_items = (
        occurrences.select(*DOC_KEY, "window_id")
        .distinct()
        .transform(
            lookup,
            windows.select("window_id", "item_id").distinct(),
            ["window_id"],
            "inner",
        )
        .groupBy(*DOC_KEY)
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    contamination = merge_spans(occurrences.drop("window_id"), DOC_KEY).join(
        matched_items, DOC_KEY
    )
    return lookup(scanned.drop("shingles"), contamination, DOC_KEY).select(
        "doc_id",
        "n_words",
        *(F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")),
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that match any benchmark window, preserving all columns."""
    scanned, occurrences = _find_occurrences(
        docs, _build_windows(benchmark, config), config
    )
    release_materialized(scanned)
    return drop_documents(docs, occurrences.select(*DOC_KEY).distinct())


def _find_occurrences(
    docs: DataFrame, windows: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the scanned documents and the ``start``, ``end`` and ``window_id`` of each occurrence in them."""
    n_shingles = F.size("window") - F.col("width") + 1
    windows, (widths, total_shingles) = materialize_with_metrics(
        windows.drop("item_id").distinct(),
        "windows",
        F.collect_set("width"),
        F.sum(n_shingles),
    )
    window_shingles = windows.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), n_shingles - 1))
    )
    window_shingles = window_shingles.withColumn(
        "shingle", _shingle("window", F.col("offset"))
    )
    bloom_filter = _build_bloom_filter(
        window_shingles.select("shingle"), total_shingles or 0
    )
    scanned = materialize(
        _scan_documents(docs, bloom_filter, sorted(widths), config), "scanned"
    )

    doc_shingles = scanned.select(*DOC_KEY, "n_words", F.inline("shingles"))
    doc_shingles = doc_shingles.withColumn(
        "shingle", _shingle("context", F.col("n_before"))
    ).drop("width")
    rarest_first = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    max_mismatches = F.floor(n_shingles * (100 - config.min_percent) / 100)
    # Shingles absent from the corpus count toward the prefix length, but are dropped because they cannot join.
    prefixes = (
        lookup(window_shingles, doc_shingles.groupBy("shingle").count(), ["shingle"])
        .withColumn("rarity", F.row_number().over(rarest_first))
        .filter((F.col("rarity") <= max_mismatches + 1) & F.col("count").isNotNull())
    )

    start = (F.col("position") - F.col("offset")).cast("long")
    in_bounds = (start >= 0) & (start + F.size("window") <= F.col("n_words"))
    mismatches = F.filter(
        F.sequence(F.lit(0), n_shingles - 1),
        lambda index: _shingle("window", index)
        != _shingle("context", F.col("n_before") - F.col("offset") + index),
    )
    occurrences = materialize(
        lookup(doc_shingles, prefixes, ["shingle"], "inner")
        .filter(F.when(in_bounds, F.size(mismatches) <= max_mismatches))
        .select(
            *DOC_KEY,
            start.alias("start"),
            (start + F.size("window")).alias("end"),
            "window_id",
        )
        .distinct(),
        "occurrences",
    )
    release_materialized(windows)
    return scanned, occurrences


def _shingle(words_col: str, offset: Column) -> Column:
    return F.array_join(F.slice(words_col, offset + 1, F.col("width")), " ")


def _build_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one row per ``window`` of each ``item_id``, with its ``window_id`` and shingle ``width``."""

    def extract_windows(batches: Batches) -> Columns:
        for chunk in chunks(batches, "text"):
            words = split_words(chunk["text"], ALPHANUMERIC)
            n_words = np.diff(words.offsets)
            sizes = np.minimum(n_words, config.window_words)
            n_windows = np.where(n_words > 0, n_words - sizes + 1, 0)
            item_indices = np.repeat(np.arange(len(chunk)), n_windows)
            values = words.strings().take(
                concat_ranges(
                    concat_ranges(words.offsets[:-1], n_windows), sizes[item_indices]
                )
            )
            yield chunk["item_id"].take(item_indices), list_array(
                values, offsets_of(sizes[item_indices])
            )

    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    return (
        map_batches(items, extract_windows, "item_id string, window array<string>")
        .withColumn("window_id", F.unhex(F.md5(F.array_join("window", " "))))
        .withColumn("width", F.least(F.size("window"), F.lit(config.shingle_words)))
    )


def _bloom_filter_bits(
    hashes: np.ndarray, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each hash's 64-bit Bloom filter slot and a mask of the three bits it sets."""
    one = np.uint64(1)
    bits = (
        one << (hashes >> 58) | one << (hashes >> 52 & 63) | one << (hashes >> 46 & 63)
    )
    return (hashes & (n_slots - 1)).view(np.int64), bits.view(np.int64)


def _build_bloom_filter(shingles: DataFrame, n_shingles: int) -> np.ndarray:
    n_slots = min(
        1 << (n_shingles * FILTER_BITS_PER_SHINGLE // 64).bit_length(),
        MAX_FILTER_BITS // 64,
    )

    def hash_to_slots(batches: Batches) -> Columns:
        for chunk in chunks(batches, "shingle"):
            words = split_words(chunk["shingle"], ALPHANUMERIC)
            widths = np.diff(words.offsets)
            hashes = words.hashes()
            for width in np.unique(widths):
                yield _bloom_filter_bits(
                    shingle_hashes(hashes, words.offsets[:-1][widths == width], width),
                    n_slots,
                )

    slots = (
        map_batches(shingles, hash_to_slots, "slot long, bits long")
        .groupBy("slot")
        .agg(F.bit_or("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_slots, np.int64)
    bloom_filter[slots[0].to_numpy()] = slots[1].to_numpy()
    return bloom_filter


def _scan_documents(
    docs: DataFrame, bloom_filter: np.ndarray, widths: list[int], config: MatchConfig
) -> DataFrame:
    """Count each document's words and collect the ``shingles`` that pass the Bloom filter.

    Each shingle has a ``position``, a ``width`` and a ``context`` holding every word that an enclosing
    window could cover. ``n_before`` is the number of context words preceding the shingle.
    """

    def probe_filter(
        word_hashes: np.ndarray, offsets: np.ndarray, width: int
    ) -> np.ndarray:
        starts, _ = shingle_starts(offsets, width)
        slots, bits = _bloom_filter_bits(
            shingle_hashes(word_hashes, starts, width), len(bloom_filter)
        )
        return starts[bloom_filter[slots] & bits == bits]

    def scan(batches: Batches) -> Columns:
        for chunk in chunks(batches, "text"):
            words = split_words(chunk["text"], ALPHANUMERIC)
            hashes = words.hashes()
            candidates = [
                probe_filter(hashes, words.offsets, width) << 32 | width
                for width in widths
            ]
            starts, sizes = np.divmod(
                np.sort(np.concatenate([np.zeros(0, np.int64), *candidates])), 1 << 32
            )
            doc_indices = np.searchsorted(words.offsets, starts, "right") - 1
            positions = starts - words.offsets[doc_indices]
            # A shingle shorter than shingle_words is an entire item, so it needs no surrounding context.
            margins = np.where(
                sizes == config.shingle_words, config.window_words - sizes, 0
            )
            n_before = np.minimum(margins, positions)
            n_context = n_before + np.minimum(
                sizes + margins, words.offsets[doc_indices + 1] - starts
            )
            contexts = list_array(
                words.strings(concat_ranges(starts - n_before, n_context)),
                offsets_of(n_context),
            )
            shingles = pa.StructArray.from_arrays(
                [positions, sizes, n_before, contexts],
                ["position", "width", "n_before", "context"],
            )
            shingles_by_doc = list_array(
                shingles, np.searchsorted(starts, words.offsets)
            )
            yield *chunk.drop_columns("text").columns, np.diff(
                words.offsets
            ), shingles_by_doc

    shingle_type = (
        "struct<position: int, width: int, n_before: int, context: array<string>>"
    )
    schema = (
        f"{DOC_KEY_SCHEMA}, doc_id long, n_words long, shingles array<{shingle_type}>"
    )
    return map_batches(select_with_doc_key(docs, *id_and_text()), scan, schema)
