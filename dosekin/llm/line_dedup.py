"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

This is a segment-partition join (Li, Deng, Wang and Feng, Pass-Join, 2011) using only built-in Spark
functions. Each line is indexed under ``max_edits + 1`` segments, at least one of which is unaffected by
the edits, and probes with the substrings that could match a shifted segment of a similar-length line.
Exact duplicates are removed first, and only lines that share a join key are read a second time.
Skewed keys are split further by :mod:`dosekin.llm.line_groups`. The last step is a tiled semi-join,
which stops at each line's first match and never materializes pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosekin.functions.reuse import let
from dosekin.llm.documents import (
    DOC_KEY,
    attach_texts,
    id_and_text,
    select_with_doc_key,
)
from dosekin.llm.edit_distance import (
    MAX_EDITS,
    alphabet_blocking_keys,
    characters,
    char_count_sketch,
    within_edits,
)
from dosekin.llm.grids import deal_into_tiles
from dosekin.llm.line_groups import split_oversized_groups, with_group_sizes
from dosekin.operators.keyed import lookup
from dosekin.sources.workspace import (
    release_materialized,
    materialize,
    materialize_result,
)

# Two 64-bit hashes form the 128-bit key used to identify exact duplicate lines.
LINE_KEY = ["line_hash", "line_check"]
LINE_POSITION_KEY = [*DOC_KEY, "line_number"]

# Lines with more comparison candidates than this must also match on an alphabet blocking key.
MAX_UNSPLIT_GROUP_SIZE = 32


def deduplicate_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 1
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``removed_lines`` (zero-based line numbers) and the deduplicated ``text``.

    Lines are separated by line feeds. A line is removed if any earlier input line, kept or not, is within
    ``max_edits`` edits of it, however short the two are. To keep "Yea" after "Yes", raise ``min_chars``:
    lines with fewer code points only match exactly. Lines are ordered by ``doc_id``, then by line number;
    null ids sort last, and texts that share an id are ordered by hash. Rows with the same id and text
    count as one document and get the same result. Blank lines are always kept. A null or empty text has
    no lines and is returned unchanged. Each candidate line costs about 100 bytes per code point.
    """
    annotated = lookup(
        select_with_doc_key(docs, *id_and_text()),
        _get_removed_lines(docs, max_edits, min_chars),
        DOC_KEY,
    )
    n_line_feeds = F.octet_length("text") - F.octet_length(
        F.replace("text", F.lit("\n"))
    )
    return annotated.select(
        "doc_id",
        F.when(F.col("text") != "", n_line_feeds + 1)
        .otherwise(0)
        .cast("long")
        .alias("n_lines"),
        F.coalesce("removed_lines", F.array()).alias("removed_lines"),
        _drop_lines(F.col("text"), F.col("removed_lines")).alias("text"),
    )


def remove_duplicate_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 1
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`deduplicate_lines`, preserving all other columns.

    A document is dropped if it had lines removed and only blank lines remain.
    """
    annotated = lookup(
        select_with_doc_key(docs, F.struct("*").alias("row")),
        _get_removed_lines(docs, max_edits, min_chars),
        DOC_KEY,
    )
    # A generator keeps Spark from rebuilding the text a second time for the filter.
    text = F.explode_outer(
        F.array(_drop_lines(F.col("row.text"), F.col("removed_lines")))
    )
    return (
        annotated.withColumn("text", text)
        .filter(F.col("removed_lines").isNull() | _is_non_blank(F.col("text")))
        .select(F.col("row").withField("text", F.col("text")).alias("row"))
        .select("row.*")
    )


def segment_keys(line: Column, width: Column, max_edits: int, shifted: bool) -> Column:
    """Hash a line's segments of the given width or, if ``shifted``, all substrings that could match them.

    Half of the segments are anchored at the start of the line and half at the end. At least one segment
    stays intact with no more edits than segments between it and its anchor, which bounds its shift.
    """
    keys = []
    for segment in range(max_edits + 1):
        from_end = max_edits - segment
        start = width * segment + 1 if segment <= from_end else -width * (from_end + 1)
        max_shift = min(segment, from_end) if shifted else 0
        for shift in range(-max_shift, max_shift + 1):
            keys.append(
                F.xxhash64(
                    F.lit(segment), width, F.substring(line, start + shift, width)
                )
            )
    return F.array(*keys)


def segment_width(length: Column, max_edits: int) -> Column:
    """Return the length per segment, rounded down to three significant bits so that similar lengths mostly agree."""
    base_width = F.floor(length / (max_edits + 1)).cast("int")
    unit = F.pow(2, F.greatest(F.length(F.bin(base_width)) - 3, F.lit(0))).cast("int")
    return base_width - base_width % unit


def _get_removed_lines(docs: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return ``removed_lines`` for each document that has duplicate lines."""
    if not 0 <= max_edits <= MAX_EDITS or min_chars < 0:
        raise ValueError(
            f"max_edits must be between 0 and {MAX_EDITS}, and min_chars must not be negative"
        )
    return materialize_result(
        lambda: _find_duplicate_lines(docs, max_edits, min_chars), "removed_lines"
    )


def _find_duplicate_lines(docs: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    def build_probe_keys(length: Column) -> Column:
        lengths = F.array(
            F.greatest(length - max_edits, F.lit(min_chars)), length, length + max_edits
        )
        widths = F.array_distinct(
            F.transform(
                lengths, lambda other_length: segment_width(other_length, max_edits)
            )
        )
        keys = F.flatten(
            F.transform(
                widths,
                lambda width: segment_keys(
                    F.col("line"), width, max_edits, shifted=True
                ),
            )
        )
        return F.when(length >= min_chars, F.array_distinct(keys))

    lines = materialize(
        select_with_doc_key(docs, "text")
        .select(
            *DOC_KEY,
            F.posexplode_outer(F.split("text", "\n")).alias("line_number", "line"),
        )
        .filter(_is_non_blank(F.col("line")))
        .select(
            *LINE_POSITION_KEY,
            F.xxhash64("line").alias("line_hash"),
            F.xxhash64(F.lit(1), "line").alias("line_check"),
            let(F.length("line"), build_probe_keys).alias("keys"),
        ),
        "lines",
    )
    distinct_lines = materialize(
        lines.groupBy(*LINE_KEY).agg(
            F.min(F.struct(*LINE_POSITION_KEY)).alias("place"),
            F.count("*").alias("n_copies"),
            F.first("keys").alias("keys"),
        ),
        "distinct_lines",
    )
    first_occurrences = distinct_lines.filter("n_copies > 1").select(*LINE_KEY, "place")
    exact_duplicates = lookup(
        lines.drop("keys"), first_occurrences, LINE_KEY, "inner"
    ).filter(F.struct(*LINE_POSITION_KEY) != F.col("place"))
    exact_duplicates = materialize(
        exact_duplicates.select(*LINE_POSITION_KEY), "copied_lines"
    )
    release_materialized(lines)
    candidates = _find_candidate_lines(distinct_lines, docs, max_edits)
    release_materialized(distinct_lines)
    return (
        exact_duplicates.unionByName(
            _near_copies(
                _build_comparison_groups(candidates, max_edits), max_edits
            ).select("place.*")
        )
        .groupBy(*DOC_KEY)
        .agg(F.sort_array(F.collect_set("line_number")).alias("removed_lines"))
    )


def _find_candidate_lines(
    distinct_lines: DataFrame, docs: DataFrame, max_edits: int
) -> DataFrame:
    """Return each ``line`` that shares ``keys`` with another, with its own ``segments`` and character features."""
    line_keys = distinct_lines.select("place.*", F.explode("keys").alias("key"))
    shared_keys = line_keys.groupBy("key").count().filter("count > 1")
    candidates_by_doc = materialize(
        lookup(line_keys, shared_keys, ["key"], "inner")
        .repartition(*DOC_KEY)
        .groupBy(*LINE_POSITION_KEY)
        .agg(
            F.collect_list("key").alias("keys"),
            (F.max("count") > MAX_UNSPLIT_GROUP_SIZE).alias("is_crowded"),
        )
        .groupBy(*DOC_KEY)
        .agg(
            F.collect_list(F.struct("line_number", "keys", "is_crowded")).alias(
                "wanted"
            )
        ),
        "wanted_lines",
    )

    def attach_line_text(all_lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda line: line.withField("line", all_lines[line["line_number"]]),
        )

    def compute_features(code_points: Column) -> Column:
        subkeys = F.when(
            F.col("is_crowded"), alphabet_blocking_keys(code_points, max_edits)
        )
        segments = segment_keys(
            F.col("line"),
            segment_width(F.size(code_points), max_edits),
            max_edits,
            shifted=False,
        )
        return F.struct(
            F.size(code_points).alias("length"),
            char_count_sketch(code_points).alias("sketch"),
            subkeys.alias("subkeys"),
            segments.alias("segments"),
        )

    code_points = F.transform(
        characters(F.col("line")), lambda character: F.ascii(character)
    )
    candidates = materialize(
        attach_texts(candidates_by_doc, docs)
        .select(*DOC_KEY, F.inline_outer(let(F.split("text", "\n"), attach_line_text)))
        .withColumn("place", F.struct(*LINE_POSITION_KEY))
        .select(
            "place",
            "line",
            "keys",
            F.inline_outer(F.array(let(code_points, compute_features))),
        ),
        "suspect_lines",
    )
    release_materialized(candidates_by_doc)
    return candidates


def _build_comparison_groups(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Group candidate lines for comparison and attach each member's ``line`` and ``sketch``."""
    groups = candidates.withColumn("key", F.explode("keys")).select(
        "key",
        "place",
        "length",
        "subkeys",
        F.array_contains("segments", F.col("key")).alias("is_indexed"),
    )
    subkeys = F.when(
        F.col("n_indexed") > MAX_UNSPLIT_GROUP_SIZE, F.col("subkeys")
    ).otherwise(F.array(F.lit(0)))
    alphabet_blocks = (
        split_oversized_groups(groups, candidates.select("place", "line"), max_edits)
        .withColumn("subkey", F.explode(subkeys))
        .select(
            F.xxhash64("key", "subkey").alias("key"), "place", "length", "is_indexed"
        )
    )
    members = lookup(
        with_group_sizes(alphabet_blocks),
        candidates.select("place", "sketch", "line"),
        ["place"],
        "inner",
    )
    return materialize(members, "final_groups")


def _near_copies(groups: DataFrame, max_edits: int) -> DataFrame:
    """Return the lines that are within ``max_edits`` of an earlier indexed line in the same group."""
    later, earlier = deal_into_tiles(
        {"n_lines": groups, "n_indexed": groups.filter("is_indexed")},
        F.xxhash64("place"),
    )
    passes_prefilter = F.expr(
        f"""bit_count(earlier.sketch ^ later.sketch) + abs(earlier.length - later.length) <= {2 * max_edits}
        AND earlier.place < later.place"""
    )
    is_match = F.when(
        passes_prefilter,
        within_edits(F.col("earlier.line"), F.col("later.line"), max_edits),
    )
    same_key = F.expr("earlier.key = later.key AND earlier.tile = later.tile")
    return later.alias("later").join(
        earlier.alias("earlier"), same_key & is_match, "left_semi"
    )


def _drop_lines(text: Column, numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return F.when(numbers.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )


def _is_non_blank(text: Column) -> Column:
    return text.rlike(r"\S")
