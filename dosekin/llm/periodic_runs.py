"""Find and collapse periodic runs: spans in which the same word sequence repeats consecutively.

Each document is exploded into overlapping tiles, once per octave (power-of-two range) of periods. The overlap
is the minimum length of a run with the octave's longest period, so fragments of a run in neighbouring tiles
leave no gap. :mod:`dosekin.llm.run_tiles` searches each tile independently, then the fragments are shuffled by
document and period and merged. A text of n words takes O(n log n) time, regardless of its periods.
Most texts without runs skip the final join; only the rest are shuffled to have their repeats removed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosekin.llm.batches import (
    Batches,
    Columns,
    binary_array,
    chunks,
    flatten_bytes,
    map_batches,
    offsets_of,
    offsets_to_row_indices,
)
from dosekin.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    id_and_text,
    select_with_doc_key,
    merge_spans,
)
from dosekin.llm.key_filters import bloom_might_contain
from dosekin.llm.run_tiles import RepetitionRule, find_runs_in_tiles
from dosekin.llm.words import NOT_SPACE, split_words
from dosekin.operators.keyed import lookup
from dosekin.sources.workspace import materialize_with_metrics

# Stride between tiles, in words. The overlap is used instead if it is larger.
TILE_WORDS = 1 << 15
# Tiles of texts larger than this are repartitioned across tasks; the rest are processed without a shuffle.
SPREAD_BYTES = 1 << 18

_WORD_BYTES = 4
_RUNS_SCHEMA = "array<struct<start: long, length: long, period: long>>"


def collapse_runs(
    docs: DataFrame, rule: RepetitionRule = RepetitionRule()
) -> DataFrame:
    """Return ``doc_id``, all ``runs`` (``start``, ``length``, ``period``, in words) and ``text`` with repeats removed.

    Words are split on ASCII whitespace and compared exactly. Each run is reported with its smallest period
    and cannot be extended in either direction. Runs with different periods may overlap or share a start; they
    are sorted by start, then period. A word is removed, along with its leading whitespace, if it falls after
    the first period of any run that contains it. Everything else is preserved, so a null or empty text has no
    runs and stays null or empty. Duplicate rows get the same result. A task uses about 30 bytes of memory
    per byte of the longest text it reads.
    """
    texts = select_with_doc_key(docs, *id_and_text())
    is_long = F.octet_length("text") > SPREAD_BYTES
    long_text_tiles = _split_into_tiles(texts.filter(is_long), rule).repartition(
        *DOC_KEY, "shortest", "offset"
    )
    fragments = _find_run_fragments(
        _split_into_tiles(texts.filter(~is_long), rule).unionByName(long_text_tiles),
        rule,
    )

    start, period = F.col("start"), F.col("period")
    run = F.struct(start, period, (F.col("end") + period - start).alias("length"))
    runs = (
        merge_spans(fragments, [*DOC_KEY, "period"])
        .select(*DOC_KEY, "period", F.inline("spans"))
        .groupBy(DOC_KEY)
        .agg(F.sort_array(F.collect_list(run)).alias("runs"))
    )
    runs_expr = "coalesce(transform(runs, run -> struct(run.start, run.length, run.period)), array()) AS runs"
    runs, (n_with_runs,) = materialize_with_metrics(runs, "runs", F.count("*"))
    may_have_runs = bloom_might_contain(runs, n_with_runs)
    # The runs table grows with the corpus, so use a sort-merge join regardless of its size.
    candidates = lookup(
        texts.filter(may_have_runs), runs.hint("merge"), DOC_KEY
    ).selectExpr("doc_id", runs_expr, "text")
    unchanged = texts.filter(~may_have_runs).select(
        "doc_id", F.array().cast(_RUNS_SCHEMA).alias("runs"), "text"
    )
    return map_batches(
        candidates, _drop_repeats, f"doc_id long, runs {_RUNS_SCHEMA}, text string"
    ).unionByName(unchanged)


def _split_into_tiles(texts: DataFrame, rule: RepetitionRule) -> DataFrame:
    """Tile each text once per octave that fits, returning the ``shortest`` period, ``offset`` and ``words`` of each tile."""

    def encode_words(batches: Batches) -> Columns:
        for chunk in chunks(batches, "text"):
            words = split_words(chunk["text"], NOT_SPACE, keep_case=True)
            word_ids = words.strings().dictionary_encode().indices.to_numpy()
            yield *chunk.select(DOC_KEY).columns, np.diff(words.offsets), binary_array(
                word_ids, words.offsets
            )

    n_words = F.col("n_words")
    min_period = F.col("shortest")
    last_octave = F.length(F.bin(F.floor(n_words / rule.min_repeats))) - 1
    overlap = F.greatest(2 * rule.min_repeats * min_period, F.lit(rule.min_words))
    stride = F.greatest(overlap, F.lit(TILE_WORDS))
    tile = F.substring(
        "words",
        F.col("offset") * _WORD_BYTES + 1,
        F.least(stride + overlap, n_words) * _WORD_BYTES,
    )
    return (
        map_batches(
            texts, encode_words, f"{DOC_KEY_SCHEMA}, n_words long, words binary"
        )
        .filter(n_words >= max(rule.min_repeats, rule.min_words))
        .withColumn("octave", F.explode(F.sequence(F.lit(0), last_octave)))
        .withColumn("shortest", F.expr("shiftleft(1L, octave)"))
        .withColumn(
            "offset",
            F.explode(
                F.sequence(
                    F.lit(0), F.greatest(n_words - overlap - 1, F.lit(0)), stride
                )
            ),
        )
        .select(*DOC_KEY, "shortest", "offset", tile.alias("words"))
    )


def _find_run_fragments(tiles: DataFrame, rule: RepetitionRule) -> DataFrame:
    """Return the run fragments: spans in which each word equals the word one ``period`` later."""

    def find_fragments(batches: Batches) -> Columns:
        for chunk in chunks(batches, "words", max_bytes=1 << 22):
            min_periods = chunk["shortest"].to_numpy()
            for min_period in np.unique(min_periods).tolist():
                octave_tiles = chunk.filter(min_periods == min_period)
                data, offsets = flatten_bytes(octave_tiles["words"])
                rows, periods, starts, ends = find_runs_in_tiles(
                    data.view(np.int32), offsets // _WORD_BYTES, min_period, rule
                )
                tile_offsets = octave_tiles["offset"].to_numpy()[rows]
                yield *octave_tiles.select(DOC_KEY).take(
                    rows
                ).columns, periods, tile_offsets + starts, tile_offsets + ends

    return map_batches(
        tiles, find_fragments, f"{DOC_KEY_SCHEMA}, period long, start long, end long"
    )


def _drop_repeats(batches: Batches) -> Columns:
    for chunk in chunks(batches, "text"):
        n_runs = chunk["runs"].value_lengths().to_numpy()
        texts = chunk["text"].filter(n_runs > 0)
        words = split_words(texts, NOT_SPACE, keep_case=True)
        starts, lengths, periods = (
            field.to_numpy() for field in chunk["runs"].flatten().flatten()
        )
        flat_starts = (
            words.offsets[offsets_to_row_indices(offsets_of(n_runs[n_runs > 0]))]
            + starts
        )

        word_ends = words.starts + words.lengths
        coverage_deltas = np.zeros(len(words.data) + 1, np.int32)
        np.add.at(coverage_deltas, word_ends[flat_starts + periods - 1], 1)
        np.add.at(coverage_deltas, word_ends[flat_starts + lengths - 1], -1)
        keep_mask = coverage_deltas.cumsum(dtype=np.int32)[:-1] == 0
        collapsed = binary_array(
            words.data[keep_mask], offsets_of(keep_mask)[flatten_bytes(texts)[1]]
        ).view(pa.string())

        text_indices = np.where(
            n_runs > 0, len(chunk) + np.cumsum(n_runs > 0) - 1, np.arange(len(chunk))
        )
        yield chunk["doc_id"], chunk["runs"], pa.concat_arrays(
            [chunk["text"], collapsed]
        ).take(text_indices)
