"""Remove every passage that occurs more than once in a corpus, using a bucketed suffix sort.

Suffixes are bucketed by their *anchor* (minimizer): the substring of the first ``min_bytes`` bytes that starts
at the smallest hash (winnowing; Schleimer, Wilkerson and Aiken 2003). Suffixes that match on those bytes share
a bucket, so a singleton bucket needs no sorting and its text is never shuffled. Neighbouring suffixes usually
share an anchor and are shuffled as one *piece* of text. Identical pieces are deduplicated and carry a count.

Each task sorts its buckets with :mod:`dosekin.llm.suffix_sort`. Oversized buckets, caused for example
by a passage quoted in a third of all documents, are split recursively using longer anchors.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from dosekin.llm.batches import (
    GOLDEN_RATIO_64,
    Batches,
    Columns,
    binary_array,
    chunks,
    flatten_bytes,
    map_batches,
    mix64,
    sliding_byte_windows,
    concat_ranges,
)
from dosekin.llm.documents import id_and_text, merge_spans
from dosekin.llm.suffix_sort import is_tied, sort_suffixes, word_offsets
from dosekin.llm.words import NOT_SPACE, split_words
from dosekin.operators.keyed import lookup
from dosekin.sources.workspace import (
    release_materialized,
    materialize,
    materialize_with_metrics,
)

# Maximum number of suffixes per strip (the unit in which long texts are scanned) and per piece.
SUFFIXES_PER_STRIP = 1 << 16
SUFFIXES_PER_PIECE = 1 << 10
# Factor by which the anchor selection window shrinks each time a bucket is split.
NARROWING = 8

_BLOCK_BYTES = 1 << 17
_WORD_BYTES = 4
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 400,
    max_bucket_bytes: int = 1 << 16,
    min_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs at another position.

    Texts are compared as UTF-8 bytes. Substrings never span documents, but duplicates may be in the
    same document or overlap. All occurrences are removed, and duplicate rows count as occurrences. Returns
    ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, as ``start`` and ``end``) and
    ``kept``, the remaining bytes, which is binary because a span boundary may split a character.

    Fifty words of prose can be well under 400 bytes, so if ``min_words`` is set, texts are also sorted as word
    sequences, and ``word_spans`` lists the word ranges covered by a repeated passage of that many words. These
    are reported but not removed. Words are split on ASCII whitespace and compared by 32-bit hash.

    ``max_bucket_bytes`` limits how much text a task sorts at once and does not affect the result.
    Texts and pieces are identified by 128-bit digests. A long text is scanned in strips, and is held fully
    in memory only to split it into words or remove its spans.
    """
    if min_bytes < 8 or (min_words is not None and min_words < 2):
        raise ValueError("min_bytes must be at least 8, and min_words at least 2")

    def find_spans(df: DataFrame, min_length: int) -> DataFrame:
        return _find_repeats(
            df, min_length, min_length - max(8, min_length // 4) + 1, max_bucket_bytes
        )

    texts = (
        docs.select(*id_and_text())
        .select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("body"))
        .withColumns({"text_id": F.unhex(F.md5("body")), "copies": F.lit(1)})
    )
    repeats, span_names = find_spans(texts.drop("doc_id"), min_bytes), ["spans"]
    if min_words:
        word_span_expr = f"(span.start + {_WORD_BYTES - 1}) div {_WORD_BYTES} AS start, span.end div {_WORD_BYTES} AS end"
        word_repeats = find_spans(
            _encode_as_word_hashes(texts), min_words * _WORD_BYTES
        )
        word_repeats = word_repeats.selectExpr(
            "text_id",
            f"transform(spans, span -> struct({word_span_expr})) AS word_spans",
        )
        repeats, span_names = repeats.join(word_repeats, "text_id", "full"), [
            "spans",
            "word_spans",
        ]
    span_cols = (F.coalesce(name, F.array()).alias(name) for name in span_names)
    texts_with_spans = lookup(texts, repeats, ["text_id"]).select(
        "doc_id", "body", *span_cols
    )
    schema = (
        f"doc_id long, n_bytes long, spans {_SPANS_SCHEMA}, kept binary"
        + f", word_spans {_SPANS_SCHEMA}" * bool(min_words)
    )
    return map_batches(texts_with_spans, _remove_spans, schema)


def _encode_as_word_hashes(texts: DataFrame) -> DataFrame:
    """Replace each word in the texts with its 32-bit hash."""

    def hash_words(batches: Batches) -> Columns:
        for chunk in chunks(batches, "body"):
            words = split_words(chunk["body"], NOT_SPACE, keep_case=True)
            yield chunk["text_id"], binary_array(
                words.hashes().astype(np.uint32), words.offsets
            ), chunk["copies"]

    return map_batches(
        texts.drop("doc_id"), hash_words, "text_id binary, body binary, copies int"
    )


def _find_repeats(
    texts: DataFrame, min_bytes: int, window_size: int, max_bucket_bytes: int
) -> DataFrame:
    """Return the repeated ``spans`` of each ``text_id`` that has any, given each text's ``body`` and ``copies``.

    The anchor may start at any of a suffix's first ``window_size`` bytes. Once the window shrinks to 1, all
    suffixes in a bucket compare equal, and the bucket holds at most ``SUFFIXES_PER_PIECE`` distinct pieces.
    """
    all_occurrences = materialize(
        _split_into_pieces(texts, min_bytes, window_size), "all_piece_uses"
    )
    candidate_buckets = (
        all_occurrences.groupBy("bucket")
        .agg(F.sum("weight").alias("total"))
        .filter("total > 1")
        .select("bucket")
    )
    occurrences = materialize(
        lookup(all_occurrences, candidate_buckets, ["bucket"], "left_semi")
        .groupBy("bucket", "piece_id", "text_id", "offset", "length")
        .agg(F.sum("copies").alias("copies")),
        "piece_uses",
    )
    release_materialized(all_occurrences)

    pieces, (n_oversized,) = materialize_with_metrics(
        _fetch_pieces(
            occurrences, texts, max_bucket_bytes if window_size > 1 else None
        ),
        "pieces",
        F.count_if("is_crowded"),
    )
    buckets = (
        pieces.filter("NOT is_crowded")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    repeats = map_batches(
        buckets,
        lambda batches: _sort_buckets(batches, min_bytes),
        "piece_id binary, start long, end long",
    )
    if n_oversized:
        oversized = pieces.filter("is_crowded").select(
            F.col("piece_id").alias("text_id"), "body", "copies"
        )
        oversized_repeats = _find_repeats(
            oversized, min_bytes, max(1, window_size // NARROWING), max_bucket_bytes
        )
        repeats = repeats.unionByName(
            oversized_repeats.select(
                F.col("text_id").alias("piece_id"), F.inline("spans")
            )
        )

    text_spans = lookup(occurrences, repeats, ["piece_id"], "inner").select(
        "text_id",
        *(
            (F.col("offset") + F.col(boundary)).alias(boundary)
            for boundary in ("start", "end")
        ),
    )
    spans = materialize(merge_spans(text_spans, ["text_id"]), "repeated_spans")
    release_materialized(occurrences, pieces)
    return spans


def _split_into_pieces(texts: DataFrame, min_bytes: int, window_size: int) -> DataFrame:
    """Return each piece's location, without its bytes. ``weight`` exceeds 1 if the piece alone may contain a repeat."""

    def locate_pieces(batches: Batches) -> Columns:
        for chunk in chunks(batches, "body", _BLOCK_BYTES):
            data, offsets = flatten_bytes(chunk["body"])
            starts, n_suffixes, buckets, has_many_anchors = _find_suffix_runs(
                data, offsets, min_bytes, window_size
            )
            rows = np.searchsorted(offsets, starts, "right") - 1
            lengths, view = n_suffixes + min_bytes - 1, memoryview(data)
            piece_ids = [
                xxh3_128_digest(view[a:b])
                for a, b in zip(starts.tolist(), (starts + lengths).tolist())
            ]
            piece_offsets = chunk["offset"].to_numpy()[rows] + starts - offsets[rows]
            copies = chunk["copies"].to_numpy()[rows]
            yield buckets, piece_ids, chunk["text_id"].take(
                rows
            ), piece_offsets, lengths, copies, copies + has_many_anchors

    strip_starts = F.sequence(
        F.lit(0), F.length("body") - min_bytes, F.lit(SUFFIXES_PER_STRIP)
    )
    strips = (
        texts.filter(F.length("body") >= min_bytes)
        .withColumn("offset", F.explode_outer(strip_starts))
        .withColumn(
            "body",
            F.substring(
                "body", F.col("offset") + 1, SUFFIXES_PER_STRIP + min_bytes - 1
            ),
        )
    )
    schema = "bucket long, piece_id binary, text_id binary, offset int, length int, copies long, weight long"
    return map_batches(strips, locate_pieces, schema)


def _find_suffix_runs(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int, window_size: int
) -> tuple[np.ndarray, ...]:
    """Group consecutive suffixes by bucket; return each group's start, size, bucket and whether its anchor recurs."""
    words = sliding_byte_windows(data, "<u8")
    # Pack the hash into the high 32 bits and the position into the low 32, so the minimum is the leftmost smallest hash.
    minimizers = (words * GOLDEN_RATIO_64) >> 32 << 32 | np.arange(
        len(data), dtype=np.uint64
    )
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    is_start = np.append(True, minimizers[1:] != minimizers[:-1])
    is_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_start)
    limits = offsets[np.searchsorted(offsets, starts, "right")] - min_bytes + 1
    starts, limits = starts[starts < limits], limits[starts < limits]
    anchors = (minimizers[starts] & 0xFFFFFFFF).view(np.int64)
    buckets = np.zeros(len(starts), np.uint64)
    for offset in word_offsets(0, min_bytes - window_size + 1):
        buckets = mix64(buckets ^ words[anchors + offset])

    # In periodic text, the anchor's position changes at nearly every byte while its content stays the same.
    run_indices = np.flatnonzero(
        np.append(True, (np.diff(buckets) != 0) | (np.diff(limits) != 0))
    )
    has_many_anchors = np.diff(run_indices, append=len(starts)) > 1
    starts = starts[run_indices]
    buckets = buckets[run_indices].view(np.int64)
    ends = np.minimum(np.append(starts[1:], len(data)), limits[run_indices])

    n_pieces = -(-(ends - starts) // SUFFIXES_PER_PIECE)
    runs = np.repeat(np.arange(len(starts)), n_pieces)
    starts = starts[runs] + SUFFIXES_PER_PIECE * concat_ranges(0, n_pieces)
    return (
        starts,
        np.minimum(ends[runs] - starts, SUFFIXES_PER_PIECE),
        buckets[runs],
        has_many_anchors[runs],
    )


def _fetch_pieces(
    occurrences: DataFrame, texts: DataFrame, max_bucket_bytes: int | None
) -> DataFrame:
    """Return each distinct piece with its ``body``, ``copies`` and an ``is_crowded`` flag for oversized buckets."""
    pieces = occurrences.groupBy("bucket", "piece_id", "length").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct("text_id", "offset")).alias("source"),
    )
    is_oversized = (
        F.sum("length") > max_bucket_bytes if max_bucket_bytes else F.lit(False)
    )
    oversized_buckets = (
        pieces.groupBy("bucket")
        .agg(is_oversized.alias("is_crowded"))
        .filter("is_crowded")
    )
    piece = F.struct(
        "bucket", "piece_id", "copies", "is_crowded", "source.offset", "length"
    )
    pieces_by_text = (
        lookup(pieces, oversized_buckets, ["bucket"])
        .fillna(False, "is_crowded")
        .groupBy("source.text_id")
        .agg(F.collect_list(piece).alias("pieces"))
    )
    return (
        texts.select("text_id", "body")
        .dropDuplicates(["text_id"])
        .join(pieces_by_text, "text_id")
        .select("body", F.inline("pieces"))
        .withColumn("body", F.substring("body", F.col("offset") + 1, F.col("length")))
        .drop("offset", "length")
    )


def _sort_buckets(batches: Batches, min_bytes: int) -> Columns:
    """Sort the suffixes and yield the spans of each piece that are covered by duplicates."""
    for block in _rebatch_by_bucket(batches):
        data, offsets = flatten_bytes(block["body"])
        n_suffixes = np.diff(offsets) - min_bytes + 1
        suffixes, is_first = sort_suffixes(
            data, concat_ranges(offsets[:-1], n_suffixes), min_bytes
        )
        in_duplicate_piece = np.repeat(block["copies"].to_numpy() > 1, np.diff(offsets))
        is_repeated = np.zeros(len(data), bool)
        is_repeated[suffixes] = is_tied(is_first) | in_duplicate_piece[suffixes]
        # No suffix starts in a piece's trailing bytes, so a run cannot cross into the next piece.
        starts, ends = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        yield block["piece_id"].take(rows), starts - offsets[rows], ends - offsets[
            rows
        ] + min_bytes - 1


def _rebatch_by_bucket(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by bucket into small batches without splitting any bucket."""
    pending = []
    for chunk in chunks(batches, "body", _BLOCK_BYTES):
        buckets = chunk["bucket"].to_numpy()
        last_start = int(np.searchsorted(buckets, buckets[-1]))
        if last_start or (pending and pending[-1]["bucket"][-1].as_py() != buckets[0]):
            yield pa.concat_batches([*pending, chunk.slice(0, last_start)])
            pending = []
        pending.append(chunk.slice(last_start))
    if pending:
        yield pa.concat_batches(pending)


def _remove_spans(batches: Batches) -> Columns:
    for chunk in chunks(batches, "body"):
        bodies = chunk["body"].to_pylist()
        cleaned_bodies = []
        for body, spans in zip(bodies, chunk["spans"].to_pylist()):
            boundaries = [
                0,
                *(boundary for span in spans for boundary in span.values()),
                len(body),
            ]
            cleaned_bodies.append(
                b"".join(
                    body[start:end]
                    for start, end in zip(boundaries[::2], boundaries[1::2])
                )
            )
        yield chunk["doc_id"], list(map(len, bodies)), chunk[
            "spans"
        ], cleaned_bodies, *chunk.columns[3:]
