"""Compress embeddings to one byte per part, by product quantization (Jégou, Douze and Schmid 2011).

Vectors are scaled to integers, so codebooks and codes are the same however the rows are partitioned.
A round of training is one pass over all vectors, from which each task passes on only the sums and
counts of its codebook entries. Nearest entries come from :mod:`dosekin.llm.slicing`.

The functions take a table with an integer ``vec_id`` and an ``embedding`` array. A vector that is
null, or has a null or non-finite component, is left out. Repeated rows and ids all count.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dosekin.errors import InputError
from dosekin.llm.batches import (
    Batches,
    Columns,
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    map_batches,
    concat_ranges,
)
from dosekin.llm.slicing import SliceIndex
from dosekin.sources.workspace import release_materialized, materialize_with_metrics

# A task compares about this many components at once.
_COMPARISONS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class QuantizationConfig:
    """A component ``x`` counts as ``floor(scale * x)``. Each of ``n_parts`` gets up to ``n_entries`` entries."""

    n_parts: int = 8
    n_entries: int = 16
    n_rounds: int = 6
    scale: int = 4096

    def __post_init__(self) -> None:
        if (
            self.n_parts < 1
            or not 1 <= self.n_entries <= 256
            or self.n_rounds < 0
            or self.scale < 1
        ):
            raise ValueError(
                "there must be a part, 1 to 256 entries and a positive scale"
            )


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Scaled integer ``entries`` by part, entry and position. ``n_components`` is the longest vector's length."""

    entries: np.ndarray
    n_components: int
    scale: int

    @property
    def sha256(self) -> str:
        """Names the codebooks by their decimal components, joined by commas."""
        components = self.entries.ravel().tolist() if self.n_components else []
        return hashlib.sha256(",".join(map(str, components)).encode()).hexdigest()


def train_codebooks(
    vectors: DataFrame, quantization: QuantizationConfig = QuantizationConfig()
) -> Codebooks:
    """Start from the vectors with the smallest ids, and move each entry to the mean of its parts, round by round.

    Null ids come last, and vectors with one id go by their components. Means are rounded down, and an
    entry without parts stays. There are fewer entries if there are fewer vectors, and none for an
    empty table. All vectors are filled up with zeros to the same multiple of ``n_parts``. Components
    so large that a distance would overflow 64 bits are refused.
    """
    n_parts = quantization.n_parts
    scale = quantization.scale
    usable, (n_components, largest) = materialize_with_metrics(
        _filter_valid_vectors(vectors).select("vec_id", "embedding"),
        "vectors",
        F.zeroifnull(F.max(F.size("embedding"))),
        F.zeroifnull(F.max(_max_abs_component())),
    )
    width = max(1, -(-n_components // n_parts))
    if largest > _component_limit(n_parts * width, scale):
        raise InputError(
            f"a component of {largest:g} is too large for exact distances at a scale of {scale}"
        )
    seeds = usable.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(
        quantization.n_entries
    )
    entries = _split_subvectors(
        seeds.toArrow()["embedding"].combine_chunks(), n_parts, width, scale
    )
    for _ in range(quantization.n_rounds if entries.size else 0):
        entries = _update_centroids(usable, Codebooks(entries, n_components, scale))
    release_materialized(usable)
    return Codebooks(entries, n_components, scale)


def encode_vectors(vectors: DataFrame, codebooks: Codebooks, *carry: str) -> DataFrame:
    """``vec_id``, the ``code`` of one byte per part, its squared ``error`` in scaled units, and the ``carry`` columns.

    Ties go to the lower entry. A vector that the codebooks cannot express, being longer than those
    they were trained on or too large for exact distances, has a null code and error.
    """
    n_parts, n_entries, width = codebooks.entries.shape
    fits = (F.size("embedding") <= n_parts * width) & (
        _max_abs_component() <= _component_limit(n_parts * width, codebooks.scale)
    )
    embedding = F.when(fits & F.lit(n_entries > 0), F.col("embedding")).alias(
        "embedding"
    )
    rows = _filter_valid_vectors(vectors).select("vec_id", embedding, *carry)

    def encode(batches: Batches) -> Columns:
        for batch, _, numbers, errors in _assign_centroids(batches, codebooks):
            places = pa.array(
                np.arange(len(batch)),
                mask=batch["embedding"].is_null().to_numpy(zero_copy_only=False),
            )
            codes = binary_array(
                numbers.T.astype(np.uint8).ravel(), np.arange(len(batch) + 1) * n_parts
            )
            yield batch["vec_id"], codes.take(places), pa.array(
                errors.sum(axis=0)
            ).take(places), *batch.columns[2:]

    vec_id, _, *carried = rows.schema
    return map_batches(
        rows,
        encode,
        StructType([vec_id, *StructType.fromDDL("code binary, error long"), *carried]),
    )


def decode_vectors(codes: DataFrame, codebooks: Codebooks) -> DataFrame:
    """``vec_id`` and the ``embedding`` that each ``code`` stands for. Rows without a code are left out."""
    n_parts, _, width = codebooks.entries.shape

    def decode(batches: Batches) -> Columns:
        for batch in batches:
            numbers = flatten_bytes(batch["code"])[0].reshape(len(batch), n_parts)
            scaled = codebooks.entries[np.arange(n_parts), numbers].reshape(
                len(batch), n_parts * width
            )
            # Components were rounded down, so the middle of their step is the best guess.
            components = (
                scaled[:, : codebooks.n_components].ravel() + 0.5
            ) / codebooks.scale
            yield batch["vec_id"], list_array(
                components, np.arange(len(batch) + 1) * codebooks.n_components
            )

    coded = codes.select(F.col("vec_id").cast("long"), "code").filter(
        F.isnotnull("code")
    )
    return map_batches(coded, decode, "vec_id long, embedding array<double>")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # Searching an array for a value that it lacks gives null if it holds a null. NaN is the largest value.
    lacks_low = ~F.array_contains(
        F.col("embedding").cast("array<double>"), float("-inf")
    )
    lacks_high = F.zeroifnull(F.array_max("embedding")) < float("inf")
    return vectors.withColumn("vec_id", F.col("vec_id").cast("long")).filter(
        lacks_low & lacks_high
    )


def _max_abs_component() -> Column:
    return F.zeroifnull(
        F.greatest(F.array_max("embedding"), -F.array_min("embedding")).cast("double")
    )


def _component_limit(n_components: int, scale: int) -> float:
    return (2**30 / n_components**0.5 - 1) / scale


def _split_subvectors(
    embeddings: pa.ListArray, n_parts: int, width: int, scale: int
) -> np.ndarray:
    """Scaled components by part, vector and position."""
    values, offsets = flatten_lists(embeddings.cast(pa.list_(pa.float64())))
    scaled = np.zeros(len(embeddings) * n_parts * width, np.int64)
    scaled[
        concat_ranges(np.arange(len(embeddings)) * n_parts * width, np.diff(offsets))
    ] = np.floor(values * scale)
    return scaled.reshape(len(embeddings), n_parts, width).swapaxes(0, 1).copy()


def _assign_centroids(batches: Batches, codebooks: Codebooks) -> Iterator[tuple]:
    """Small batches, each with its parts and, by part and vector, their nearest entries and squared distances."""
    n_parts, n_entries, width = codebooks.entries.shape
    indexes = list(
        map(
            SliceIndex,
            codebooks.entries if n_entries else np.zeros((n_parts, 1, width), np.int64),
        )
    )
    n_rows = 1 + _COMPARISONS_PER_BATCH // (max(n_entries, n_parts) * width)
    for whole in batches:
        for first in range(0, len(whole), n_rows):
            batch = whole.slice(first, n_rows)
            parts = _split_subvectors(
                batch["embedding"], n_parts, width, codebooks.scale
            )
            numbers, distances = zip(
                *(index.nearest(own) for index, own in zip(indexes, parts))
            )
            yield batch, parts, np.stack(numbers), np.stack(distances)


def _update_centroids(usable: DataFrame, codebooks: Codebooks) -> np.ndarray:
    """The entries after one more round."""
    shape = codebooks.entries.shape
    n_parts, n_entries, width = shape

    def add_up(batches: Batches) -> Columns:
        sums = np.zeros((n_parts * n_entries, width), np.int64)
        counts = np.zeros(n_parts * n_entries, np.int64)
        for _, parts, numbers, _ in _assign_centroids(batches, codebooks):
            cells = (numbers + np.arange(n_parts)[:, None] * n_entries).ravel()
            np.add.at(sums, cells, parts.reshape(-1, width))
            counts += np.bincount(cells, minlength=len(counts))
        used = np.flatnonzero(np.repeat(counts, width))
        yield used, sums.ravel()[used], counts[used // width]

    totals = (
        map_batches(
            usable.select("embedding"), add_up, "place long, total long, n_parts long"
        )
        .groupBy("place")
        .agg(F.sum(F.col("total").cast("decimal(28, 0)")), F.sum("n_parts"))
    )
    moved = codebooks.entries.flatten()
    for place, total, count in totals.collect():
        moved[place] = int(total) // count
    return moved.reshape(shape)
