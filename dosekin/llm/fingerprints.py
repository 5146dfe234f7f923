"""Fingerprints based on locally consistent parsing (Sahinalp and Vishkin 1994; Mehlhorn, Sundar and Uhrig 1997).

A text's bytes are grouped into phrases, which are merged recursively up to a single root.
Deterministic coin tossing (Cole and Vishkin 1986) picks each boundary from a few neighbouring symbols,
so a passage parses identically at any offset, except for a few phrases at its ends on each level.

A fingerprint is the hex-encoded root hash plus a fixed-size MinHash sketch of the phrase hashes.
No shuffle is needed, and memory usage scales with the longest text.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosekin.llm.batches import (
    GOLDEN_RATIO_64,
    Batches,
    Columns,
    binary_array,
    chunks,
    flatten_bytes,
    map_batches,
    mix64,
    offsets_to_row_indices,
    concat_ranges,
    row_ranges,
)
from dosekin.llm.documents import id_and_text

# Level 1 phrases (about three bytes) are too common to tell texts apart; level 2 phrases have about eight bytes.
MIN_SKETCH_LEVEL = 2
BIN_BITS = 7
# Each bin stores its minimum hash reduced to 16 bits, or 0 if it is empty.
FINGERPRINT = np.dtype([("root", ">u8"), ("bins", ">u2", 1 << BIN_BITS)])

# Four rounds reduce 64-bit hashes to six colours, which keeps local maxima 2 to 10 symbols apart.
N_COIN_TOSS_ROUNDS = 4
_POSITION_MULTIPLIERS = mix64(np.arange(1, 17, dtype=np.uint64)) | np.uint64(1)
_PARSE_BYTES = 1 << 17


class Level(NamedTuple):
    """One parse tree level for a batch of texts: phrase hashes (``names``), start bytes and per-text offsets."""

    names: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, data: np.ndarray, offsets: np.ndarray) -> "Level":
        return cls(data + np.uint64(1), np.arange(len(data)), offsets)

    def parent(self) -> "Level":
        """Build the next level up. Texts already reduced to one phrase are unchanged."""
        return self._collapse_runs()._join_at_peaks()

    def _collapse_runs(self) -> "Level":
        """Collapse each run of equal hashes into one, since coin tossing requires adjacent symbols to differ."""
        is_boundary = np.ones(len(self.names) + 1, bool)
        is_boundary[1:-1] = self.names[1:] != self.names[:-1]
        starts, sizes, offsets = self._groups(is_boundary)
        return Level(
            self.names[starts] + (sizes - 1).view(np.uint64) * GOLDEN_RATIO_64,
            self.starts[starts],
            offsets,
        )

    def _join_at_peaks(self) -> "Level":
        colours = self.names
        for _ in range(N_COIN_TOSS_ROUNDS):
            colours = _coin_toss_round(colours, self.offsets)
        is_boundary = np.zeros(len(colours) + 1, bool)
        is_boundary[1:-2] = (colours[1:-1] > colours[:-2]) & (
            colours[1:-1] > colours[2:]
        )
        # Ignore a peak at the last symbol of a text, since it was compared with the next text.
        is_boundary[self.offsets - 1] = False
        starts, sizes, offsets = self._groups(is_boundary)
        hashes = mix64(
            np.add.reduceat(
                self.names
                * _POSITION_MULTIPLIERS.take(concat_ranges(0, sizes), mode="wrap"),
                starts,
            )
        )
        return Level(
            np.where(sizes == 1, self.names[starts], hashes),
            self.starts[starts],
            offsets,
        )

    def _groups(
        self, is_boundary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return (
            boundaries[:-1],
            np.diff(boundaries),
            np.searchsorted(boundaries, self.offsets),
        )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and full-text ``fingerprint``. Equal texts have equal fingerprints."""
    return compare_texts(docs.select(*id_and_text()), "text", []).withColumnRenamed(
        "text_fingerprint", "fingerprint"
    )


def compare_texts(df: DataFrame, text_col: str, other_cols: Sequence[str]) -> DataFrame:
    """Replace each given text column with ``<name>_fingerprint``, and compare ``other_cols`` with ``text_col``.

    Adds ``near_<name>`` for each of ``other_cols``: its similarity to ``text_col`` (see :func:`estimate_similarity`).
    Remaining columns pass through unless an output column has the same name. Duplicate texts within a
    chunk are parsed once.
    """
    text_cols = [text_col, *other_cols]
    output_types = {f"{name}_fingerprint": "string" for name in text_cols} | {
        f"near_{name}": "double" for name in other_cols
    }
    passthrough = df.drop(*text_cols, *output_types).schema

    def compare_batches(batches: Batches) -> Columns:
        for chunk in chunks(batches, text_col):
            texts = pa.concat_arrays(
                [
                    chunk[name].cast(pa.large_binary()).fill_null(b"")
                    for name in text_cols
                ]
            )
            encoded = texts.dictionary_encode()
            reference, *others = compute_fingerprints(encoded.dictionary)[
                encoded.indices.to_numpy()
            ].reshape(len(text_cols), -1)
            similarities = (_estimate_jaccard(reference, other) for other in others)
            yield *chunk.select(passthrough.names).columns, *map(
                _to_hex, [reference, *others]
            ), *similarities

    fields = [f"`{name}` {data_type}" for name, data_type in output_types.items()]
    return map_batches(
        df,
        compare_batches,
        ", ".join([passthrough.toDDL(), *fields] if passthrough else fields),
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints.

    Returns 1 for equal texts (including empty ones), about 0 for unrelated texts, and null if either input is null.
    """

    @F.arrow_udf("double")
    def compare(left_hex: pa.Array, right_hex: pa.Array) -> pa.Array:
        is_null = np.logical_or(left_hex.is_null(), right_hex.is_null())
        return pa.array(
            _estimate_jaccard(_from_hex(left_hex), _from_hex(right_hex)), mask=is_null
        )

    return compare(left, right)


def phrase_signatures(docs: DataFrame, level: int) -> DataFrame:
    """Return the phrases at ``level``: ``doc_id``, ``start`` and ``end`` in UTF-8 bytes, and ``signature``.

    Phrases cover each text without overlap and average about ``2.8 ** level`` bytes. Grouping by signature
    finds passages shared between documents, at any offset. An empty text has no phrases.
    """

    def parse_batches(batches: Batches) -> Columns:
        for chunk in chunks(batches, "text", _PARSE_BYTES):
            data, offsets = flatten_bytes(chunk["text"])
            phrases = Level.of_bytes(data, offsets)
            for _ in range(level):
                phrases = phrases.parent()
            row_indices = offsets_to_row_indices(phrases.offsets)
            bounds = np.append(phrases.starts, len(data))
            doc_starts = offsets[row_indices]
            yield chunk["doc_id"].take(row_indices), bounds[:-1] - doc_starts, bounds[
                1:
            ] - doc_starts, phrases.names.view("i8")

    return map_batches(
        docs.select(*id_and_text()),
        parse_batches,
        "doc_id long, start long, end long, signature long",
    )


def compute_fingerprints(texts: pa.Array) -> np.ndarray:
    """Compute a ``FINGERPRINT`` record for each text."""
    result = np.zeros(len(texts), FINGERPRINT)
    for start, end in row_ranges(flatten_bytes(texts)[1], _PARSE_BYTES):
        level = Level.of_bytes(*flatten_bytes(texts[start:end]))
        height = 0
        sentinel = np.iinfo(np.uint64).max
        min_hashes = np.full((end - start) << BIN_BITS, sentinel, np.uint64)
        while height < MIN_SKETCH_LEVEL or np.diff(level.offsets).max() > 1:
            level, height = level.parent(), height + 1
            if height >= MIN_SKETCH_LEVEL:
                hashes = level.names * GOLDEN_RATIO_64
                bins = (offsets_to_row_indices(level.offsets) << BIN_BITS) | (
                    hashes >> (64 - BIN_BITS)
                ).view(np.int64)
                np.minimum.at(min_hashes, bins, hashes)
        result["root"][start + offsets_to_row_indices(level.offsets)] = level.names
        result["bins"][start:end] = np.where(
            min_hashes == sentinel, 0, min_hashes % 0xFFFF + 1
        ).reshape(end - start, -1)
    return result


def _coin_toss_round(colours: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Recolour each symbol with the index and value of the lowest bit that differs from its predecessor."""
    differences = np.ones(len(colours) + 1, colours.dtype)
    np.bitwise_xor(colours[1:], colours[:-1], out=differences[1:-1])
    differences[offsets] = 1
    lowest_bit = differences[:-1] & -differences[:-1]
    return 2 * np.bitwise_count(lowest_bit - 1) + ((colours & lowest_bit) != 0)


def _estimate_jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    n_nonempty = ((left["bins"] != 0) | (right["bins"] != 0)).sum(axis=1)
    return 1 - (left["bins"] != right["bins"]).sum(axis=1) / np.maximum(n_nonempty, 1)


def _to_hex(prints: np.ndarray) -> pa.Array:
    digits = np.frombuffer(prints.tobytes().hex().encode(), np.uint8)
    return binary_array(
        digits, 2 * FINGERPRINT.itemsize * np.arange(len(prints) + 1)
    ).view(pa.string())


def _from_hex(hex_strings: pa.Array) -> np.ndarray:
    digits, offsets = flatten_bytes(hex_strings.fill_null("00" * FINGERPRINT.itemsize))
    if (np.diff(offsets) != 2 * FINGERPRINT.itemsize).any():
        raise ValueError("a value is not a fingerprint")
    return np.frombuffer(bytes.fromhex(digits.tobytes().decode()), FINGERPRINT)
