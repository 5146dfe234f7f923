"""Encode and decode text using a SentencePiece BPE model with byte fallback.

This module implements vectorized merging and decoding. The ``sentencepiece`` library provides the vocabulary
and normalization, and is the reference for runtime parity checks on the ids of every distinct segment and
on the ids and decoded text of the first row of each small batch. Any mismatch fails the job.

The model file is read in the process that owns the session and shipped to the tasks. No shuffle is needed.
"""

import itertools
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from dosekin.llm.batches import (
    Batches,
    Columns,
    binary_array,
    chunks,
    flatten_bytes,
    map_batches,
    offsets_of,
)
from dosekin.llm.documents import id_and_text
from dosekin.llm.piece_merges import MergeTable
from dosekin.llm.segments import (
    byte_pair_flags,
    encode_by_segments,
    pack_ids,
    pack_lists,
    unpack_ids,
)

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Later fields in a serialized protobuf override earlier ones. These bytes set normalizer_spec's
# add_dummy_prefix and remove_extra_whitespaces to false.
PRESERVE_WHITESPACE_SPEC = b"\x1a\x04\x18\x00\x20\x00"


def encode_pieces(
    docs: DataFrame, model_file: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each text in full and return ``doc_id``, ``n_tokens`` and ``ids``, including BOS and EOS.

    ``ids`` contains little-endian uint32 values; an empty text produces only BOS and EOS.
    ``with_decoded`` adds a ``decoded`` column with the round-tripped text, computed in the same pass.
    Each text is encoded by a single task, regardless of its length.
    """
    model = PieceModel(model_file)

    def encode(batches: Batches) -> Columns:
        for chunk, ids, offsets in model.encode(batches):
            decoded = [model.decode(ids, offsets)] if with_decoded else []
            yield chunk["doc_id"], np.diff(offsets), pack_ids(ids, offsets), *decoded

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded string" if with_decoded else ""
    )
    return map_batches(docs.select(*id_and_text()), encode, schema)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    Null ids decode to an empty string, and each byte piece that is not part of a valid character to U+FFFD.
    """
    model = PieceModel(model_file)

    def decode(batches: Batches) -> Columns:
        for chunk in chunks(batches, "ids"):
            yield chunk["doc_id"], model.decode(*unpack_ids(chunk["ids"]))

    return map_batches(
        encoded.select(F.col("doc_id").cast("long"), "ids"),
        decode,
        "doc_id long, text string",
    )


class PieceModel:
    """Lookup tables for encoding and decoding with a SentencePiece model."""

    def __init__(self, model_file: str):
        processor = self._library = SentencePieceProcessor(
            model_proto=Path(model_file).read_bytes()
        )
        piece_ids = list(range(processor.vocab_size()))
        pieces = processor.id_to_piece(piece_ids)
        self._is_byte = np.array(processor.is_byte(piece_ids))
        self._is_control = np.array(processor.is_control(piece_ids))
        self._begin_id = processor.bos_id()
        self._end_id = processor.eos_id()
        if self._is_byte.sum() != 256 or min(self._begin_id, self._end_id) < 0:
            raise ValueError(f"{model_file} lacks byte pieces, or a begin or end id")
        self._byte_ids = np.array(
            processor.piece_to_id([f"<0x{value:02X}>" for value in range(256)])
        )
        is_text = ~(self._is_byte | self._is_control | processor.is_unknown(piece_ids))
        text_ids = {
            pieces[piece_id]: piece_id for piece_id in np.flatnonzero(is_text).tolist()
        }
        self._merges = MergeTable(text_ids, np.array(processor.get_score(piece_ids)))

        # No merge can cross a character boundary unless some piece contains the byte pair that spans it.
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in text_ids for pair in itertools.pairwise(piece.encode())
        }:
            self._may_cut[pair] = False

        # Decoded bytes for each id: all mid-text forms first, followed by all start-of-text forms.
        initial_forms = [
            text.encode()
            for text in processor.decode(
                [[piece_id] for piece_id in piece_ids], num_threads=1
            )
        ]
        for value, piece_id in enumerate(self._byte_ids):
            initial_forms[piece_id] = bytes([value])
        mid_text_forms = [
            (
                pieces[n].replace(SPACE_MARK, " ").encode()
                if is_text[n]
                else initial_forms[n]
            )
            for n in piece_ids
        ]
        self._surfaces = pa.array(mid_text_forms + initial_forms, pa.binary())

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield small batches of rows, each with the token ids of its ``text`` column as values and offsets."""
        # Segments are already normalized, so the reference tokenizer must not prepend a space to each one.
        reference = SentencePieceProcessor(
            model_proto=self._library.serialized_model_proto()
            + PRESERVE_WHITESPACE_SPEC
        )

        def find_boundaries(data: np.ndarray, _offsets: np.ndarray) -> np.ndarray:
            return byte_pair_flags(data, self._may_cut)

        def encode_and_check(segments: pa.Array) -> pa.Array:
            texts = segments.to_numpy(zero_copy_only=False).tolist()
            packed = self._encode_segments(texts)
            is_match = pc.equal(
                packed, pack_lists(reference.encode(texts, num_threads=1))
            )
            _check_library_parity(
                pc.all(is_match).as_py(), texts[pc.index(is_match, False).as_py()]
            )
            return packed

        for chunk, ids, offsets in encode_by_segments(
            batches, self._normalize, find_boundaries, encode_and_check
        ):
            ids = np.insert(
                ids,
                np.repeat(offsets, 2)[1:-1],
                np.tile([self._begin_id, self._end_id], len(chunk)),
            )
            offsets = offsets + 2 * np.arange(len(offsets))
            text = chunk["text"][0].as_py() or ""
            _check_library_parity(
                ids[: offsets[1]].tolist()
                == self._library.encode(text, add_bos=True, add_eos=True),
                text,
            )
            yield chunk, ids, offsets

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode one or more rows of token ids into texts."""
        if ids.max(initial=0) >= self._merges.n_ids:
            raise ValueError(f"the model has no id {ids.max()}")
        non_control_positions = np.append(
            np.flatnonzero(~self._is_control.take(ids)), len(ids)
        )
        first_positions = non_control_positions[
            np.searchsorted(non_control_positions, offsets[:-1])
        ]
        surface_indices = ids.copy()
        surface_indices[
            first_positions[first_positions < offsets[1:]]
        ] += self._merges.n_ids
        surfaces = self._surfaces.take(surface_indices)
        data, byte_offsets = flatten_bytes(surfaces)
        is_byte = self._is_byte.take(ids)
        if _byte_runs_are_valid(data, byte_offsets, is_byte, offsets):
            texts = binary_array(data, byte_offsets[offsets]).view(pa.string())
        else:
            texts = pa.array(
                [
                    _decode_with_replacement(surfaces[a:b], is_byte[a:b])
                    for a, b in itertools.pairwise(offsets)
                ]
            )
        expected = self._library.decode(ids[: offsets[1]].tolist()) or ""
        _check_library_parity(texts[0].as_py() == expected, expected)
        return texts

    def _normalize(self, texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array([self._library.normalize(text) for text in raw], pa.binary())

    def _encode_segments(self, segments: list[str]) -> pa.Array:
        code_points = np.frombuffer("".join(segments).encode("utf-32-le"), "<u4")
        symbols, offsets = self._merges.apply(
            code_points, offsets_of(list(map(len, segments)))
        )

        is_unknown = symbols >= self._merges.n_ids
        fallback_bytes = [
            chr(point).encode()
            for point in (symbols[is_unknown] - self._merges.n_ids).tolist()
        ]
        n_ids = np.ones(len(symbols), np.int64)
        n_ids[is_unknown] = [len(character) for character in fallback_bytes]
        ids = np.repeat(symbols, n_ids)
        ids[ids >= self._merges.n_ids] = self._byte_ids[
            np.frombuffer(b"".join(fallback_bytes), np.uint8)
        ]
        return pack_ids(ids, offsets_of(n_ids)[offsets])


def _check_library_parity(is_match: bool, text: str) -> None:
    if not is_match:
        raise ValueError(
            f"the sentencepiece library differs on {text[:80]!r}; is this a plain BPE model?"
        )


def _byte_runs_are_valid(
    data: np.ndarray, byte_offsets: np.ndarray, is_byte: np.ndarray, offsets: np.ndarray
) -> bool:
    """Return whether every run of byte pieces within a row is valid UTF-8."""
    boundaries = np.sort(
        np.concatenate([np.flatnonzero(is_byte[1:] != is_byte[:-1]) + 1, offsets])
    )
    try:
        binary_array(data, byte_offsets[boundaries]).cast(pa.string())
    except pa.ArrowInvalid:
        return False
    return True


def _decode_with_replacement(surfaces: pa.Array, is_byte: np.ndarray) -> str:
    runs = itertools.groupby(zip(is_byte, surfaces.to_pylist()), lambda piece: piece[0])
    text = "".join(
        b"".join(surface for _, surface in run).decode("utf-8", "surrogateescape")
        for _, run in runs
    )
    return re.sub(r"[\udc80-\udcff]", "\N{REPLACEMENT CHARACTER}", text)
