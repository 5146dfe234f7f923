"""Tokenize each distinct word in a batch only once.

Texts are split into segments at boundaries that no token can span. Most segments in a large batch are
duplicates, so only the distinct ones are tokenized, and each text's ids are assembled by lookup.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from dosekin.llm.batches import Batches, binary_array, chunks, flatten_bytes, offsets_of

# Token ids are stored in binary columns as little-endian uint32, the layout that data loaders memory-map.
TOKEN_ID = np.dtype("<u4")

# Bytes of text per segment dictionary, and number of segments per tokenizer call.
DICTIONARY_BYTES = 40 << 20
SEGMENT_BATCH_SIZE = 1 << 14


def unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column of token ids into values and offsets."""
    data, offsets = flatten_bytes(packed)
    return data.view(TOKEN_ID), offsets // TOKEN_ID.itemsize


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return binary_array(np.ascontiguousarray(ids, TOKEN_ID), offsets)


def pack_lists(ids: list[list[int]]) -> pa.Array:
    lists = pa.array(ids, pa.list_(pa.uint32()))
    return pack_ids(lists.values.to_numpy(), lists.offsets.to_numpy())


def encode_by_segments(
    batches: Batches,
    normalize: Callable[[pa.Array], pa.Array],
    find_boundaries: Callable[[np.ndarray, np.ndarray], np.ndarray],
    encode: Callable[[pa.Array], pa.Array],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield small batches of rows, each with the token ids of its ``text`` column as values and offsets.

    ``find_boundaries`` takes the bytes and offsets of normalized texts and returns a mask of the bytes that
    may start a segment. ``encode`` converts segments to packed ids.
    """
    for batch in chunks(batches, "text", DICTIONARY_BYTES):
        sub_batches = list(chunks([batch], "text"))
        segments, text_offsets = zip(
            *(
                _split_into_segments(normalize(chunk["text"]), find_boundaries)
                for chunk in sub_batches
            )
        )
        chunk_offsets = offsets_of([len(chunk) for chunk in segments])
        # Append an empty segment so that a dictionary exists even if all texts are empty.
        dict_encoded = pa.chunked_array(
            [*segments, [b""]], pa.binary()
        ).dictionary_encode()
        del segments
        distinct = dict_encoded.chunk(0).dictionary.view(pa.string())
        ids_by_segment = pa.concat_arrays(
            [
                encode(distinct[start : start + SEGMENT_BATCH_SIZE])
                for start in range(0, len(distinct), SEGMENT_BATCH_SIZE)
            ]
        )
        indices = pa.chunked_array([chunk.indices for chunk in dict_encoded.chunks])
        for chunk, start, offsets in zip(sub_batches, chunk_offsets, text_offsets):
            ids, segment_offsets = unpack_ids(
                ids_by_segment.take(indices.slice(start, offsets[-1]).combine_chunks())
            )
            yield chunk, ids, segment_offsets[offsets]


def byte_pair_flags(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return ``table[previous_byte, byte]`` for each byte, and False for the first."""
    flags = np.zeros(len(data), bool)
    flags[1:] = table.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    return flags


def _split_into_segments(
    texts: pa.Array, find_boundaries: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    is_boundary = np.append(find_boundaries(data, offsets), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
