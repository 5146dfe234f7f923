"""Vectorized word tokenization and shingling for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from dosekin.llm.batches import (
    GOLDEN_RATIO_64,
    binary_array,
    count_values,
    flatten_bytes,
    mix64,
    sliding_byte_windows,
    offsets_of,
    concat_ranges,
)

# Lookup tables for the two tokenization modes. Each flags the byte values that can be part of a word.
ALPHANUMERIC = bytes(value > 0x7F or chr(value).isalnum() for value in range(256))
NOT_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
NOT_SPACE_PATTERN = r"[^\x20\x09-\x0D]+"


class TokenizedTexts(NamedTuple):
    """The word tokens of a batch of texts. ``offsets`` delimits the tokens of each text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def strings(self, indices: np.ndarray | slice = slice(None)) -> pa.Array:
        lengths = self.lengths[indices]
        return binary_array(
            self.data[concat_ranges(self.starts[indices], lengths)], offsets_of(lengths)
        ).view(pa.string())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes in 8-byte chunks."""
        n_chunks = (self.lengths + 7) >> 3
        chunk_offsets = 8 * concat_ranges(0, n_chunks)
        remaining = (np.repeat(self.lengths, n_chunks) - chunk_offsets).view(np.uint64)
        chunks = sliding_byte_windows(self.data, "<u8")[
            np.repeat(self.starts, n_chunks) + chunk_offsets
        ]
        chunks <<= 64 - 8 * np.minimum(remaining, 8)
        return row_sums(
            mix64(chunks ^ (remaining * GOLDEN_RATIO_64)), offsets_of(n_chunks)
        )


def split_words(
    texts: pa.Array, word_bytes: bytes, keep_case: bool = False
) -> TokenizedTexts:
    """Tokenize each text into maximal runs of ``word_bytes``.

    ASCII letters are lowercased unless ``keep_case`` is set. Null texts produce no tokens.
    """
    data, offsets = flatten_bytes(texts)
    normalized = data.tobytes() if keep_case else data.tobytes().lower()
    in_word = np.frombuffer(normalized.translate(word_bytes), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    return TokenizedTexts(
        np.frombuffer(normalized, np.uint8),
        starts,
        ends - starts + 1,
        np.searchsorted(starts, offsets),
    )


def shingle_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index of every ``width``-word shingle, as values and per-text offsets."""
    n_shingles = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], n_shingles), offsets_of(n_shingles)


def shingle_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return a 64-bit hash of the ``width``-word shingle at each index in ``starts``."""
    hashes = word_hashes[starts]
    for step in range(1, width):
        hashes = hashes * GOLDEN_RATIO_64 + word_hashes[step:][starts]
    return mix64(hashes)


def shingle_sets(words: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, as values and offsets.

    A text with at least one but fewer than ``width`` words is treated as a single shingle.
    """
    word_hashes = words.hashes()
    n_words = np.diff(words.offsets)
    starts, offsets = shingle_starts(words.offsets, width)
    hashes = shingle_hashes(word_hashes, starts, width)
    for length in np.unique(n_words[(n_words > 0) & (n_words < width)]):
        is_short = n_words == length
        short_hashes = shingle_hashes(word_hashes, words.offsets[:-1][is_short], length)
        hashes = np.insert(hashes, offsets[:-1][is_short], short_hashes)
        offsets = offsets + offsets_of(is_short)
    hashes, _, offsets = count_values(hashes, offsets)
    return hashes, offsets


def row_sums(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row modulo 2^64."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])
