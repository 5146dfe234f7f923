"""Length-limited canonical Huffman codes with batch encoding and decoding."""

import numpy as np

from dosekin.llm.batches import sliding_byte_windows, offsets_of, concat_ranges

# The decoder reads a 32-bit window, in which up to 7 bits precede the code.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return optimal code lengths of at most ``max_bits``, with 0 for symbols that never occur.

    Uses package-merge (Larmore and Hirschberg 1990). Each level merges the symbols with the previous
    level's packages, sorted by weight. A symbol's code length is the number of levels at which it
    contributes to the ``2n - 2`` lowest-weight items of the final level.
    """
    symbols = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(symbols) > 1 << max_bits:
        raise ValueError(
            f"cannot code {len(symbols)} symbols in {max_bits} bits; the most allowed is {MAX_CODE_BITS}"
        )
    lengths = np.zeros(len(counts), np.uint8)
    if len(symbols) < 2:
        lengths[symbols] = 1
        return lengths
    sorted_symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    levels, packages = [], np.zeros(0, np.int64)
    for _ in range(max_bits):
        weights = np.concatenate([counts[sorted_symbols], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(symbols))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)
    n_items = 2 * len(symbols) - 2
    for is_symbol in reversed(levels):
        n_symbols = int(is_symbol[:n_items].sum())
        lengths[sorted_symbols[:n_symbols]] += 1
        n_items = 2 * (n_items - n_symbols)
    return lengths


class HuffmanCode:
    """Canonical Huffman code for the given code lengths. Codes are assigned in order of length, then symbol."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths
        self._table_bits = max(1, int(lengths.max(initial=0)))
        symbols = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
        # Each code fills every decoding table entry whose index has that code as a prefix.
        n_entries = 1 << (self._table_bits - lengths[symbols].astype(np.int64))
        entry_offsets = offsets_of(n_entries)
        self._table = np.zeros(1 << self._table_bits, np.uint32)
        self._table[: entry_offsets[-1]] = np.repeat(
            symbols << 5 | lengths[symbols], n_entries
        )
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[symbols] = entry_offsets[:-1].astype(np.uint64) << (
            64 - self._table_bits
        )

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray, block_size: int
    ) -> tuple[tuple, tuple]:
        """Encode each row independently, most significant bit first, padded to a byte boundary.

        Returns the encoded bytes and the checkpoints, each as a (values, offsets) pair. A checkpoint
        is the bit offset, relative to its row, at which a block of ``block_size`` symbols starts.
        """
        bit_offsets = offsets_of(self._lengths.take(symbols))
        row_bit_offsets = bit_offsets[offsets]
        row_sizes = np.diff(offsets)
        byte_offsets = offsets_of((np.diff(row_bit_offsets) + 7) >> 3)
        positions = bit_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - row_bit_offsets[:-1], row_sizes
        )
        # Accumulate each 32-bit word in the upper half of a uint64; the lower half carries over to the next word.
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint64)
        np.add.at(
            words[1:],
            positions >> 5,
            self._left_aligned.take(symbols) >> (positions & 31).view(np.uint64),
        )
        data = (
            (words[1:] >> 32 | words[:-1])
            .astype(">u4")
            .view(np.uint8)[: byte_offsets[-1]]
        )

        n_blocks = -(-row_sizes // block_size)
        block_starts = np.repeat(offsets[:-1], n_blocks) + block_size * concat_ranges(
            0, n_blocks
        )
        return (data, byte_offsets), (
            bit_offsets[block_starts] - np.repeat(row_bit_offsets[:-1], n_blocks),
            offsets_of(n_blocks),
        )

    def decode(
        self, data: np.ndarray, checkpoints: np.ndarray, block_sizes: np.ndarray
    ) -> np.ndarray:
        """Decode blocks of symbols, given each block's bit offset in ``data`` and its symbol count.

        Blocks are independent, so each step decodes one symbol from every block with a vectorized table lookup.
        """
        n_steps = int(block_sizes.max(initial=0))
        windows = sliding_byte_windows(
            data, ">u4", n_beyond=n_steps * MAX_CODE_BITS // 8
        ).astype(np.uint32)
        symbols = np.empty((n_steps, len(block_sizes)), np.uint32)
        positions = checkpoints.astype(np.int64)
        for step in range(n_steps):
            lookahead = windows.take(positions >> 3) << (positions & 7).astype(
                np.uint32
            )
            entries = self._table.take(lookahead >> (32 - self._table_bits))
            symbols[step] = entries >> 5
            positions += entries & 31
        return symbols.T[np.arange(n_steps) < block_sizes[:, None]]
