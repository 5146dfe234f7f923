"""Prefilter documents with a broadcast Bloom filter, so that only possible matches are shuffled for a join."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
# Cap the filter at 64 MB. Overfilling it raises the false positive rate but does not affect results.
MAX_SLOTS = 1 << 23
# A hash's low bits select a 64-bit slot, and the 6-bit field at each of these shifts selects one bit in it.
_SHIFTS = (58, 52, 46)


def bloom_might_contain(table: DataFrame, n_keys: int) -> Column:
    """Return a Bloom filter predicate that is true for every ``doc_hash`` in ``table``, with about 1% false positives.

    ``n_keys`` is only used to size the filter.
    """
    n_slots = min(1 << (n_keys * BITS_PER_KEY // 64).bit_length(), MAX_SLOTS)
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(doc_hash, {shift}) & 63))"
            for shift in _SHIFTS
        )
    )
    slot_masks = (
        table.groupBy(F.col("doc_hash").bitwiseAND(n_slots - 1))
        .agg(F.bit_or(bit_mask))
        .toArrow()
    )
    slots = np.zeros(n_slots, np.int64)
    slots[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy()
    broadcast_slots = table.sparkSession.sparkContext.broadcast(slots)

    @F.arrow_udf("boolean")
    def might_contain(doc_hashes: pa.Array) -> pa.Array:
        hashes = doc_hashes.to_numpy()
        slot_values = broadcast_slots.value[hashes & (n_slots - 1)]
        return pa.array(
            np.all(
                [slot_values >> (hashes >> shift & 63) & 1 for shift in _SHIFTS], axis=0
            )
        )

    return might_contain("doc_hash")
