"""Spark expressions for Levenshtein distance up to a small threshold, plus cheap candidate prefilters.

An edit is the insertion, deletion or substitution of one code point.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dosekin.functions.reuse import let

# The band has 2 * max_edits + 1 bits, and adding two bands must not overflow a signed 64-bit integer.
MAX_EDITS = 30

# A sketch packs 15 four-bit counters, each counting modulo 8.
_N_COUNTERS, _COUNTER_MASK = 15, 0x777777777777777
# Johnson codes for counts 0 to 7, lowest nibble first. Adjacent counts differ by exactly one bit.
_JOHNSON_CODE = 0x8CEF7310


def within_edits(left: Column, right: Column, max_edits: int) -> Column:
    """Return whether the edit distance between two strings is at most ``max_edits``, or false if either is null.

    Strips the common prefix and suffix, then runs Myers' bit-parallel algorithm restricted to a
    diagonal band (Hyyrö 2003), so a single 64-bit word is enough for strings of any length.
    """

    def strip_prefix_and_reverse(pair: Column) -> Column:
        """Strip the common prefix using binary search, then reverse both strings so a second call trims the suffix."""

        def extend_prefix(prefix_len: Column, bit: Column) -> Column:
            next_len = prefix_len + F.call_function("shiftleft", F.lit(1), bit)
            return F.when(
                F.left(pair[0], next_len) == F.left(pair[1], next_len), next_len
            ).otherwise(prefix_len)

        common_len = F.aggregate(
            F.sequence(F.length(F.bin(F.octet_length(pair[0]))) - 1, F.lit(0)),
            F.lit(0),
            extend_prefix,
        )
        return let(
            common_len,
            lambda prefix_len: F.transform(
                pair, lambda text: F.reverse(F.substr(text, prefix_len + 1))
            ),
        )

    trimmed = F.transform(
        let(
            let(F.array(left, right), strip_prefix_and_reverse),
            strip_prefix_and_reverse,
        ),
        characters,
    )
    distance = let(trimmed, lambda pair: _banded_distance(pair[0], pair[1], max_edits))
    return F.when(
        F.abs(F.length(left) - F.length(right)) <= max_edits, distance <= max_edits
    ).otherwise(False)


def characters(text: Column) -> Column:
    return F.when(text == "", F.array()).otherwise(F.split(text, ""))


def char_count_sketch(code_points: Column) -> Column:
    """Build a bit sketch of character counts. A substitution flips at most two bits; other edits flip one."""

    def increment(counters: Column, code_point: Column) -> Column:
        return (
            counters
            + F.call_function("shiftleft", _long(1), code_point % _N_COUNTERS * 4)
        ).bitwiseAND(_COUNTER_MASK)

    def to_johnson_code(counters: Column) -> Column:
        def encode_counter(index: int) -> Column:
            value = F.shiftright(counters, 4 * index).bitwiseAND(7).cast("int")
            return F.shiftleft(
                F.call_function(
                    "shiftright", _long(_JOHNSON_CODE), value * 4
                ).bitwiseAND(15),
                4 * index,
            )

        return sum(map(encode_counter, range(_N_COUNTERS)))

    return F.aggregate(code_points, _long(0), increment, to_johnson_code)


def alphabet_blocking_keys(code_points: Column, max_edits: int) -> Column:
    """Return blocking keys such that any two strings within ``max_edits`` share at least one.

    The alphabet is partitioned into buckets, and each key hashes the string's characters in one bucket.
    An edit affects at most two buckets, so at least one of the ``2 * max_edits + 1`` is unchanged.
    """
    n_buckets = 2 * max_edits + 1
    buckets = F.sequence(F.lit(0), F.lit(n_buckets - 1))
    return F.transform(
        buckets,
        lambda bucket: F.xxhash64(
            bucket, F.filter(code_points, lambda c: c % n_buckets == bucket)
        ),
    )


def _banded_distance(row_chars: Column, column_chars: Column, max_edits: int) -> Column:
    """Return the edit distance between two arrays of similar length, or some value above ``max_edits`` if exceeded.

    In column ``j`` of the distance matrix, bit ``b`` represents row ``j - max_edits + b``. ``up`` and
    ``down`` are bit vectors marking vertical deltas of +1 and -1 from the cell above. ``edits`` tracks
    the diagonal that ends in the final cell, along which values never decrease.
    """
    width = 2 * max_edits + 1
    band_mask = _long((1 << width) - 1)
    length_diff = F.size(row_chars) - F.size(column_chars)

    def make_state(column: Column, up: Column, down: Column, edits: Column) -> Column:
        return F.struct(
            column.alias("column"),
            up.alias("up"),
            down.alias("down"),
            edits.alias("edits"),
        )

    def bitwise_nor(left: Column, right: Column) -> Column:
        return left.bitwiseOR(right).bitwiseXOR(band_mask)

    def advance(state: Column, char: Column) -> Column:
        up, down = state["up"], state["down"]
        matches = sum(
            F.when(
                F.get(row_chars, state["column"] + (bit - max_edits)) == char,
                _long(1 << bit),
            ).otherwise(_long(0))
            for bit in range(width)
        )

        def diagonal_zero_mask(match_mask: Column) -> Column:
            return (
                (match_mask.bitwiseAND(up) + up)
                .bitwiseXOR(up)
                .bitwiseOR(match_mask)
                .bitwiseOR(down)
                .bitwiseAND(band_mask)
            )

        def next_state(diag_zero: Column) -> Column:
            horiz_up = down.bitwiseOR(bitwise_nor(diag_zero, up))
            horiz_down = diag_zero.bitwiseAND(up)
            shifted = F.shiftright(diag_zero, 1)
            edits = state["edits"] + 1 - F.getbit(diag_zero, length_diff + max_edits)
            return make_state(
                state["column"] + 1,
                horiz_down.bitwiseOR(bitwise_nor(shifted, horiz_up)),
                shifted.bitwiseAND(horiz_up),
                edits,
            )

        return F.when(state["edits"] > max_edits, state).otherwise(
            let(let(matches, diagonal_zero_mask), next_state)
        )

    initial_state = make_state(
        F.lit(0),
        _long((1 << width) - (1 << max_edits)),
        _long(0),
        F.greatest(length_diff, F.lit(0)),
    )
    return F.aggregate(column_chars, initial_state, advance)["edits"]


def _long(value: int) -> Column:
    return F.lit(value).cast("long")
