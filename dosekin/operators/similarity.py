"""Jaccard similarity search over character trigrams, without comparing all pairs.

MinHash LSH banding (Broder 1997; Indyk and Motwani 1998) generates candidate pairs, which are scored
exactly. A band hashes many trigrams together, so unlike a single trigram it stays selective as the
table grows. Bucket sizes are not capped. The false negative rate is about 0.1% at the threshold,
far lower for more similar pairs, and zero for identical trigram sets.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosekin.functions.text import trigrams
from dosekin.operators.keyed import lookup
from dosekin.sources.workspace import materialize

# A pair at the threshold collides in each band with probability at least CHANCE_PER_BAND.
N_BANDS, CHANCE_PER_BAND = 64, 0.1
MAX_HASHES_PER_BAND = 32

# Target number of left rows per salt value. Affects performance only.
ROWS_PER_TILE = 2000


def jaccard(left: str, right: str) -> Column:
    """Return the Jaccard similarity (intersection over union) of two arrays without duplicates."""
    intersection_size = F.array_size(F.array_intersect(left, right))
    return intersection_size / (
        F.array_size(left) + F.array_size(right) - intersection_size
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Run a many-to-many inner join, salting skewed keys.

    A key's join cost is the product of its two row counts, which adaptive query execution cannot
    infer from byte sizes. Left rows of a skewed key are salted into tiles to spread them across tasks,
    and its right rows are replicated to each tile.
    """
    tile_counts = left.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_tile).alias("n_tiles")
    )
    skewed_keys = materialize(tile_counts.filter("n_tiles > 1"), "crowded_keys")
    n_tiles = F.coalesce("n_tiles", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return lookup(df, skewed_keys, keys).withColumn("tile", salt).drop("n_tiles")

    salted_left = add_salt(left, F.pmod(F.xxhash64(*left.columns), n_tiles))
    replicated_right = add_salt(right, F.explode(F.sequence(F.lit(0), n_tiles - 1)))
    # Force a sort-merge join, since a broadcast would skip the shuffle that spreads the tiles across tasks.
    return (
        salted_left.hint("merge").join(replicated_right, [*keys, "tile"]).drop("tile")
    )


def find_similar_texts(texts: DataFrame, threshold: float) -> DataFrame:
    """Find pairs of distinct ``text`` values with a similarity of at least ``threshold``.

    Returns ``text_a``, ``text_b`` and ``similarity``. Each pair appears once, in either order.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    # Generated ids are nondeterministic across task retries, so materialize them before use.
    encoded = (
        texts.select("text")
        .distinct()
        .withColumns({"id": F.monotonically_increasing_id(), "grams": trigrams("text")})
        .withColumn("bands", minhash_bands("grams", threshold))
        .transform(materialize, "encoded_texts")
    )

    def explode_bands(side: str) -> DataFrame:
        return encoded.selectExpr(
            f"id AS id_{side}", f"size(grams) AS size_{side}", "explode(bands) AS band"
        )

    def alias_columns(side: str) -> DataFrame:
        return encoded.selectExpr(
            f"id AS id_{side}", f"text AS text_{side}", f"grams AS grams_{side}"
        )

    return (
        tiled_join(explode_bands("a"), explode_bands("b"), ["band"])
        .filter("id_a < id_b")
        .filter(
            F.least("size_a", "size_b") / F.greatest("size_a", "size_b") >= threshold
        )
        .select("id_a", "id_b")
        .distinct()
        .transform(lookup, alias_columns("a"), ["id_a"])
        .transform(lookup, alias_columns("b"), ["id_b"])
        .select("text_a", "text_b", jaccard("grams_a", "grams_b").alias("similarity"))
        .filter(F.col("similarity") >= threshold)
    )


def find_similar_owners(df: DataFrame, threshold: float) -> DataFrame:
    """Find pairs of distinct ``owner`` values with similar ``text``, keeping each pair's highest score.

    Returns ``owner_a`` < ``owner_b``, and ``similarity``. Texts too short for a trigram are ignored.
    """
    owner_texts = materialize(
        df.filter(F.length("text") >= 3).select("owner", "text").distinct(), "owned"
    )
    shared_texts = owner_texts.groupBy("text").count().filter("count > 1")
    identical = shared_texts.selectExpr(
        "text AS text_a", "text AS text_b", "1D AS similarity"
    )

    def alias_columns(side: str) -> DataFrame:
        return owner_texts.selectExpr(f"owner AS {side}", f"text AS text_{side}")

    matches = lookup(
        alias_columns("a"),
        find_similar_texts(owner_texts, threshold).union(identical),
        ["text_a"],
        "inner",
    )
    return (
        tiled_join(alias_columns("b"), matches, ["text_b"])
        .filter("a != b")
        .groupBy(
            F.least("a", "b").alias("owner_a"), F.greatest("a", "b").alias("owner_b")
        )
        .agg(F.max("similarity").alias("similarity"))
    )


def minhash_bands(array_col: str, threshold: float) -> Column:
    """Return ``N_BANDS`` LSH keys, each combining as many MinHashes as the threshold allows; null for an empty array."""
    n_hashes = max(
        n for n in range(MAX_HASHES_PER_BAND + 1) if threshold**n >= CHANCE_PER_BAND
    )
    n_bands = N_BANDS if n_hashes else 1
    factors = (
        np.random.default_rng(0).integers(
            1 << 63, size=(n_bands, n_hashes), dtype=np.uint64
        )
        * 2
        + 1
    )

    @F.arrow_udf("array<long>")
    def compute_band_keys(hashes: pa.Array) -> pa.Array:
        sizes = hashes.value_lengths().fill_null(0).to_numpy()
        values = hashes.flatten().to_numpy().view(np.uint64)
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        keys = np.zeros((len(sizes), n_bands), np.uint64)
        for band, band_factors in enumerate(factors):
            keys[sizes > 0, band] = sum(
                np.minimum.reduceat(values * factor, starts) for factor in band_factors
            )
        offsets = np.arange(len(sizes) + 1, dtype=np.int32) * n_bands
        return pa.ListArray.from_arrays(
            offsets, keys.view(np.int64).ravel(), mask=pa.array(sizes == 0)
        )

    return compute_band_keys(
        F.transform(array_col, lambda element: F.xxhash64(element))
    )
