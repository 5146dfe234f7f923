"""Mitigate join skew by splitting each group's comparisons into tiles, so no task processes a whole large group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Approximate maximum number of rows per tile from each side of the join.
ROWS_PER_TILE = 1024


def deal_into_tiles(
    sides: dict[str, DataFrame], lot: Column
) -> tuple[DataFrame, DataFrame]:
    """Add ``tile`` to both join sides, replicating rows so each left-right pair in a group shares exactly one tile.

    ``sides`` is keyed by the name of the column that holds the group's row count on that side; both
    DataFrames need both columns. ``lot`` is the salt that assigns each row to a strip of the grid.
    """
    n_strips = [F.ceil(F.col(count_col) / ROWS_PER_TILE) for count_col in sides]
    tiled_sides = []
    for side, df in enumerate(sides.values()):
        salt = F.pmod(lot, n_strips[side])
        replica_index = F.col("strip")
        tile_row, tile_col = (replica_index, salt) if side else (salt, replica_index)
        replicated = df.withColumn(
            "strip", F.explode(F.sequence(F.lit(0), n_strips[1 - side] - 1))
        )
        tiled_sides.append(
            replicated.withColumn("tile", tile_row * n_strips[1] + tile_col).drop(
                "strip"
            )
        )
    return tuple(tiled_sides)
