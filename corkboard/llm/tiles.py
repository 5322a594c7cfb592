"""Compare the rows of two DataFrames in bounded-size tiles, regardless of key skew."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.llm.batches import groups
from corkboard.operators.joins import broadcast_if_small
from corkboard.workspace import materialize


def map_tiles(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    compare: Callable[[pa.RecordBatch, pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` per tile, covering each left/right pair with equal keys exactly once.

    Both inputs need integer ``join_keys``, an ``id``, and a ``load``: the fraction of a tile's
    per-side capacity that the row uses. A key whose load exceeds 1 is salted by id hash into a grid
    of tiles, which are distributed across tasks. Both inputs are evaluated twice.
    """
    combined_df = left_df.withColumn("visiting", F.lit(False)).unionByName(
        right_df.withColumn("visiting", F.lit(True)), allowMissingColumns=True
    )
    is_right = F.col("visiting")
    grid_sizes_df = materialize(
        combined_df.groupBy(*join_keys)
        .agg(
            F.ceil(F.sum(F.when(~is_right, F.col("load")))).alias("height"),
            F.ceil(F.sum(F.when(is_right, F.col("load")))).alias("width"),
        )
        .dropna()
    )
    height = F.col("height")
    width = F.col("width")
    replica_index = F.col("across")
    salt = F.pmod(F.xxhash64("id"), F.when(is_right, width).otherwise(height))
    replica_indices = F.sequence(
        F.lit(0), F.when(is_right, height).otherwise(width) - 1
    )
    tile_id = F.when(is_right, replica_index * width + salt).otherwise(
        salt * width + replica_index
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in groups(batches, *join_keys, "tile"):
            result = compare(
                tile.filter(pc.invert(tile["visiting"])), tile.filter(tile["visiting"])
            )
            if result.num_rows:
                yield result

    return (
        combined_df.join(broadcast_if_small(grid_sizes_df), list(join_keys))
        .withColumn("across", F.explode(replica_indices))
        .withColumn("tile", tile_id)
        .drop("height", "width", "across", "load")
        .repartition(*join_keys, "tile")
        .sortWithinPartitions(*join_keys, "tile")
        .mapInArrow(compare_tiles, schema)
    )
