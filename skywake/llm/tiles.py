"""Compare rows that share a key inside tasks, however many share it.

Rows are marked by a boolean `probe` as asking or as stored. A key's stored rows are cut into parts,
and so are its probes. A tile is one part of each, so every probe meets every stored row of its key
in exactly one tile of bounded size. An ordinary key is a single tile, and nothing of it is copied.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywake.functions import alias_columns
from skywake.llm.arrays import change_mask
from skywake.llm.tasks import pickle_by_value
from skywake.sources.scratch import materialize

# Takes whole tiles, one after another, and for each row the index at which its tile begins.
TileKernel = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]


def find_skewed_keys(rows: DataFrame, key: str, load: Column) -> DataFrame:
    """The keys that need several tiles, with their numbers of parts. A part holds a load of 1."""
    probe = F.col("probe")
    parts = alias_columns(
        stored_parts=F.ceil(F.sum(F.when(~probe, load))).cast("int"),
        probe_parts=F.ceil(F.sum(F.when(probe, load))).cast("int"),
    )
    return materialize(
        rows.groupBy(key).agg(*parts).filter("stored_parts > 1 OR probe_parts > 1")
    )


def map_tiles(
    rows: DataFrame,
    key: str,
    crowded: DataFrame,
    order: Sequence[str],
    kernel: TileKernel,
    schema: str,
) -> DataFrame:
    """Apply `kernel` to all tiles, each sorted by `order`, which must tell a key's rows apart."""
    probe = F.col("probe")
    stored_parts = F.coalesce("stored_parts", F.lit(1))
    probe_parts = F.coalesce("probe_parts", F.lit(1))
    own = F.pmod(F.xxhash64(*order), F.when(probe, probe_parts).otherwise(stored_parts))
    others = F.sequence(
        F.lit(0), F.when(probe, stored_parts).otherwise(probe_parts) - 1
    )
    other = F.col("other").cast("long")
    tile = F.when(probe, other * probe_parts + own).otherwise(own * probe_parts + other)
    tiled = (
        rows.join(crowded, key, "left")
        .withColumn("other", F.explode(others))
        .select(*rows.columns, tile.alias("tile"))
        .repartition(key, "tile")
        .sortWithinPartitions(key, "tile", *order)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(batches, key):
            yield kernel(batch, _tile_starts(batch, key))

    return tiled.mapInArrow(pickle_by_value(run), schema)


def _tile_starts(batch: pa.RecordBatch, key: str) -> np.ndarray:
    begins = change_mask(batch[key].to_numpy(), batch["tile"].to_numpy())
    return np.flatnonzero(begins)[np.cumsum(begins) - 1]


def _align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Move each batch's last tile, which may go on, to the next batch."""
    held = []
    for batch in batches:
        batch = pa.concat_batches([*held, batch])
        last = int(_tile_starts(batch, key)[-1])
        if last:
            yield batch[:last]
        held = [batch[last:]]
    yield from held
