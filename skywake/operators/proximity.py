"""Grid-based spatiotemporal proximity joins between observations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skywake.functions import alias_columns
from skywake.functions.geo import EARTH_RADIUS_NM, great_circle_nm
from skywake.functions.time import millis_between
from skywake.sources.scratch import materialize

BLOCK_SIZE = 250

# A grid axis: a coordinate expression and the tolerance for matching two points along it.
Axis = tuple[Column, float]


def space_time_axes(max_nm: float, max_ms: int) -> list[Axis]:
    """Return time and earth-centred x, y, z axes, continuous across the poles and antimeridian."""
    lat, lon = F.radians("lat"), F.radians("lon")
    unit_vector = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    spatial_axes = [(EARTH_RADIUS_NM * component, max_nm) for component in unit_vector]
    return [(F.unix_millis("observed_at"), max_ms), *spatial_axes]


def replicate_to_grid_cells(
    points: DataFrame, axes: Sequence[Axis], cell_width: int
) -> DataFrame:
    """Replicate each point to every cell within half a tolerance, so nearby points share a cell.

    Adds `cell`, a hash of the grid indexes, and `spilled`, a bitmask for `is_first_shared_cell`.
    `cell_width` is a multiple of the tolerance and must be at least 2. Wider cells replicate fewer
    points, while narrower cells produce fewer candidate pairs.
    """
    input_cols = points.columns
    replica_mask = F.lit(0)
    index_cols = [f"_index{i}" for i in range(len(axes))]
    for index_col, (coordinate, tolerance) in zip(index_cols, axes):
        radius, width = tolerance * 0.500001, tolerance * cell_width
        cell_range = F.sequence(
            *[F.floor((coordinate + offset) / width) for offset in (-radius, radius)]
        )
        points = points.select(
            "*", F.posexplode(cell_range).alias(f"{index_col}_spill", index_col)
        )
        replica_mask = replica_mask * 2 + F.col(f"{index_col}_spill")
    return points.select(
        *input_cols,
        F.xxhash64(*index_cols).alias("cell"),
        replica_mask.alias("spilled"),
    )


def is_first_shared_cell(left_mask_col: str, right_mask_col: str) -> Column:
    """Return a predicate that holds in exactly one cell shared by two points, to deduplicate pairs."""
    return F.col(left_mask_col).bitwiseAND(F.col(right_mask_col)) == 0


def find_nearby_pairs(
    points: DataFrame,
    max_nm: float,
    max_feet: int,
    max_ms: int,
    block_size: int = BLOCK_SIZE,
    seen_from: DataFrame | None = None,
) -> DataFrame:
    """Find unique pairs of observations of different aircraft within all three tolerances.

    Returns `acft_a` < `acft_b`, their observations as the structs `a` and `b`, and `distance_nm`.
    The grid partitions by position, time and altitude, so a hotspot in one dimension is split by
    the others. Each aircraft's points in a cell (at most one per millisecond) are collected into
    one row, so they are never compared with each other. Most cells contain a single aircraft and
    are filtered out before the join. To limit skew, dense cells are split into blocks of aircraft,
    and each pair of blocks gets its own join key.

    If `seen_from` (a DataFrame of `acft_id`) is given, only those aircraft appear as `a`, and they
    are paired with all other aircraft regardless of ID order.
    """
    axes = [*space_time_axes(max_nm, max_ms), (F.col("alt_baro"), max_feet)]
    point = F.struct("observed_at", "lat", "lon", "alt_baro", "spilled")
    cell_window = Window.partitionBy("cell")
    cell_tracks = materialize(
        replicate_to_grid_cells(points, axes, cell_width=4)
        .repartition("cell")
        .groupBy("cell", "acft_id")
        .agg(F.collect_list(point).alias("points"))
        .withColumn("company", F.count("*").over(cell_window) - 1)
        .filter("company > 0")
        .withColumn(
            "block",
            F.floor((F.rank().over(cell_window.orderBy("acft_id")) - 1) / block_size),
        )
    )
    first_block = F.lit(0)
    last_block = F.floor(F.col("company") / block_size)
    if seen_from is None:
        left_tracks = cell_tracks
        pair_filter = "acft_a < acft_b"
        blocks_b = F.sequence("block", last_block)
        blocks_a = F.sequence(first_block, "block")
    else:
        left_tracks = cell_tracks.join(seen_from, "acft_id", "left_semi")
        pair_filter = "acft_a <> acft_b"
        blocks_b = blocks_a = F.sequence(first_block, last_block)
    left_cols = alias_columns(
        block_a="block", block_b=F.explode(blocks_b), acft_a="acft_id", a="points"
    )
    right_cols = alias_columns(
        block_a=F.explode(blocks_a), block_b="block", acft_b="acft_id", b="points"
    )
    return (
        left_tracks.select("cell", *left_cols)
        .join(
            cell_tracks.select("cell", *right_cols).hint("merge"),
            ["cell", "block_a", "block_b"],
        )
        .filter(pair_filter)
        .withColumn("a", F.explode("a"))
        .withColumn("b", F.explode("b"))
        .filter(is_first_shared_cell("a.spilled", "b.spilled"))
        .filter(F.abs(millis_between("a.observed_at", "b.observed_at")) <= max_ms)
        .filter(F.abs(F.col("a.alt_baro") - F.col("b.alt_baro")) <= max_feet)
        .withColumn("distance_nm", great_circle_nm("a.lat", "a.lon", "b.lat", "b.lon"))
        .filter(F.col("distance_nm") <= max_nm)
        .select("acft_a", "acft_b", "a", "b", "distance_nm")
    )
