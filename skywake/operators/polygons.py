"""Point-in-polygon as an equi-join with a grid index of polygon edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywake.functions import alias_columns
from skywake.functions.geo import cell_key, grid_index
from skywake.sources.scratch import materialize

_CELLS_PER_DEGREE = 4

# An index with this many edges takes about 100 MB in memory.
MAX_BROADCAST_EDGES = 1_000_000


def with_containing_polygons(
    points: DataFrame,
    polygons: DataFrame,
    max_broadcast_edges: int = MAX_BROADCAST_EDGES,
) -> DataFrame:
    """Add `containing`, an array of structs for the polygons that contain a point's `lat` and `lon`.

    Each polygon is a row with `vertices`; its other columns make up the struct. Edges are straight
    lines in the longitude/latitude plane, and boundary points count as inside. Each point joins at
    most one index row and is tested only against edges near its latitude. An index of up to
    `max_broadcast_edges` is broadcast. A larger one uses a sort-merge join, where Spark's skew join
    handling splits dense cells.
    """
    index = materialize(_build_edge_index(polygons))
    can_broadcast = (index.agg(F.sum("_edges")).first()[0] or 0) <= max_broadcast_edges
    index = index.drop("_edges").hint("broadcast" if can_broadcast else "merge")

    cell = cell_key(_cell_index(F.col("lat")), _cell_index(F.col("lon")))
    matches = F.filter(
        "_candidates", lambda c: c["edges"].isNull() | _contains_point(c["edges"])
    )
    return (
        points.withColumn("_cell", cell)
        .join(index, "_cell", "left")
        .select(
            *points.columns,
            F.coalesce(matches["polygon"], F.array()).alias("containing"),
        )
    )


def _cell_index(coordinate: Column) -> Column:
    return grid_index(coordinate, _CELLS_PER_DEGREE)


def _build_edge_index(polygons: DataFrame) -> DataFrame:
    """Map each grid cell to its overlapping polygons and their edges in or due east of the cell.

    A cell that intersects no edge is entirely inside or outside the polygon, so it is classified
    by its centre. Interior cells get null edges and exterior cells are dropped, so only points
    near a boundary need a point-in-polygon test.
    """
    next_vertices = F.concat(
        F.slice("vertices", 2, F.size("vertices")), F.slice("vertices", 1, 1)
    )
    edges = F.zip_with(
        "vertices",
        next_vertices,
        lambda a, b: F.struct(
            *alias_columns(lat1=a["lat"], lon1=a["lon"], lat2=b["lat"], lon2=b["lon"])
        ),
    )
    attributes = F.struct(*[name for name in polygons.columns if name != "vertices"])
    lat_cells = F.sequence(
        _cell_index(F.col("edge.lat1")), _cell_index(F.col("edge.lat2"))
    )
    min_lon_cell = _cell_index(F.min(F.least("edge.lon1", "edge.lon2")))
    max_lon_cell = _cell_index(F.max(F.greatest("edge.lon1", "edge.lon2")))

    def is_in_or_east_of_cell(edge: Column) -> Column:
        return _cell_index(F.greatest(edge["lon1"], edge["lon2"])) >= F.col("cell_lon")

    def is_in_or_west_of_cell(edge: Column) -> Column:
        return _cell_index(F.least(edge["lon1"], edge["lon2"])) <= F.col("cell_lon")

    cell_centre = {
        axis: (F.col(f"cell_{axis}") + 0.5) / _CELLS_PER_DEGREE
        for axis in ("lat", "lon")
    }
    return (
        polygons.select(attributes.alias("polygon"), F.explode(edges).alias("edge"))
        .withColumn("cell_lat", F.explode(lat_cells))
        .groupBy("polygon", "cell_lat")
        .agg(
            *alias_columns(
                edges=F.collect_list("edge"),
                span=F.sequence(min_lon_cell, max_lon_cell),
            )
        )
        .withColumn("cell_lon", F.explode("span"))
        .withColumn("edges", F.filter("edges", is_in_or_east_of_cell))
        .withColumns(
            {**cell_centre, "on_outline": F.exists("edges", is_in_or_west_of_cell)}
        )
        .filter(F.col("on_outline") | _contains_point(F.col("edges")))
        .withColumn("edges", F.when(F.col("on_outline"), F.col("edges")))
        .groupBy(cell_key("cell_lat", "cell_lon").alias("_cell"))
        .agg(
            F.collect_list(F.struct("polygon", "edges")).alias("_candidates"),
            F.sum(F.coalesce(F.array_size("edges"), F.lit(1))).alias("_edges"),
        )
    )


def _contains_point(edges: Column) -> Column:
    """Test containment by ray casting due east (even-odd rule). Boundary points count as inside."""
    lat, lon = F.col("lat"), F.col("lon")

    def count_crossings(e: Column) -> Column:
        """Return 1 or 0, or null if the point is on the edge. A null propagates through the sum."""
        cross_product = (e.lon2 - e.lon1) * (lat - e.lat1) - (e.lat2 - e.lat1) * (
            lon - e.lon1
        )
        within_lat = lat.between(F.least(e.lat1, e.lat2), F.greatest(e.lat1, e.lat2))
        within_lon = lon.between(F.least(e.lon1, e.lon2), F.greatest(e.lon1, e.lon2))
        crosses_edge = ((e.lat1 > lat) != (e.lat2 > lat)) & (
            (cross_product > 0) == (e.lat2 > e.lat1)
        )
        is_on_edge = within_lon & (cross_product == 0)
        return (
            F.when(~within_lat, 0)
            .when(is_on_edge, None)
            .when(crosses_edge, 1)
            .otherwise(0)
        )

    num_crossings = F.aggregate(
        edges, F.lit(0), lambda acc, edge: acc + count_crossings(edge)
    )
    return F.coalesce(num_crossings % 2 == 1, F.lit(True))
