"""Distances, angles and grid cells. Coordinates and angles are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skywake.functions import ColumnOrName, as_column

EARTH_RADIUS_NM = 3440.0


def great_circle_nm(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Return the haversine distance in nautical miles, or null if any coordinate is null."""

    def half_sine_squared(start: ColumnOrName, end: ColumnOrName) -> Column:
        return F.pow(F.sin(F.radians(as_column(end) - as_column(start)) / 2), 2)

    lon_term = (
        F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * half_sine_squared(lon_a, lon_b)
    )
    haversine = half_sine_squared(lat_a, lat_b) + lon_term
    # Rounding error can push the haversine of antipodal points just above 1, where asin is NaN.
    return 2 * EARTH_RADIUS_NM * F.nanvl(F.asin(F.sqrt(haversine)), F.pi() / 2)


def signed_angle(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the shortest signed angle between two headings or longitudes, in [-180, 180)."""
    return F.pmod(as_column(end) - as_column(start) + 180, 360) - 180


def grid_index(coordinate: ColumnOrName, cells_per_degree: float) -> Column:
    """Return the grid row or column index of a coordinate."""
    return F.floor(as_column(coordinate) * cells_per_degree).cast("int")


def grid_cell(cells_per_degree: float) -> list[Column]:
    """Return the `cell_lat` and `cell_lon` grid indices for a row's `lat` and `lon`."""
    return [
        grid_index(axis, cells_per_degree).alias(f"cell_{axis}")
        for axis in ("lat", "lon")
    ]


def cell_key(cell_lat: ColumnOrName, cell_lon: ColumnOrName) -> Column:
    """Encode a grid cell as a bigint key that sorts by latitude, then longitude."""
    return F.shiftleft(as_column(cell_lat).cast("long"), 32) + as_column(cell_lon)


def decode_cell_key(key: ColumnOrName) -> list[Column]:
    """Decode a `cell_key` into `cell_lat` and `cell_lon`."""
    cell_lat = F.shiftright(as_column(key) + 2**31, 32)
    cell_lon = as_column(key) - F.shiftleft(cell_lat, 32)
    return [
        cell_lat.cast("int").alias("cell_lat"),
        cell_lon.cast("int").alias("cell_lon"),
    ]
