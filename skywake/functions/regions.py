"""World regions used for activity reporting."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from skywake.functions import ColumnOrName, as_column


class Region(NamedTuple):
    """A named latitude/longitude bounding box with inclusive bounds."""

    name: str
    south: float
    north: float
    west: float
    east: float


# Standard regions in match order: Europe takes precedence where it overlaps the Middle East.
REGIONS = (
    Region("CONUS", 24, 50, -125, -66),
    Region("Europe", 35, 71, -25, 40),
    Region("Middle East", 12, 42, 34, 63),
    Region("Indo-Pacific", -50, 55, 90, 180),
)
DEFAULT_REGION = "other"


def region_of(
    lat: ColumnOrName = "lat",
    lon: ColumnOrName = "lon",
    regions: Sequence[Region] = REGIONS,
) -> Column:
    """Return the name of the first region containing a position, or "other" if none does."""
    lat, lon = as_column(lat), as_column(lon)
    cases = [
        F.when(
            lat.between(bbox.south, bbox.north) & lon.between(bbox.west, bbox.east),
            bbox.name,
        )
        for bbox in regions
    ]
    return F.coalesce(*cases, F.lit(DEFAULT_REGION))
