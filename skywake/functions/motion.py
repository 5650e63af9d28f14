"""Motion metrics between consecutive observations.

The expressions read a row's own columns and their `previous_` counterparts, which
`skywake.operators.timeline.with_previous` supplies.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skywake.functions import ColumnOrName, as_column
from skywake.functions.geo import great_circle_nm, signed_angle
from skywake.functions.time import millis_between, seconds_between

MPH_PER_KNOT = 1.15078

# Columns whose lagged values are needed to compute the rates.
MOTION_INPUTS = ("observed_at", "alt_baro", "gs", "heading")


def mph(knots: ColumnOrName) -> Column:
    """Convert knots to miles per hour."""
    return as_column(knots) * MPH_PER_KNOT


def gap_ms() -> Column:
    """Return the milliseconds since the previous observation."""
    return millis_between("previous_observed_at", "observed_at")


def gap_seconds() -> Column:
    """Return the whole seconds since the previous observation."""
    return seconds_between("previous_observed_at", "observed_at")


def altitude_change() -> Column:
    """Return the altitude change in feet since the previous observation."""
    return F.try_subtract("alt_baro", "previous_alt_baro")


def climb_rate() -> Column:
    """Return the climb rate in ft/min. Sub-second gaps return null to keep later means finite."""
    return F.try_divide(altitude_change(), gap_seconds() / 60)


def acceleration() -> Column:
    """Return the acceleration in knots per second, or null for a sub-second gap."""
    return F.try_divide(F.col("gs") - F.col("previous_gs"), gap_seconds())


def heading_change() -> Column:
    """Return the signed heading change in degrees: 350 to 10 is 20, and a half turn is -180."""
    return signed_angle("previous_heading", "heading")


def leg_nm() -> Column:
    """Return the distance from the previous position in nautical miles."""
    return great_circle_nm("previous_lat", "previous_lon", "lat", "lon")
