"""Resample irregular tracks to fixed time intervals for comparison and replay."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skywake.analytics.flights import MAX_FLIGHT_GAP_MS
from skywake.functions import alias_columns
from skywake.functions.geo import signed_angle
from skywake.functions.time import HOUR_MS, MINUTE_MS, millis_between, period_index
from skywake.operators import measures as M
from skywake.operators.timeline import with_previous_within_gap
from skywake.plans.transform import filter_airborne, read_observations


def resample_flights(observations: DataFrame) -> DataFrame:
    """Linearly interpolate each flight's position and altitude at every minute boundary.

    Each observation generates the minutes since the previous one, so fan-out is at most 15 rows.
    """
    current_ms = F.unix_millis("observed_at")
    previous_ms = F.unix_millis("previous_observed_at")
    first_minute = F.ceil(F.coalesce(previous_ms + 1, current_ms) / MINUTE_MS)
    last_minute = period_index("observed_at", MINUTE_MS)
    minute_ms = F.col("minute") * MINUTE_MS
    is_interpolated = minute_ms != current_ms
    fraction = (minute_ms - previous_ms) / (current_ms - previous_ms)

    def interpolate(name: str, delta: Column | None = None) -> Column:
        start = F.col(f"previous_{name}").cast("double")
        end = F.col(name).cast("double")
        value = start + fraction * (end - start if delta is None else delta)
        return F.when(is_interpolated, value).otherwise(end)

    lon = interpolate("lon", signed_angle("previous_lon", "lon"))
    lag_columns = ["observed_at", "lat", "lon", "alt_baro"]
    return (
        with_previous_within_gap(
            filter_airborne(observations), lag_columns, MAX_FLIGHT_GAP_MS
        )
        .filter(first_minute <= last_minute)
        .withColumn("minute", F.explode(F.sequence(first_minute, last_minute)))
        .select(
            "acft_id",
            *alias_columns(
                minute_at=F.timestamp_millis(minute_ms),
                lat=interpolate("lat"),
                lon=F.when(F.abs(lon) > 180, lon - 360 * F.signum(lon)).otherwise(lon),
                altitude=interpolate("alt_baro"),
                interpolated=is_interpolated,
            ),
        )
    )


def build_hourly_snapshots(observations: DataFrame) -> DataFrame:
    """Return the latest state of each aircraft observed in the 15 minutes up to each full hour."""
    snapshot_at = F.timestamp_millis(
        F.ceil(F.unix_millis("observed_at") / HOUR_MS) * HOUR_MS
    )
    recent = observations.filter(
        millis_between("observed_at", snapshot_at) <= MAX_FLIGHT_GAP_MS
    )
    measures = {
        name: M.latest(name) for name in ("observed_at", "lat", "lon", "on_ground")
    }
    measures |= {
        name: M.latest(name, skip_nulls=True) for name in ("alt_baro", "gs", "heading")
    }
    return M.aggregate_measures(
        recent, [snapshot_at.alias("picture_at"), "acft_id"], measures
    )


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the validated flights to one-minute intervals."""
    return resample_flights(read_observations(spark, data_dir))


def hourly_air_picture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly position snapshots of recently observed aircraft."""
    return build_hourly_snapshots(read_observations(spark, data_dir))
