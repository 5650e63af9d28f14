"""Simplify flight trajectories with Douglas-Peucker, for maps and long-term storage."""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from skywake import schemas
from skywake.analytics.flights import FLIGHT_KEY, sessionize_flights
from skywake.functions import alias_columns
from skywake.operators import measures as M
from skywake.operators.batches import map_batches
from skywake.operators.running import with_preceding_aggregates
from skywake.operators.timeline import SLICE_COLUMN, Timeline, with_neighbours
from skywake.plans.transform import read_observations
from skywake.sources.runs import write_run
from skywake.sources.scratch import materialize, new_scratch_path

TOLERANCE_DEG = 0.01
MAX_CHUNK_ROWS = 100_000

# A segment runs from the retained point `start` (exclusive) to the next retained point (inclusive).
_SEGMENT_KEY = [*FLIGHT_KEY, "start"]


def simplify(
    observations: DataFrame,
    tolerance: float = TOLERANCE_DEG,
    piece_rows: int = MAX_CHUNK_ROWS,
) -> DataFrame:
    """Flag as `kept` the points needed to approximate each flight within `tolerance` degrees.

    A dropped point's error is its distance from the position interpolated at its timestamp between
    the adjacent retained points. Flights can be unbounded when aircraft share an address, so those
    with more than `piece_rows` points first go through a distributed split until each chunk fits
    in one task. Splits occur only at points that would be retained anyway, so the result does not
    depend on `piece_rows`.
    """
    point = F.struct(F.unix_millis("observed_at").alias("time"), "lat", "lon").alias(
        "point"
    )
    points = materialize(
        sessionize_flights(observations).select(*FLIGHT_KEY, "observed_at", point)
    )
    large_flights = materialize(
        points.groupBy(*FLIGHT_KEY).count().where(F.col("count") > piece_rows)
    )
    small_flight_points = points.join(large_flights, list(FLIGHT_KEY), "left_anti")
    flagged = _simplify_chunks(
        small_flight_points.withColumn("piece", F.lit(0)), tolerance
    )
    if not large_flights.isEmpty():
        large_flight_points = points.join(large_flights, list(FLIGHT_KEY), "left_semi")
        flagged = flagged.drop("piece").unionByName(
            _simplify_distributed(large_flight_points, tolerance, piece_rows)
        )
    observed_at = F.timestamp_millis("point.time").alias("observed_at")
    return flagged.select(
        "acft_id", observed_at, "started_at", "point.lat", "point.lon", "kept"
    )


def _simplify_chunks(chunks: DataFrame, tolerance: float) -> DataFrame:
    """Simplify each flight chunk (`piece`) within a single task, retaining its endpoints."""
    chunk_key = [*FLIGHT_KEY, "piece"]
    sorted_points = (
        chunks.select(*chunk_key, "point.*")
        .withColumn("started_at", F.unix_millis("started_at"))
        .repartition(*chunk_key)
        .sortWithinPartitions(*chunk_key, "time")
    )

    def simplify_batch(batch: pd.DataFrame) -> pd.DataFrame:
        is_chunk_start = ~batch.duplicated(chunk_key).to_numpy()
        path = batch[["time", "lat", "lon"]].to_numpy(float)
        return batch.assign(
            kept=_douglas_peucker(
                path, is_chunk_start | np.roll(is_chunk_start, -1), tolerance
            )
        )

    return (
        map_batches(
            sorted_points,
            simplify_batch,
            schemas.schema(sorted_points.schema, kept=schemas.BOOLEAN),
            whole=chunk_key,
        )
        .withColumn("started_at", F.timestamp_millis("started_at"))
        .select(*chunk_key, F.struct("time", "lat", "lon").alias("point"), "kept")
    )


def _simplify_distributed(
    points: DataFrame, tolerance: float, piece_rows: int
) -> DataFrame:
    """Run Douglas-Peucker passes as Spark jobs on large segments, then finish within tasks."""
    with_starts = materialize(_with_initial_segment_starts(points, tolerance))
    result_parts = [
        with_starts.where(F.isnull("start")).withColumn("kept", F.lit(True))
    ]
    pending, chunk_parts = with_starts.where(F.isnotnull("start")), []
    while True:
        segment_aggs = alias_columns(size=F.count("*"), end=F.max("point"))
        segments = materialize(pending.groupBy(_SEGMENT_KEY).agg(*segment_aggs))
        large_segments = segments.where(F.col("size") > piece_rows)
        start_points = segments.where(F.col("size") <= piece_rows).withColumn(
            "point", F.col("start")
        )
        chunk_parts += [
            pending.join(large_segments, _SEGMENT_KEY, "left_anti"),
            start_points,
        ]
        if large_segments.isEmpty():
            break
        error = F.when(
            F.col("point") != F.col("end"),
            _interpolation_error_column("point", "start", "end"),
        )
        max_error_point = F.max(
            F.struct(
                *alias_columns(error=error, earliness=-F.col("point.time")), "point"
            )
        )
        segment_errors = materialize(
            pending.join(large_segments, _SEGMENT_KEY)
            .groupBy(*_SEGMENT_KEY, "end")
            .agg(max_error_point.alias("worst"))
        )
        pending = pending.join(segment_errors, _SEGMENT_KEY)
        exceeds_tolerance = F.col("worst.error") > tolerance
        result_parts.append(
            pending.where(~exceeds_tolerance).withColumn(
                "kept", F.col("point") == F.col("end")
            )
        )
        start = F.expr("if(point.time > worst.point.time, worst.point, start)").alias(
            "start"
        )
        pending = materialize(
            pending.where(exceeds_tolerance).select(*FLIGHT_KEY, start, "point")
        )

    chunk_id = F.col("start.time").alias("piece")
    chunks = reduce(
        DataFrame.union,
        (part.select(*FLIGHT_KEY, chunk_id, "point") for part in chunk_parts),
    )
    result_parts.append(_simplify_chunks(chunks, tolerance).where("point.time > piece"))
    return reduce(
        DataFrame.union,
        (part.select(*FLIGHT_KEY, "point", "kept") for part in result_parts),
    )


def _with_initial_segment_starts(points: DataFrame, tolerance: float) -> DataFrame:
    """Add `start`, the latest preceding anchor point.

    An anchor is a flight's first point, or a point more than twice the tolerance from the position
    interpolated between its neighbours.
    """
    flight_timeline = Timeline(FLIGHT_KEY, "observed_at")

    def adjacent_points(window: WindowSpec) -> dict[str, Column]:
        return {
            "before": F.lag("point").over(window),
            "after": F.lead("point").over(window),
        }

    is_anchor = F.isnull("before") | (
        _interpolation_error_column("point", "before", "after") > 2 * tolerance
    )
    measures = {"start": M.greatest(F.when(is_anchor, F.col("point")))}
    sliced_points = flight_timeline.sliced(
        with_neighbours(
            points, adjacent_points, behind=1, ahead=1, timeline=flight_timeline
        )
    )
    with_starts = with_preceding_aggregates(
        sliced_points, FLIGHT_KEY, SLICE_COLUMN, ["observed_at"], measures
    )
    return with_starts.select(*_SEGMENT_KEY, "point")


def _interpolation_error_column(point_col: str, start_col: str, end_col: str) -> Column:
    """Compute `_interpolation_errors` as a Column, with identical floating-point rounding."""

    def wrap_longitude(degrees: Column) -> Column:
        return F.pmod(degrees + 180, F.lit(360.0)) - 180

    def deltas_from_start(name: str) -> list[Column]:
        return [
            F.col(name)[axis] - F.col(start_col)[axis]
            for axis in ("time", "lat", "lon")
        ]

    (elapsed, dlat, dlon), (duration, segment_dlat, segment_dlon) = deltas_from_start(
        point_col
    ), deltas_from_start(end_col)
    fraction = F.try_divide(elapsed, duration)
    lat_error = dlat - fraction * segment_dlat
    lon_error = wrap_longitude(dlon - fraction * wrap_longitude(segment_dlon))
    return F.sqrt(lat_error * lat_error + lon_error * lon_error)


def _douglas_peucker(
    path: np.ndarray, endpoint_mask: np.ndarray, tolerance: float
) -> np.ndarray:
    """Run vectorized Douglas-Peucker over multiple paths and return a mask of retained points.

    Each pass splits every segment that exceeds the tolerance at its maximum-error point.
    """
    keep_mask = endpoint_mask.copy()
    # Any valid result must retain a point this far from the line between its neighbours. Retaining
    # these up front avoids the worst case where a zigzag is split one point per pass.
    interior = np.flatnonzero(~keep_mask)
    keep_mask[interior] = (
        _interpolation_errors(path, interior, interior - 1, interior + 1)
        > 2 * tolerance
    )

    pending = np.flatnonzero(~keep_mask)
    while pending.size:
        anchors = np.flatnonzero(keep_mask)
        segment_ids = np.searchsorted(anchors, pending)
        errors = pd.Series(
            _interpolation_errors(
                path, pending, anchors[segment_ids - 1], anchors[segment_ids]
            ),
            pending,
        )
        exceeds_tolerance = errors.to_numpy() > tolerance
        keep_mask[
            errors[exceeds_tolerance]
            .groupby(segment_ids[exceeds_tolerance])
            .idxmax()
            .to_numpy(int)
        ] = True
        pending = pending[
            np.isin(segment_ids, segment_ids[exceeds_tolerance]) & ~keep_mask[pending]
        ]
    return keep_mask


def _interpolation_errors(
    path: np.ndarray, point_idx: np.ndarray, start_idx: np.ndarray, end_idx: np.ndarray
) -> np.ndarray:
    def wrap_longitude(degrees: np.ndarray) -> np.ndarray:
        return (degrees + 180) % 360 - 180

    elapsed, dlat, dlon = (path[point_idx] - path[start_idx]).T
    duration, segment_dlat, segment_dlon = (path[end_idx] - path[start_idx]).T
    fraction = elapsed / duration
    lat_error = dlat - fraction * segment_dlat
    lon_error = wrap_longitude(dlon - fraction * wrap_longitude(segment_dlon))
    return np.sqrt(lat_error * lat_error + lon_error * lon_error)


def write_simplified(observations: DataFrame, output_dir: str) -> DataFrame:
    """Write the retained points as a new run, and return all points with their `kept` flag."""
    flagged = materialize(simplify(observations))
    write_run(flagged.where("kept").drop("kept"), output_dir)
    return flagged


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify the validated flights and flag whether each observation is retained."""
    return write_simplified(
        read_observations(spark, data_dir), new_scratch_path(spark, "simplified")
    )
