"""Airfield detection, origin-destination flows and hub ranking."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skywake.analytics.flights import MAX_FLIGHT_GAP_MS, duration_ms, flights
from skywake.functions import alias_columns
from skywake.functions.geo import cell_key, decode_cell_key, grid_cell, grid_index
from skywake.functions.time import MINUTE_MS, activity_date
from skywake.operators import measures as M
from skywake.operators.components import connected_components
from skywake.operators.pagerank import page_rank
from skywake.operators.timeline import with_previous_within_gap
from skywake.plans.transform import read_observations
from skywake.sources.scratch import materialize

# Ground positions are binned into grid cells about one nautical mile wide.
AIRFIELD_CELLS_PER_DEGREE = 64
MIN_AIRFIELD_OBSERVATIONS = 5

PAGERANK_ITERATIONS = 20
PAGERANK_DAMPING = 0.85

# Adjacency is symmetric, so only four of a cell's eight neighbours need to be checked.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def _ground_cell() -> Column:
    """Return the grid cell key for exact ground positions, or null for any other row."""
    is_exact_ground = F.col("on_ground") & (F.col("position_source") == "exact")
    return F.when(is_exact_ground, cell_key(*grid_cell(AIRFIELD_CELLS_PER_DEGREE)))


def _aggregate_site_visits(observations: DataFrame) -> DataFrame:
    """Aggregate by ground `cell` and aircraft; `site` is the connected component's minimum cell."""
    visits = materialize(
        observations.withColumn("cell", _ground_cell())
        .filter(F.col("cell").isNotNull())
        .groupBy("cell", "acft_id")
        .agg(
            *alias_columns(
                rows=F.count("*"), lat_sum=F.sum("lat"), lon_sum=F.sum("lon")
            )
        )
    )
    cells = visits.select("cell").distinct()
    neighbours = [
        F.col("cell") + cell_key(F.lit(dlat), F.lit(dlon))
        for dlat, dlon in _NEIGHBOUR_OFFSETS
    ]
    candidate_edges = cells.select(
        *alias_columns(src="cell", dst=F.explode(F.array(*neighbours)))
    )
    components = connected_components(
        candidate_edges.join(cells.toDF("dst"), "dst", "left_semi")
    )
    with_site = visits.join(components.toDF("cell", "site"), "cell", "left")
    return with_site.withColumn("site", F.coalesce("site", "cell"))


def detect_airfields(observations: DataFrame) -> DataFrame:
    """Cluster adjacent cells with exact ground positions into airfields, keyed by minimum cell."""
    measures = {
        "cells": F.count_distinct("cell"),
        "observations": F.sum("rows"),
        "aircraft": F.count_distinct("acft_id"),
        "lat": F.sum("lat_sum") / F.sum("rows"),
        "lon": F.sum("lon_sum") / F.sum("rows"),
    }
    return (
        _aggregate_site_visits(observations)
        .groupBy("site")
        .agg(*alias_columns(**measures))
        .filter(F.col("observations") >= MIN_AIRFIELD_OBSERVATIONS)
        .select(*decode_cell_key("site"), *measures)
    )


def count_movements_by_airfield(observations: DataFrame) -> DataFrame:
    """Count daily take-offs and landings per detected airfield, matched on the ground position."""
    visits = _aggregate_site_visits(observations)
    site_counts = visits.groupBy("site").agg(F.sum("rows").alias("rows"))
    airfield_sites = site_counts.filter(F.col("rows") >= MIN_AIRFIELD_OBSERVATIONS)
    cell_to_site = (
        visits.select("cell", "site")
        .distinct()
        .join(airfield_sites, "site", "left_semi")
    )

    with_cell = observations.withColumn("cell", _ground_cell())
    counts = {
        "takeoffs": F.count_if("previous_on_ground"),
        "landings": F.count_if("on_ground"),
        "aircraft": F.count_distinct("acft_id"),
    }
    return (
        with_previous_within_gap(with_cell, ["on_ground", "cell"], MAX_FLIGHT_GAP_MS)
        .filter("on_ground <> previous_on_ground")
        .withColumn("cell", F.coalesce("cell", "previous_cell"))
        .join(cell_to_site, "cell")
        .groupBy("site", activity_date())
        .agg(*alias_columns(**counts))
        .select(*decode_cell_key("site"), "activity_date", *counts)
    )


def count_origin_destination_flows(observations: DataFrame) -> DataFrame:
    """Count flights with at least two observations by one-degree origin and destination cell."""
    cell = F.struct(*alias_columns(lat=grid_index("lat", 1), lon=grid_index("lon", 1)))
    group_keys = alias_columns(
        origin_lat="origin.lat",
        origin_lon="origin.lon",
        dest_lat="dest.lat",
        dest_lon="dest.lon",
    )
    return (
        flights(observations, origin=M.earliest(cell), dest=M.latest(cell))
        .filter("observations > 1")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("flights"),
            F.count_distinct("acft_id").alias("aircraft"),
            F.avg(duration_ms() / MINUTE_MS).alias("avg_minutes"),
        )
    )


def rank_hubs(flows: DataFrame) -> DataFrame:
    """Compute each cell's PageRank in the flight graph, excluding self-loops."""
    edges = flows.select(
        cell_key("origin_lat", "origin_lon").alias("src"),
        cell_key("dest_lat", "dest_lon").alias("dst"),
        F.col("flights").alias("weight"),
    )
    return page_rank(
        edges.filter("src <> dst"), PAGERANK_ITERATIONS, PAGERANK_DAMPING
    ).select(
        *decode_cell_key("node"),
        *alias_columns(departures="outgoing", arrivals="incoming"),
        "score"
    )


def discover_airfields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect airfields from the validated ground positions."""
    return detect_airfields(read_observations(spark, data_dir))


def airfield_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily movement counts for each detected airfield."""
    return count_movements_by_airfield(read_observations(spark, data_dir))


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight counts by origin and destination."""
    return count_origin_destination_flows(read_observations(spark, data_dir))


def hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score grid cells by PageRank in the origin-destination graph."""
    return rank_hubs(origin_destination_flows(spark, data_dir))
