"""Traffic, location, encounter and feed health tests with hand-computed expected results."""

from datetime import date

from pytest import approx

from skywake.analytics import encounters, flights, places, traffic
from skywake.quality import feeds
from tests.rows import (
    timestamp_at,
    make_contact,
    make_landed_files_df,
    make_observations_df,
    make_snapshot,
    table,
)

SECONDS_PER_DAY = 86400
FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)


def test_grid_cell_indices_are_floored_and_do_not_wrap_at_antimeridian(spark):
    rows = [
        make_contact("ab0001", 0, lat=-0.01, lon=180.0, alt_baro=1000),
        make_contact("ab0001", 1, lat=-0.3, lon=180.0, alt_baro=2000),
        make_contact("ab0002", 0, lat=-0.01, lon=180.0),
        make_contact("ab0003", 0, lat=-0.01, lon=180.0, alt_baro=0, on_ground=True),
    ]
    result_df = traffic.build_density_grid(
        make_observations_df(spark, rows), levels=(1, 4)
    )
    assert table(result_df, "cells_per_degree", "cell_lat") == [
        (1, -1, 180, 3, 2, 1500),
        (4, -2, 720, 1, 1, 2000),
        (4, -1, 720, 2, 2, 1000),
    ]


def test_flight_time_is_attributed_to_later_region_and_ties_break_by_aircraft_id(spark):
    times_by_aircraft = {
        "ab0002": (0, 900),
        "ab0001": (0, 900, 1800.001),
        "ab0003": (0, 899),
    }
    rows = [
        make_contact(acft_id, seconds)
        for acft_id in times_by_aircraft
        for seconds in times_by_aircraft[acft_id]
    ]
    rows.append(make_contact("ab0003", 959, lat=0.0))
    rows.append(make_contact("ab0003", 999, lat=0.0, alt_baro=0, on_ground=True))
    assert table(
        traffic.rank_aircraft_by_flight_time(make_observations_df(spark, rows), 2),
        "region",
        "place",
    ) == [
        ("CONUS", 1, "ab0001", 900_000),
        ("CONUS", 2, "ab0002", 900_000),
        ("other", 1, "ab0003", 60_000),
    ]


def test_surge_requires_full_week_of_history_and_three_aircraft_above_baseline(spark):
    aircraft_count_by_day = {0: 7, 7: 4, 8: 3}
    rows = [
        make_contact(f"ab000{n}", day * SECONDS_PER_DAY)
        for day in aircraft_count_by_day
        for n in range(aircraft_count_by_day[day])
    ]
    result_rows = table(
        traffic.detect_traffic_surges(make_observations_df(spark, rows)),
        "activity_date",
    )
    assert [row[3:] for row in result_rows] == [
        (7, None, False),
        *[(0, None, False)] * 6,
        (4, 1, True),
        (3, approx(4 / 7), False),
    ]


def test_airfield_merges_diagonally_adjacent_cells_and_requires_five_observations(
    spark,
):
    cells = [(0, 0), (0, 0), (1, -1), (2, 0), (2, 0), *[(4, 0)] * 4]
    rows = [
        make_contact("ab0001", n, lat=cell_lat / 64, lon=cell_lon / 64, on_ground=True)
        for n, (cell_lat, cell_lon) in enumerate(cells)
    ]
    assert table(places.detect_airfields(make_observations_df(spark, rows))) == [
        (0, 0, 3, 5, 1, approx(1 / 64), approx(-1 / 320))
    ]


def test_origin_destination_flows_exclude_single_observation_flights(spark):
    rows = [
        make_contact("ab0001", seconds, lat=-0.5, lon=179.5)
        for seconds in (0, 5000, 9000)
    ]
    rows += [
        make_contact("ab0001", seconds, lat=0.5, lon=-179.5) for seconds in (90, 5030)
    ]
    assert table(
        places.count_origin_destination_flows(make_observations_df(spark, rows))
    ) == [(-1, 179, 0, -180, 2, 1, 1)]


def test_flight_is_attributed_to_first_nonblank_owner_and_start_date(spark):
    owner_by_time = {
        SECONDS_PER_DAY - 60: "  ",
        SECONDS_PER_DAY + 60: " Air  FORCE ",
        SECONDS_PER_DAY + 120: "Navy",
    }
    rows = [
        make_contact("ab0001", seconds, owner_name=owner_name)
        for seconds, owner_name in owner_by_time.items()
    ]
    rows += [
        make_contact("ab0002", 0, owner_name="air force"),
        make_contact("ab0002", 30),
    ]
    rows.append(make_contact("ab0003", SECONDS_PER_DAY))
    assert table(
        flights.compute_utilization_by_owner(make_observations_df(spark, rows)),
        "owner_name",
    ) == [
        ("air force", FIRST, 2, 2, 210_000, 180_000),
        ("unknown", SECOND, 1, 1, 0, 0),
    ]


def test_detects_encounter_at_thresholds_across_midnight_and_antimeridian(spark):
    rows = [
        make_contact("ab0001", SECONDS_PER_DAY - 5, lat=0.0, lon=179.99, alt_baro=1000),
        make_contact(
            "ab0002", SECONDS_PER_DAY + 5, lat=0.0, lon=-179.99, alt_baro=2000
        ),
        make_contact(
            "ab0003", SECONDS_PER_DAY - 15.001, lat=0.0, lon=179.99, alt_baro=1000
        ),
        make_contact("ab0004", SECONDS_PER_DAY - 5, lat=0.0, lon=179.99, alt_baro=-1),
    ]
    assert table(encounters.detect_encounters(make_observations_df(spark, rows))) == [
        (
            FIRST,
            "ab0001",
            "ab0002",
            1,
            timestamp_at(SECONDS_PER_DAY - 5),
            timestamp_at(SECONDS_PER_DAY + 5),
            approx(1.2008, abs=1e-3),
        )
    ]


def test_formation_edge_requires_five_matches_on_same_day(spark):
    rows = [("a", "b", 5), ("a", "b", 9), ("b", "c", 5), ("c", "d", 4), ("c", "d", 4)]
    daily_encounters_df = spark.createDataFrame(
        rows, "acft_a string, acft_b string, matches long"
    )
    assert table(encounters.detect_formations(daily_encounters_df), "acft_id") == [
        ("a", "a", 3, 1),
        ("b", "a", 3, 2),
        ("c", "a", 3, 1),
    ]


def test_rejected_contact_is_counted_for_each_failed_rule(spark):
    valid_contact = {"hex": "ab0001", "lat": 1, "lon": 1, "seen": 0}
    snapshot = make_snapshot(
        0,
        valid_contact,
        valid_contact,
        {**valid_contact, "hex": "AB0001", "gs": -1},
        {**valid_contact, "gs": -1},
    )
    # The truncated file is synthetic test data.
    files_df = make_landed_files_df(
        spark, {"aircraft_1": snapshot, "aircraft_2": snapshot[:-5]}
    )
    assert table(
        feeds.compute_hourly_reject_rates(files_df, timestamp_at(SECONDS_PER_DAY)),
        "reason",
    ) == [
        (timestamp_at(0), "bad_id", 1, 4, 0.25),
        (timestamp_at(0), "bad_speed", 2, 4, 0.5),
    ]


def test_json_key_profile_uses_raw_types_and_counts_only_explicit_nulls(spark):
    files = {
        "aircraft_1": make_snapshot(
            0, {"hex": "ab0001", "gs": "12"}, {"hex": None, "gs": 12}
        ),
        "aircraft_2": make_snapshot(60, {"gs": 1.5}, {"gs": 1.5}),
    }
    result_rows = table(
        feeds.profile_json_keys(make_landed_files_df(spark, files)),
        "json_key",
        "json_type",
    )
    assert [row[:4] for row in result_rows] == [
        ("gs", "number", 3, 2),
        ("gs", "string", 1, 1),
        ("hex", "null", 1, 1),
        ("hex", "string", 1, 1),
    ]
