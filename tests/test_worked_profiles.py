"""Replay, airspace, profiling and track quality tests with hand-computed expected results."""

from datetime import date

from pytest import approx

from skywake import schemas
from skywake.analytics import airspace, replay
from skywake.plans.features import to_features
from skywake.plans.transform import to_clean
from skywake.quality import profiles, tracks
from tests.rows import (
    timestamp_at,
    make_contact,
    contacts,
    make_df,
    make_observations_df,
    table,
)

SECONDS_PER_DAY = 86400
FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)


def make_square_zone(zone_id, south, west, side_deg, **extra_fields):
    corners = [(0, 0), (0, side_deg), (side_deg, side_deg), (side_deg, 0)]
    vertices = [
        {"lat": south + lat_offset, "lon": west + lon_offset}
        for lat_offset, lon_offset in corners
    ]
    return {"zone_id": zone_id, "vertices": vertices, **extra_fields}


def test_resampling_interpolates_across_antimeridian_but_not_between_flights(spark):
    rows = [
        make_contact("ab0001", 30, lat=0.0, lon=179.5, alt_baro=1000),
        make_contact("ab0001", 150, lat=4.0, lon=-178.5, alt_baro=2200),
        make_contact("ab0001", 240, lat=7.0, lon=-178.5),
        make_contact("ab0001", 1140.001),
    ]
    assert table(
        replay.resample_flights(make_observations_df(spark, rows)).drop("acft_id"),
        "minute_at",
    ) == [
        (timestamp_at(60), 1, 180, 1300, True),
        (timestamp_at(120), 3, -179, 1900, True),
        (timestamp_at(180), approx(5), -178.5, None, True),
        (timestamp_at(240), 7, -178.5, None, False),
    ]


def test_hourly_snapshot_uses_15_minute_lookback_without_lookahead(spark):
    rows = [
        make_contact("ab0001", 2699.999, gs=100.0),
        make_contact("ab0001", 2700, alt_baro=500, heading=90.0),
        make_contact("ab0001", 3600, lat=41.0, heading=95.0),
        make_contact("ab0001", 3600.001, alt_baro=900),
        make_contact("ab0002", SECONDS_PER_DAY - 1, alt_baro=0, on_ground=True),
    ]
    assert table(
        replay.build_hourly_snapshots(make_observations_df(spark, rows)), "picture_at"
    ) == [
        (
            timestamp_at(3600),
            "ab0001",
            timestamp_at(3600),
            41,
            -100,
            False,
            500,
            None,
            95,
        ),
        (
            timestamp_at(SECONDS_PER_DAY),
            "ab0002",
            timestamp_at(SECONDS_PER_DAY - 1),
            40,
            -100,
            True,
            0,
            None,
            None,
        ),
    ]


def test_zone_bounds_are_inclusive_and_date_rollover_is_not_an_entry(spark):
    zones = [
        make_square_zone(1, 0.0, 0.0, 2, floor_ft=1000, ceiling_ft=2000),
        make_square_zone(2, 0.0, 0.0, 2),
    ]
    rows = [
        make_contact("ab0001", SECONDS_PER_DAY - 20, lat=0.0, lon=1.0, alt_baro=1000),
        make_contact("ab0001", SECONDS_PER_DAY - 10, lat=1.0, lon=1.0, alt_baro=2001),
        make_contact("ab0001", SECONDS_PER_DAY, lat=2.0, lon=2.0, alt_baro=2000),
        make_contact("ab0001", SECONDS_PER_DAY + 10, lat=1.0, lon=1.0),
        make_contact("ab0001", SECONDS_PER_DAY + 20, lat=2.001, lon=1.0, alt_baro=1500),
    ]
    result_df = airspace.compute_zone_occupancy(
        make_observations_df(spark, rows), make_df(spark, zones, schemas.ZONE)
    )
    assert table(result_df, "zone_id", "activity_date") == [
        (1, FIRST, 1, 1, 1),
        (1, SECOND, 1, 1, 1),
        (2, FIRST, 2, 1, 1),
        (2, SECOND, 2, 1, 0),
    ]


def test_region_is_assigned_from_lowest_zone_id_with_filed_region(spark):
    zones = [
        make_square_zone(1, 25.0, -110.0, 20),
        make_square_zone(2, 40.0, -101.0, 2, filed_region="Europe"),
        make_square_zone(3, 40.0, -101.0, 4, filed_region="CONUS"),
    ]
    rows = [
        make_contact("ab0001", n, lat=lat)
        for n, lat in enumerate([40.0, 43.0, 44.0, 30.0, 0.0])
    ]
    result_df = airspace.compare_region_assignments(
        make_observations_df(spark, rows), make_df(spark, zones, schemas.ZONE)
    )
    assert table(result_df, "box_region", "zone_region") == [
        ("CONUS", "CONUS", 2, 1, True),
        ("CONUS", "Europe", 1, 1, False),
        ("CONUS", "unzoned", 1, 1, False),
        ("other", "unzoned", 1, 1, False),
    ]


def test_type_code_profile_uses_exact_match_and_counts_duplicates(spark):
    rows = [
        make_contact("ab0001", 0, type_code=code)
        for code in ("F16", "F16", "f16", "F16 ", None)
    ]
    rows.append(make_contact("ab0002", 0, type_code="F16"))
    assert table(profiles.profile_type_codes(contacts(spark, rows)), "type_code") == [
        ("F16", "fighter", 3, 2),
        ("F16 ", "unknown", 1, 1),
        ("f16", "unknown", 1, 1),
    ]


def test_position_source_share_is_computed_per_date_and_region(spark):
    rows = [
        make_contact("ab0001", 0, alt_baro=100, gs=90.0, seen=1.0),
        make_contact("ab0001", 1, alt_baro=100, seen=2.0),
        make_contact("ab0001", 2, seen=6.0),
        make_contact(
            "ab0001", SECONDS_PER_DAY - 0.001, position_source="stale", heading=0.0
        ),
        make_contact("ab0001", SECONDS_PER_DAY, position_source="stale"),
    ]
    result_df = profiles.profile_position_quality(make_observations_df(spark, rows))
    assert table(result_df, "activity_date", "position_source") == [
        (FIRST, "CONUS", "exact", 3, 0.75, 1, 2, 3, 3),
        (FIRST, "CONUS", "stale", 1, 0.25, 1, 1, 0, 0),
        (SECOND, "CONUS", "stale", 1, 1, 1, 1, 1, 0),
    ]


def test_polling_gaps_are_normal_from_30_to_120_whole_seconds(spark):
    reports = [
        (0, 1000, 0),
        (29.5, 1029, 60),
        (59.5, 999, -30),
        (180, 999, 40),
        (301, 999, 0),
    ]
    rows = [
        make_contact("ab0001", t, alt_baro=altitude_ft, climb_rate=rate)
        for t, altitude_ft, rate in reports
    ]
    assert table(
        profiles.compute_climb_rate_errors(to_clean(contacts(spark, rows))), "gap_band"
    ) == [
        ("unknown", "long", 1, 0, 0, 1),
        ("unknown", "normal", 2, 35, approx(1250**0.5), 1),
        ("unknown", "short", 1, approx(0), approx(0), 1),
    ]


def test_feature_profile_includes_all_null_features(spark):
    states = [(0, 1000, 350.0), (60, 1300, 10.0), (180, 900, 10.0)]
    rows = [
        make_contact("ab0001", t, alt_baro=altitude_ft, heading=heading)
        for t, altitude_ft, heading in states
    ]
    result_df = profiles.profile_features(
        to_features(make_observations_df(spark, rows))
    )
    assert table(result_df.drop("activity_date", "aircraft_type"), "feature") == [
        ("acceleration", 0, 3, None, None, None, None),
        ("altitude_change", 2, 1, -400, 300, 350, approx(125_000**0.5)),
        ("climb_rate", 2, 1, -200, 300, 250, approx(65_000**0.5)),
        ("heading_change", 2, 1, 0, 20, 10, approx(200**0.5)),
        ("speed_variability", 0, 3, None, None, None, None),
    ]


def test_late_arrivals_are_measured_per_aircraft_against_earlier_runs(spark):
    keys_by_run = {
        "20240201T000000Z": [("ab0001", 0), ("ab0001", 7200)],
        "20240202T000000Z": [
            ("ab0001", 0),
            ("ab0001", 60),
            ("ab0001", 9000),
            ("ab0002", 5),
        ],
        "20240203T000000Z": [("ab0001", 8999.999), ("ab0001", 8999.999)],
        "20240204T000000Z": [("ab0002", 5)],
    }
    rows = [
        make_contact(*key, run_id=run_id)
        for run_id, keys in keys_by_run.items()
        for key in keys
    ]
    result_rows = table(
        tracks.count_late_arrivals_by_run(contacts(spark, rows)), "run_id"
    )
    assert [row[1:] for row in result_rows] == [
        (2, 2, 0, None),
        (4, 3, 1, 7_140_000),
        (2, 1, 1, 1),
        (1, 0, 0, None),
    ]


def test_position_outlier_yields_two_jumps_and_antimeridian_crossing_yields_none(spark):
    rows = [
        make_contact("ab0001", 0, lat=0.0, lon=179.99),
        make_contact("ab0001", 1, lat=0.0, lon=-179.99),
        make_contact("ab0001", 30, lat=50.0, lon=0.0, position_source="rounded"),
        make_contact("ab0001", 61, lat=1.0, lon=-179.99),
        make_contact("ab0001", 121, lat=0.0, lon=-179.99),
        make_contact("ab0001", 241, lat=1.0, lon=-179.99),
    ]
    distance_and_speed = approx(60.039, abs=1e-3), approx(3602.36, abs=0.01)
    assert table(
        tracks.find_position_jumps(make_observations_df(spark, rows)), "observed_at"
    ) == [
        ("ab0001", timestamp_at(61), timestamp_at(1), *distance_and_speed),
        ("ab0001", timestamp_at(121), timestamp_at(61), *distance_and_speed),
    ]


def test_address_is_flagged_as_shared_only_if_earlier_registration_reappears(spark):
    registrations_by_aircraft = {
        "ab0001": ["A", None, "B", "", "A"],
        "ab0002": ["A", "A", "B"],
        "ab0003": ["A", "A"],
    }
    rows = [
        make_contact(acft_id, SECONDS_PER_DAY * n, registration=registration)
        for acft_id in registrations_by_aircraft
        for n, registration in enumerate(registrations_by_aircraft[acft_id])
    ]
    assert table(
        tracks.find_registration_changes(make_observations_df(spark, rows)), "acft_id"
    ) == [
        ("ab0001", 2, 3, 2, True),
        ("ab0002", 2, 3, 1, False),
    ]
