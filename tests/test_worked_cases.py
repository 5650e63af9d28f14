"""Boundary-condition tests with hand-computed expected results."""

from datetime import date

import pytest

from skywake import schemas
from skywake.analytics import encounters, events, flights, places
from skywake.quality import feeds
from tests.rows import (
    START_MS,
    timestamp_at,
    make_contact,
    contacts,
    make_df,
    make_observations_df,
    table,
)

SECONDS_PER_DAY = 86400
FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)


def test_detects_signal_gaps_across_durations_altitudes_and_outcomes(spark):
    rows = [
        make_contact("ab0001", 0, alt_baro=30_000, lat=0.0, lon=179.5),
        make_contact("ab0001", 7 * 3600, alt_baro=31_000, lat=0.0, lon=-179.5),
        *(
            make_contact("ab0002", seconds, alt_baro=400)
            for seconds in (0, 900, 1800.001)
        ),
        make_contact("ab0002", 3000, alt_baro=0, on_ground=True),
        make_contact("ab0002", 9000, alt_baro=0, on_ground=True),
        make_contact("ab0003", 200),
        make_contact("ab0004", 7 * 3600 - 900),
    ]
    result_df = events.detect_signal_gaps(make_observations_df(spark, rows)).drop(
        "lat", "lon", "region"
    )
    one_degree_nm = pytest.approx(60.04, abs=0.01)
    assert table(result_df, "acft_id", "lost_at") == [
        (
            "ab0001",
            timestamp_at(0),
            timestamp_at(25_200),
            25_200,
            "airborne",
            30_000,
            31_000,
            one_degree_nm,
        ),
        (
            "ab0002",
            timestamp_at(900),
            timestamp_at(1800.001),
            900,
            "airborne",
            400,
            400,
            0,
        ),
        (
            "ab0002",
            timestamp_at(1800.001),
            timestamp_at(3000),
            1199,
            "on_ground",
            400,
            0,
            0,
        ),
        ("ab0003", timestamp_at(200), None, 25_000, "unheard", None, None, None),
    ]


def test_rendezvous_requires_two_minutes_near_tanker(spark):
    def make_track(acft_id, lat, lon, duration_s, altitude_ft=20_000, type_code=None):
        return [
            make_contact(
                acft_id,
                SECONDS_PER_DAY - 60 + seconds,
                lat=lat,
                lon=lon,
                alt_baro=altitude_ft,
                type_code=type_code,
            )
            for seconds in (0, 60, duration_s)
        ]

    rows = [
        *make_track("ab0009", 0.0, 179.99, 120, type_code="K35R"),
        *make_track("ab0001", 0.0, -179.99, 120, altitude_ft=21_000),
        *make_track("ab0002", 0.0, 179.99, 120, altitude_ft=21_001),
        *make_track("ab0003", 9.0, 0.0, 119.999, type_code="KC46"),
        *make_track("ab0004", 9.0, 0.0, 119.999),
        *make_track("ab0005", 20.0, 0.0, 120, type_code="KC46"),
        *make_track("ab0006", 20.0, 0.0, 120, type_code="KC10"),
    ]
    interval_and_count = (
        timestamp_at(SECONDS_PER_DAY - 60),
        timestamp_at(SECONDS_PER_DAY + 60),
        3,
    )
    assert table(
        encounters.detect_tanker_rendezvous(make_observations_df(spark, rows)),
        "tanker_id",
    ) == [
        ("ab0005", "ab0006", *interval_and_count, 20, 0, 20_000, 0),
        ("ab0006", "ab0005", *interval_and_count, 20, 0, 20_000, 0),
        (
            "ab0009",
            "ab0001",
            *interval_and_count,
            0,
            179.99,
            20_000,
            pytest.approx(1.2008, abs=1e-3),
        ),
    ]


def test_movements_are_counted_by_event_date_at_detected_airfields(spark):
    def make_track(acft_id, lat, on_ground_by_time):
        return [
            make_contact(acft_id, t, lat=lat, lon=2.0, on_ground=on_ground_by_time[t])
            for t in on_ground_by_time
        ]

    rows = [
        *make_track(
            "ab0001",
            1.0,
            {
                0: True,
                900: False,
                SECONDS_PER_DAY - 1: False,
                SECONDS_PER_DAY: True,
                SECONDS_PER_DAY + 60: False,
            },
        ),
        *make_track(
            "ab0002", 1.0 + 1 / 64, {0: True, 10: True, 20: True, 920.001: False}
        ),
        *make_track("ab0003", 5.0, {0: True, 10: True, 20: True, 30: True, 40: False}),
    ]
    assert table(
        places.count_movements_by_airfield(make_observations_df(spark, rows)),
        "activity_date",
    ) == [
        (64, 128, FIRST, 1, 0, 1),
        (64, 128, SECOND, 1, 1, 1),
    ]
    movements_df = events.detect_movements(make_observations_df(spark, rows)).filter(
        "acft_id = 'ab0001'"
    )
    assert table(
        movements_df.select("observed_at", "movement", "turnaround_s"), "observed_at"
    ) == [
        (timestamp_at(900), "takeoff", None),
        (timestamp_at(SECONDS_PER_DAY), "landing", None),
        (timestamp_at(SECONDS_PER_DAY + 60), "takeoff", 60),
    ]


def test_exclusive_coverage_counts_only_minutes_with_single_feed(spark):
    reports = [
        (0, "x_f0001"),
        (59.999, "x_f0002"),
        (60, "x_f0001"),
        (61, "y_f0001"),
        (120, "plain"),
    ]
    rows = [
        make_contact("ab0001", seconds, source_file=file_name)
        for seconds, file_name in reports
    ]
    assert table(feeds.compute_feed_coverage(contacts(spark, rows)), "feed") == [
        ("f0001", 1, 2, 1, 0.5),
        ("f0002", 1, 1, 0, 0.0),
        ("unknown", 1, 1, 1, 1.0),
    ]


def test_outage_requires_gap_over_150_seconds(spark):
    poll_offsets_ms = [0, 150_000, 300_001, 10**9]
    rows = [
        dict(file_name="aircraft_f0001", snapshot_ms=float(START_MS + ms))
        for ms in poll_offsets_ms
    ]
    result_df = feeds.find_feed_outages(
        make_df(spark, rows, schemas.FILE_AUDIT), as_of=timestamp_at(SECONDS_PER_DAY)
    )
    assert table(result_df) == [
        ("f0001", timestamp_at(150), timestamp_at(300.001), 150_001)
    ]


def test_flight_phase_is_level_up_to_256_feet_per_minute(spark):
    altitudes_ft = [1000, 1256, 1000, 1257, 1000]
    rows = [
        make_contact("ab0001", 60 * minute, alt_baro=altitude_ft)
        for minute, altitude_ft in enumerate(altitudes_ft)
    ]
    result_df = events.segment_flight_phases(make_observations_df(spark, rows)).select(
        "started_at", "phase", "observations"
    )
    assert table(result_df, "started_at") == [
        (timestamp_at(0), "unknown", 1),
        (timestamp_at(60), "level", 2),
        (timestamp_at(180), "climb", 1),
        (timestamp_at(240), "descent", 1),
    ]


def test_circling_requires_full_turn_within_15_minutes(spark):
    def make_turning_track(acft_id, interval_s, headings):
        return [
            make_contact(acft_id, interval_s * n, heading=float(h))
            for n, h in enumerate(headings)
        ]

    rows = [
        *make_turning_track("ab0001", 60, [350, 110, 230, 350]),
        *make_turning_track("ab0002", 60, [350, 110, 230, 349.99]),
        *make_turning_track("ab0003", 60, [0, 120, 0, 120, 0]),
        *make_turning_track("ab0004", 451, [350, 110, 230, 350]),
    ]
    result_df = flights.detect_circling_flights(make_observations_df(spark, rows))
    assert table(result_df) == [
        ("ab0001", timestamp_at(0), timestamp_at(180), timestamp_at(180), 1, 360)
    ]


def test_flight_allows_gaps_up_to_15_minutes_and_counts_on_each_date_spanned(spark):
    rows = [
        make_contact("ab0001", SECONDS_PER_DAY + seconds)
        for seconds in (-450, 450, 1350.001)
    ]
    rows += [
        make_contact("ab0002", SECONDS_PER_DAY + seconds) for seconds in (450, 500)
    ]
    flights_df = flights.flights(make_observations_df(spark, rows))
    assert table(flights_df.filter("acft_id = 'ab0001'"), "started_at") == [
        (
            "ab0001",
            timestamp_at(SECONDS_PER_DAY - 450),
            timestamp_at(SECONDS_PER_DAY + 450),
            2,
        ),
        (
            "ab0001",
            timestamp_at(SECONDS_PER_DAY + 1350.001),
            timestamp_at(SECONDS_PER_DAY + 1350.001),
            1,
        ),
    ]
    assert table(
        flights.compute_daily_peak_concurrency(flights_df), "activity_date"
    ) == [
        (FIRST, 1, 1, timestamp_at(SECONDS_PER_DAY - 450)),
        (SECOND, 3, 2, timestamp_at(SECONDS_PER_DAY + 450)),
    ]


def test_region_visit_ends_at_antimeridian(spark):
    longitudes = [179.0, 180.0, -180.0, 179.0]
    rows = [
        make_contact("ab0001", SECONDS_PER_DAY * n, lat=0.0, lon=lon)
        for n, lon in enumerate(longitudes)
    ]
    assert table(
        events.sessionize_region_visits(make_observations_df(spark, rows)).drop(
            "acft_id"
        ),
        "first_at",
    ) == [
        (
            timestamp_at(0),
            timestamp_at(SECONDS_PER_DAY),
            "Indo-Pacific",
            2,
            None,
            "other",
        ),
        (
            timestamp_at(2 * SECONDS_PER_DAY),
            timestamp_at(2 * SECONDS_PER_DAY),
            "other",
            1,
            "Indo-Pacific",
            "Indo-Pacific",
        ),
        (
            timestamp_at(3 * SECONDS_PER_DAY),
            timestamp_at(3 * SECONDS_PER_DAY),
            "Indo-Pacific",
            1,
            "other",
            None,
        ),
    ]
