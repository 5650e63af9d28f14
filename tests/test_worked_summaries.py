"""Summary and integrity tests on a warehouse with six fact rows and hand-computed expected results."""

from datetime import date

import pytest
from pytest import approx

from skywake import schemas
from skywake.warehouse import integrity, summaries
from skywake.warehouse.star import StarSchema
from tests.rows import timestamp_at, make_contact, contacts, make_df, table

SECONDS_PER_DAY = 86400


def make_fact_row(aircraft_id, seconds, region, altitude, speed):
    fields = dict(
        region=region, altitude=altitude, speed=speed, on_ground=altitude == 0
    )
    return dict(
        aircraft_id=aircraft_id,
        observed_at=timestamp_at(seconds),
        lat=0.0,
        lon=0.0,
        **fields
    )


@pytest.fixture
def star(spark):
    type_by_aircraft = {
        "ab0001": "tanker",
        "ab0002": "tanker",
        "ab0003": "isr",
        "ab0004": "trainer",
    }
    aircraft_rows = [
        dict(aircraft_id=aircraft_id, aircraft_type=aircraft_type)
        for aircraft_id, aircraft_type in type_by_aircraft.items()
    ]
    fact_rows = [
        make_fact_row("ab0001", 0, "CONUS", 0.0, 10.0),
        make_fact_row("ab0001", SECONDS_PER_DAY - 0.001, "other", 3000.0, 100.0),
        make_fact_row("ab0001", SECONDS_PER_DAY, "other", 6000.0, 100.0),
        make_fact_row("ab0002", 5, "other", None, 300.0),
        make_fact_row("ab0003", SECONDS_PER_DAY, "CONUS", None, None),
        make_fact_row("ab0009", 7, "CONUS", 9000.0, 900.0),
    ]
    return StarSchema(
        make_df(spark, aircraft_rows, schemas.AIRCRAFT),
        make_df(spark, [dict(region="CONUS")], schemas.LOCATION),
        make_df(spark, fact_rows, schemas.FACT),
    )


def test_cube_subtotals_count_distinct_aircraft_and_weight_means_by_fact_count(star):
    cube_rows = table(
        summaries.build_daily_cube(star),
        "rolled_up",
        "activity_day",
        "region",
        "aircraft_type",
    )
    assert [row for row in cube_rows if row[0] in (3, 5, 6, 7)] == [
        (3, "2024-01-01", "ALL", "ALL", 3, 2, 1500, 300),
        (3, "2024-01-02", "ALL", "ALL", 2, 2, 6000, 100),
        (5, "ALL", "CONUS", "ALL", 2, 2, 0, 10),
        (5, "ALL", "other", "ALL", 3, 2, 4500, 300),
        (6, "ALL", "ALL", "isr", 1, 1, None, None),
        (6, "ALL", "ALL", "tanker", 4, 2, 3000, 300),
        (7, "ALL", "ALL", "ALL", 5, 3, 3000, 300),
    ]
    assert [
        sum(row[0] == grouping_id for row in cube_rows) for grouping_id in (0, 1, 2, 4)
    ] == [4, 4, 3, 3]


def test_aircraft_can_count_as_conus_and_overseas_on_same_day(star):
    assert table(
        summaries.summarise_conus_vs_overseas(star), "activity_date", "aircraft_type"
    ) == [
        (date(2024, 1, 1), "tanker", 1, 2, 1, 2, 1, approx(2 / 3)),
        (date(2024, 1, 2), "isr", 1, 0, 1, 0, 0, 0),
        (date(2024, 1, 2), "tanker", 0, 1, 0, 1, 0, 1),
    ]


def test_speed_percentiles_include_duplicate_speeds_and_exclude_ground_rows(star):
    result_df = summaries.compute_speed_percentiles(star)
    assert table(
        result_df.select("aircraft_type", "facts", *summaries.SPEED_PERCENTILES)
    ) == [("tanker", 3, 100, 100, 100, 200, approx(280))]


def test_orphan_keys_are_reported_for_both_dimensions(star):
    assert table(integrity.find_orphan_keys(star), "dimension") == [
        ("aircraft", "ab0009", 1, timestamp_at(7), timestamp_at(7)),
        ("location", "other", 3, timestamp_at(5), timestamp_at(SECONDS_PER_DAY)),
    ]


def test_key_conflicts_compare_duplicates_on_fact_columns_only(spark, star):
    rows = [
        make_contact("ab0001", 0),
        make_contact("ab0001", 0.001),
        *(make_contact("ab0001", 1, callsign=callsign) for callsign in ("ONE", "TWO")),
        *(make_contact("ab0002", 5, gs=speed) for speed in (None, None, 0.0)),
    ]
    assert table(
        integrity.find_key_conflicts(contacts(spark, rows), star.facts), "observed_at"
    ) == [
        ("ab0001", timestamp_at(0), 1, 1, 1),
        ("ab0001", timestamp_at(1), 0, 2, 1),
        ("ab0002", timestamp_at(5), 1, 3, 2),
    ]
