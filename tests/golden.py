"""Three synthetic snapshots with hand-computed expected results for every pipeline stage."""

from datetime import datetime, timezone

from tests.rows import make_snapshot

AS_OF = datetime(2024, 2, 1, tzinfo=timezone.utc)


def _raw_contact(icao_address, lat, lon, seen=0, **extra_fields):
    return {"hex": icao_address, "lat": lat, "lon": lon, "seen": seen, **extra_fields}


_TRANSPORT_FIELDS = {"r": "R-1", "t": "C17"}
_TANKER_CONTACT = {
    "hex": "ae0003",
    "r": "R-3",
    "t": "K35R",
    "lastPosition": {"lat": 25.0, "lon": 51.0},
    "alt_baro": 30000,
    "gs": 400,
}

INVALID_CONTACTS = [
    ("null_id", _raw_contact(None, 1, 1)),
    ("bad_id", _raw_contact("~ae0006", 1, 1)),
    ("bad_id", _raw_contact("AE0007", 1, 1)),
    ("no_position", {"hex": "ae0008", "seen": 0}),
    ("bad_lat", _raw_contact("ae0009", 91, 1, rr_lat=1, rr_lon=1)),
    ("bad_lon", _raw_contact("ae000a", 1, -180.5)),
    ("bad_altitude", _raw_contact("ae000b", 1, 1, alt_baro=1200.5)),
    ("bad_speed", _raw_contact("ae000c", 1, 1, gs=-1)),
    ("bad_time", _raw_contact("ae000d", 1, 1, seen=1704067200)),
    ("future_time", _raw_contact("ae000e", 1, 1, seen=-4000000000)),
]

SNAPSHOT_FILES = {
    "raw_aircraft_20240101T000000Z.json": make_snapshot(
        0,
        _raw_contact(
            "ae0001", 38.0, -77.0, alt_baro=10000, gs=300.0, track=350.0, baro_rate=640
        )
        | _TRANSPORT_FIELDS,
        _raw_contact(
            "ae0002",
            10.0,
            None,
            2.5,
            t="H60",
            alt_baro="ground",
            gs=0,
            track=0,
            geom_rate=128,
        )
        | {"rr_lat": 38.0, "rr_lon": 36.0},
        _TANKER_CONTACT | {"baro_rate": None, "geom_rate": 64, "seen": 10},
        _raw_contact("ae0004", -50, 180),
        _raw_contact("ae0005", 0, 0, t="ZZZZ", alt_baro=-100.0, gs="100"),
        *[contact for _, contact in INVALID_CONTACTS],
    ),
    "raw_aircraft_20240101T000100Z.json": make_snapshot(
        60,
        _raw_contact("ae0001", 38.1, -77.0, alt_baro=11000, gs=330, track=10)
        | _TRANSPORT_FIELDS,
        _raw_contact(
            "ae0002", 38.0, 36.0, r="R-2", t="H60", alt_baro=620, gs=62, track=180
        ),
        _TANKER_CONTACT | {"seen": 70},
    ),
    "raw_aircraft_20240101T000101Z.json": make_snapshot(
        61,
        _raw_contact("ae0001", 38.1, -77.0, 0.5, alt_baro=11025, gs=330, track=350)
        | _TRANSPORT_FIELDS,
        _raw_contact("ae0004", -50, 180, alt_baro=5000, gs=200, track=90),
    ),
}

CLEAN_COLUMNS = (
    "position_source",
    "on_ground",
    "climb_rate",
    "time_delta_s",
    "computed_climb_rate_fpm",
    "acceleration_kts_per_s",
    "heading_change_deg",
    "aircraft_type",
    "region",
)
EXPECTED_CLEAN_ROWS = {
    ("ae0001", 0): ("exact", False, 640, None, None, None, None, "transport", "CONUS"),
    ("ae0001", 60): ("exact", False, None, 60, 1000, 0.5, 20, "transport", "CONUS"),
    ("ae0001", 60.5): ("exact", False, None, 0, None, None, -20, "transport", "CONUS"),
    ("ae0002", -2.5): (
        "rounded",
        True,
        128,
        None,
        None,
        None,
        None,
        "helicopter",
        "Europe",
    ),
    ("ae0002", 60): ("exact", False, None, 62, 600, 1, -180, "helicopter", "Europe"),
    ("ae0003", -10): (
        "stale",
        False,
        None,
        None,
        None,
        None,
        None,
        "tanker",
        "Middle East",
    ),
    ("ae0004", 0): (
        "exact",
        False,
        None,
        None,
        None,
        None,
        None,
        "unknown",
        "Indo-Pacific",
    ),
    ("ae0004", 61): (
        "exact",
        False,
        None,
        61,
        None,
        None,
        None,
        "unknown",
        "Indo-Pacific",
    ),
    ("ae0005", 0): ("exact", False, None, None, None, None, None, "unknown", "other"),
}

EXPECTED_REPORTS = {
    "aircraft_by_class": {
        "helicopter": (1,),
        "tanker": (1,),
        "transport": (1,),
        "unknown": (2,),
    },
    "altitude_by_region": {
        "CONUS": (10675,),
        "Europe": (310,),
        "Indo-Pacific": (5000,),
        "Middle East": (30000,),
        "other": (-100,),
    },
    "speed_by_class": {
        "helicopter": (0, 71.34836, 35.67418),
        "tanker": (460.312, 460.312, 460.312),
        "transport": (345.234, 379.7574, 368.2496),
        "unknown": (115.078, 230.156, 172.617),
    },
}
