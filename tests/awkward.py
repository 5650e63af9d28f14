"""Synthetic dataset of edge cases.

Timestamps fall on and near hour boundaries, midnight and the 15-minute threshold. Positions lie on
poles, the antimeridian, and region and zone boundaries. One hot aircraft ID accounts for a third
of the rows, many rows are duplicated or arrive late, and every nullable column contains nulls.
"""

import random
from pathlib import Path

from tests.rows import (
    START_MS,
    timestamp_at,
    make_contact,
    make_snapshot,
    write_dataset,
)

GAPS_S = [
    0.001,
    0.999,
    1,
    10,
    10,
    30,
    60,
    60,
    60,
    60,
    120,
    121,
    899.999,
    900,
    900.001,
    3600,
]
EDGE_CASE_COORDINATES = [
    (24.0, -125.0),
    (42.0, 40.0),
    (10.0, 180.0),
    (10.0, -180.0),
    (10.0, -179.99),
    (90.0, 17.0),
    (89.99, -160.0),
    (0.0, 0.0),
    (1.0, 1.0),
    (1.0, 2.0),
    (1.5, 1.0),
    (0.25, 0.5),
]
# `withdraw_run` withdraws the middle run by default.
RUN_IDS = [f"2024012{day}T001021Z" for day in range(1, 6)]
AIRCRAFT_IDS = [f"ab00{index:02x}" for index in range(14)]


def make_validated_contacts(seed: int = 1) -> list[dict]:
    rng = random.Random(seed)
    rows = []
    for acft_id, sortie_count in [
        ("000001", 14),
        *[(acft_id, 2) for acft_id in AIRCRAFT_IDS],
    ]:
        for _ in range(sortie_count):
            seconds = rng.choice([1, 1, 1, 2, 5, 10]) * 86400 - rng.choice(
                [0, 10, 900, 3600]
            )
            position = rng.choice(EDGE_CASE_COORDINATES)
            heading = 0.0
            for _ in range(rng.choice([1, 3, 40, 40])):
                position = (
                    rng.choice(EDGE_CASE_COORDINATES)
                    if rng.random() < 0.2
                    else position
                )
                heading += rng.choice([90.0, 90.0, 45.5, 180.0, -10.0])
                for _ in range(rng.choice([1, 1, 1, 2, 3])):
                    contact = _make_contact(rng, acft_id, seconds, position, heading)
                    rows += [contact, contact, contact | {"run_id": RUN_IDS[-1]}][
                        : rng.choice([1, 1, 2, 3])
                    ]
                seconds += rng.choice(GAPS_S)
    # Three aircraft in a line spanning the antimeridian and midnight; only adjacent pairs are in range.
    for acft_id, lon, type_code in zip(
        AIRCRAFT_IDS, (179.985, -179.99, -179.965), ("F16", "KC46", "KC10")
    ):
        fields = {"lat": 5.0, "lon": lon, "alt_baro": 9000, "type_code": type_code}
        rows += [
            make_contact(acft_id, 11 * 86400 + 10 * step, **fields)
            for step in range(-8, 8)
        ]
    return rows


def _make_contact(
    rng: random.Random, acft_id: str, seconds: float, position, heading: float
) -> dict:
    on_ground = rng.random() < 0.15
    lat = max(position[0] - rng.choice([0, 0, 0, 1, 2]) / 64, -90.0)
    row = make_contact(
        acft_id,
        seconds,
        lat=lat,
        lon=position[1],
        on_ground=on_ground,
        alt_baro=(
            0 if on_ground else rng.choice([None, -50, 0, 1000, 1256, 2000, 2001, 6000])
        ),
        gs=rng.choice([None, 0.0, 250.1, 250.1, 250.1, 480.0]),
        heading=rng.choice([None, heading, heading, heading, heading % 360]),
        climb_rate=rng.choice([None, 0, 640, -640]),
        position_source=rng.choice(["exact"] * 5 + ["rounded", "stale"]),
        callsign=rng.choice([None, "", "TEST1", "TEST2"]),
        registration=rng.choice([None, None, None, "", "R-1", "R-1", "r-1"]),
        type_code=rng.choice([None, None, "F16", "F16", "f16", "C17 ", "H60"]),
        owner_name=rng.choice([None, "", "  ", " Test  WING ", "test wing", "É\tWing"]),
        squawk=rng.choice([None, "1200", "1200", "1200", "7700", "7500 "]),
        emergency=rng.choice([None, "", "none", "none", "none", "None", "general"]),
        run_id=rng.choice(RUN_IDS),
    )
    row["source_file"] += ("_f0001", "_f0002", "")[RUN_IDS.index(row["run_id"]) % 3]
    row["observed_ms"] += rng.choice([0, 0, 0.75])
    row["snapshot_ms"] += rng.choice([1000, 1000, 70_000])
    return row


def make_raw_snapshots(seed: int = 2) -> list[dict]:
    rng = random.Random(seed)
    field_options = {
        "hex": ["000001"] * 6 + AIRCRAFT_IDS[:8] + [None, "AB0001", "ab0001\n", 123456],
        "seen": [0, 0, 0.5, 60, 86400, "10", None, -3_000_000, -9_000_000],
        "lat": [24.0, 42, -50.0, "10.5", 90, 38.0, 90.5, None],
        "lon": [-125.0, 40, 180, -180.0, 50.0, 0, "east"],
        "rr_lat": [1.0, None],
        "rr_lon": [2.0],
        "lastPosition": [{"lat": 25.0, "lon": "51"}, {}, None, 7],
        "alt_baro": ["ground", 0, 1200.0, "100", -75, 9000, 31000, 0.5, None, True],
        "gs": [0, 250.5, "99", 410, 120, -1, "NaN", None],
        "track": [350, 10, 190.0, -20, "n/a"],
        "baro_rate": [64, None, "x"],
        "geom_rate": [128],
        "flight": ["TEST1   ", "\tA  ", "  ", None],
        "r": ["R-1", "R-2", None],
        "t": ["F16", "H60", "zz"],
        "squawk": ["7700", "0123", 7600],
        "emergency": ["none", "", "general"],
        "extra": [[1], {"a": None}, False, "12"],
    }
    files = []
    for index in range(90):
        seconds = rng.choice([1, 2, 4]) * 86400 + rng.choice(
            [-60, 0, 60, 150, 300.001, 3600]
        )
        raw_contacts = [
            {
                key: rng.choice(options)
                for key, options in field_options.items()
                if rng.random() < 0.92
            }
            for _ in range(rng.choice([0, 5, 20]))
        ]
        payload = make_snapshot(seconds, *raw_contacts)
        # These payloads are intentionally malformed.
        malformed_payloads = [
            b"",
            payload[:-9],
            b"\xff" + payload,
            payload + b"{}",
            b'{"ac": []}',
        ]
        prefix = rng.choice(["raw_aircraft"] * 12 + ["RAW_AIRCRAFT"])
        files.append(
            {
                "file_name": f"{prefix}_{index}{rng.choice(['_f0001', '_f00023', '_f1'])}.json",
                "landed_at": timestamp_at(
                    seconds + rng.choice([1, 1, 100_000, 400_000])
                ),
                "payload": (
                    rng.choice(malformed_payloads) if rng.random() < 0.15 else payload
                ),
            }
        )
    return files


def make_stored_activity(contacts: list[dict]) -> list[dict]:
    rng = random.Random(3)
    keys = {
        (row["acft_id"], int(row["observed_ms"]) - START_MS) for row in contacts[::9]
    }
    keys |= {("ffffff", 0), ("000001", -1)}
    return [
        {
            "aircraft_id": acft_id,
            "observed_at": timestamp_at(offset_ms / 1000),
            "region": rng.choice(["CONUS", "CONUS", "Europe", "conus"]),
            "lat": 1.0,
            "lon": 2.0,
            "altitude": rng.choice([None, -10.0, 5000.0]),
            "speed": rng.choice([None, 0.0, 300.0, 300.0, rng.random() * 500]),
            "on_ground": rng.random() < 0.1,
        }
        for acft_id, offset_ms in sorted(keys)
    ]


def make_boundary_zones() -> list[dict]:
    zone_specs = [
        (None, None, None, [(0, 0), (0, 2), (2, 2), (2, 0)]),
        ("other", 0, 2000, [(0, 0), (2, 0), (1, 1), (2, 2), (0, 2)]),
        ("Europe", 1000, None, [(1, 0), (2, 1), (1, 2), (0, 1)]),
        ("CONUS", None, 1000, [(9, 179), (11, 179), (10, 180)]),
    ]
    return [
        {
            "zone_id": zone_id,
            "filed_region": region,
            "floor_ft": floor,
            "ceiling_ft": ceiling,
            "vertices": [{"lat": lat, "lon": lon} for lat, lon in vertices],
        }
        for zone_id, (region, floor, ceiling, vertices) in enumerate(zone_specs)
    ]


def write(folder: Path) -> str:
    contacts = make_validated_contacts()
    aircraft_classes = ["unknown", "fighter", "Fighter"]
    return write_dataset(
        folder,
        raw_snapshots=make_raw_snapshots(),
        validated_contacts=contacts,
        stored_aircraft=[
            {
                "aircraft_id": acft_id,
                "type_code": "F16",
                "aircraft_type": aircraft_classes[index % 3],
            }
            for index, acft_id in enumerate(["000001", "eeeeee", *AIRCRAFT_IDS[:9]])
        ],
        stored_locations=[{"region": "CONUS"}, {"region": "Arctic"}],
        stored_activity=make_stored_activity(contacts),
        boundary_zones=make_boundary_zones(),
    )
