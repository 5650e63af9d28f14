"""Tests for snapshot parsing and unnesting, using deliberately malformed synthetic files."""

import json
import random

import pytest

from skywake.plans.snapshots import (
    audit_files,
    is_contact,
    is_first_row_of_file,
    unnest_snapshots,
)
from tests.compare import assert_same_rows
from tests.rows import column, make_landed_files_df, records

EXPECTED_STATUS_BY_PAYLOAD = {
    b'{"now": 1, "ac": []}': "read",
    b' {\n"ac": [{}, {"x": [null]}],\r\n"more": 1, "now": 1.5e3}\n': "read",
    b'{"now":1,"ac":[],"end_of_file":"x"}': "read",
    b'{"now":1,"ac":[]},{"end_of_file":true}]} junk': "bad_content",
    b"": "ignored",
    None: "unreadable",
    b'\xff{"now": 1, "ac": []}': "bad_encoding",
    b'{"now": 1, "ac": [{"r": "\xed\xa0\x80"}]}': "bad_encoding",
    b" ": "bad_content",
    b"null": "bad_content",
    b"<html>Bad Gateway</html>": "bad_content",
    b'\xef\xbb\xbf{"now": 1, "ac": []}': "bad_content",
    b'{"now": 1, "ac": [{"hex": "ab': "bad_content",
    b'{"now": 1, "ac": []': "bad_content",
    b'{"now": 1, "ac": []} trailing': "bad_content",
    b'{"now": 1, "ac": []}]}': "bad_content",
    b'{"now": 1, "ac": []}, {"now": 1, "ac": []}': "bad_content",
    b'[{"now": 1, "ac": []}]': "bad_content",
    b'{"now": 1}': "bad_content",
    b'{"ac": []}': "bad_content",
    b'{"now": "1", "ac": []}': "bad_content",
    b'{"now": true, "ac": []}': "bad_content",
    b'{"NOW": 1, "ac": []}': "bad_content",
    b'{"now": 1, "ac": null}': "bad_content",
    b'{"now": 1, "ac": {}}': "bad_content",
    b'{"now": 1, "ac": [{}, 2]}': "bad_content",
    b'{"now": 1, "ac": [null]}': "bad_content",
    b'{"now": 1, "ac": [""]}': "bad_content",
    b'{"now": 1, "ac": [[]]}': "bad_content",
    b'{"now": 1, "ac": [{"gs": NaN}]}': "bad_content",
    b'{"now": 1, "ac": [{},]}': "bad_content",
    b"{'now': 1, 'ac': []}": "bad_content",
}

FIELD_PARSING_CASES = [
    (
        '"hex": 123e45, "r": 1.50, "t": -0',
        {"acft_id": "123e45", "registration": "1.50"},
    ),
    ('"hex": 12e999, "squawk": 7700', {"acft_id": "12e999", "squawk": "7700"}),
    ('"HEX": "ab0001", "desc": "\\"r\\": 1"', {"acft_id": None, "type_desc": '"r": 1'}),
    ('"flight": "\\tA B \\u00a0\\n"', {"callsign": "A B"}),
    ('"flight": "  "', {"callsign": ""}),
    ('"flight": null', {"callsign": None, "on_ground": False}),
    ('"alt_baro": "ground"', {"alt_baro": 0, "on_ground": True}),
    ('"alt_baro": "Ground"', {"alt_baro": None, "on_ground": False}),
    ('"alt_baro": 0', {"alt_baro": 0, "on_ground": False}),
    ('"alt_baro": 1200.0, "alt_geom": "1e3"', {"alt_baro": 1200, "geom_alt": 1000}),
    ('"alt_baro": 0.5, "alt_geom": 1e30', {"alt_baro": None, "geom_alt": None}),
    ('"alt_geom": 9007199254740993', {"geom_alt": 9007199254740993}),
    ('"gs": "12.5", "track": "12d"', {"gs": 12.5, "heading": None}),
    ('"gs": "NaN", "track": 1e999', {"gs": None, "heading": None}),
    (
        '"gs": true, "track": " 1", "seen": [1]',
        {"gs": None, "heading": None, "seen": None},
    ),
    ('"seen": 0.25', {"observed_ms": 4750.0}),
    ('"baro_rate": "64", "geom_rate": 32', {"climb_rate": 64}),
    ('"baro_rate": null, "geom_rate": 32', {"climb_rate": None}),
    ('"geom_rate": 32', {"climb_rate": 32}),
    (
        '"lat": 0, "lon": 0, "rr_lat": 1, "rr_lon": 1',
        {"lat": 0, "position_source": "exact"},
    ),
    ('"lat": "x", "lon": 2, "rr_lat": 1, "rr_lon": 1', {"lat": None, "lon": 2}),
    ('"lat": 5, "rr_lat": 1, "rr_lon": 2', {"lat": 1, "position_source": "rounded"}),
    ('"lastPosition": {"lat": 3.25, "lon": "4"}', {"lat": 3.25, "lon": 4}),
    ('"lastPosition": "{\\"lat\\": 3}"', {"lat": None, "position_source": "stale"}),
    ('"lastPosition": null', {"position_source": None}),
]


def test_assigns_expected_status_to_each_file(spark):
    files_df = make_landed_files_df(
        spark,
        {
            f"aircraft_{n:02}": payload
            for n, payload in enumerate(EXPECTED_STATUS_BY_PAYLOAD)
        },
    )
    audit_df = audit_files(files_df)
    assert (
        dict(zip(EXPECTED_STATUS_BY_PAYLOAD, column(audit_df, "status", "file_name")))
        == EXPECTED_STATUS_BY_PAYLOAD
    )
    assert_same_rows(
        unnest_snapshots(files_df)
        .filter(is_first_row_of_file())
        .select(audit_df.columns),
        audit_df,
    )


def make_mutated_snapshots(count):
    """Yield every non-empty prefix of a valid snapshot, then `count` randomly mutated copies."""
    valid_payload = (
        b'{"msg": [1, {"a": "\\u00e9"}], "ac": [{"hex": "ab0001", "gs": -1.5e2, "x": [true, "y"],'
        b' "baro_rate": 64, "lastPosition": {"lat": 0.5, "n": null}}, {"r": "\xc3\xa9"}],'
        b' "now": 10}'
    )
    rng = random.Random(10)
    yield from (valid_payload[:length] for length in range(1, len(valid_payload) + 1))
    for _ in range(count):
        mutated = bytearray(valid_payload)
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(mutated))
            replacement = rng.choices(
                b'{}[]",:\\ \n\x00\x0c01.e-+/#\xc3', k=rng.randint(0, 2)
            )
            mutated[start : start + rng.randint(0, 2)] = replacement
        yield bytes(mutated)


def reference_parse_status(payload):
    try:
        document = json.loads(payload.decode())
        contacts = document["ac"]
        has_valid_fields = type(document["now"]) in (int, float) and isinstance(
            contacts, list
        )
    except UnicodeDecodeError:
        return "bad_encoding"
    except (ValueError, KeyError, TypeError):
        return "bad_content"
    return (
        "read"
        if has_valid_fields and all(isinstance(contact, dict) for contact in contacts)
        else "bad_content"
    )


def test_fuzzed_file_statuses_match_python_json_parser(spark):
    payloads = {
        f"aircraft_{n}": payload
        for n, payload in enumerate(make_mutated_snapshots(5000))
    }
    files_df = make_landed_files_df(spark, payloads)
    for status_df in (
        audit_files(files_df),
        unnest_snapshots(files_df).filter(is_first_row_of_file()),
    ):
        statuses = {
            payloads[row["file_name"]]: row["status"] for row in records(status_df)
        }
        assert statuses == {
            payload: reference_parse_status(payload) for payload in payloads.values()
        }


def test_reads_only_files_matching_snapshot_name_pattern(spark):
    file_names = ["AIRCRAFT_1.json", "other.json", "x_aircraft_1.bak"]
    audit_df = audit_files(
        make_landed_files_df(
            spark, dict.fromkeys(file_names, b'{"now": 7, "ac": [{}, {}]}')
        )
    )
    actual = [
        (r["status"], r["snapshot_ms"], r["contacts"])
        for r in records(audit_df, "file_name")
    ]
    assert actual == [("ignored", None, None), ("ignored", None, None), ("read", 7, 2)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_coerces_raw_values_to_schema_types(spark, settings, ansi):
    payloads = {
        f"aircraft_{n:02}": f'{{"now": 5000, "ac": [{{{json_fields}}}]}}'.encode()
        for n, (json_fields, _) in enumerate(FIELD_PARSING_CASES)
    }
    with settings({"spark.sql.ansi.enabled": ansi}):
        rows = records(
            unnest_snapshots(make_landed_files_df(spark, payloads)).filter(
                is_contact()
            ),
            "source_file",
        )
    for row, (json_fields, expected) in zip(rows, FIELD_PARSING_CASES, strict=True):
        assert {name: row[name] for name in expected} == expected, json_fields
