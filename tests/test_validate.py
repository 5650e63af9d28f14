from datetime import timedelta

from skywake.plans.validate import (
    ValidationStore,
    apply_validation_rules,
    reprocess_future_contacts,
    validate,
    validate_folder,
)
from tests import golden
from tests.compare import assert_same_rows
from tests.rows import (
    timestamp_at,
    column,
    make_landed_files_df,
    records,
    make_snapshot,
)

VALID_RAW_CONTACT = {"hex": "ab0001", "lat": 1, "lon": 1, "seen": 0}


def test_splits_folder_into_validated_run_and_quarantine(spark, landing_dir, tmp_path):
    # Add synthetic invalid files, plus a valid one that is skipped because it is in a subfolder.
    (landing_dir / "raw_aircraft_cut off.json").write_bytes(b'{"now": 1, "ac": [')
    (landing_dir / "notes.json").write_bytes(make_snapshot(0, VALID_RAW_CONTACT))
    (landing_dir / "old").mkdir()
    (landing_dir / "old" / "raw_aircraft_1.json").write_bytes(
        make_snapshot(0, VALID_RAW_CONTACT)
    )

    report = validate_folder(
        spark, str(landing_dir), str(tmp_path / "out"), golden.AS_OF
    )

    assert report[1:] == (1, 3, 1, 20, 10, 10)
    assert report.run.rows == spark.read.parquet(report.run.path).count() == 10
    store = ValidationStore(spark, str(tmp_path / "out"))
    reasons = column(store.quarantine.read(), "reasons", "contact_idx")
    assert reasons == [reason for reason, _ in golden.INVALID_CONTACTS]
    failed_files_df = store.files.read().filter("status = 'bad_content'")
    assert column(failed_files_df, "file_name") == ["raw_aircraft_cut off.json"]


def test_empty_folder_produces_empty_run(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    report = validate_folder(spark, str(tmp_path / "landing"), str(tmp_path / "out"))
    assert report.run.rows == 0 and not any(report[1:])


def test_reports_every_failed_validation_rule(spark):
    cases = [
        ({}, "null_id,no_position,bad_time"),
        (VALID_RAW_CONTACT, ""),
        (VALID_RAW_CONTACT | {"seen": -0.001}, "future_time"),
        (VALID_RAW_CONTACT | {"hex": "ab0001\n"}, "bad_id"),
        (
            VALID_RAW_CONTACT
            | {"lat": -90, "lon": 180, "track": 9999, "alt_baro": -5, "gs": 0},
            "",
        ),
        (VALID_RAW_CONTACT | {"lat": None, "lastPosition": {}}, "bad_lat,bad_lon"),
        (
            VALID_RAW_CONTACT | {"alt_baro": "n/a", "gs": "NaN"},
            "bad_altitude,bad_speed",
        ),
        (VALID_RAW_CONTACT | {"alt_baro": None, "gs": None}, ""),
    ]
    files_df = make_landed_files_df(
        spark,
        {"aircraft_1": make_snapshot(0, *[raw_contact for raw_contact, _ in cases])},
    )
    reasons = column(
        apply_validation_rules(files_df, as_of=timestamp_at(0)),
        "reasons",
        "contact_idx",
    )
    assert reasons == [expected for _, expected in cases]


def test_as_of_defaults_to_current_time(spark):
    files_df = make_landed_files_df(
        spark,
        {
            "aircraft_1": make_snapshot(
                0, VALID_RAW_CONTACT, VALID_RAW_CONTACT | {"seen": -1e10}
            )
        },
    )
    assert column(apply_validation_rules(files_df), "reasons", "contact_idx") == [
        "",
        "future_time",
    ]


def test_reprocessing_future_contacts_matches_later_validation(spark, tmp_path):
    initial_as_of = timestamp_at(0)
    later_as_of = timestamp_at(0) + timedelta(days=1)
    raw_contacts = [
        VALID_RAW_CONTACT | {"seen": -seconds} for seconds in (0, 86400, 86401)
    ]
    files_df = make_landed_files_df(
        spark,
        {
            "aircraft_1": make_snapshot(
                0, *raw_contacts, VALID_RAW_CONTACT | {"seen": -5, "gs": -1}
            )
        },
    )
    store, reference_store = (
        ValidationStore(spark, str(tmp_path / name)) for name in ("twice", "once")
    )
    validate(files_df, store, initial_as_of)
    validate(files_df, reference_store, later_as_of)

    assert reprocess_future_contacts(store, later_as_of).rows == 1
    assert reprocess_future_contacts(store, later_as_of).rows == 0
    assert_same_rows(
        store.validated.read().drop("run_id"),
        reference_store.validated.read().drop("run_id"),
    )
    assert [
        row["contact_idx"] for row in records(store.quarantine.read(), "contact_idx")
    ] == [2, 3]
