from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skywake import schemas
from skywake.functions.aircraft import CLASS_CODES
from skywake.plans.compact import compact_contacts
from skywake.plans.export import export_tracks
from skywake.plans.features import features_folder, to_features
from skywake.plans.transform import (
    read_observations,
    to_clean,
    transform,
    transform_folder,
    with_aircraft_type_and_region,
)
from skywake.plans.validate import validate_folder
from skywake.sources.dataset import read_contacts
from skywake.sources.runs import RunStore
from tests import golden
from tests.compare import assert_same_rows
from tests.rows import (
    START,
    column,
    make_contact,
    contacts,
    make_observations_df,
    records,
)


def read_parquet_parts(folder):
    return [
        pq.ParquetFile(path).read() for path in sorted(Path(folder).glob("*.parquet"))
    ]


def test_snapshots_validated_twice_match_golden_output(spark, landing_dir, tmp_path):
    for _ in range(2):
        validate_folder(spark, str(landing_dir), str(tmp_path), golden.AS_OF)
    report = transform_folder(spark, f"{tmp_path}/validated", f"{tmp_path}/clean")

    assert (report.rows_read, report.run.rows) == (20, 9)
    assert {
        key: pytest.approx(values) for key, values in golden.EXPECTED_CLEAN_ROWS.items()
    } == {
        (row["acft_id"], (row["observed_at"] - START).total_seconds()): tuple(
            row[name] for name in golden.CLEAN_COLUMNS
        )
        for row in records(spark.read.parquet(report.run.path))
    }
    assert (
        features_folder(spark, f"{tmp_path}/validated", f"{tmp_path}/features").rows
        == 9
    )


def test_time_delta_is_truncated_after_subtraction(spark):
    rows = [
        make_contact("ab0001", 0.9, alt_baro=0),
        make_contact("ab0001", 2.1, alt_baro=10),
    ]
    second_row = records(to_clean(contacts(spark, rows)), "observed_at")[1]
    assert (second_row["time_delta_s"], second_row["computed_climb_rate_fpm"]) == (
        1,
        600,
    )


def test_output_is_independent_of_duplicates_order_and_partitioning(
    spark, awkward_data, scattered
):
    contacts_df = read_contacts(spark, awkward_data)
    assert_same_rows(
        to_clean(contacts_df.union(contacts_df).repartition(11, "lat")),
        to_clean(contacts_df),
    )


def test_region_bounds_are_inclusive(spark):
    points_by_region = {
        "CONUS": [(24, -125), (50, -66)],
        "Europe": [(35, -25), (71, 40), (42, 40), (35, 34)],
        "Middle East": [(12, 34), (42, 63), (42, 40.01), (34.99, 34)],
        "Indo-Pacific": [(-50, 90), (55, 180)],
        "other": [
            (23.99, -125),
            (50, -65.99),
            (71.01, 0),
            (12, 63.01),
            (0, 89.99),
            (0, -180),
        ],
    }
    rows = [
        make_contact("ab0001", 0, lat=lat, lon=lon, callsign=region)
        for region in points_by_region
        for lat, lon in points_by_region[region]
    ]
    assert (
        with_aircraft_type_and_region(contacts(spark, rows))
        .filter("region <> callsign")
        .isEmpty()
    )


def test_type_codes_are_matched_exactly(spark):
    codes = " ".join(CLASS_CODES.values()).split() + ["f16", "F16 ", "", None]
    contacts_df = contacts(
        spark, [make_contact("ab0001", 0, type_code=code) for code in set(codes)]
    )
    assert Counter(
        column(with_aircraft_type_and_region(contacts_df), "aircraft_type")
    ) == dict(
        fighter=5, tanker=4, transport=37, isr=7, helicopter=15, trainer=9, unknown=4
    )


def test_speed_variability_uses_five_row_window_regardless_of_time_gaps(spark):
    speeds = [400.0, None, 250.1, 250.1, 250.1, 250.1]
    rows = [make_contact("ab0001", day * 86400, gs=gs) for day, gs in enumerate(speeds)]
    variability = column(
        to_features(make_observations_df(spark, rows)),
        "speed_variability",
        "observed_at",
    )
    assert (
        variability[:2] == [None, None]
        and min(variability[2:5]) > 0
        and variability[5] == 0
    )


def test_each_clean_file_is_sorted(spark, awkward_data, tmp_path, scattered):
    store = RunStore(spark, str(tmp_path), schemas.CLEAN)
    for part in read_parquet_parts(
        transform(read_contacts(spark, awkward_data), store).run.path
    ):
        keys = list(zip(part["acft_id"].to_pylist(), part["observed_at"].to_pylist()))
        assert keys == sorted(keys)


def test_export_is_sorted_across_files(spark, awkward_data, tmp_path, scattered):
    export_tracks(read_observations(spark, awkward_data), str(tmp_path / "export"))
    parts = read_parquet_parts(tmp_path / "export")
    rows = [row for part in parts for row in part.to_pylist()]
    assert len(parts) > 1
    assert [row["row_no"] for row in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda row: (row["acft_id"], row["observed_at"]))


def test_compaction_preserves_observations_and_is_idempotent(
    spark, awkward_data, tmp_path
):
    original_df = read_contacts(spark, awkward_data)
    assert any(
        column(compact_contacts(original_df, f"{tmp_path}/first"), "rows_removed")
    )
    compacted_df = spark.read.parquet(f"{tmp_path}/first").select(original_df.columns)

    assert_same_rows(to_clean(compacted_df), to_clean(original_df))
    assert not any(
        column(compact_contacts(compacted_df, f"{tmp_path}/second"), "rows_removed")
    )
    with pytest.raises(FileExistsError):
        compact_contacts(original_df, f"{tmp_path}/first")
