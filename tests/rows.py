"""Helpers for building small test inputs. All aircraft, owners and positions are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skywake import schemas
from skywake.plans.transform import deduplicate_contacts
from skywake.sources.dataset import TABLE_SCHEMAS

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
START_MS = 1_704_067_200_000

_file_counter = count()


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START`."""
    return START + timedelta(seconds=seconds)


def make_contact(acft_id: str, seconds: float, **overrides) -> dict:
    """Build a validated contact, by default airborne with an exact position and a unique file."""
    observed_ms = float(START_MS + round(seconds * 1000))
    return {
        "acft_id": acft_id,
        "observed_ms": observed_ms,
        "snapshot_ms": observed_ms,
        "lat": 40.0,
        "lon": -100.0,
        "on_ground": False,
        "position_source": "exact",
        "seen": 0.0,
        "source_file": f"aircraft_{next(_file_counter):07}",
        "contact_idx": 0,
        "run_id": "20240201T000000Z",
        **overrides,
    }


def make_snapshot(seconds: float, *raw_contacts: Mapping) -> bytes:
    """Build the JSON payload of a snapshot file polled `seconds` after `START`."""
    return json.dumps(
        {"now": START_MS + round(seconds * 1000), "ac": raw_contacts}
    ).encode()


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Build a DataFrame from rows, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def contacts(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, rows, schemas.VALIDATED_CONTACT)


def make_observations_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return deduplicate_contacts(contacts(spark, rows))


def make_landed_files_df(spark: SparkSession, files: Mapping[str, bytes]) -> DataFrame:
    rows = [
        {"file_name": name, "landed_at": START, "payload": files[name]}
        for name in files
    ]
    return make_df(spark, rows, schemas.LANDED_FILE)


def write_dataset(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write one Parquet file per dataset table. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect a DataFrame as dictionaries, optionally sorted, with timestamps in UTC."""
    arrow_table = df.toArrow()
    return (
        arrow_table.sort_by([(name, "ascending") for name in order_by])
        if order_by
        else arrow_table
    ).to_pylist()


def table(df: DataFrame, *order_by: str) -> list[tuple]:
    return [tuple(row.values()) for row in records(df, *order_by)]


def column(df: DataFrame, name: str, *order_by: str) -> list:
    return [row[name] for row in records(df, *order_by)]
