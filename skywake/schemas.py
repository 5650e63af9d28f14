"""Schemas for each pipeline stage, from landed files to the star schema."""

from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas` followed by `columns`."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(source_schema: StructType, names: Sequence[str]) -> StructType:
    """Return a schema with only the named fields, in the given order."""
    return StructType([source_schema[name] for name in names])


LANDED_FILE = schema(file_name=STRING, landed_at=TIMESTAMP, payload=BinaryType())

FILE_AUDIT = schema(
    file_name=STRING, status=STRING, size_bytes=LONG, snapshot_ms=DOUBLE, contacts=LONG
)

# Aircraft-reported fields. Altitudes are in feet, gs in knots and climb_rate in feet per minute.
TELEMETRY = schema(
    lat=DOUBLE,
    lon=DOUBLE,
    alt_baro=LONG,
    gs=DOUBLE,
    on_ground=BOOLEAN,
    position_source=STRING,
    callsign=STRING,
    registration=STRING,
    type_code=STRING,
    type_desc=STRING,
    owner_name=STRING,
    category=STRING,
    geom_alt=LONG,
    heading=DOUBLE,
    climb_rate=LONG,
    seen=DOUBLE,
    seen_pos=DOUBLE,
    squawk=STRING,
    emergency=STRING,
)

CONTACT = schema(
    schema(source_file=STRING, contact_idx=INT, snapshot_ms=DOUBLE),
    schema(acft_id=STRING, observed_ms=DOUBLE),
    TELEMETRY,
)

VALIDATED_CONTACT = schema(CONTACT, run_id=STRING)

OBSERVATION = schema(schema(acft_id=STRING, observed_at=TIMESTAMP), TELEMETRY)

CLEAN = schema(
    OBSERVATION,
    time_delta_s=LONG,
    computed_climb_rate_fpm=DOUBLE,
    acceleration_kts_per_s=DOUBLE,
    heading_change_deg=DOUBLE,
    speed_mph=DOUBLE,
    aircraft_type=STRING,
    region=STRING,
)

FEATURES = schema(
    aircraft_id=STRING,
    observed_at=TIMESTAMP,
    climb_rate=DOUBLE,
    acceleration=DOUBLE,
    heading_change=DOUBLE,
    altitude_change=LONG,
    speed_variability=DOUBLE,
    aircraft_type=STRING,
    region=STRING,
)

AIRCRAFT = schema(
    aircraft_id=STRING, registration=STRING, type_code=STRING, aircraft_type=STRING
)

LOCATION = schema(region=STRING)

# speed is in miles per hour, while acceleration stays in knots per second.
FACT = schema(
    aircraft_id=STRING,
    region=STRING,
    observed_at=TIMESTAMP,
    lat=DOUBLE,
    lon=DOUBLE,
    altitude=DOUBLE,
    speed=DOUBLE,
    climb_rate=DOUBLE,
    acceleration=DOUBLE,
    heading_change=DOUBLE,
    on_ground=BOOLEAN,
)

REVIEW = schema(
    review_id=LONG,
    acft_id=STRING,
    observed_at=TIMESTAMP,
    is_anomaly=BOOLEAN,
    reviewed_at=TIMESTAMP,
)

ZONE = schema(
    zone_id=LONG,
    zone_name=STRING,
    filed_region=STRING,
    floor_ft=LONG,
    ceiling_ft=LONG,
    vertices=ArrayType(schema(lat=DOUBLE, lon=DOUBLE)),
)
