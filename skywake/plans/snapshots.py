"""Parse landed snapshot files and unnest their contacts, without shuffles or Python UDFs.

A snapshot is one JSON object with the poll time in `now` and the contacts in the array `ac`.
"""

import operator
import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skywake import schemas
from skywake.functions import json_values as J
from skywake.functions import alias_columns
from skywake.functions.time import SECOND_MS
from skywake.sources.dataset import read_landed
from skywake.sources.landing import SNAPSHOT_MARKER, deduplicate_files

# Contact keys in the feed: the source key for each text column, followed by the numeric keys.
TEXT_KEYS = {
    "acft_id": "hex",
    "callsign": "flight",
    "registration": "r",
    "type_code": "t",
    "type_desc": "desc",
    "owner_name": "ownOp",
    "category": "category",
    "squawk": "squawk",
    "emergency": "emergency",
}
NUMBER_KEYS = (
    "lat lon rr_lat rr_lon alt_baro alt_geom gs track geom_rate seen seen_pos".split()
)
# Read as VARIANT to distinguish an explicit null from a missing key and preserve nested objects.
VARIANT_KEYS = ("baro_rate", "lastPosition")

# The value the feed sends instead of an altitude for an aircraft on the ground.
GROUND = "ground"

# Randomly generated per application and never persisted, so no input file can contain it.
_END_SENTINEL = secrets.token_hex(16)

_RAW_CONTACT_DDL = "STRUCT<{}, {}>".format(
    ", ".join(f"`{key}` STRING" for key in (*TEXT_KEYS.values(), *NUMBER_KEYS)),
    ", ".join(f"`{key}` VARIANT" for key in VARIANT_KEYS),
)
# Matches the output of Spark's parser for unquoted numbers that it may have normalized.
_NORMALIZED_NUMBER_PATTERN = r'\A(?:-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?|0|"-?Infinity")\z'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_snapshots(landed: DataFrame, contact_ddl: str = "STRUCT<>") -> DataFrame:
    """Parse each landed file into one row with its `status`, `size_bytes` and `text`.

    The status is ignored (not named like a snapshot, or empty), unreadable (a null payload),
    bad_encoding, bad_content or read. Files that are read also have `snapshot_ms` and `ac`, an
    array of type `contact_ddl`. The default checks the contacts' syntax but extracts no fields.
    """
    is_candidate = F.col("file_name").contains(SNAPSHOT_MARKER) & ~F.length(
        "payload"
    ).eqNullSafe(0)
    files = landed.select(
        "file_name",
        "landed_at",
        *alias_columns(
            size_bytes=F.length("payload").cast("long"),
            wanted=is_candidate,
            text=F.when(
                is_candidate, F.try_validate_utf8(F.col("payload").cast("string"))
            ),
        ),
    )
    # The generator blocks predicate pushdown, so downstream filters cannot re-parse the JSON.
    parsed = files.select(
        "*", F.inline(F.array(_parse_snapshot_json(F.col("text"), contact_ddl)))
    )

    snapshot = F.get("documents", 0)
    is_valid = (
        F.col("damage").isNull()
        & (F.size("documents") == 2)
        & (F.get("documents", 1)["end_of_file"] == _END_SENTINEL)
        & snapshot["now"].isNotNull()
        & F.forall(snapshot["ac"], lambda contact: contact.isNotNull())
    )
    status = (
        F.when(~F.col("wanted"), "ignored")
        .when(F.col("size_bytes").isNull(), "unreadable")
        .when(F.col("text").isNull(), "bad_encoding")
        .when(is_valid, "read")
        .otherwise("bad_content")
    )
    snapshot_columns = alias_columns(
        snapshot_ms=F.when(is_valid, snapshot["now"]),
        ac=F.when(is_valid, snapshot["ac"]),
    )
    return parsed.select(
        "file_name",
        "landed_at",
        status.alias("status"),
        "size_bytes",
        "text",
        *snapshot_columns,
    )


def _parse_snapshot_json(text: Column, contact_ddl: str) -> Column:
    """Parse a file's JSON with a sentinel document appended to detect trailing content.

    Spark stops reading after a file's first JSON value. Finding the sentinel immediately after
    that value proves that the file contains nothing else.
    """
    sentinel_suffix = F.lit(f', {{"end_of_file": "{_END_SENTINEL}"}}]}}')
    wrapped = F.concat(F.lit('{"documents": ['), text, sentinel_suffix)
    document_ddl = f"STRUCT<now DOUBLE, ac ARRAY<{contact_ddl}>, end_of_file STRING>"
    return F.from_json(
        wrapped, f"documents ARRAY<{document_ddl}>, damage STRING", _STRICT_JSON_OPTIONS
    )


def audit_files(landed: DataFrame) -> DataFrame:
    """Return each file's status and size, plus its poll time and contact count if it was read."""
    file_stats = parse_snapshots(landed).withColumn(
        "contacts", F.array_size("ac").cast("long")
    )
    return deduplicate_files(file_stats.select(schemas.FILE_AUDIT.names))


def unnest_snapshots(landed: DataFrame) -> DataFrame:
    """Return one typed row per contact, with its file's audit columns and `landed_at`.

    A file without contacts yields a placeholder row with a null `contact_idx`, so a single pass
    produces both contacts and file counts. `altitude_given` and `speed_given` distinguish
    unparseable values from missing ones.
    """
    files = parse_snapshots(landed, _RAW_CONTACT_DDL)
    exploded = files.withColumn("contacts", F.array_size("ac").cast("long")).select(
        *schemas.FILE_AUDIT.names,
        "landed_at",
        F.posexplode_outer(_contacts_with_verbatim_text()).alias("contact_idx", "raw"),
    )
    with_position = exploded.withColumn("position", _choose_position(F.col("raw")))
    typed_columns = _contact_columns(F.col("raw"), F.col("position"))
    return with_position.withColumns(typed_columns).drop("raw", "position")


def _contacts_with_verbatim_text() -> Column:
    """Return a file's contacts, re-parsed with quotes added if a text field is an unquoted number.

    The parser would otherwise normalize the value, turning the address 123e45 into 1.23E47.
    """

    def has_unquoted_number(contact: Column) -> Column:
        return reduce(
            operator.or_,
            [
                contact[key].rlike(_NORMALIZED_NUMBER_PATTERN)
                for key in TEXT_KEYS.values()
            ],
        )

    unquoted_number_pattern = (
        rf'("(?:{"|".join(TEXT_KEYS.values())})"\s*:\s*)({J.NUMBER_PATTERN})'
    )
    reparsed = _parse_snapshot_json(
        F.regexp_replace("text", unquoted_number_pattern, '$1"$2"'), _RAW_CONTACT_DDL
    )
    verbatim_contacts = F.get(reparsed["documents"], 0)["ac"]
    return F.when(F.exists("ac", has_unquoted_number), verbatim_contacts).otherwise(
        F.col("ac")
    )


def _choose_position(raw: Column) -> Column:
    """Select the first available position (exact, rounded, stale), even if it is invalid."""

    def build_position(source: str, lat: Column, lon: Column) -> Column:
        return F.struct(*alias_columns(source=F.lit(source), lat=lat, lon=lon))

    def build_if_complete(source: str, lat: Column, lon: Column) -> Column:
        return F.when(
            lat.isNotNull() & lon.isNotNull(), build_position(source, lat, lon)
        )

    last_position = raw["lastPosition"]
    last_lat, last_lon = (
        F.try_variant_get(last_position, path, "string") for path in ("$.lat", "$.lon")
    )
    return F.coalesce(
        build_if_complete("exact", raw["lat"], raw["lon"]),
        build_if_complete("rounded", raw["rr_lat"], raw["rr_lon"]),
        F.when(
            last_position.isNotNull() & ~F.is_variant_null(last_position),
            build_position("stale", last_lat, last_lon),
        ),
    )


def _contact_columns(raw: Column, position: Column) -> dict[str, Column]:
    text_columns = {name: raw[key] for name, key in TEXT_KEYS.items()}
    on_ground = raw["alt_baro"].eqNullSafe(GROUND)
    seen = J.parse_double(raw["seen"])
    # If present, the barometric rate overrides the geometric rate, even as an explicit null.
    raw_climb_rate = F.nvl2(
        raw["baro_rate"], raw["baro_rate"].cast("string"), raw["geom_rate"]
    )
    return {
        **text_columns,
        "callsign": F.regexp_replace(text_columns["callsign"], r"(?U)\A\s+|\s+\z", ""),
        "source_file": F.col("file_name"),
        "observed_ms": F.col("snapshot_ms") - SECOND_MS * seen,
        "lat": J.parse_double(position["lat"]),
        "lon": J.parse_double(position["lon"]),
        "position_source": position["source"],
        "alt_baro": F.when(on_ground, 0).otherwise(J.parse_bigint(raw["alt_baro"])),
        "on_ground": on_ground,
        "geom_alt": J.parse_bigint(raw["alt_geom"]),
        "gs": J.parse_double(raw["gs"]),
        "heading": J.parse_double(raw["track"]),
        "climb_rate": J.parse_bigint(raw_climb_rate),
        "seen": seen,
        "seen_pos": J.parse_double(raw["seen_pos"]),
        "altitude_given": raw["alt_baro"].isNotNull(),
        "speed_given": raw["gs"].isNotNull(),
    }


def is_contact() -> Column:
    """Whether a row of `unnest_snapshots` is a contact, not a placeholder for a file with none."""
    return F.col("contact_idx").isNotNull()


def is_first_row_of_file() -> Column:
    """True on exactly one row of `unnest_snapshots` per landed row."""
    return F.coalesce("contact_idx", F.lit(0)) == 0


def snapshot_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed file was read, ignored or unusable, with its contact count."""
    return audit_files(read_landed(spark, data_dir))


def flatten_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every contact in the readable files as a typed row, before validation."""
    unnested = unnest_snapshots(read_landed(spark, data_dir))
    return unnested.filter(is_contact()).select(schemas.CONTACT.names)
