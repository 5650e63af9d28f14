"""Parse loosely typed JSON values. These expressions never raise, even on malformed input."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The JSON number grammar. Spark's cast is more lenient: it also accepts "12d", " 1" and "NaN".
NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def json_type(variant: Column) -> Column:
    """Return a variant's JSON type: string, number, boolean, array, object or null."""
    type_prefix = F.substring(F.schema_of_variant(variant), 1, 2)
    type_names = {
        "ST": "string",
        "BO": "boolean",
        "AR": "array",
        "OB": "object",
        "VO": "null",
    }
    lookup = F.map_from_arrays(
        F.lit(list(type_names)), F.lit(list(type_names.values()))
    )
    return F.coalesce(F.try_element_at(lookup, type_prefix), F.lit("number"))


def parse_double(text: Column) -> Column:
    """Parse a finite JSON number as a double, returning null for any other input."""
    parsed = text.try_cast("double")
    return F.when(
        text.rlike(rf"\A{NUMBER_PATTERN}\z") & (F.abs(parsed) < math.inf), parsed
    )


def parse_bigint(text: Column) -> Column:
    """Parse an integral JSON number as a bigint: 1200.0 is accepted, 0.5 returns null."""
    parsed = parse_double(text)
    # Try the direct cast first to avoid losing precision through a double.
    long_value = F.coalesce(text.try_cast("long"), parsed.try_cast("long"))
    return F.when(parsed == F.rint(parsed), long_value)
