"""Column expressions and join helpers shared across operators. All of them run in the JVM."""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from skywake.functions import ColumnOrName

# Words are delimited by ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

_MAX_ID = 2**63 - 1


def word_count(text: ColumnOrName = "text", pattern: str = WORD) -> Column:
    """Count the matches of `pattern` in `text`, returning 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(pattern)).cast("long")


def json_literal(value: object, schema: str) -> Column:
    """Build a nested literal from JSON, avoiding the per-element JVM calls of `F.lit`."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it in an array lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def count_below(sorted_array: Column, limit: Column) -> Column:
    """Count the elements of an ascending array that are less than `limit`, using binary search."""
    size = F.size(sorted_array)

    def advance(count: Column, bit: Column) -> Column:
        next_count = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            F.get(sorted_array, next_count - 1) < limit, next_count
        ).otherwise(count)

    return F.aggregate(
        F.sequence(F.length(F.bin(size)) - 1, F.lit(0)), F.lit(0), advance
    )


def document_key() -> dict[str, Column]:
    """Return a non-null composite key that identifies and orders documents.

    `doc` is the document id, with nulls sorted last. `variant` is a text hash that distinguishes
    texts sharing an id and distributes them across partitions.
    """
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    return {"doc": doc, "variant": F.hash("text")}


def tiebreak_columns(df: DataFrame) -> list[Column]:
    """Return the numeric and string columns, for use as deterministic sort tiebreakers."""
    sortable_fields = (
        field
        for field in df.schema
        if isinstance(field.dataType, NumericType | StringType)
    )
    return [
        F.col("`" + field.name.replace("`", "``") + "`") for field in sortable_fields
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    name = unique_column_name(df, "_fields")
    df = df.withColumn(name, struct)
    fields = df.schema[name].dataType.names
    return df.withColumns({field: F.col(name)[field] for field in fields}).drop(name)


def left_join_by_key(
    df: DataFrame, join_key: Mapping[str, Column], lookup_df: DataFrame
) -> DataFrame:
    """Left-join `lookup_df`, which must have one row per key, on a key computed from `df`.

    Adds the non-key columns of `lookup_df`. The key columns get temporary names, so they cannot
    collide with columns of `df`.
    """
    key_aliases = {name: unique_column_name(df, f"_{name}") for name in join_key}
    keyed_df = df.withColumns(
        {key_aliases[name]: value for name, value in join_key.items()}
    )
    keyed_df = keyed_df.drop(
        *(name for name in lookup_df.columns if name not in join_key)
    )
    joined_df = keyed_df.join(
        lookup_df.withColumnsRenamed(key_aliases), list(key_aliases.values()), "left"
    )
    return joined_df.drop(*key_aliases.values())
