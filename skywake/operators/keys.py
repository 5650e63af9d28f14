"""Deduplicate by key, keeping one complete row per key.

Both the window and aggregate variants reduce each input partition before the shuffle, so a hot key
sends only one row per partition to its reducer.

Both also sort by key. Key columns are passed from coarse to fine, e.g. (aircraft, time), and used
in reverse, because Spark sorts about twice as fast when the leading column has few ties.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skywake.functions import ColumnOrName, alias_columns

# Approximate row count at which a key is hot. Sampling 1 in `_SAMPLE_ONE_IN` rows detects it.
_HOT_KEY_ROWS = 20_000
_SAMPLE_ONE_IN = 1000


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key by `order`. Columns unused downstream are still pruned."""
    row_number = F.row_number().over(Window.partitionBy(*reversed(key)).orderBy(*order))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def without_crowds(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate only the hot keys with `first_per_key`, leaving other rows unshuffled.

    This prevents skew in a later shuffle, after which the remaining duplicates can be removed.
    Hot keys are detected eagerly from a sample, which affects only where a key is deduplicated,
    never which row is kept.
    """
    key_hash = F.xxhash64(*key)
    sample = rows.select(key_hash.alias("digest")).sample(1 / _SAMPLE_ONE_IN, seed=0)
    hot_keys = (
        sample.groupBy("digest")
        .count()
        .filter(F.col("count") * _SAMPLE_ONE_IN >= _HOT_KEY_ROWS)
    )
    hot_key_hashes = [row.digest for row in hot_keys.collect()]
    if not hot_key_hashes:
        return rows
    is_hot_key = key_hash.isin(hot_key_hashes)
    return rows.filter(~is_hot_key).unionByName(
        first_per_key(rows.filter(is_hot_key), key, order)
    )


def first_per_key_with_aggregates(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key by ascending `order`, plus aggregates over all of its rows."""
    values = F.struct(*[name for name in rows.columns if name not in key])
    first_row = F.min_by(values, F.struct(*order))
    aggregated = rows.groupBy(*reversed(key)).agg(
        *alias_columns(_first=first_row, **aggregates)
    )
    return aggregated.select(*key, "_first.*", *aggregates)
