"""Mergeable aggregates that support partial aggregation.

A measure's `fold` gives the same result over raw values as over its own partial aggregates, so a
long sequence can be aggregated in chunks across many tasks.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywake.functions import ColumnOrName, as_column, alias_columns


class Measure(NamedTuple):
    """A per-row expression (`value`), its aggregate function (`fold`) and a finalizer (`finish`)."""

    value: Column
    fold: Callable[[ColumnOrName], Column]
    finish: Callable[[Column], Column] = lambda aggregated: aggregated


Measures = Mapping[str, Measure]


def total(value: ColumnOrName) -> Measure:
    """Sum the non-null values. The result is null if there are none."""
    return Measure(as_column(value), F.sum)


def count(condition: Column | None = None) -> Measure:
    """Count all rows, or only those matching `condition`."""
    return total(F.lit(1) if condition is None else F.when(condition, 1).otherwise(0))


def least(value: ColumnOrName) -> Measure:
    """Take the minimum non-null value."""
    return Measure(as_column(value), F.min)


def greatest(value: ColumnOrName) -> Measure:
    """Take the maximum non-null value."""
    return Measure(as_column(value), F.max)


def earliest(
    value: ColumnOrName, skip_nulls: bool = False, time_col: str = "observed_at"
) -> Measure:
    """Take the earliest value by `time_col`, optionally skipping nulls."""
    return _time_ordered_measure(F.min, as_column(value), skip_nulls, time_col)


def latest(
    value: ColumnOrName, skip_nulls: bool = False, time_col: str = "observed_at"
) -> Measure:
    """Take the latest value by `time_col`, optionally skipping nulls."""
    return _time_ordered_measure(F.max, as_column(value), skip_nulls, time_col)


def _time_ordered_measure(
    agg_func: Callable, value: Column, skip_nulls: bool, time_col: str
) -> Measure:
    timestamped_value = F.struct(*alias_columns(time=time_col, value=value))
    if skip_nulls:
        timestamped_value = F.when(value.isNotNull(), timestamped_value)
    return Measure(timestamped_value, agg_func, lambda aggregated: aggregated["value"])


def values(measures: Measures) -> list[Column]:
    """Return each measure's per-row expression, aliased to the measure's name."""
    return [measure.value.alias(name) for name, measure in measures.items()]


def aggregate_columns(measures: Measures) -> list[Column]:
    """Return aggregate expressions over the output of `values` or an earlier `aggregate_columns`."""
    return [measure.fold(name).alias(name) for name, measure in measures.items()]


def result_columns(measures: Measures) -> list[Column]:
    """Return the finalized value of each aggregated measure."""
    return [
        measure.finish(F.col(name)).alias(name) for name, measure in measures.items()
    ]


def aggregate_measures(
    df: DataFrame, group_cols: Sequence[ColumnOrName], measures: Measures
) -> DataFrame:
    """Compute the measures for each group in a single `groupBy` aggregation."""
    agg_exprs = [m.finish(m.fold(m.value)).alias(name) for name, m in measures.items()]
    return df.groupBy(*group_cols).agg(*agg_exprs)
