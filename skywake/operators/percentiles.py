"""Exact percentiles of groups too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywake.operators.running import with_group_position


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Return each group's non-null count (`group_size`) and linearly interpolated percentiles.

    Spark's built-in `percentile` collects a group's distinct values into one buffer. This function
    ranks them across the cluster and selects only the two on either side of each target position.
    """
    value_counts = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    ranked = with_group_position(value_counts, group_cols, [value_col], F.col("count"))

    def get_value_at(index: Column) -> Column:
        contains_index = (F.col("position") <= index) & (
            index < F.col("position") + F.col("count")
        )
        return F.max(F.when(contains_index, F.col(value_col)))

    def interpolate_percentile(fraction: float) -> Column:
        index = fraction * (F.col("group_size") - 1)
        lower = get_value_at(F.floor(index))
        upper = get_value_at(F.ceil(index))
        return lower + (index - F.floor(index)) * (upper - lower)

    percentile_exprs = [
        interpolate_percentile(fraction).alias(name)
        for name, fraction in fractions.items()
    ]
    return ranked.groupBy(*group_cols, "group_size").agg(*percentile_exprs)
