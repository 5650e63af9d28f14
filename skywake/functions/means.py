"""Means computed from partial aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def partial_mean_aggregates(name: str) -> dict[str, Column]:
    """Return the partial aggregates `<name>_sum` and `<name>_count` for a column."""
    return {
        f"{name}_sum": F.sum(F.col(name).cast("double")),
        f"{name}_count": F.count(name),
    }


def merged_mean(name: str) -> Column:
    """Merge `partial_mean_aggregates` results into a mean, or null if there are no values."""
    return F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count"))
