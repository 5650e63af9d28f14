"""Running aggregates and ranks over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skywake.functions import ColumnOrName
from skywake.operators import measures as M
from skywake.sources.scratch import materialize


def with_preceding_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    chunk_col: str,
    order_by: Sequence[ColumnOrName],
    measures: M.Measures,
) -> DataFrame:
    """Add each measure aggregated over all preceding rows in the group (null for the first row).

    `chunk_col` must be non-decreasing along `order_by` and split each group into chunks that fit
    in one task. Chunk totals are accumulated first. Each chunk then gets a seed row holding the
    aggregate of all preceding chunks, so it can be processed independently.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    group_window = (
        Window.partitionBy(*group_cols).orderBy(chunk_col).rowsBetween(*preceding_frame)
    )
    chunk_window = (
        Window.partitionBy(*group_cols, chunk_col)
        .orderBy("_real", *order_by)
        .rowsBetween(*preceding_frame)
    )

    data_rows = df.select("*", *M.values(measures), F.lit(True).alias("_real"))
    seed_rows = (
        data_rows.groupBy(*group_cols, chunk_col)
        .agg(*M.aggregate_columns(measures))
        .withColumns(
            {name: m.fold(name).over(group_window) for name, m in measures.items()}
        )
        .withColumn("_real", F.lit(False))
    )
    return (
        data_rows.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: m.finish(m.fold(name).over(chunk_window))
                for name, m in measures.items()
            }
        )
        .filter("_real")
        .drop("_real")
    )


def with_group_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    weight: Column | None = None,
) -> DataFrame:
    """Add `position`, the number of preceding rows in the group, and `group_size`.

    Each row counts `weight` times (default 1), and `order_by` must have no ties. Range partitioning
    produces balanced chunks for any distribution. Its boundaries come from sampling, so the chunks
    are materialized before they are counted. The offsets table has one row per group and chunk.
    """
    chunk_keys = [*group_cols, "_range"]
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_weight": F.lit(1) if weight is None else weight,
            }
        )
    )

    def sum_preceding_weights(window: WindowSpec) -> Column:
        running_total = F.sum("_weight").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return running_total - F.col("_weight")

    group_window = Window.partitionBy(*group_cols)
    offsets = (
        partitioned.groupBy(*chunk_keys)
        .agg(F.sum("_weight").alias("_weight"))
        .withColumn("_offset", sum_preceding_weights(group_window.orderBy("_range")))
        .withColumn("group_size", F.sum("_weight").over(group_window))
        .drop("_weight")
    )
    position = F.col("_offset") + sum_preceding_weights(
        Window.partitionBy(*chunk_keys).orderBy(*order_by)
    )
    ranked = partitioned.join(offsets, chunk_keys).withColumn("position", position)
    return ranked.select(*df.columns, "position", "group_size")
