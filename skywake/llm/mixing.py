"""Mix sources to target weights by systematic sampling, using only DataFrame functions.

Within a source, documents occupy consecutive intervals whose length is their expected copy count,
all shifted by one random offset. A document is emitted once per integer in its interval, so it gets
its expected count rounded down or up. Ordering documents by size bounds the difference between a
source's sampled size and its target by the size of its largest document.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skywake.functions import alias_columns
from skywake.llm.columns import tiebreak_columns, unique_column_name
from skywake.operators.running import with_group_position
from skywake.sources.scratch import materialize


def compute_source_sizes(docs: DataFrame) -> DataFrame:
    """Sum document `size` per `source` as `source_size`. Null sources form their own group."""
    return materialize(docs.groupBy("source").agg(F.sum(_size()).alias("source_size")))


def compute_source_targets(
    sources: DataFrame, total_share: float, max_repeats: float
) -> DataFrame:
    """Add a `target` column to a DataFrame of `source`, `source_size` and `weight`.

    A budget of `total_share` times the total size is allocated by weight. Each source is capped at
    `max_repeats` times its own size, and the excess is redistributed by weight among the others, up
    to their caps. Sources with a null or non-positive weight get a target of 0.
    """
    sources = materialize(sources)
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_repeats)
    size_per_weight, n_uncapped = 0.0, None
    while True:
        is_uncapped = weight * size_per_weight <= cap
        totals = sources.agg(
            F.sum(F.col("source_size") * float(total_share)).alias("budget"),
            F.sum(F.when(is_uncapped, 0.0).otherwise(cap)).alias("spent"),
            F.sum(F.when(is_uncapped, weight)).alias("weight"),
            F.count_if(is_uncapped).alias("n_open"),
        ).first()
        if totals.n_open == n_uncapped or not totals.weight:
            return sources.withColumn("target", F.least(weight * size_per_weight, cap))
        size_per_weight = max(
            size_per_weight, (totals.budget - totals.spent) / totals.weight
        )
        n_uncapped = totals.n_open


def with_copy_counts(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add `copies` and the source's `source_size` and `target` to documents with a `size` column.

    `targets` has one row per source, as returned by `compute_source_targets`. Sources with no
    target or no size get no copies. Null sources form their own group, and a null size counts as 0.
    Each row is sampled separately, even with a null or duplicate id. Empty input returns no rows.
    The result depends on the rows and `seed`, not on partitioning.

    Prefix sums are computed over narrow rows, range-partitioned to split large sources over tasks.
    """
    keys = {
        "origin": _source_join_key(),
        "size": _size(),
        "draw": F.xxhash64(F.lit(seed), "doc_id"),
    }
    key_counts = docs.groupBy(*alias_columns(**keys)).count()
    positions = with_group_position(
        key_counts, ["origin"], ["size", "draw"], F.col("count")
    )
    keyed_targets = targets.select(
        _source_join_key().alias("origin"), "source_size", "target"
    )
    sampling_col = unique_column_name(docs, "_place")
    sampling_by_key = positions.join(keyed_targets, "origin", "left").select(
        *keys, F.struct("position", "source_size", "target").alias(sampling_col)
    )
    sampling = F.col(sampling_col)

    key_aliases = {name: unique_column_name(docs, f"_{name}") for name in keys}
    keyed_docs = docs.withColumns(
        {key_aliases[name]: value for name, value in keys.items()}
    )
    # Rows with identical keys get consecutive positions, starting at their group's position.
    tiebreak_window = Window.partitionBy(*key_aliases.values()).orderBy(
        *tiebreak_columns(docs)
    )
    tie_index = F.row_number().over(tiebreak_window) - 1

    expected = F.coalesce(
        F.try_divide(sampling["target"], sampling["source_size"]), F.lit(0.0)
    )
    offset = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "source"), 11) / float(
        1 << 53
    )
    return (
        keyed_docs.join(
            sampling_by_key.withColumnsRenamed(key_aliases), list(key_aliases.values())
        )
        .withColumn(
            sampling_col,
            sampling.withField("position", sampling["position"] + tie_index),
        )
        .withColumns(
            {
                "source_size": sampling["source_size"],
                "target": sampling["target"],
                "copies": _systematic_sample_count(
                    sampling["position"], expected, offset
                ),
            }
        )
        .drop(sampling_col, *key_aliases.values())
    )


def repeat_by_copies(docs: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, adding a zero-based `copy` index."""
    sampled = docs.filter(F.col("copies") > 0)
    return sampled.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def _size() -> Column:
    return F.coalesce(F.col("size").cast("long"), F.lit(0))


def _source_join_key() -> Column:
    """Encode `source` as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _systematic_sample_count(
    position: Column, expected: Column, offset: Column
) -> Column:
    """Return the number of copies for the document at `position`.

    All documents in a source have the same expected count, so the prefix sum is
    `position * expected`. The integer part is split off first so that rounding error cannot add a
    copy to a source that is already at its cap.
    """
    base_copies = F.floor(expected)
    start, end = (
        (position + step) * (expected - base_copies) + offset for step in (0, 1)
    )
    return base_copies + F.least(F.floor(end) - F.floor(start), F.lit(1))
