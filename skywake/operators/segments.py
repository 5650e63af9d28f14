"""Split time series into segments of any length and aggregate each segment.

Rows are first pre-aggregated in parallel within short time buckets. Only these partial aggregates,
a few per hour and series, are then sorted and merged.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skywake.functions.time import millis_between, period_index
from skywake.operators import measures as M
from skywake.operators.timeline import SLICE_COLUMN, TRACK_TIMELINE, Timeline

SLOT_COLUMN = "slot"


def _add_extent_measures(measures: M.Measures, timeline: Timeline) -> M.Measures:
    return {
        "started_at": M.least(timeline.time),
        "ended_at": M.greatest(timeline.time),
        "observations": M.count(),
        **measures,
    }


def _gap_before_ms(window: WindowSpec) -> Column:
    return millis_between(F.lag("ended_at").over(window), "started_at")


def aggregate_session_slots(
    df: DataFrame,
    max_gap_ms: int,
    measures: M.Measures,
    timeline: Timeline = TRACK_TIMELINE,
) -> DataFrame:
    """Pre-aggregate each series into slots of `max_gap_ms`, too short to contain two sessions."""
    measures = _add_extent_measures(measures, timeline)
    slot = period_index(timeline.time, max_gap_ms).alias(SLOT_COLUMN)
    return (
        timeline.sliced(df)
        .select(*timeline.keys, SLICE_COLUMN, slot, *M.values(measures))
        .groupBy(*timeline.keys, SLICE_COLUMN, SLOT_COLUMN)
        .agg(*M.aggregate_columns(measures))
        .drop(SLICE_COLUMN)
    )


def _session_start(max_gap_ms: int, timeline: Timeline) -> Column:
    series_window = Window.partitionBy(*timeline.keys).orderBy(SLOT_COLUMN)
    new_session_start = F.when(
        _gap_before_ms(series_window) <= max_gap_ms, None
    ).otherwise(F.col("started_at"))
    return F.max(new_session_start).over(series_window)


def merge_slots_into_sessions(
    slots: DataFrame,
    max_gap_ms: int,
    measures: M.Measures,
    timeline: Timeline = TRACK_TIMELINE,
) -> DataFrame:
    """Merge the output of `aggregate_session_slots` into sessions."""
    measures = _add_extent_measures(measures, timeline)
    return (
        slots.withColumn("_session", _session_start(max_gap_ms, timeline))
        .groupBy(*timeline.keys, "_session")
        .agg(*M.aggregate_columns(measures))
        .select(*timeline.keys, *M.result_columns(measures))
    )


def sessionize(
    df: DataFrame,
    max_gap_ms: int,
    measures: M.Measures,
    timeline: Timeline = TRACK_TIMELINE,
) -> DataFrame:
    """Return one row per session, splitting each series at gaps longer than `max_gap_ms`.

    The output columns are the keys, `started_at`, `ended_at`, `observations` and the measures.
    """
    slots = aggregate_session_slots(df, max_gap_ms, measures, timeline)
    return merge_slots_into_sessions(slots, max_gap_ms, measures, timeline)


def with_session_start(
    df: DataFrame, max_gap_ms: int, timeline: Timeline = TRACK_TIMELINE
) -> DataFrame:
    """Add `started_at`, the start time of each row's session."""
    session_starts = (
        aggregate_session_slots(df, max_gap_ms, {}, timeline)
        .withColumn("started_at", _session_start(max_gap_ms, timeline))
        .select(*timeline.keys, SLOT_COLUMN, "started_at")
    )
    with_slot = df.withColumn(SLOT_COLUMN, period_index(timeline.time, max_gap_ms))
    return with_slot.join(session_starts, [*timeline.keys, SLOT_COLUMN]).drop(
        SLOT_COLUMN
    )


def runs(
    df: DataFrame,
    label_col: str,
    measures: M.Measures,
    max_gap_ms: int | None = None,
    timeline: Timeline = TRACK_TIMELINE,
) -> DataFrame:
    """Return one row per run of consecutive rows with the same non-null label (gaps and islands).

    A gap longer than `max_gap_ms`, if given, also ends a run. The output columns are the keys,
    `label_col`, `started_at`, `ended_at`, `observations` and the measures. The label may change on
    every row, so only the first and last run of each slice go through the series-wide merge.
    """
    measures = _add_extent_measures(measures, timeline)

    def continues_run(window: WindowSpec) -> Column:
        same_label = F.lag(label_col).over(window) == F.col(label_col)
        return (
            same_label
            if max_gap_ms is None
            else same_label & (_gap_before_ms(window) <= max_gap_ms)
        )

    def continues_run_across_slices(window: WindowSpec) -> Column:
        return continues_run(window) & (
            F.lag(SLICE_COLUMN).over(window) != F.col(SLICE_COLUMN)
        )

    slice_keys = (*timeline.keys, SLICE_COLUMN)
    row_values = timeline.sliced(df).select(*slice_keys, label_col, *M.values(measures))
    partial_runs = _merge_adjacent(
        row_values, slice_keys, label_col, continues_run, measures
    )

    slice_window = Window.partitionBy(*slice_keys).orderBy("started_at")
    is_interior = (
        F.lag(label_col).over(slice_window).isNotNull()
        & F.lead(label_col).over(slice_window).isNotNull()
    )
    # Interior runs are complete and stay partitioned by slice. Boundary runs merge under a null key.
    partial_runs = partial_runs.withColumn(
        "_home", F.when(is_interior, F.col(SLICE_COLUMN))
    )
    merge_keys = (*timeline.keys, "_home")
    merged_runs = _merge_adjacent(
        partial_runs, merge_keys, label_col, continues_run_across_slices, measures
    )
    return merged_runs.select(*timeline.keys, label_col, *M.result_columns(measures))


def _merge_adjacent(
    partial_runs: DataFrame,
    partition_cols: Sequence[str],
    label_col: str,
    continues_run: Callable[[WindowSpec], Column],
    measures: M.Measures,
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy("started_at")
    run_number = F.sum(F.when(continues_run(window), 0).otherwise(1)).over(window)
    numbered = partial_runs.withColumn("_run", run_number)
    return (
        numbered.groupBy(*partition_cols, "_run", label_col)
        .agg(*M.aggregate_columns(measures))
        .drop("_run")
    )
