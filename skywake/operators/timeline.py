"""Window functions along a time series that never put a whole series on one task.

One transponder address can carry a third of all traffic, so a window partitioned by aircraft alone
would not scale. These operators cut every series into one-hour slices and work on the slices in
parallel. Times are unique whole milliseconds within a series, so no slice exceeds 3.6 million
rows. Results are exactly those of a window over the whole series.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skywake.functions.time import HOUR_MS, millis_between, period_index

SLICE_COLUMN = "time_slice"
SLICE_MS = HOUR_MS

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]


@dataclass(frozen=True)
class Timeline:
    """The columns that name a series, and the non-null timestamp that orders it without ties."""

    keys: tuple[str, ...]
    time: str

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add the slice number. One left by an earlier operator is kept, and so is its shuffle."""
        if SLICE_COLUMN in rows.columns:
            return rows
        return rows.withColumn(SLICE_COLUMN, period_index(self.time, SLICE_MS))

    def partitioned(self, rows: DataFrame) -> DataFrame:
        """Like `sliced`, but shuffle now, so that later steps and branches share the shuffle."""
        return (
            rows
            if SLICE_COLUMN in rows.columns
            else self.sliced(rows).repartition(*self.keys, SLICE_COLUMN)
        )

    def within_slice(self) -> WindowSpec:
        """The rows of one slice of one series, in time order."""
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(self.time)


TRACK_TIMELINE = Timeline(("acft_id",), "observed_at")


def with_neighbours(
    rows: DataFrame,
    columns: WindowColumns,
    behind: int = 0,
    ahead: int = 0,
    timeline: Timeline = TRACK_TIMELINE,
) -> DataFrame:
    """Add window columns that look a few rows back or ahead, however far away those are in time.

    `columns` builds new columns from a window, using at most `behind` earlier and `ahead` later
    rows. Most rows find these in their own slice. The few at either end of each slice go through a
    second window, over the whole series, which sees only a handful of rows per hour.
    """
    local = timeline.within_slice()

    def has_rows(before: int, after: int) -> Column:
        offsets = [offset for offset in (before, -after) if offset]
        found = [
            F.lag(timeline.time, offset).over(local).isNotNull() for offset in offsets
        ]
        return reduce(operator.and_, found)

    reach = behind + ahead
    marked = timeline.partitioned(rows).withColumns(
        {
            **columns(local),
            "_settled": has_rows(behind, ahead),
            "_edge": ~has_rows(reach, reach),
        }
    )
    across = dict(columns(Window.partitionBy(*timeline.keys).orderBy(timeline.time)))
    mended = marked.filter("_edge").withColumns(across).filter("NOT _settled")
    return marked.filter("_settled").unionByName(mended).select(*rows.columns, *across)


def find_required_slices(
    rows: DataFrame,
    wanted: Column,
    behind: int,
    ahead: int,
    timeline: Timeline = TRACK_TIMELINE,
) -> DataFrame:
    """The slices that `with_neighbours` needs for the `wanted` rows, as series keys and number."""
    in_slice = (*timeline.keys, SLICE_COLUMN)
    served = (
        Window.partitionBy(*timeline.keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(-ahead, behind)
    )
    slices = (
        timeline.sliced(rows).groupBy(*in_slice).agg(F.bool_or(wanted).alias("_wanted"))
    )
    needed = slices.withColumn("_needed", F.bool_or("_wanted").over(served)).filter(
        "_needed"
    )
    return needed.select(*in_slice)


def previous_values(names: Sequence[str], window: WindowSpec) -> dict[str, Column]:
    """`previous_<name>` for each name: its value one row earlier."""
    return {f"previous_{name}": F.lag(name).over(window) for name in names}


def next_values(names: Sequence[str], window: WindowSpec) -> dict[str, Column]:
    """`next_<name>` for each name: its value one row later."""
    return {f"next_{name}": F.lead(name).over(window) for name in names}


def with_previous(
    rows: DataFrame, names: Sequence[str], timeline: Timeline = TRACK_TIMELINE
) -> DataFrame:
    """Add `previous_<name>` from the series' previous row, however old it is."""
    return with_neighbours(
        rows, lambda w: previous_values(names, w), behind=1, timeline=timeline
    )


def with_lookback(
    rows: DataFrame,
    lookback_ms: int,
    *steps: WindowColumns,
    timeline: Timeline = TRACK_TIMELINE,
) -> DataFrame:
    """Add window columns that need only the last `lookback_ms` of the series.

    Rows near the end of a slice are also copied into the next, so one shuffle is enough. Each of
    the `steps` may use the columns of the one before, if together they stay within the lookback.
    """
    own = period_index(timeline.time, SLICE_MS)
    reached = F.floor((F.unix_millis(timeline.time) + lookback_ms) / SLICE_MS)
    copies = rows.withColumn(SLICE_COLUMN, F.explode(F.sequence(own, reached)))
    for step in steps:
        copies = copies.withColumns(dict(step(timeline.within_slice())))
    return copies.filter(F.col(SLICE_COLUMN) == own)


def previous_values_within_gap(
    names: Sequence[str], max_gap_ms: int, timeline: Timeline = TRACK_TIMELINE
) -> WindowColumns:
    """A `with_lookback` step: `previous_<name>`, null if that row is over `max_gap_ms` older."""

    def step(window: WindowSpec) -> dict[str, Column]:
        recent = (
            millis_between(F.lag(timeline.time).over(window), timeline.time)
            <= max_gap_ms
        )
        previous = previous_values(names, window)
        return {name: F.when(recent, value) for name, value in previous.items()}

    return step


def with_previous_within_gap(
    rows: DataFrame,
    names: Sequence[str],
    max_gap_ms: int,
    timeline: Timeline = TRACK_TIMELINE,
) -> DataFrame:
    """Add `previous_<name>` from the previous row, if that is at most `max_gap_ms` older."""
    step = previous_values_within_gap(names, max_gap_ms, timeline)
    return with_lookback(rows, max_gap_ms, step, timeline=timeline)
