"""Apply pandas functions to Arrow batches, for logic that Column expressions cannot handle."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

FrameFunction = Callable[[pd.DataFrame], pd.DataFrame]


def map_batches(
    df: DataFrame, func: FrameFunction, schema: StructType, whole: Sequence[str] = ()
) -> DataFrame:
    """Apply `func` to each batch, keeping consecutive rows with the same `whole` key together.

    Unlike `applyInPandas`, one call processes many small groups. The caller must partition and
    sort the rows and ensure that group sizes are bounded. `func` is pickled by value, so executors
    do not need this package installed as long as `func` uses none of its other modules.
    """
    for module in (__name__, func.__module__):
        cloudpickle.register_pickle_by_value(sys.modules[module])

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(
            func, align_batches_to_keys(batches, list(whole)) if whole else batches
        )

    return df.mapInPandas(process_partition, schema)


def align_batches_to_keys(
    batches: Iterable[pd.DataFrame], keys: list[str]
) -> Iterator[pd.DataFrame]:
    """Rebatch sorted input so that no group spans two batches. `keys` must be non-null."""
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        last_key = batch[keys].iloc[-1]
        in_last_group = (batch[keys] == last_key).all(axis=1)
        if not (buffer and buffer[-1][keys].iloc[-1].equals(last_key)):
            completed = [
                chunk for chunk in (*buffer, batch[~in_last_group]) if len(chunk)
            ]
            if completed:
                yield pd.concat(completed, ignore_index=True)
            buffer = []
        buffer.append(batch[in_last_group])
    if buffer:
        yield pd.concat(buffer, ignore_index=True)
