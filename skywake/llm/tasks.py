"""Run numpy kernels in Spark tasks, on blocks of bounded size."""

import sys
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from skywake.functions import ColumnOrName
from skywake.llm.arrays import iter_block_slices, byte_lengths

BLOCK_BYTES = 2 << 20

Kernel = Callable[[pa.Array], pa.Array]
Function = TypeVar("Function", bound=Callable)


def pickle_by_value(function: Function) -> Function:
    """Serialize this package's code with `function`, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return function


def text_bytes(text: ColumnOrName = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def release_memory() -> None:
    """Release unused Arrow memory to the OS, so a reused worker does not stay at peak usage."""
    pa.default_memory_pool().release_unused()


def apply_kernel(
    kernel: Kernel,
    values: Column,
    return_type: DataType | str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `kernel` as an Arrow UDF to non-null binary `values`, one block at a time."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        for batch in batches:
            batch = batch.cast(pa.large_binary())
            for block in iter_block_slices(byte_lengths(batch), block_bytes):
                yield kernel(batch[block])
        release_memory()

    # Kernels are deterministic; the flag only stops Spark from re-evaluating the UDF for a filter.
    return F.arrow_udf(
        pickle_by_value(process_batches), return_type
    ).asNondeterministic()(values)
