"""Scratch space on shared storage, for truncating lineage in a way that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skywake.sources.folder import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skywake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return (
        Folder(spark, get_scratch_root(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    ).path


class _ScratchFolder(Folder):
    """A uniquely named scratch folder. This library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_scratch_path(spark, "intermediate"))

    def hold(
        self,
        rows: DataFrame,
        compression: str | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        rows.write.parquet(self.path, partitionBy=partition_by, compression=compression)
        return self.spark.read.schema(rows.schema).parquet(self.path)

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        fs, path = self._resolve()
        fs.deleteOnExit(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to a scratch table, deleted on application exit, and read them back.

    Unlike a cache, the table survives executor loss and gives the optimizer accurate size statistics.
    """
    folder = _ScratchFolder(rows.sparkSession)
    materialized_df = folder.hold(rows)
    folder.remove_at_exit()
    return materialized_df


@contextmanager
def staged(
    rows: DataFrame, compression: str | None = None, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table when the block exits, for long-running streams."""
    folder = _ScratchFolder(rows.sparkSession)
    try:
        yield folder.hold(rows, compression, partition_by)
    finally:
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist rows until the block exits. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action in the block.

    Otherwise the files remain until garbage collection, and disk usage accumulates across steps.
    """
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)
