"""Write and read token ids as compact binary files for training.

Ids are replaced by their corpus-wide frequency rank, most frequent first, so that most take one
byte in the `varbyte` encoding. A dataset is a folder of shards and a Parquet `manifest` with each
shard's `file`, `start`, `n_tokens` and `n_documents`. Each shard is self-contained and has this
little-endian layout:

    "SKYTOK01", rank count, document count                     8 bytes, 2 x int64
    the token id for each rank                                 uint32 each
    per document: id, token count, data size, has-id flag      3 x int64, 1 byte
    the control bytes of all documents, then their data bytes

Tasks write shards through pyarrow filesystems, under names unique to each task attempt. Spark
commits the manifest last, so orphaned shards, such as those from a lost executor, are never read.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywake.llm import varbyte
from skywake.llm.arrays import (
    binary_array,
    iter_block_slices,
    byte_lengths,
    unpack_binary_array,
    lengths_to_offsets,
)
from skywake.llm.columns import with_struct_fields
from skywake.llm.tasks import BLOCK_BYTES, apply_kernel, pickle_by_value, text_bytes
from skywake.llm.tokenizing import TextTokenizer
from skywake.llm.words import TOKEN_ID_DTYPE
from skywake.operators.running import with_group_position
from skywake.sources.folder import Folder
from skywake.sources.scratch import staged

SHARD_BYTES = 32 << 20

_MAGIC = b"SKYTOK01"
_HEADER_DTYPE = np.dtype([("magic", "S8"), ("n_ranks", "<i8"), ("n_documents", "<i8")])
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("n_tokens", "<i8"), ("n_bytes", "<i8"), ("has_id", "?")]
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    special_tokens_as_text: bool = False,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each text in full, append `end_id`, and write a new dataset sorted by `doc_id`.

    `tokenizer_file` is a `tokenizers` JSON file. The tokenizer adds no special tokens, but encodes
    those that appear in a text as their ids unless `special_tokens_as_text` is set.

    A null or empty text yields only `end_id`. Every row is written: null ids sort last, and rows
    with duplicate ids are ordered deterministically by content. Other columns are ignored, and
    empty input gives a dataset with no shards. Raises FileExistsError if `path` already holds a
    committed dataset.
    """
    folder = Folder(docs.sparkSession, path)
    if (folder / "manifest").exists():
        raise FileExistsError(path)
    folder.create()
    tokenize = TextTokenizer(tokenizer_file, end_id, special_tokens_as_text)
    ids = apply_kernel(
        tokenize, text_bytes(F.make_valid_utf8("text")), "binary", 4 * BLOCK_BYTES
    )

    # Stage the token ids: they are expensive to compute and are read twice, to count and to encode.
    with staged(
        docs.select(F.col("doc_id").cast("long"), ids.alias("ids")), "zstd"
    ) as tokenized:
        ranked_ids = _ids_by_frequency(tokenized, tokenize.id_type)
        compress = partial(
            _compress_token_ids, id_type=tokenize.id_type, ranked_ids=ranked_ids
        )
        compressed = apply_kernel(
            compress, F.col("ids"), "n_tokens long, control binary, data binary"
        )
        sort_cols = [F.asc_nulls_last("doc_id"), F.xxhash64("data")]
        write_partition = partial(
            _write_shards, uri=folder.uri(), ranked_ids=ranked_ids, limit=shard_bytes
        )
        shards = (
            with_struct_fields(tokenized, compressed)
            .drop("ids")
            .orderBy(*sort_cols)
            .mapInArrow(
                pickle_by_value(write_partition),
                "file string, n_tokens long, n_documents long",
            )
        )
        with staged(shards) as written_shards, (
            folder / "manifest"
        ).draft() as manifest_path:
            with_offsets = with_group_position(
                written_shards, [], ["file"], F.col("n_tokens")
            )
            start = F.col("position").alias("start")
            with_offsets.select(*written_shards.columns, start).write.parquet(
                manifest_path
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset as one row per document: `doc_id`, `start`, `n_tokens` and `packed_ids`.

    `start` is the document's token offset in the dataset. `packed_ids` holds its token ids as
    little-endian unsigned 32-bit integers, ready for `np.frombuffer`.
    """
    folder = Folder(spark, path)
    uri = folder.uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from read_shard(f"{uri}/{shard['file']}", shard["start"])

    manifest = spark.read.parquet((folder / "manifest").path)
    schema = "doc_id long, start long, n_tokens long, packed_ids binary"
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        pickle_by_value(read_partition), schema
    )


def read_shard(uri: str, start: int = 0) -> Iterator[pa.RecordBatch]:
    """Read a shard's documents without Spark. Raises ValueError on an invalid or truncated file."""
    filesystem, path = FileSystem.from_uri(uri)
    with filesystem.open_input_stream(path) as stream:

        def read_array(dtype: np.dtype, count: int) -> np.ndarray:
            return np.frombuffer(
                stream.read(np.dtype(dtype).itemsize * int(count)), dtype, count
            )

        header = read_array(_HEADER_DTYPE, 1)[0]
        if header["magic"] != _MAGIC:
            raise ValueError(f"{uri} is not a token shard")
        ranked_ids = read_array(TOKEN_ID_DTYPE, header["n_ranks"])
        documents = read_array(_DOCUMENT_DTYPE, header["n_documents"])
        control_offsets = lengths_to_offsets(
            varbyte.control_lengths(documents["n_tokens"])
        )
        control = read_array(np.uint8, control_offsets[-1])
        token_offsets = start + lengths_to_offsets(documents["n_tokens"])

        for block in iter_block_slices(documents["n_bytes"], BLOCK_BYTES // 4):
            block_docs = documents[block]
            counts = block_docs["n_tokens"].copy()
            block_control = control[
                control_offsets[block.start] : control_offsets[block.stop]
            ]
            ranks = varbyte.decode(
                block_control, read_array(np.uint8, block_docs["n_bytes"].sum()), counts
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        block_docs["doc_id"].copy(), mask=~block_docs["has_id"]
                    ),
                    "start": token_offsets[block],
                    "n_tokens": counts,
                    "packed_ids": binary_array(
                        lengths_to_offsets(counts), ranked_ids.take(ranks)
                    ),
                }
            )


def _ids_by_frequency(tokenized: DataFrame, id_type: np.dtype) -> np.ndarray:
    """Collect the distinct ids by descending frequency, then by id; bounded by vocabulary size."""

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value_counts = pc.value_counts(
                pa.array(unpack_binary_array(batch["ids"])[1].view(id_type))
            )
            ids, counts = value_counts.flatten()
            yield pa.record_batch({"id": ids.cast(pa.int64()), "n": counts})

    counts = tokenized.select("ids").mapInArrow(
        pickle_by_value(count_ids), "id long, n long"
    )
    totals = counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    ranked = totals.sort_by([("n", "descending"), ("id", "ascending")])
    return ranked["id"].to_numpy().astype(TOKEN_ID_DTYPE)


def _compress_token_ids(
    packed: pa.Array, id_type: np.dtype, ranked_ids: np.ndarray
) -> pa.Array:
    rank_by_id = np.zeros(ranked_ids.max() + 1, TOKEN_ID_DTYPE)
    rank_by_id[ranked_ids] = np.arange(len(ranked_ids))
    offsets, data = unpack_binary_array(packed)
    counts = np.diff(offsets) // id_type.itemsize
    control, data = varbyte.encode(rank_by_id.take(data.view(id_type)), counts)
    return pa.StructArray.from_arrays(
        [counts, control, data], ["n_tokens", "control", "data"]
    )


def _write_shards(
    batches: Iterator[pa.RecordBatch], uri: str, ranked_ids: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Write a sorted partition as shards whose file names sort in document order."""
    partition_id = TaskContext.get().partitionId()
    shards = (
        batch[block]
        for batch in batches
        for block in iter_block_slices(byte_lengths(batch["data"]), limit)
    )
    for shard_index, shard in enumerate(shards):
        documents = np.zeros(len(shard), _DOCUMENT_DTYPE)
        documents["doc_id"] = shard["doc_id"].fill_null(0)
        documents["n_tokens"] = shard["n_tokens"]
        documents["n_bytes"] = byte_lengths(shard["data"])
        documents["has_id"] = shard["doc_id"].is_valid()
        header = np.array([(_MAGIC, len(ranked_ids), len(shard))], _HEADER_DTYPE)
        buffers = [unpack_binary_array(shard[name])[1] for name in ("control", "data")]

        file_name = (
            f"shard-{partition_id:07d}-{shard_index:05d}-{uuid.uuid4().hex[:12]}.tok"
        )
        filesystem, path = FileSystem.from_uri(f"{uri}/{file_name}")
        with filesystem.open_output_stream(path) as stream:
            for section in (header, ranked_ids, documents, *buffers):
                stream.write(section.view(np.uint8))
        n_tokens = documents["n_tokens"].sum()
        yield pa.record_batch(
            {"file": [file_name], "n_tokens": [n_tokens], "n_documents": [len(shard)]}
        )
