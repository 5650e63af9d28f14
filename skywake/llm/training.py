"""Sample size-bounded sets of labelled texts for training classifiers."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skywake.llm.tasks import text_bytes
from skywake.operators.keys import first_per_key
from skywake.sources.scratch import staged

MAX_EXAMPLES = 5_000
MAX_EXAMPLE_BYTES = 16 << 20


class Examples(NamedTuple):
    """Untruncated UTF-8 texts, with one row of labels per text: 0, 1, or NaN if unknown."""

    texts: pa.Array
    labels: np.ndarray


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
) -> Examples:
    """Sample up to `max_examples` labelled documents, with at most `max_bytes` of text in total.

    Sampling depends only on `doc_id`, not on partitioning. Rows with a null id, or with nulls in all
    the binary `label_cols`, are excluded. Conflicting labels resolve to 1, and duplicate ids keep
    the text that sorts first. A null text is treated as empty.
    """
    sampled_labels = (
        labels.filter(F.isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(
            F.array(*(F.max(F.col(name).cast("double")) for name in label_cols)).alias(
                "labels"
            )
        )
        .filter(F.exists("labels", F.isnotnull))
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", text_bytes().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with staged(first_per_key(labelled_docs, ["draw"], ["text"])) as sample:
        sizes = (
            sample.select("draw", F.length("text").alias("bytes"))
            .toArrow()
            .sort_by("draw")
        )
        selected_hashes = []
        for id_hash, size in zip(*sizes.to_pydict().values()):
            if size <= max_bytes:
                selected_hashes.append(id_hash)
                max_bytes -= size
        selected_df = docs.sparkSession.createDataFrame(
            pa.table({"draw": pa.array(selected_hashes, "int64")})
        )
        table = sample.join(F.broadcast(selected_df), "draw").toArrow().sort_by("draw")
    label_matrix = np.array(table["labels"].to_pylist(), float).reshape(
        -1, len(label_cols)
    )
    return Examples(
        table["text"].cast(pa.large_binary()).combine_chunks(), label_matrix
    )
