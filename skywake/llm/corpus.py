"""Table readers, helpers and settings shared by all corpus jobs."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skywake.llm.convnet import Weights
from skywake.llm.merges import Vocabulary
from skywake.llm.mixing import compute_source_sizes, compute_source_targets
from skywake.llm.quality import train_quality_model
from skywake.operators.running import with_group_position

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

MIN_QUALITY = 0.3
MIX_WEIGHTS = (3, 1, 2)
MIX_SIZE_RATIO = 1.5
MIX_MAX_REPEATS = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `documents`, `labels` (doc_id, quality, toxic) or `embeddings` (vec_id, embedding)."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(tokenizer_dir, name))


def load_corpus_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level BPE vocabulary of 50,256 tokens."""
    return Vocabulary.from_file(
        get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )


def held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout split. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout split."""
    return read_corpus_table(spark, data_dir, "labels").filter(~held_out())


def train_corpus_quality_model(spark: SparkSession, data_dir: str) -> Weights:
    """Train the quality model on the corpus's labelled training documents."""
    return train_quality_model(
        read_corpus_table(spark, data_dir), read_training_labels(spark, data_dir)
    )


def compute_mix_targets(docs_df: DataFrame) -> DataFrame:
    """Compute per-source mix targets for documents with a `size` column.

    `MIX_WEIGHTS` are assigned round-robin to sources sorted by name, nulls last.
    """
    ranked_df = with_group_position(
        compute_source_sizes(docs_df), [], [F.asc_nulls_last("source")]
    )
    weight_index = (F.col("position") % len(MIX_WEIGHTS)).cast("int")
    weight = F.get(F.lit(list(MIX_WEIGHTS)), weight_index)
    weighted_df = ranked_df.select("source", "source_size", weight.alias("weight"))
    return compute_source_targets(weighted_df, MIX_SIZE_RATIO, MIX_MAX_REPEATS)
