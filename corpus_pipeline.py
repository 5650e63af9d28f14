"""Corpus pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage consumes the full output of the previous stage. All stages except the last return the
`documents` schema and drop any extra columns. Null text is treated as empty, rows with null or
duplicate ids are processed like any other row, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywake.llm import corpus
from skywake.llm.bpe import with_token_round_trip
from skywake.llm.columns import word_count
from skywake.llm.corpus import DOCUMENT_COLUMNS
from skywake.llm.lines import remove_near_duplicate_lines
from skywake.llm.mixing import repeat_by_copies, with_copy_counts
from skywake.llm.quality import quality_score
from skywake.llm.simhash import drop_near_duplicates
from skywake.llm.tasks import text_bytes
from skywake.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in `sf_dir`."""
    score = quality_score(corpus.train_corpus_quality_model(spark, sf_dir))
    return docs.select(*DOCUMENT_COLUMNS).filter(score >= corpus.MIN_QUALITY)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and recompute `n_chars`. No documents are dropped."""
    cleaned = remove_near_duplicate_lines(docs.select(*DOCUMENT_COLUMNS))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash cluster. Documents with no words form a single cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target size. Copies keep the original id."""
    with_size = docs.select(*DOCUMENT_COLUMNS, word_count().alias("size"))
    return repeat_by_copies(
        with_copy_counts(with_size, corpus.compute_mix_targets(with_size))
    ).select(*DOCUMENT_COLUMNS)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its token ids decode to the original text."""
    encoded = with_token_round_trip(
        docs.select(*DOCUMENT_COLUMNS), corpus.load_corpus_vocabulary()
    )
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        (F.col("decoded") == text_bytes()).alias("decodes_to_text"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = corpus.read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
