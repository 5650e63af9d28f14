"""Queries that run each operator on its full input table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skywake.functions import alias_columns
from skywake.llm import corpus
from skywake.llm.bpe import with_token_round_trip
from skywake.llm.columns import word_count
from skywake.llm.corpus import read_corpus_table
from skywake.llm.license_texts import BASE_PHRASES
from skywake.llm.licenses import LICENSE_WORD_PATTERN, with_licenses
from skywake.llm.lines import remove_near_duplicate_lines
from skywake.llm.mixing import with_copy_counts
from skywake.llm.neighbours import build_index, search_index
from skywake.llm.quality import quality_score
from skywake.llm.simhash import find_near_duplicate_groups
from skywake.llm.token_files import read_token_files, write_token_files
from skywake.llm.toxicity import (
    CATEGORY_KEYWORDS,
    toxicity_scores,
    train_toxicity_chain,
)
from skywake.sources.scratch import materialize, new_scratch_path

END_OF_DOCUMENT_ID = 2
MIN_TOXICITY = 0.5

# DuckDB SQL for the `license_scan` columns derived from the base phrases.
BASE_LICENSE_PHRASES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), ahead AS (
    SELECT doc_id, place, concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w,
        lead(word, 3) OVER w) || ' ' AS wording
    FROM numbered WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), found AS (
    SELECT doc_id, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word,
        array_to_string(list_sort(list_distinct(list(name))), ',') AS base_labels
    FROM ahead JOIN (VALUES ('under the mit license ', 'mit'),
        ('apache license version 2 ', 'apache-2'), ('cc by nc ', 'cc-by-nc')) phrases(phrase, name)
        ON starts_with(wording, phrase)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
    coalesce(base_labels, '') AS base_labels
FROM split LEFT JOIN found USING (doc_id)
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    tokenized = with_token_round_trip(
        read_corpus_table(spark, data_dir), corpus.load_corpus_vocabulary()
    )
    return tokenized.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of each embedding whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search_index(build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and per-category scores."""
    docs = read_corpus_table(spark, data_dir)
    chain = train_toxicity_chain(
        docs, corpus.read_training_labels(spark, data_dir), cues=CATEGORY_KEYWORDS
    )
    scores = F.col("scores")
    return docs.select("doc_id", toxicity_scores(chain).alias("scores")).select(
        "doc_id",
        *alias_columns(
            score=scores["toxic"],
            toxic=scores["toxic"] >= MIN_TOXICITY,
            **{name: scores[name] for name in CATEGORY_KEYWORDS},
            held_out=corpus.held_out(),
        ),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and whether it meets the quality threshold."""
    score = quality_score(corpus.train_corpus_quality_model(spark, data_dir))
    docs = read_corpus_table(spark, data_dir)
    scored = docs.select(
        "doc_id", *alias_columns(held_out=corpus.held_out(), score=score)
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= corpus.MIN_QUALITY).cast("int")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base phrase positions, license labels and highest span similarity."""
    docs = read_corpus_table(spark, data_dir)
    scanned = with_licenses(
        docs.withColumn("n_words", word_count("text", LICENSE_WORD_PATTERN))
    )
    spans = F.col("licenses")
    base_spans = F.filter(spans, lambda span: span["template"] < len(BASE_PHRASES))
    return scanned.select(
        "doc_id",
        "n_words",
        *alias_columns(
            n_base=F.size(base_spans).cast("long"),
            first_word=F.array_min(base_spans["first_word"]),
            last_word=F.array_max(base_spans["first_word"]),
            base_labels=_join_distinct_labels(base_spans["label"]),
            labels=_join_distinct_labels(spans["label"]),
            score=F.coalesce(F.array_max(spans["similarity"]), F.lit(0.0)),
        ),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after line deduplication, with the removed line indices."""
    deduplicated = remove_near_duplicate_lines(read_corpus_table(spark, data_dir))
    n_removed = F.size("removed_lines").cast("long")
    return deduplicated.select(
        "doc_id", "text", "removed_lines", n_removed.alias("n_removed")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back and return their offsets and checksums."""
    path = new_scratch_path(spark, "tokens")
    tokenizer_path = corpus.get_tokenizer_path("byte_bpe_50k.json")
    write_token_files(
        read_corpus_table(spark, data_dir), path, tokenizer_path, END_OF_DOCUMENT_ID
    )
    stored = read_token_files(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("packed_ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    docs = read_corpus_table(spark, data_dir)
    doc_sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    mixed = with_copy_counts(doc_sizes, corpus.compute_mix_targets(doc_sizes))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def _join_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
