"""Tests for the corpus jobs and the pipeline that chains them."""

import random
import zlib
from collections import Counter
from functools import partial

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from skywake.llm import queries
from skywake.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from skywake.session import run_concurrently
from skywake.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.texts import make_documents_df, make_edge_case_rows

JOBS = [
    queries.bpe_round_trip,
    queries.nearest_neighbours,
    queries.toxic_documents,
    queries.document_quality,
    queries.license_scan,
    queries.deduplicated_lines,
    queries.simhash_groups,
    queries.token_file_contents,
    queries.source_mix,
    corpus_pipeline.run,
]


def test_empty_tables_produce_no_rows(spark, small_data, tmp_path):
    for name in ("documents", "labels", "embeddings"):
        empty_table = pq.read_schema(f"{small_data}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")

    def run_job(job):
        return job(spark.newSession(), str(tmp_path)).collect()

    assert run_concurrently(spark, *(partial(run_job, job) for job in JOBS)) == [
        []
    ] * len(JOBS)


def test_base_license_phrases_match_reference_sql(spark, medium_data):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{medium_data}/documents.parquet'"
        )
        expected = connection.sql(queries.BASE_LICENSE_PHRASES_SQL).to_arrow_table()
    actual = queries.license_scan(spark, medium_data).toArrow()
    assert_same_rows(actual.select(expected.column_names), expected)
    assert {"mit", "gpl", ""} <= set(actual["labels"].to_pylist())


@pytest.mark.parametrize(
    ("job", "verdict", "label"),
    [
        (queries.document_quality, "predicted", "quality"),
        (queries.toxic_documents, "toxic", "toxic"),
    ],
)
def test_classifiers_generalize_to_held_out_documents_without_label_leakage(
    spark, medium_data, tmp_path, job, verdict, label
):
    labels = pq.read_table(f"{medium_data}/labels.parquet").to_pandas()
    held_out_mask = np.array(
        [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels["doc_id"]]
    )
    flipped_labels = labels.assign(**{label: labels[label] ^ held_out_mask})
    pq.write_table(pa.table(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_data}/documents.parquet")

    result = job(spark, medium_data).toArrow()
    assert_same_rows(job(spark, str(tmp_path)), result)
    predictions = result.to_pandas().set_index("doc_id").loc[labels["doc_id"]]
    assert (predictions["held_out"] == held_out_mask).all()
    assert (predictions[verdict].to_numpy() == labels[label])[
        held_out_mask
    ].mean() >= 0.92


def test_each_stage_processes_previous_stage_output(spark, small_data):
    corpus_df = read_corpus_table(spark, small_data)
    edge_case_df = make_documents_df(spark, make_edge_case_rows(random.Random(20)))
    docs = corpus_df.union(corpus_df.where("doc_id < 5")).unionByName(
        edge_case_df, allowMissingColumns=True
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, small_data))
        results.append(docs.collect())
    filtered, line_deduped, doc_deduped, mixed, encoded = results

    def count_words(rows):
        return sum(len((row.text or "").encode().split()) for row in rows)

    assert all(tuple(rows[0].asDict()) == DOCUMENT_COLUMNS for rows in results[:-1])
    assert 150 < len(filtered) == len(line_deduped) < 210 and count_words(
        line_deduped
    ) < count_words(filtered)
    assert all(
        row.n_chars == len(row.text) for row in line_deduped if row.text is not None
    )
    assert (
        len({row.text for row in doc_deduped}) == len(doc_deduped) < len(line_deduped)
    )
    assert (
        set(mixed) <= set(doc_deduped) <= set(line_deduped)
        and max(Counter(mixed).values()) == 2
    )
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(
        row.decodes_to_text and row.n_tokens == len(row.token_ids) for row in encoded
    )
