import random
from collections import Counter
from math import ceil, floor

import pytest
from pyspark.sql import functions as F

from skywake.llm.columns import word_count
from skywake.llm.corpus import compute_mix_targets
from skywake.llm.mixing import (
    repeat_by_copies,
    compute_source_targets,
    with_copy_counts,
)
from tests.llm.texts import (
    assert_columns_preserved,
    assert_native_plan,
    make_documents_df,
    make_edge_case_rows,
)


@pytest.mark.parametrize(
    ("sizes", "weights", "share", "expected"),
    [
        # Redistributing the first source's excess pushes the second over its own cap.
        ([10, 70, 220, 0], [3, 1, 2, 3], 1.7, [20, 140, 350, 0]),
        ([10, 20, 30, 40], [1, 1, 0, None], 1.0, [20, 40, 0, 0]),
    ],
)
def test_redistributes_excess_until_no_source_exceeds_cap(
    spark, sizes, weights, share, expected
):
    rows = list(zip("abcd", sizes, weights))
    sources = spark.createDataFrame(rows, "source string, source_size long, weight int")
    targets = [
        row.target
        for row in sorted(compute_source_targets(sources, share, 2).collect())
    ]
    assert targets == pytest.approx(expected)


def test_assigns_source_weights_in_code_point_order_with_nulls_last(spark):
    rows = [(source, 100) for source in ("é", None, "a10", "", "Z", "a9")]
    targets = compute_mix_targets(
        spark.createDataFrame(rows, "source string, size long")
    ).collect()
    assert {row.source: row.target for row in targets} == pytest.approx(
        {"": 200, "Z": 250 / 3, "a10": 500 / 3, "a9": 200, "é": 250 / 3, None: 500 / 3}
    )


def test_sampled_size_is_within_one_document_of_source_target(spark, scattered, capsys):
    rng = random.Random(13)
    rows = [(n, "w " * int(rng.lognormvariate(3, 1))) for n in range(900)]
    rows += [
        (doc_id, text and text[:500]) for doc_id, text in make_edge_case_rows(rng)
    ] + [rows[0]] * 40
    source = F.expr(
        "element_at(array('hot', 'hot', 'full', '', NULL), int(pmod(doc_id, 5)) + 1)"
    )
    docs = make_documents_df(spark, rows).withColumns(
        {"source": source, "size": word_count()}
    )
    rate = F.expr(
        "CASE source WHEN 'hot' THEN 0.37 WHEN 'full' THEN 2 WHEN '' THEN 0 ELSE 1.5 END"
    )
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = sizes.withColumn("target", rate.cast("double") * F.col("source_size"))

    result = with_copy_counts(docs, targets)
    assert_columns_preserved(
        result, "source", "size", "source_size", "target", "copies"
    )
    assert_native_plan(result, capsys)
    actual = result.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for name, expected_rate in {"hot": 0.37, "full": 2, "": 0, None: 1.5}.items():
        source_rows = [row for row in actual if row.source == name]
        assert {row.copies for row in source_rows} == {
            floor(expected_rate),
            ceil(expected_rate),
        }
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - expected_rate * len(source_rows)
            )
            < 1
        )
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - source_rows[0].target) < max(
            row.size for row in source_rows
        )

    def count_sampled_rows(seed):
        sampled_df = repeat_by_copies(
            with_copy_counts(docs.repartition(2), targets, seed)
        )
        return Counter(map(tuple, sampled_df.select("doc_id", "text").collect()))

    expected_counts = Counter(
        (row.doc_id, row.text) for row in actual for _ in range(row.copies)
    )
    assert count_sampled_rows(seed=0) == expected_counts != count_sampled_rows(seed=1)
