import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skywake.llm import postings
from skywake.llm.lines import remove_near_duplicate_lines
from tests.llm.texts import (
    assert_columns_preserved,
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    make_random_text,
)


def brute_force_removed_lines(rows, threshold=0.8):
    """Return the line numbers to remove per distinct row, comparing each line to all prior lines."""
    seen_word_sets, removed = [], {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        removed[doc_id, text] = []
        for line_number, line in enumerate((text or "").split("\n")):
            words = set(line.encode().lower().split())
            if words and any(
                len(words & prev) / len(words | prev) >= threshold
                for prev in seen_word_sets
            ):
                removed[doc_id, text].append(line_number)
            seen_word_sets.append(words)
    return removed


def make_near_threshold_rows(rng, n_docs):
    """Build rows mixing short, small-vocabulary lines with near-threshold edits of longer lines."""
    vocabulary = make_random_text(rng, 14).split()
    originals = [make_random_text(rng, size) for size in (9, 10, 20, 45, 150)]

    def make_line():
        if rng.random() < 0.5:
            return " ".join(rng.sample(vocabulary, rng.randrange(11)))
        words = rng.choice(originals).split()
        suffix = " ".join(words[rng.randrange(1 + len(words) // 6) :])
        return replace_random_words(rng, suffix, rng.randrange(2 + len(words) // 8))

    return [
        (n, "\n".join(make_line() for _ in range(rng.randint(1, 6))))
        for n in range(n_docs)
    ]


def assert_matches_brute_force(result, rows):
    removed_by_row = brute_force_removed_lines(rows)
    expected = Counter()
    for doc_id, text in rows:
        removed = removed_by_row[doc_id, text]
        retained_lines = (
            line for n, line in enumerate((text or "").split("\n")) if n not in removed
        )
        expected[doc_id, text and "\n".join(retained_lines), tuple(removed)] += 1
    assert (
        Counter((r.doc_id, r.text, tuple(r.removed_lines)) for r in result.collect())
        == expected
    )


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.8, 0.9, 1.0])
def test_candidate_filters_preserve_all_matches_with_random_word_order(threshold):
    rows = make_near_threshold_rows(random.Random(threshold), 250)
    ids, texts = zip(*rows)
    docs = pa.record_batch({"doc": ids, "variant": [0] * len(ids), "text": texts})
    word_order = np.random.default_rng(0).integers(
        1, 9, 1 << postings.COUNTER_BITS, np.uint8
    )
    all_postings = postings.make_postings(docs, word_order, threshold)
    is_duplicate = all_postings["place"] == postings.EXACT_DUPLICATE
    candidates = postings.filter_candidate_postings(
        all_postings[~is_duplicate], threshold
    )
    candidates.sort(order=["token", "doc", "line"])

    columns = {name: candidates[name].copy() for name in postings.POSTING.names}
    lines = [texts[doc].split("\n")[line] for doc, line in candidates[["doc", "line"]]]
    tiles = pa.record_batch(
        {**columns, "text": lines, "probe": [True] * len(candidates)}
    )
    matches = postings.later_matches(
        tiles, candidates["token"].searchsorted(candidates["token"]), threshold
    )
    actual = {(row["doc"], row["line"]) for row in matches.to_pylist()}
    expected = {
        (row[0], n)
        for row, lines in brute_force_removed_lines(rows, threshold).items()
        for n in lines
    }
    assert (
        actual | set(all_postings[is_duplicate][["doc", "line"]].tolist()) == expected
    )
    assert len(candidates) < (~is_duplicate).sum()


def test_long_near_duplicates_produce_few_candidate_postings():
    words = [f"w{i}" for i in range(50_000)]
    texts = [" ".join(words), " ".join(random.Random(0).sample(words, 49_000))]
    docs = pa.record_batch({"doc": [1, 2], "variant": [0, 0], "text": texts})
    all_postings = postings.make_postings(
        docs, np.ones(1 << postings.COUNTER_BITS, np.uint8), 0.8
    )
    assert (
        len(all_postings) > 19_000
        and 2 <= len(postings.filter_candidate_postings(all_postings, 0.8)) < 30
    )


def test_handles_threshold_boundary_chained_matches_blank_lines_and_edge_cases(spark):
    rows = [
        (1, "a b c d\n\nkept line here\nA  b\tc d d"),
        (2, "a b c d e\n\na b c x"),
        (3, "a b c d e f"),
        (None, "kept line here"),
        *make_edge_case_rows(random.Random(4)),
    ]
    assert [brute_force_removed_lines(rows)[row] for row in rows[:4]] == [
        [3],
        [0],
        [0],
        [0],
    ]
    result = remove_near_duplicate_lines(make_documents_df(spark, rows))
    assert_columns_preserved(result, "removed_lines")
    assert_matches_brute_force(result, rows)


def test_tiling_frequent_words_does_not_change_result(spark, scattered):
    rng = random.Random(5)
    long_line = make_random_text(rng, 3_000)
    rows = [
        *make_near_threshold_rows(rng, 200),
        (900, long_line),
        (901, replace_random_words(rng, long_line, 60)),
    ]
    result = remove_near_duplicate_lines(
        make_documents_df(spark, rows), common_word=40, tile_lines=8
    )
    assert_matches_brute_force(result, rows)


@pytest.mark.parametrize("texts", [[None], ["", " \n "], ["all words differ"]])
def test_corpus_without_postings_is_unchanged(spark, texts):
    rows = list(enumerate(texts))
    assert_matches_brute_force(
        remove_near_duplicate_lines(make_documents_df(spark, rows)), rows
    )
