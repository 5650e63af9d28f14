import random
import re
from collections import Counter

import pytest

from skywake.llm.license_texts import BASE_PHRASES, NOTICES, Template
from skywake.llm.licenses import with_licenses
from tests.llm.texts import (
    assert_columns_preserved,
    assert_native_plan,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
)


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_phrase_matches(text):
    words = split_words(text)
    return tuple(
        (start, start + len(phrase) - 1, label, 1.0)
        for start in range(len(words))
        for label, phrase in ((label, text.split()) for label, text, _ in BASE_PHRASES)
        if words[start : start + len(phrase)] == phrase
    )


def test_phrase_spans_match_reference(spark, scattered, capsys):
    rng = random.Random(11)
    fragments = "CC BY-NC|cc|by|nc|under the|MIT|the mit license|License,\n|apache|version 2.0|é"
    rows = [(n, " ".join(rng.choices(fragments.split("|"), k=60))) for n in range(150)]
    rows += [
        *make_edge_case_rows(rng),
        rows[0],
        (1, "cc by nc cc by nc"),
        (None, "cc\u00a0by nc, CC_BY_NC"),
    ]
    rows.append((500, make_random_text(rng, 30_000) + " Apache License, Version 2"))
    result = with_licenses(make_documents_df(spark, rows), BASE_PHRASES)
    assert_columns_preserved(result, "licenses")
    assert_native_plan(result, capsys)
    assert Counter(
        (
            row.doc_id,
            tuple((*span[:2], span.label, span.similarity) for span in row.licenses),
        )
        for row in result.collect()
    ) == Counter((doc_id, reference_phrase_matches(text)) for doc_id, text in rows)


def test_matches_edited_notices_but_not_truncated_or_shuffled_ones(spark):
    rng = random.Random(12)
    notice = next(template for template in NOTICES if template.label == "mit")
    words = split_words(notice.text)
    n_words = len(words)
    variants = [
        words,
        [*words[:10], "truly", "and", "forever", *words[10:30], *words[32:]],
        words * 2,
        words[: n_words // 2],
        [words[i ^ 4] for i in range(n_words - n_words % 8)],
    ]
    rows = enumerate(
        " ".join([make_random_text(rng, 7), *variant, make_random_text(rng, 5)])
        for variant in variants
    )
    result = with_licenses(make_documents_df(spark, rows)).select("doc_id", "licenses")
    spans = [
        [(*span[:2], span.similarity) for span in row[1]]
        for row in sorted(result.collect())
    ]
    assert spans == [
        [(7, 6 + n_words, 1.0)],
        [(7, 7 + n_words, (n_words + 1 - 5) / (n_words + 1))],
        [(7, 6 + n_words, 1.0), (7 + n_words, 6 + 2 * n_words, 1.0)],
        [],
        [],
    ]


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        with_licenses(make_documents_df(spark, []), [Template("mit", "MIT license")])
