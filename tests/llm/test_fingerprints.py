import random
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from skywake.llm.fingerprints import (
    CHARACTER_PATTERN,
    signature_similarity,
    order_minhash,
    to_hex,
)
from tests.llm.texts import (
    assert_native_plan,
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    make_random_text,
)


def chained_hash(*parts):
    seed = 42
    for part in parts:
        seed = xxhash.xxh64_intdigest(part, seed)
    return seed


def reference_kmer_tuples(text, k=5, tuple_size=2, slots=64):
    """Yield the smallest occurrence-indexed k-mer hashes under each slot's rotation, in text order."""
    word_hashes = [
        struct.pack("<Q", chained_hash(word)) for word in (text or "").encode().split()
    ]
    occurrences, elements = Counter(), []
    for start in range(max(len(word_hashes) - k + 1, 1)):
        hash_value = kmer = chained_hash(*word_hashes[start : start + k]) >> 31
        if occurrences[kmer]:
            hash_value = (
                chained_hash(
                    struct.pack("<q", kmer), struct.pack("<i", occurrences[kmer])
                )
                >> 31
            )
        occurrences[kmer] += 1
        elements.append(hash_value << 30 | start + 1)
    for slot in range(slots):
        offset = slot * ((2**63 - 1) // slots)
        smallest = sorted(elements, key=lambda element: (element - offset) % 2**63)[
            :tuple_size
        ]
        yield [
            element >> 30
            for element in sorted(smallest, key=lambda element: element % 2**30)
        ]


def test_signatures_match_brute_force_reference(spark, capsys):
    rng = random.Random(9)
    texts = [text and text[:30_000] for _, text in make_edge_case_rows(rng)] + [
        "la " * 500,
        "a b c " * 9,
    ]
    rows = [(text, list(reference_kmer_tuples(text))) for text in texts]
    df = spark.createDataFrame(rows, "text string, tuples array<array<long>>")
    result = df.select(
        order_minhash(), F.transform("tuples", lambda hashes: F.hash(hashes))
    )
    assert all(actual == expected for actual, expected in result.collect())
    assert_native_plan(make_documents_df(spark, []).select(order_minhash()), capsys)


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    rng = random.Random(10)
    paragraphs = [make_random_text(rng, 2_000) for _ in range(20)]
    text = " ".join(paragraphs)
    variants = [
        text,
        replace_random_words(rng, text, 400),
        replace_random_words(rng, text, 2_000),
        make_random_text(rng, 2_000),
        " ".join(reversed(paragraphs)),
        f"{text} {text}",
    ]
    signatures_df = make_documents_df(spark, enumerate(variants)).select(
        "doc_id", order_minhash(slots=256)
    )
    signatures = [row[1] for row in sorted(signatures_df.collect())]
    pairs_df = spark.createDataFrame(
        [(signatures[0], other) for other in signatures], ["a", "b"]
    )
    identical, few_edits, many_edits, unrelated, reordered, doubled = (
        row[0] for row in pairs_df.select(signature_similarity("a", "b")).collect()
    )
    assert 1 == identical > few_edits > many_edits > unrelated == 0
    # Both variants have nearly the same k-mer set as the original, so plain MinHash would score about 1.
    assert reordered == pytest.approx(0.05, abs=0.06) and doubled == pytest.approx(
        0.25, abs=0.1
    )


def test_character_level_signatures_and_hex_encoding(spark):
    signatures = (
        order_minhash(F.lit(t), 2, symbol=CHARACTER_PATTERN)
        for t in ("漢字かな交じり文", "漢字かな交じり")
    )
    similarity, hex_string = (
        spark.range(1)
        .select(signature_similarity(*signatures), to_hex(F.lit([-1, 10])))
        .first()
    )
    assert 0.3 < similarity < 1 and hex_string == "ffffffff0000000a"
