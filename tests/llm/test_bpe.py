import base64
import hashlib
import random
import sys
import unicodedata
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from skywake.llm import bpe
from skywake.llm.corpus import load_corpus_vocabulary, get_tokenizer_path
from skywake.llm.merges import Vocabulary
from skywake.llm.words import WordwiseEncoder
from tests.llm.texts import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    to_utf8_array,
)

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def load_ranks(name):
    lines = Path(get_tokenizer_path(name)).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def encode_texts(vocabulary, texts):
    packed = bpe.make_block_encoder(vocabulary)(to_utf8_array(texts))
    return [np.frombuffer(ids, "<u4").tolist() for ids in packed.to_pylist()]


@pytest.fixture(scope="module")
def vocabulary():
    return load_corpus_vocabulary()


@pytest.fixture(scope="module")
def expected():
    return make_tiktoken_encoding(load_ranks("byte_bpe_50k.tiktoken")).encode_ordinary


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text(" \n\t\u00a0\u2003\u3000\x1c\x85'stael1=.,é漢🙂", max_size=30),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_for_edge_cases(vocabulary, expected, texts):
    assert encode_texts(vocabulary, texts) == list(map(expected, texts))


def test_encoding_matches_tiktoken_for_repetitive_and_multilingual_text():
    ranks = load_ranks("byte_bpe_multi_50k.tiktoken")
    multilingual_text = "".join(
        f"a{chr(code_point)}1 {chr(code_point)}" for code_point in range(0x800)
    )
    texts = [
        "=" * 5_001,
        "the" * 2_000,
        "a" * 3_333 + "b",
        " " * 999 + "x",
        multilingual_text,
    ]
    assert encode_texts(Vocabulary(ranks), texts) == list(
        map(make_tiktoken_encoding(ranks).encode_ordinary, texts)
    )


def test_encoding_matches_tiktoken_for_new_unicode_letters_and_digits(
    vocabulary, expected
):
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode)))
    )
    newly_assigned = [
        char for char in alphanumerics if unicodedata.category(char) == "Cn"
    ]
    # "'s" is one token after a letter or digit; after a symbol, the apostrophe groups with the symbol.
    texts = [f"a{char}'s" for char in ["b", "?", *newly_assigned]]
    assert encode_texts(vocabulary, texts) == list(map(expected, texts))


@pytest.mark.parametrize("seed", range(30))
def test_encoding_matches_tiktoken_for_random_merge_ranks(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)
    )
    ranks = SINGLE_BYTE_RANKS | {
        token: rank for rank, token in enumerate(tokens, start=256)
    }
    texts = [
        "".join(rng.choices("ab", [3, 1], k=rng.randint(1, 40))) for _ in range(60)
    ]
    assert encode_texts(Vocabulary(ranks), texts) == list(
        map(make_tiktoken_encoding(ranks).encode_ordinary, texts)
    )


def test_each_word_is_encoded_once_until_cache_is_full():
    calls = Counter()

    def spy_encoder(words):
        calls.update(words.to_pylist())
        return words

    texts = to_utf8_array(["a b b", "", "a b c "])
    for cache_size, expected_calls in ((1 << 20, 1), (0, 2)):
        calls.clear()
        encode = WordwiseEncoder(spy_encoder, cache_size)
        assert encode(texts) == encode(texts) == texts
        assert calls == {
            b"a": expected_calls,
            b" b": expected_calls,
            b" c ": expected_calls,
        }


def test_invalid_utf8_round_trips(vocabulary):
    invalid_utf8 = b"caf\xc3 \xff\xfe ok"
    packed = bpe.make_block_encoder(vocabulary)(
        pa.array([invalid_utf8], pa.large_binary())
    )
    ids = np.frombuffer(packed[0].as_py(), "<u4")
    assert b"".join(vocabulary.tokens.take(ids).to_pylist()) == invalid_utf8


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_edge_case_rows_round_trip(spark, scattered, vocabulary, expected):
    rng = random.Random(1)
    rows = [
        *make_edge_case_rows(rng),
        *((n, make_random_text(rng, 50)) for n in range(150)),
    ]
    result = bpe.with_token_round_trip(make_documents_df(spark, rows), vocabulary)
    assert_columns_preserved(result, "token_ids", "decoded", "ids_sha256")
    actual_rows = result.collect()
    assert Counter(row[:2] for row in actual_rows) == Counter(rows)
    for row in actual_rows:
        assert row.token_ids == expected(row.text or "")
        assert row.decoded == (row.text or "").encode()
        assert (
            row.ids_sha256 == hashlib.sha256(np.array(row.token_ids, "<u4")).hexdigest()
        )


def test_encode_and_decode_work_independently(spark, vocabulary):
    encoded_df = bpe.encode_texts(
        make_documents_df(spark, [(0, "Hello world")]), vocabulary
    )
    edge_cases = [
        (1, []),
        (2, None),
        (3, [15496, 10**6]),
        (4, [None]),
        (5, [-1]),
        (6, [127]),
    ]
    tokens_df = encoded_df.select("doc_id", "token_ids").union(
        spark.createDataFrame(edge_cases, "doc_id long, token_ids array<int>").coalesce(
            1
        )
    )
    decoded = [
        row.decoded
        for row in sorted(bpe.decode_tokens(tokens_df, vocabulary).collect())
    ]
    assert decoded == [b"Hello world", b"", None, None, None, None, b"\xc3"]
