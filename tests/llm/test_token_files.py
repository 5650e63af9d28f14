import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skywake.llm import varbyte
from skywake.llm.arrays import unpack_binary_array
from skywake.llm.corpus import get_tokenizer_path
from skywake.llm.token_files import read_shard, read_token_files, write_token_files
from skywake.llm.tokenizing import TextTokenizer
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    to_utf8_array,
)

BYTE_LEVEL_TOKENIZER_FILE = "byte_bpe_50k.json"


def load_reference_encoder(name, special_tokens_as_text=False):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = special_tokens_as_text
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_varbyte_encodes_expected_control_and_data_bytes():
    control, data = varbyte.encode(
        np.array([255, 256, 65_536, 2**32 - 1, 7]), np.array([5])
    )
    assert control.to_pylist() == [bytes([0b11_10_01_00, 0])]
    assert data.to_pylist() == [bytes.fromhex("ff 0001 000001 ffffffff 07 00 00 00")]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**32 - 1), max_size=9), min_size=1))
def test_varbyte_round_trips_arbitrary_sequences(sequences):
    values = np.array(sum(sequences, []), np.uint32)
    counts = np.array(list(map(len, sequences)))
    control, data = (
        unpack_binary_array(stream)[1] for stream in varbyte.encode(values, counts)
    )
    assert varbyte.decode(control, data, counts).tolist() == values.tolist()


@pytest.mark.parametrize(
    ("name", "as_text"),
    [
        (BYTE_LEVEL_TOKENIZER_FILE, False),
        (BYTE_LEVEL_TOKENIZER_FILE, True),
        ("word_bpe_49k.json", False),
    ],
)
def test_tokenizer_matches_reference_on_edge_case_texts(name, as_text):
    rng = random.Random(2)
    fragments = [*"   \n\t\u00a0\u2003\x1c'stael1=.,é漢🙂", "<|endoftext|>"]
    tokenize = TextTokenizer(get_tokenizer_path(name), 70_000, as_text)
    reference_encode = load_reference_encoder(name, as_text)
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1_500)
        ]
        actual = [
            np.frombuffer(ids, "<u4").tolist()
            for ids in tokenize(to_utf8_array(texts)).to_pylist()
        ]
        assert actual == [[*reference_encode(text), 70_000] for text in texts]


def test_edge_case_rows_round_trip_in_order_across_shards(spark, scattered, tmp_path):
    rng = random.Random(3)
    rows = [
        *make_edge_case_rows(rng),
        *((n, make_random_text(rng, 40)) for n in range(120)),
    ]
    output_dir = tmp_path / "token files"
    args = (
        make_documents_df(spark, rows),
        str(output_dir),
        get_tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE),
        2,
    )
    write_token_files(*args, shard_bytes=3_000)
    shards = sorted(output_dir.glob("*.tok"))
    assert len(shards) > 8
    # Simulate a lost executor by writing a partial shard that is not listed in any manifest.
    orphan_shard = output_dir / "shard-0000000-00000-lost.tok"
    orphan_shard.write_bytes(shards[0].read_bytes()[:-1])

    actual = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    token_ids = [tuple(np.frombuffer(row.packed_ids, "<u4")) for row in actual]
    reference_encode = load_reference_encoder(BYTE_LEVEL_TOKENIZER_FILE)
    expected = Counter((doc_id, (*reference_encode(text), 2)) for doc_id, text in rows)
    assert Counter(zip((row.doc_id for row in actual), token_ids)) == expected
    assert [row.doc_id for row in actual] == [
        *sorted(i for i, _ in rows if i is not None),
        None,
    ]
    assert [row.n_tokens for row in actual] == list(map(len, token_ids))
    assert [row.start for row in actual] == [0, *accumulate(map(len, token_ids[:-1]))]

    counts = Counter(token for tokens in token_ids for token in tokens)
    ranked_tokens = np.frombuffer(shards[0].read_bytes(), "<u4", len(counts), offset=24)
    assert ranked_tokens.tolist() == sorted(
        counts, key=lambda token: (-counts[token], token)
    )
    with pytest.raises(ValueError):
        list(read_shard(orphan_shard.as_uri()))
    with pytest.raises(FileExistsError):
        write_token_files(*args)
