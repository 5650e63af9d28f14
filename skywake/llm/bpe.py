"""Byte-level BPE encoding and decoding, with merges applied to blocks of the corpus.

Each task deduplicates the words in a block of documents and applies each merge once to all of
them (see `merges`). There is no shuffle, and only the vocabulary is sent to the tasks.

Rows are processed independently, so document IDs, duplicate rows and other columns have no effect,
and empty input gives empty output. Null text is treated as empty and produces no token IDs. Texts
are never truncated.
"""

import hashlib
import sys
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skywake.llm.arrays import (
    concat_binary_groups,
    unpack_binary_array,
    lengths_to_offsets,
)
from skywake.llm.columns import with_struct_fields
from skywake.llm.merges import Vocabulary, apply_merges
from skywake.llm.tasks import apply_kernel, release_memory, pickle_by_value, text_bytes
from skywake.llm.words import TOKEN_ID_DTYPE, WordwiseEncoder

# The GPT-2 family's pre-tokenization pattern. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_SPLITTER = regex.compile(SPLIT_PATTERN)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `token_ids` column. Special token strings are encoded as ordinary text."""
    encode = make_block_encoder(vocabulary)
    token_ids = apply_kernel(
        lambda texts: _unpack_token_ids(encode(texts)), text_bytes(), "array<int>"
    )
    return docs.withColumn("token_ids", token_ids)


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column.

    The result is null if the array is null or contains a null or unknown ID. It is binary because
    a slice of token IDs can end in the middle of a character.
    """

    def decode(token_ids: pa.Array) -> pa.Array:
        return _decode(token_ids, vocabulary)

    return df.withColumn(
        "decoded", F.arrow_udf(pickle_by_value(decode), "binary")("token_ids")
    )


def with_token_round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass: add `token_ids`, `decoded` and the checksum `ids_sha256`.

    The checksum is computed over the token IDs as little-endian 32-bit integers.
    """
    encode = make_block_encoder(vocabulary)

    def kernel(texts: pa.Array) -> pa.Array:
        packed_ids = encode(texts)
        token_ids = _unpack_token_ids(packed_ids)
        checksums = pa.array(
            [hashlib.sha256(value.as_buffer()).hexdigest() for value in packed_ids]
        )
        return pa.StructArray.from_arrays(
            [token_ids, _decode(token_ids, vocabulary), checksums],
            ["token_ids", "decoded", "ids_sha256"],
        )

    result_schema = "token_ids array<int>, decoded binary, ids_sha256 string"
    return with_struct_fields(docs, apply_kernel(kernel, text_bytes(), result_schema))


def make_block_encoder(vocabulary: Vocabulary) -> WordwiseEncoder:
    """Create a kernel that encodes a block of UTF-8 texts as packed token IDs."""
    return WordwiseEncoder(
        partial(
            _encode_words, vocabulary=vocabulary, signs=_newer_unicode_alphanumerics()
        )
    )


@cache
def _newer_unicode_alphanumerics() -> frozenset[str]:
    """Return alphanumerics recognised only by `regex`; Arrow and tiktoken use older Unicode."""
    all_chars = (
        np.arange(sys.maxunicode, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    )
    alphanumerics = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
    return frozenset(
        alphanumerics.filter(pc.invert(pc.utf8_is_alnum(alphanumerics))).to_pylist()
    )


def _pretokenize(text: str, signs: frozenset[str]) -> list[str]:
    """Split text into pre-tokens, treating the characters in `signs` as non-alphanumeric."""
    if signs.isdisjoint(text):
        return _SPLITTER.findall(text)
    masked = "".join("?" if character in signs else character for character in text)
    return [text[match.start() : match.end()] for match in _SPLITTER.finditer(masked)]


def _encode_words(
    words: pa.Array, vocabulary: Vocabulary, signs: frozenset[str]
) -> pa.Array:
    # Merging allocates through NumPy, which cannot reuse the memory the word lookup just freed.
    release_memory()
    pretokens, word_offsets = [], [0]
    for word in words.to_numpy(zero_copy_only=False):
        # Surrogate escapes preserve invalid UTF-8 bytes through the regex split.
        for pretoken in _pretokenize(word.decode(errors="surrogateescape"), signs):
            pretokens.append(pretoken.encode(errors="surrogateescape"))
        word_offsets.append(len(pretokens))
    dict_encoded = pa.array(pretokens, pa.large_binary()).dictionary_encode()

    # A pre-token found in the vocabulary maps directly to its ID, even if no merges produce it.
    direct_ids = pc.index_in(dict_encoded.dictionary, vocabulary.tokens)
    direct_ids = direct_ids.view(pa.binary(TOKEN_ID_DTYPE.itemsize)).cast(
        pa.large_binary()
    )
    packed_ids = pc.coalesce(
        direct_ids, apply_merges(dict_encoded.dictionary, vocabulary)
    )
    return concat_binary_groups(
        packed_ids, dict_encoded.indices, np.array(word_offsets)
    )


def _unpack_token_ids(packed_ids: pa.Array) -> pa.Array:
    offsets, data = unpack_binary_array(packed_ids)
    return pa.ListArray.from_arrays(
        offsets // TOKEN_ID_DTYPE.itemsize, data.view("<i4")
    )


def _decode(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    row_offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    token_ids = id_lists.flatten().fill_null(-1).to_numpy()
    clipped_ids = token_ids.clip(0, len(vocabulary.tokens) - 1)
    is_unassigned = vocabulary.tokens.is_null().to_numpy(zero_copy_only=False)
    unknown_positions = np.flatnonzero(
        (token_ids != clipped_ids) | is_unassigned[clipped_ids]
    )
    is_decodable = id_lists.is_valid().to_numpy(zero_copy_only=False)
    is_decodable[row_offsets.searchsorted(unknown_positions, "right") - 1] = False
    decoded = concat_binary_groups(vocabulary.tokens, clipped_ids, row_offsets)
    return pc.if_else(is_decodable, decoded, None).cast(pa.binary())
