"""Tokenize blocks of texts with `tokenizers`, encoding each distinct word once where possible."""

import json
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from skywake.llm.arrays import binary_array, unpack_binary_array, lengths_to_offsets
from skywake.llm.words import TOKEN_ID_DTYPE, WordwiseEncoder, word_start_mask

_WORDS_PER_CALL = 64


class TextTokenizer:
    """Kernel that tokenizes texts, appends `end_id` and packs the ids in the smallest dtype."""

    def __init__(self, tokenizer_file: str, end_id: int, special_tokens_as_text: bool):
        definition = Path(tokenizer_file).read_text("utf-8")
        tokenizer = _LazyTokenizer(definition, special_tokens_as_text)
        use_wordwise = _supports_wordwise_encoding(json.loads(definition))
        self._encode = (
            WordwiseEncoder(tokenizer.encode_words)
            if use_wordwise
            else tokenizer.encode_texts
        )
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self.id_type = np.min_scalar_type(max_id)
        self._end = np.array(end_id, self.id_type).tobytes()

    def __call__(self, texts: pa.Array) -> pa.Array:
        offsets, data = unpack_binary_array(self._encode(texts))
        ids = binary_array(
            offsets // TOKEN_ID_DTYPE.itemsize,
            data.view(TOKEN_ID_DTYPE).astype(self.id_type),
        )
        return pc.binary_join_element_wise(ids.cast(pa.binary()), self._end, b"")


class _LazyTokenizer:
    """Wrapper that loads a `Tokenizer` lazily, in the task that first uses it."""

    def __init__(self, definition: str, special_tokens_as_text: bool):
        self._definition = definition
        self._special_tokens_as_text = special_tokens_as_text

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._special_tokens_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. Byte-level tokens use one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return lengths

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        # Encode one text per call, since the library would parallelize a batch across all cores.
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        id_lists = (
            encode([text.decode()])[0].ids
            for text in texts.to_numpy(zero_copy_only=False)
        )
        return pa.array(
            [np.array(ids, TOKEN_ID_DTYPE).tobytes() for ids in id_lists],
            pa.large_binary(),
        )

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each run of words as one text, then split the ids per word by byte offset."""
        offsets, data = unpack_binary_array(words)
        is_run_start = ~word_start_mask(data)[offsets]
        is_run_start[:-1] |= np.diff(offsets) == 1
        is_run_start[::_WORDS_PER_CALL] = True
        _, packed = unpack_binary_array(
            self.encode_texts(binary_array(offsets[is_run_start], data))
        )
        ids = packed.view(TOKEN_ID_DTYPE)
        return binary_array(
            lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets), ids
        )


def _supports_wordwise_encoding(definition: dict) -> bool:
    """Return whether the tokenizer is byte-level BPE that encodes words independently of context."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and "merges" in model
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            token["content"].isascii()
            and set(" ,.").isdisjoint(token["content"])
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in definition.get("added_tokens", [])
        )
    )
