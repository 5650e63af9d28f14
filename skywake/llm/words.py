"""Tokenize each distinct word once, for byte-level tokenizers of the GPT-2 family.

Their pre-tokenizer regex always starts a new match at a space before a visible character, and at a
comma or period after a letter. Matches on either side of such a boundary are independent, so texts
can be split there, and most of the resulting words are cache hits.
"""

import numpy as np
import pyarrow as pa

from skywake.llm.arrays import binary_array, concat_binary_groups, unpack_binary_array
from skywake.llm.tasks import Kernel

# The dtype used to pack token ids into binary values.
TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 32 << 20

# True for bytes that cannot start a whitespace character in UTF-8.
_IS_VISIBLE = np.ones(256, bool)
_IS_VISIBLE[[*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = False
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces before a visible character, and commas or periods after a letter."""
    is_word_start = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_word_start[spaces] = _IS_VISIBLE[data[spaces + 1]]
    before_punctuation = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
    is_word_start[before_punctuation + 1] = _IS_LETTER[data[before_punctuation]]
    return is_word_start


class WordwiseEncoder:
    """Encode texts as packed token ids, using a kernel that encodes distinct words.

    Encoded words are cached across blocks. The cache is cleared once it exceeds `memory_bytes`.
    """

    def __init__(self, encode_words: Kernel, memory_bytes: int = _MAX_CACHE_BYTES):
        self._encode_words = encode_words
        self._memory_bytes = memory_bytes
        self._words = self._ids = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > self._memory_bytes:
            self._words = self._ids = pa.array([], pa.large_binary())
        offsets, data = unpack_binary_array(texts)
        is_word_start = word_start_mask(data)
        # Lookahead from a text's last byte must not cross into the next text.
        is_word_start[offsets[1:] - 1] = False
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)

        num_cached = len(self._words)
        dict_array = pa.concat_arrays(
            [self._words, binary_array(word_offsets, data)]
        ).dictionary_encode()
        self._words = dict_array.dictionary
        if len(self._words) > num_cached:
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(self._words[num_cached:])]
            )
        return concat_binary_groups(
            self._ids,
            dict_array.indices[num_cached:],
            np.searchsorted(word_offsets, offsets),
        )
