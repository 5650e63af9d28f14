"""A small byte-level convolutional network for classifying whole texts.

Each text is split into overlapping chunks, which pass through a convolution, max pooling and a
hidden layer. The hidden activations are mean- and max-pooled across chunks to produce one
probability, so both the text as a whole and a single bad passage affect the score.

Filters span less than two words and cannot detect a repeated word. The space after a repeated word
is therefore replaced with a special token, whose weights are learned like those of any byte.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from skywake.llm.arrays import (
    binary_array,
    unpack_binary_array,
    lengths_to_offsets,
    concat_ranges,
    sigmoid,
)

CHUNK_BYTES = 128
CHUNK_STRIDE = 112
FILTER_WIDTH = 4
FILTERS = 32
HIDDEN_UNITS = 16

# Special token ids after the 256 byte values. ECHO marks a repeated word.
PADDING, ECHO = 256, 257

_WINDOWS_PER_CHUNK = CHUNK_BYTES - FILTER_WIDTH + 1
# Sized so that a batch's activations fit in the CPU cache.
_CHUNK_BATCH_SIZE = 16
_BATCH_PER_CLASS = 8
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.02


class Weights(NamedTuple):
    """The parameters of the network, or their gradients."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialize random weights with a zeroed output layer, so every prediction starts at 0.5."""
    # Max pooling only passes gradients to the argmax, so the rare ECHO token gets a larger std.
    std = np.where(np.arange(ECHO + 1) == ECHO, 1.5, 0.3)
    # The negative mean offsets the upward bias of max pooling, so pooled activations start near 0.
    filters = rng.normal(-0.36, std[:, None], (FILTER_WIDTH, len(std), FILTERS))
    return Weights(
        filters=filters.astype(np.float32),
        hidden=rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)),
        hidden_bias=np.full(HIDDEN_UNITS, 0.1),
        output=np.zeros(2 * HIDDEN_UNITS),
        output_bias=np.zeros(1),
    )


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into overlapping chunks and return the chunks with per-text offsets.

    The last chunk is aligned to the end of the text. Only texts shorter than one chunk are padded.
    """
    offsets, data = unpack_binary_array(texts)
    lengths = np.diff(offsets)
    last_start = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = 1 - (-last_start // CHUNK_STRIDE)
    text_ids = np.repeat(np.arange(len(texts)), counts)
    starts = np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * CHUNK_STRIDE,
        last_start[text_ids],
    )
    tokens = np.append(data, np.zeros(CHUNK_BYTES, np.int16))
    tokens[_find_repeated_word_ends(offsets, data)] = ECHO
    chunks = sliding_window_view(tokens, CHUNK_BYTES)[offsets[text_ids] + starts]
    short_chunk_ids = np.flatnonzero(lengths[text_ids] < CHUNK_BYTES)
    valid_mask = np.arange(CHUNK_BYTES) < lengths[text_ids[short_chunk_ids], None]
    chunks[short_chunk_ids] = np.where(valid_mask, chunks[short_chunk_ids], PADDING)
    return chunks, lengths_to_offsets(counts)


def predict(weights: Weights, texts: pa.Array) -> np.ndarray:
    """Return the probability of label 1 for each text."""
    chunks, chunk_offsets = chunk_texts(texts)
    maxima = [
        _convolve(weights.filters, batch).max(axis=0) for batch in _batch_chunks(chunks)
    ]
    return _forward_head(weights, np.concatenate(maxima), chunk_offsets)[-1]


def compute_gradients(weights: Weights, texts: pa.Array, labels: np.ndarray) -> Weights:
    """Backpropagate the mean cross-entropy loss. Max pooling routes gradients to the argmax."""
    chunks, chunk_offsets = chunk_texts(texts)
    maxima, max_indices = _max_pool_with_indices(weights.filters, chunks)
    hidden, pooled, probabilities = _forward_head(weights, maxima, chunk_offsets)
    counts = np.diff(chunk_offsets)
    text_ids = np.repeat(np.arange(len(texts)), counts)

    grad_logits = (probabilities - labels) / len(texts)
    max_mask = hidden == pooled[text_ids, HIDDEN_UNITS:]
    max_mask = max_mask / np.add.reduceat(max_mask, chunk_offsets[:-1])[text_ids]
    mean_weights, max_weights = np.split(weights.output, 2)
    grad_hidden = (
        mean_weights / counts[text_ids, None] + max_weights * max_mask
    ) * grad_logits[text_ids, None]
    grad_hidden *= hidden > 0
    grad_maxima = (grad_hidden @ weights.hidden.T).ravel()

    grad_filters = np.empty_like(weights.filters)
    for tap, grad_tap in enumerate(grad_filters):
        tokens = np.take_along_axis(chunks, max_indices + tap, axis=1)
        flat_indices = (tokens * FILTERS + np.arange(FILTERS)).ravel()
        grad_tap[:] = np.bincount(flat_indices, grad_maxima, grad_tap.size).reshape(
            grad_tap.shape
        )
    grad_hidden_params = maxima.T @ grad_hidden, grad_hidden.sum(axis=0)
    return Weights(
        grad_filters,
        *grad_hidden_params,
        grad_logits @ pooled,
        grad_logits.sum(keepdims=True)
    )


def train(texts: pa.Array, labels: np.ndarray, steps: int, seed: int) -> Weights:
    """Fit all layers with AdamW. Without examples of both classes, only the base rate is learned.

    Batches are class-balanced, so the prior log-odds are added to the output bias after training.
    """
    rng = np.random.default_rng(seed)
    weights = init_weights(rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
    for step in range(1, steps + 1) if all(map(len, class_indices)) else ():
        batch = np.concatenate(
            [rng.choice(indices, _BATCH_PER_CLASS) for indices in class_indices]
        )
        gradients = compute_gradients(weights, texts.take(batch), labels[batch])
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
        for param, grad, (exp_avg, exp_avg_sq) in zip(weights, gradients, moments):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            direction = (
                exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-6)
            )
            param -= learning_rate * (direction + _WEIGHT_DECAY * param)
    prior_odds = (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
    return weights._replace(output_bias=weights.output_bias + np.log(prior_odds))


def _find_repeated_word_ends(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of spaces after words that repeat the previous word in their text."""
    is_word_start = np.append(False, data == ord(" "))
    is_word_start[offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    words = binary_array(word_offsets, data)
    repeats = (
        np.flatnonzero(pc.equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False))
        + 1
    )
    starts = word_offsets[repeats]
    spaces = word_offsets[repeats + 1] - 1
    return spaces[(starts < spaces) & ~np.isin(starts, offsets)]


def _batch_chunks(chunks: np.ndarray) -> list[np.ndarray]:
    return [
        chunks[start : start + _CHUNK_BATCH_SIZE]
        for start in range(0, len(chunks), _CHUNK_BATCH_SIZE)
    ]


def _convolve(filters: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    """Return (window, chunk, filter) activations. With one-hot input, each tap is a table lookup."""
    by_position = np.ascontiguousarray(chunks.T, np.intp)
    activations = filters[0].take(by_position[:_WINDOWS_PER_CHUNK], axis=0)
    for tap in range(1, FILTER_WIDTH):
        activations += filters[tap].take(
            by_position[tap : tap + _WINDOWS_PER_CHUNK], axis=0
        )
    return activations


def _max_pool_with_indices(
    filters: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    maxima, max_indices = [], []
    for batch in _batch_chunks(chunks):
        activations = _convolve(filters, batch)
        batch_max = activations.max(axis=0)
        # Several times faster than argmax along the first axis.
        windows, flat_indices = np.divmod(
            np.flatnonzero(activations == batch_max), batch_max.size
        )
        batch_argmax = np.empty(batch_max.shape, np.intp)
        batch_argmax.ravel()[flat_indices] = windows
        maxima.append(batch_max)
        max_indices.append(batch_argmax)
    return np.concatenate(maxima), np.concatenate(max_indices)


def _forward_head(
    weights: Weights, maxima: np.ndarray, chunk_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return per-chunk hidden activations, their per-text mean and max, and the probabilities."""
    hidden = np.maximum(
        np.einsum("cf,fh->ch", maxima, weights.hidden) + weights.hidden_bias, 0
    )
    means = (
        np.add.reduceat(hidden, chunk_offsets[:-1]) / np.diff(chunk_offsets)[:, None]
    )
    pooled = np.hstack([means, np.maximum.reduceat(hidden, chunk_offsets[:-1])])
    return (
        hidden,
        pooled,
        sigmoid((pooled * weights.output).sum(axis=1) + weights.output_bias),
    )
