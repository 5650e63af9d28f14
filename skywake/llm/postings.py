"""Kernels for the line-level set-similarity join: posting generation, filtering and verification.

When every line's words are sorted in one global order, similar lines share a word in their prefixes
(prefix filter). A posting represents one prefix word of one line. Assuming it is the first word two
lines share, the posting gives a lower bound on the number of words they differ in, using line size
(length filter), word counts before and after it (positional filter; Xiao, Wang, Lin and Yu, 2008),
and a 128-bit parity bitmap of the words after it (Sandes, Teodoro and Melo, 2017). It also stores
hashes of the two preceding words. Lines that share one of those are already compared under that
word, so even very long near duplicates are compared under only a few words.
"""

from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from skywake.llm.arrays import (
    change_mask,
    distinct_pairs,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)

POSTING = np.dtype(
    [
        ("doc", "i8"),
        ("variant", "i4"),
        ("line", "i4"),
        ("token", "i4"),
        ("size", "i4"),
        ("place", "i4"),
        ("previous", "i8"),
        ("second_previous", "i8"),
        ("rest_low", "i8"),
        ("rest_high", "i8"),
    ]
)
# Sentinel `place` value: the line is an exact duplicate of an earlier one and needs no search.
EXACT_DUPLICATE = -1

COUNTER_BITS = 22

_EPSILON = 1e-9
_SIZE_BITS = 20


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a signed 64-bit hash of each word. The upper 32 bits are the word's `token`."""
    hashes = map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(words)).view(np.int64)


def counter_indices(tokens: np.ndarray) -> np.ndarray:
    """Return the frequency counter index for each token."""
    return tokens & (1 << COUNTER_BITS) - 1


def make_postings(
    docs: pa.RecordBatch, frequency: np.ndarray, threshold: float
) -> np.ndarray:
    """Build the postings for a block of documents.

    Each repeat of an identical line gets a single `EXACT_DUPLICATE` marker instead. `frequency`
    orders the counters and is 0 for those whose word occurs only once in the corpus.
    """
    docs = docs.sort_by([("doc", "ascending"), ("variant", "ascending")])
    docs = docs.filter(change_mask(docs["doc"].to_numpy(), docs["variant"].to_numpy()))
    lines_by_doc = pc.split_pattern(docs["text"].cast(pa.large_binary()), b"\n")
    lines = lines_by_doc.flatten().dictionary_encode()
    text_ids = lines.indices.to_numpy()
    first_lines = np.unique(text_ids, return_index=True)[1]

    posting_text_ids, postings, sizes = _build_prefix_postings(
        lines.dictionary, frequency, threshold
    )
    is_duplicate = sizes[text_ids] > 0
    is_duplicate[first_lines] = False
    duplicate_markers = np.zeros(is_duplicate.sum(), POSTING)
    duplicate_markers["place"] = EXACT_DUPLICATE

    postings = np.concatenate([postings, duplicate_markers])
    line_indices = np.concatenate(
        [first_lines[posting_text_ids], np.flatnonzero(is_duplicate)]
    )
    doc_indices = pc.list_parent_indices(lines_by_doc).to_numpy()[line_indices]
    postings["doc"] = docs["doc"].to_numpy()[doc_indices]
    postings["variant"] = docs["variant"].to_numpy()[doc_indices]
    postings["line"] = line_indices - lines_by_doc.offsets.to_numpy()[doc_indices]
    return postings


def filter_candidate_postings(postings: np.ndarray, threshold: float) -> np.ndarray:
    """Return the postings that pass the filters when paired with another of the same token."""
    max_size = (1 << _SIZE_BITS) - 1
    spare_bits = 32 - _SIZE_BITS
    token_keys = postings["token"].astype(np.int64) << _SIZE_BITS
    sort_keys = token_keys | np.minimum(postings["size"], max_size)
    order = np.argsort(
        sort_keys << spare_bits | postings["rest_low"] % ((1 << spare_bits) - 3)
    )

    # Group postings with identical filter fields so that each group is evaluated once.
    fields = {
        name: postings[name][order] for name in ("token", *_CandidateFilters.FIELDS)
    }
    is_first = change_mask(*fields.values())
    group_ids = np.cumsum(is_first) - 1
    filters = _CandidateFilters(
        {name: values[is_first] for name, values in fields.items()}, threshold
    )
    matched = (np.bincount(group_ids) > 1) & (filters.place == 0)

    # Length filter: sorting by size puts each posting's candidates immediately after it.
    first_rows = order[is_first]
    size_limits = np.minimum(filters.size / threshold + _EPSILON, max_size).astype(
        np.int64
    )
    ends = sort_keys[first_rows].searchsorted(
        token_keys[first_rows] | size_limits, "right"
    )
    shorter = np.flatnonzero(filters.place <= filters.slack)

    def mark_matches(
        probes: np.ndarray,
        candidates: np.ndarray,
        cursors: np.ndarray,
        stops: np.ndarray,
    ) -> None:
        """Scan each probe's range of `candidates` until the probe has a match."""
        while len(probes):
            active = (cursors < stops) & ~matched[probes]
            probes = probes[active]
            cursors = cursors[active]
            stops = stops[active]
            passed = filters.passed(probes, candidates[cursors])
            matched[probes[passed]] = matched[candidates[cursors[passed]]] = True
            cursors += 1

    mark_matches(shorter, np.arange(len(ends)), shorter + 1, ends[shorter])
    # Probes that stopped early may have more matches, so check unmatched postings against them.
    stopped = shorter[matched[shorter]]
    unmatched = np.flatnonzero(~matched)
    mark_matches(
        unmatched,
        stopped,
        ends[stopped].searchsorted(unmatched, "right"),
        stopped.searchsorted(unmatched),
    )
    return postings[order[matched[group_ids]]]


def later_matches(
    tiles: pa.RecordBatch, starts: np.ndarray, threshold: float
) -> pa.RecordBatch:
    """Return the positions of probes whose `text` is similar to an earlier line in their tile.

    Each probe scans its tile from the start and stops at the first match, so a cluster of near
    duplicates costs about one comparison per line.
    """
    positions = tiles.select(["doc", "variant", "line"])
    line_numbers = np.cumsum(
        change_mask(starts, *(column.to_numpy() for column in positions.columns))
    )
    filters = _CandidateFilters(
        {name: tiles[name].to_numpy() for name in _CandidateFilters.FIELDS}, threshold
    )
    word_sets = _WordSets(tiles["text"])
    matched = np.zeros(len(tiles), bool)
    probes = np.flatnonzero(tiles["probe"].to_numpy(zero_copy_only=False))
    candidates = starts[probes]
    while len(probes):
        active = (line_numbers[candidates] < line_numbers[probes]) & ~matched[probes]
        probes = probes[active]
        candidates = candidates[active]
        passed = filters.passed(probes, candidates)
        if len(passed):
            similarity = word_sets.jaccard(probes[passed], candidates[passed])
            matched[probes[passed]] = similarity >= threshold
        candidates += 1
    return positions.filter(matched)


def _build_prefix_postings(
    lines: pa.Array, frequency: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each posting's line index, the postings (line keys unset), and each line's size."""
    rows, word_ids, vocabulary = split_words(lines)
    hashes = hash_words(vocabulary)
    levels = frequency[counter_indices(hashes >> 32)]
    hash_order = np.argsort(hashes)
    frequency_order = hash_order[np.argsort(levels[hash_order], kind="stable")]
    hashes = hashes[frequency_order]
    levels = levels[frequency_order]
    ranks = np.empty(len(hashes), np.int32)
    ranks[frequency_order] = np.arange(len(hashes))
    rows, word_ids = distinct_pairs(rows, ranks[word_ids])

    offsets = rows.searchsorted(np.arange(len(lines) + 1))
    sizes = np.diff(offsets)
    min_overlap = np.ceil(threshold * sizes - _EPSILON).astype(np.int64)
    prefix_indices = concat_ranges(
        offsets[:-1], np.minimum(sizes - min_overlap + 1, sizes)
    )
    prefix_indices = prefix_indices[levels[word_ids[prefix_indices]] > 0]
    line_indices = rows[prefix_indices]

    postings = np.zeros(len(prefix_indices), POSTING)
    postings["token"] = hashes[word_ids[prefix_indices]] >> 32
    postings["size"] = sizes[line_indices]
    postings["place"] = prefix_indices - offsets[line_indices]
    for lag, name in enumerate(("previous", "second_previous"), start=1):
        previous_hashes = hashes[word_ids.take(prefix_indices - lag, mode="clip")]
        postings[name] = np.where(postings["place"] >= lag, previous_hashes, 0)
    for half, name in enumerate(("rest_low", "rest_high")):
        bits = (hashes >> 6 & 1 == half).astype(np.int64) << (hashes & 63)
        parities = np.bitwise_xor.accumulate(bits[word_ids])
        postings[name] = (
            parities[prefix_indices] ^ parities[offsets[line_indices + 1] - 1]
        )
    return line_indices, postings, sizes


class _CandidateFilters:
    """Prunes posting pairs whose token cannot be the first one shared by two similar lines."""

    FIELDS = ("size", "place", "previous", "second_previous", "rest_low", "rest_high")

    def __init__(self, fields: dict[str, np.ndarray], threshold: float):
        self.size, self.place, *self._earlier, low, high = map(fields.get, self.FIELDS)
        self._low = low.view(np.uint64)
        self._high = high.view(np.uint64)
        # Two lines are similar if the number of differing words is at most the sum of their slacks.
        self.slack = self.size * (1 - threshold) / (1 + threshold) + _EPSILON
        self._left = self.slack - self.place

    def passed(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the indices of pairs that pass all filters, applying the cheapest filter first."""
        budget = self._left[a] + self._left[b]
        hamming = np.bitwise_count(self._low[a] ^ self._low[b])
        remaining = np.flatnonzero(hamming <= budget)
        if not len(remaining):
            return remaining
        a, b, budget, hamming = (
            values[remaining] for values in (a, b, budget, hamming)
        )
        hamming = hamming + np.bitwise_count(self._high[a] ^ self._high[b])
        suffix_size_diff = np.abs(
            self.size[a] - self.place[a] - self.size[b] + self.place[b]
        )
        is_candidate = np.maximum(hamming, suffix_size_diff) <= budget
        for previous_a, previous_b in product(self._earlier, repeat=2):
            is_candidate &= (previous_a[a] != previous_b[b]) | (previous_a[a] == 0)
        return remaining[is_candidate]


class _WordSets:
    """Per-line sets of distinct words, compared by value rather than by hash."""

    def __init__(self, texts: pa.Array):
        encoded = texts.cast(pa.large_binary()).dictionary_encode()
        self._set_of = encoded.indices.to_numpy().astype(np.int64)
        set_ids, self._words = distinct_pairs(*split_words(encoded.dictionary)[:2])
        self._members = set_ids << 32 | self._words
        self._sizes = np.bincount(set_ids)
        self._starts = lengths_to_offsets(self._sizes)

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        similarity = np.ones(len(left))
        unequal = np.flatnonzero(self._set_of[left] != self._set_of[right])
        a = self._set_of[left[unequal]]
        b = self._set_of[right[unequal]]
        sizes = self._sizes[a]
        keys = (
            np.repeat(b << 32, sizes)
            | self._words[concat_ranges(self._starts[a], sizes)]
        )
        found = (
            self._members.take(self._members.searchsorted(keys), mode="clip") == keys
        )
        intersection = np.diff(lengths_to_offsets(found)[lengths_to_offsets(sizes)])
        similarity[unequal] = intersection / (sizes + self._sizes[b] - intersection)
        return similarity
