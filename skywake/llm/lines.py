"""Remove exact and near-duplicate lines using an exact set-similarity join.

1. Count all words in a fixed-size hash table to order them by frequency. Hash collisions only
   overestimate frequencies; the result is the same under any ordering.
2. Emit compact postings for each line's rarest words, packed by bucket and without the line text.
   The length, positional and parity filters keep only postings with a candidate match. Postings
   for a word frequent enough to fill a bucket on its own bypass the filters.
3. Join the candidates to their line text, group by word and verify Jaccard similarity. For skewed
   words, lines are first compared within their own partition, which resolves most of a large
   near-duplicate cluster. The remaining lines are then compared against all other partitions.
   Candidate pairs are never written or shuffled.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywake.functions import alias_columns
from skywake.llm import postings as P
from skywake.llm.arrays import (
    binary_array,
    iter_block_slices,
    byte_lengths,
    change_mask,
    unpack_binary_array,
    split_words,
)
from skywake.llm.columns import left_join_by_key, document_key, let
from skywake.llm.tasks import BLOCK_BYTES, pickle_by_value
from skywake.llm.tiles import find_skewed_keys, map_tiles
from skywake.sources.scratch import materialize, short_lived_shuffles, staged

SIMILARITY_THRESHOLD = 0.8
TILE_LINES = 1_024
POSTINGS_PER_BUCKET = 250_000

# A line with this many words counts as two short lines when estimating tile load.
_LONG_LINE = 512
_LINE_KEY = ["doc", "variant", "line"]
_POSTING_SCHEMA = ", ".join(
    f"{name} {'long' if P.POSTING[name].itemsize == 8 else 'int'}"
    for name in P.POSTING.names
)


def remove_near_duplicate_lines(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    common_word: int = POSTINGS_PER_BUCKET,
    tile_lines: int = TILE_LINES,
) -> DataFrame:
    """Remove lines similar to any earlier line from `text`; list their indices in `removed_lines`.

    Lines are split on line feeds and indexed from 0. Two lines are similar if their word sets
    (split on ASCII whitespace, A-Z lowercased) have a Jaccard similarity of at least `threshold`.
    Lines are ordered by document id, then line index. An earlier line counts as a match even if it
    is itself removed.

    All rows are preserved, though their text may become empty. Lines without words are kept, and
    null text stays null. Null ids sort last, and texts that share an id are ordered
    deterministically. Rows with the same id and text are treated as one document and get the same
    result. Empty input returns no rows. `common_word` (the frequency at which a word bypasses the
    filters) and `tile_lines` affect only how the work is partitioned.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = docs.filter(F.isnotnull("text")).select(
        *alias_columns(**document_key()), "text"
    )
    with short_lived_shuffles(docs.sparkSession):
        with staged(
            _find_candidate_postings(texts, threshold, common_word)
        ) as candidates:
            is_exact_duplicate = F.col("place") == P.EXACT_DUPLICATE
            with staged(
                _with_line_text(candidates.filter(~is_exact_duplicate), texts)
            ) as lines:
                matched = _find_duplicate_positions(lines, threshold, tile_lines)
                removals = materialize(
                    matched.unionByName(
                        candidates.filter(is_exact_duplicate).select(_LINE_KEY)
                    )
                    .groupBy("doc", "variant")
                    .agg(F.sort_array(F.collect_set("line")).alias("removed_lines"))
                )

    removed_lines = F.col("removed_lines")
    deduplicated_text = let(
        F.split("text", "\n"), lambda lines: _drop_lines(lines, removed_lines)
    )
    return left_join_by_key(docs, document_key(), removals).withColumns(
        {
            "text": F.when(removed_lines.isNull(), F.col("text")).otherwise(
                deduplicated_text
            ),
            "removed_lines": F.coalesce(removed_lines, F.array()),
        }
    )


def _drop_lines(lines: Column, removed_indices: Column) -> Column:
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
    )
    return F.array_join(F.transform(retained_indices, lambda i: F.get(lines, i)), "\n")


def _quantize_counts(counts: np.ndarray | int) -> np.ndarray:
    """Quantize counts to a one-byte log scale. Only counts below 2 map to level 0."""
    return (4 * np.log2(np.maximum(counts, 1))).astype(np.uint8)


def _estimate_word_frequencies(texts: DataFrame) -> tuple[np.ndarray, int, int]:
    """Return the quantized frequency counters (4 MB) and the corpus word and line counts."""
    line_counter = 1 << P.COUNTER_BITS

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(line_counter + 1, np.int64)
        for batch in batches:
            column = batch["text"].cast(pa.large_binary())
            for block in iter_block_slices(byte_lengths(column), BLOCK_BYTES):
                _, word_ids, vocabulary = split_words(column[block])
                counters = P.counter_indices(P.hash_words(vocabulary) >> 32)
                np.add.at(
                    counts, counters, np.bincount(word_ids, minlength=len(vocabulary))
                )
                counts[line_counter] += np.count_nonzero(
                    unpack_binary_array(column[block])[1] == ord("\n")
                )
            counts[line_counter] += len(column)
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {"counter": nonzero.astype(np.int32), "n": counts[nonzero]}
        )

    partial_counts = texts.select("text").mapInArrow(
        pickle_by_value(count_words), "counter int, n long"
    )
    totals = partial_counts.groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    levels = np.zeros(line_counter + 1, np.uint8)
    for batch in totals.to_batches():
        levels[batch["counter"].to_numpy()] = _quantize_counts(batch["n"].to_numpy())
    n_lines = sum(totals.filter(pc.field("counter") == line_counter)["n"].to_pylist())
    return levels, pc.sum(totals["n"], min_count=0).as_py() - n_lines, n_lines


def _find_candidate_postings(
    texts: DataFrame, threshold: float, common_word: int
) -> DataFrame:
    """Return the postings that the filters cannot rule out, plus exact-duplicate markers."""
    frequency, n_words, n_lines = _estimate_word_frequencies(texts)
    n_buckets = max(
        1, ceil(((1 - threshold) * n_words + n_lines) / POSTINGS_PER_BUCKET)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_block_slices(byte_lengths(batch["text"]), BLOCK_BYTES):
                postings = P.make_postings(batch[block], frequency, threshold)
                is_common = frequency[
                    P.counter_indices(postings["token"])
                ] >= _quantize_counts(common_word)
                # Postings that bypass the filters go to negative buckets by document, not by word.
                doc_buckets = -1 - (postings["doc"] ^ postings["variant"]) % n_buckets
                bypass = is_common | (postings["place"] == P.EXACT_DUPLICATE)
                yield _pack_postings(
                    postings,
                    np.where(bypass, doc_buckets, postings["token"] % n_buckets),
                )

    def filter_bucket(bucket: pa.Table) -> pa.Table:
        postings = unpack_binary_array(bucket["postings"].combine_chunks())[1].view(
            P.POSTING
        )
        if bucket["cell"][0].as_py() >= 0:
            postings = P.filter_candidate_postings(postings, threshold)
        return pa.table({name: postings[name].copy() for name in P.POSTING.names})

    packed = texts.mapInArrow(
        pickle_by_value(emit_postings), "cell long, postings binary"
    )
    return packed.groupBy("cell").applyInArrow(
        pickle_by_value(filter_bucket), _POSTING_SCHEMA
    )


def _pack_postings(postings: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(buckets)
    starts = np.flatnonzero(change_mask(buckets[order]))
    offsets = np.append(starts, len(order)) * postings.itemsize
    blobs = binary_array(offsets, postings.take(order).view(np.uint8))
    return pa.record_batch({"cell": buckets[order[starts]], "postings": blobs})


def _with_line_text(postings: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each posting's line as `text`, splitting every document only once."""
    join_keys = ["doc", "variant"]
    posting = F.struct(*(name for name in postings.columns if name not in join_keys))
    postings_by_doc = postings.groupBy(*join_keys).agg(
        F.collect_set(posting).alias("postings")
    )

    def attach_text(lines: Column) -> Column:
        return F.transform(
            "postings", lambda p: p.withField("text", F.get(lines, p["line"]))
        )

    joined = texts.dropDuplicates(join_keys).join(postings_by_doc, join_keys)
    return joined.select(*join_keys, F.inline(let(F.split("text", "\n"), attach_text)))


def _find_duplicate_positions(
    lines: DataFrame, threshold: float, tile_lines: int
) -> DataFrame:
    """Return the positions of lines similar to an earlier line. Positions may repeat."""
    load = (1 + F.col("size") / _LONG_LINE) / tile_lines

    def find_matches(df: DataFrame, skewed_keys: DataFrame) -> DataFrame:
        kernel = partial(P.later_matches, threshold=threshold)
        schema = "doc long, variant int, line int"
        return map_tiles(df, "token", skewed_keys, _LINE_KEY, kernel, schema)

    # With no build-side rows, each probe partition forms its own tile.
    probes = lines.withColumn("probe", F.lit(True))
    skewed_keys = find_skewed_keys(probes, "token", load)
    if skewed_keys.isEmpty():
        return find_matches(probes, skewed_keys)

    local_matches = materialize(find_matches(probes, skewed_keys))
    skewed_rows = probes.join(skewed_keys, "token", "left_semi")
    unmatched = materialize(skewed_rows.join(local_matches, _LINE_KEY, "left_anti"))
    combined = skewed_rows.withColumn("probe", F.lit(False)).unionByName(unmatched)
    return local_matches.unionByName(
        find_matches(combined, find_skewed_keys(combined, "token", load))
    )
