"""Near-duplicate detection with SimHash and the anchor points algorithm (Afrati et al., ICDT 2014).

The anchors are the codewords of the Hamming code of length 31, a covering code of radius 1: every
31-bit string is within one bit of exactly one anchor, its home anchor. A string within t bits of it
is then within 1 + t bits of that anchor. Replicating each string to all anchors within the covering
radius plus the threshold, and comparing it with the strings homed there, therefore misses no pair.

One code over all 64 bits would need tens of thousands of replicas per fingerprint. But fingerprints
that differ in d bits differ in at most d / 2 within one of their halves, so the code is applied to
31 bits of each half, with half the threshold. At d = 4 that is 156 of 67 million anchors per half.
"""

from functools import partial, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skywake.functions import ColumnOrName, alias_columns
from skywake.llm.columns import (
    document_key,
    json_literal,
    tiebreak_columns,
    unique_column_name,
)
from skywake.llm.tasks import apply_kernel, text_bytes
from skywake.llm.tiles import find_skewed_keys, map_tiles
from skywake.operators.components import connected_components
from skywake.sources.scratch import materialize, staged

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_ROWS = 2_048

_HASH_SEED = 42
_CODE_BITS = 31
_CHECK_BITS = 5
_COVERING_RADIUS = 1
_HASHES_PER_SUM = 1 << 15
_FINGERPRINTS_PER_TASK = 100_000


def simhash(text: ColumnOrName = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long: the bitwise majority of all its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words`
    words forms one shingle; a null text, or one without words, hashes to 0.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _simhash(doc, shingle_words) for doc in texts.to_numpy(zero_copy_only=False)
        )
        return pa.array(np.fromiter(fingerprints, np.int64, len(texts)))

    return apply_kernel(kernel, text_bytes(text), "long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's smallest id).

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Texts without
    words all have fingerprint 0 and match like any others. Rows with a null or duplicate id are all
    preserved and matched on their own text; a component with only null ids has a null
    `component_id`. Other columns are ignored, and empty input gives empty output.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    # Materialize both sides: Spark only splits a skewed fingerprint when joining two plain tables.
    representatives = materialize(
        _find_group_representatives(fingerprints, F.col("doc_id"), max_distance)
    )
    return fingerprints.join(representatives, "fingerprint").select(
        "doc_id", "fingerprint", F.col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls last. Ties are broken by row content.
    """
    key = F.struct(*alias_columns(**document_key()))
    fingerprint = simhash("text", shingle_words)
    fingerprints = materialize(
        docs.select(*alias_columns(key=key, fingerprint=fingerprint))
    )
    key_col = unique_column_name(docs, "_key")
    row_number_col = unique_column_name(docs, "_place")
    representatives = _find_group_representatives(
        fingerprints, F.col("key"), max_distance
    ).filter("own = first")
    key_window = Window.partitionBy(key_col).orderBy(*tiebreak_columns(docs))
    return (
        docs.withColumn(key_col, key)
        .withColumn(row_number_col, F.row_number().over(key_window))
        .filter(F.col(row_number_col) == 1)
        .join(
            representatives.select(F.col("first").alias(key_col)), key_col, "left_semi"
        )
        .drop(key_col, row_number_col)
    )


def build_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges (`src`, `dst`) that span each group of distinct, near-duplicate fingerprints.

    Skewed anchors are split into tiles, and each task emits a spanning forest of the pairs it
    finds, so a large group produces neither an oversized task nor an edge for every pair.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError(
            "max_distance must be from 0 to 7; beyond, the copies run into thousands"
        )
    # Replication grows the data over 100x, so size partitions by row count, not by input bytes.
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, fingerprints.count() // _FINGERPRINTS_PER_TASK)
    halves = (
        fingerprints.repartition(num_partitions)
        .select(
            "fingerprint",
            F.explode(
                F.array(_tagged_fingerprint_half(0), _tagged_fingerprint_half(1))
            ).alias("half"),
        )
        .withColumn("syndrome", _syndrome(F.col("half")))
    )
    home_masks = F.get(
        json_literal(_build_correction_masks(_COVERING_RADIUS), "array<array<long>>"),
        "syndrome",
    )
    with_home_anchor = halves.withColumn(
        "home", F.col("half").bitwiseXOR(home_masks[0])
    )

    masks_by_syndrome = json_literal(
        _build_correction_masks(_COVERING_RADIUS + max_distance // 2),
        "array<array<long>>",
    )
    home_anchors = with_home_anchor.select(F.col("home").alias("anchor")).distinct()
    replicas = (
        with_home_anchor.withColumn(
            "correction", F.explode(F.get(masks_by_syndrome, "syndrome"))
        )
        .withColumn("anchor", F.col("half").bitwiseXOR(F.col("correction")))
        # A pair would otherwise be compared at both home anchors; the higher one is enough.
        .filter("anchor >= home")
        .select("anchor", "fingerprint", F.expr("anchor <> home").alias("visitor"))
        .join(home_anchors.hint("shuffle_hash"), "anchor", "left_semi")
    )
    with staged(replicas) as candidates:
        build_rows = candidates.filter("NOT visitor").withColumn("probe", F.lit(False))
        rows = build_rows.unionByName(candidates.withColumn("probe", F.lit(True))).drop(
            "visitor"
        )
        skewed_keys = find_skewed_keys(rows, "anchor", F.lit(1 / tile_rows))
        find_edges = partial(_find_tile_edges, max_distance=max_distance)
        sort_cols = ["probe", "fingerprint"]
        return materialize(
            map_tiles(
                rows, "anchor", skewed_keys, sort_cols, find_edges, "src long, dst long"
            )
        )


def _find_group_representatives(
    fingerprints: DataFrame, rank: Column, max_distance: int
) -> DataFrame:
    """Return each distinct `fingerprint` with its minimum `rank` (`own`) and its group's (`first`)."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(rank).alias("own"))
    )
    edges = build_spanning_edges(distinct.select("fingerprint"), max_distance)
    groups = connected_components(edges).toDF("fingerprint", "group")
    representatives = (
        distinct.join(groups, "fingerprint")
        .groupBy("group")
        .agg(F.min("own").alias("first"))
    )
    return distinct.join(
        groups.join(representatives, "group"), "fingerprint", "left"
    ).select("fingerprint", "own", F.coalesce("first", "own").alias("first"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_SUM):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_SUM].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0]


def _tagged_fingerprint_half(half_index: int) -> Column:
    """Extract 31 bits from one half of `fingerprint`, tagged with `half_index` in the next bit."""
    bits = F.shiftright("fingerprint", 32 * half_index).bitwiseAND(
        (1 << _CODE_BITS) - 1
    )
    return bits + (half_index << _CODE_BITS)


def _syndrome(bits: Column) -> Column:
    """Compute the Hamming syndrome: the XOR of the 1-based set bit positions, 0 for codewords."""
    masks = [
        sum(1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> check_bit & 1)
        for check_bit in range(_CHECK_BITS)
    ]
    parities = (F.bit_count(bits.bitwiseAND(mask)) % 2 for mask in masks)
    return sum(
        F.shiftleft(parity, check_bit) for check_bit, parity in enumerate(parities)
    )


def _build_correction_masks(radius: int) -> list[list[int]]:
    """List, per syndrome, all XOR masks of at most `radius` bits that map a string to an anchor."""
    masks: list[list[int]] = [[] for _ in range(1 << _CHECK_BITS)]
    for weight in range(radius + 1):
        for positions in combinations(range(1, _CODE_BITS + 1), weight):
            masks[reduce(xor, positions, 0)].append(
                sum(1 << pos - 1 for pos in positions)
            )
    return masks


def _find_tile_edges(
    tiles: pa.RecordBatch, starts: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Match probe rows to their tile's build rows, which sort first, and return spanning edges."""
    fingerprints, nodes = np.unique(
        tiles["fingerprint"].to_numpy(), return_inverse=True
    )
    bits = tiles["fingerprint"].to_numpy().view(np.uint64)
    is_probe = tiles["probe"].to_numpy(zero_copy_only=False)
    roots = np.arange(len(fingerprints))
    probe_idx = np.flatnonzero(is_probe & ~is_probe[starts])
    build_idx = starts[probe_idx]
    while len(probe_idx):
        is_match = np.bitwise_count(bits[probe_idx] ^ bits[build_idx]) <= max_distance
        roots = _union_find(
            roots, nodes[probe_idx[is_match]], nodes[build_idx[is_match]]
        )
        has_next = ~is_probe[build_idx + 1]
        probe_idx = probe_idx[has_next]
        build_idx = build_idx[has_next] + 1
    has_parent = roots != np.arange(len(fingerprints))
    return pa.record_batch(
        {"src": fingerprints[has_parent], "dst": fingerprints[roots[has_parent]]}
    )


def _union_find(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union each (`src`, `dst`) pair of nodes and return every node's root."""
    while (roots[src] != roots[dst]).any():
        edge_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
