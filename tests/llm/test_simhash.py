import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from skywake.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    build_spanning_edges,
)
from tests.llm.texts import (
    assert_columns_preserved,
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    make_random_text,
)

ALL_BITS = 2**64 - 1


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def corpus():
    """Return a (row, fingerprint, near-duplicate group) tuple for each test document."""
    rng = random.Random(6)
    originals = [make_random_text(rng, 900) for _ in range(6)]
    rows = [
        (n, replace_random_words(rng, rng.choice(originals), rng.randrange(8)))
        for n in range(80)
    ]
    rows += [
        *make_edge_case_rows(rng),
        (None, originals[0].upper()),
        (None, originals[1]),
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = find_connected_components(
        fingerprints, find_pairs_within_distance(set(fingerprints), 4)
    )
    assert max(map(len, groups.values())) > 3
    return [
        (row, fingerprint, groups[fingerprint])
        for row, fingerprint in zip(rows, fingerprints)
    ]


def min_doc_id(corpus, group):
    ids = [
        doc_id
        for (doc_id, _), _, row_group in corpus
        if row_group == group and doc_id is not None
    ]
    return min(ids, default=None)


def test_groups_match_brute_force(spark, corpus):
    actual = find_near_duplicate_groups(
        make_documents_df(spark, [row for row, _, _ in corpus])
    ).collect()
    assert Counter(
        (r.doc_id, r.fingerprint & ALL_BITS, r.component_id) for r in actual
    ) == Counter(
        (row[0], fingerprint, min_doc_id(corpus, group))
        for row, fingerprint, group in corpus
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark, corpus):
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, [row for row, _, _ in corpus])
    )
    assert_columns_preserved(deduped_df)
    group_by_row = {row: group for row, _, group in corpus}
    assert Counter(
        (group_by_row[row.doc_id, row.text], row.doc_id) for row in deduped_df.collect()
    ) == {(group, min_doc_id(corpus, group)): 1 for group in group_by_row.values()}


@pytest.mark.parametrize(("distance", "tile_rows"), [(1, 2_048), (4, 10), (6, 2_048)])
def test_spanning_edges_preserve_components_and_sparsify_dense_clusters(
    spark, scattered, distance, tile_rows
):
    rng = random.Random(distance)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    originals = [rng.getrandbits(64) for _ in range(400)]
    fingerprints = {
        *originals,
        *(
            flip_random_bits(value, distance + n % 2)
            for n, value in enumerate(originals)
        ),
    }
    fingerprints |= {
        ALL_BITS,
        *(flip_random_bits(ALL_BITS, rng.randint(1, 2)) for _ in range(400)),
    }
    signed = pa.array(fingerprints, pa.uint64()).view(pa.int64())
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": signed}))
    edges_df = build_spanning_edges(fingerprints_df, distance, tile_rows)
    edges = [(a & ALL_BITS, b & ALL_BITS) for a, b in edges_df.collect()]
    pairs = find_pairs_within_distance(fingerprints, distance)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, pairs
    )
    assert distance == 1 or len(set(edges)) < len(pairs) / 3
