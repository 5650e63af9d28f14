"""Approximate nearest-neighbour search across owners by Jaccard similarity, using MinHash LSH."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skywake.functions import alias_columns
from skywake.operators.keys import first_per_key
from skywake.sources.scratch import materialize

_NUM_MINHASHES = 64
# Maps band width to stride. Sets with similarity 0.6 miss all of the narrowest bands with
# probability below one in a million. Wider bands isolate the nearest neighbours in dense clusters.
_LSH_BANDS = {2: 2, 3: 2, 4: 2, 5: 2, 6: 2, 8: 4, 16: 16}
# Small sets also get exact buckets, as their MinHashes are too sensitive to a one-token difference.
_SMALL_SET_SIZE = 16
# The 64-bit words of a set's parity bitmap, in which each token flips one bit.
_PARITY_COLUMNS = ("parity_0", "parity_1")


def find_best_matches(sets: DataFrame, min_similarity: float) -> DataFrame:
    """Find each set's approximate best match among sets with a different owner.

    The input holds distinct sets as `id`, sorted `tokens` and `owner`. A null owner means multiple
    owners: such a set matches itself and can also be the match for any other set.
    Returns `id`, `match_id` and their exact `similarity`, which is at least `min_similarity`.
    The match is the best candidate from `generate_candidate_pairs`, so it is very likely, but not
    guaranteed, to be near-optimal.

    Sets in dense clusters have many candidates, and their tokens would be shuffled once for each.
    To avoid this, the candidate with the highest upper bound (`ceiling`) is scored first, and
    candidates whose upper bound is below that score are pruned.
    """
    self_match_cols = alias_columns(match_id="id", similarity=F.lit(1.0))
    self_matches = sets.filter(F.isnull("owner")).select("id", *self_match_cols)
    # Use a surrogate key: IDs can be long and would be shuffled once per bucket and candidate pair.
    surrogate_key = F.monotonically_increasing_id().alias("number")
    numbered = materialize(sets.select(surrogate_key, "id", "tokens", "owner"))
    pairs = materialize(generate_candidate_pairs(numbered, min_similarity, "number"))
    top_candidates = first_per_key(
        pairs, ["number"], [F.desc("ceiling"), "match_number"]
    )
    initial_matches = materialize(_scored(top_candidates, numbered))
    thresholds = initial_matches.select(
        "number", *alias_columns(leader="match_number", reached="similarity")
    )
    remaining_candidates = pairs.join(thresholds, "number").filter(
        "ceiling >= reached AND match_number <> leader"
    )
    scored_pairs = initial_matches.unionByName(_scored(remaining_candidates, numbered))
    best_matches = first_per_key(
        scored_pairs, ["number"], [F.desc("similarity"), "match_id"]
    )
    valid_matches = best_matches.filter(F.col("similarity") >= min_similarity)
    return valid_matches.select(self_matches.columns).unionByName(self_matches)


def _scored(pairs: DataFrame, numbered: DataFrame) -> DataFrame:
    """Look up each pair's IDs and tokens, and compute its exact Jaccard `similarity`."""
    tokens = numbered.select("number", "id", "tokens")
    intersection_size = F.size(F.array_intersect("tokens", "match_tokens"))
    similarity = intersection_size / (
        F.size("tokens") + F.size("match_tokens") - intersection_size
    )
    return (
        pairs.join(
            tokens.toDF("match_number", "match_id", "match_tokens"), "match_number"
        )
        .join(tokens, "number")
        .select(
            "number",
            "match_number",
            "id",
            "match_id",
            *alias_columns(similarity=similarity),
        )
    )


def generate_candidate_pairs(
    sets: DataFrame, min_similarity: float, id_col: str = "id"
) -> DataFrame:
    """Pair each set with two members of each of its LSH buckets, as `id_col` and `match_<id_col>`.

    The two are the first and last members in a pseudorandom order that differs per bucket, so the
    work is linear in bucket size. Every set is assigned to over 170 buckets, so even a bucket that
    contains all sets holds less than 1% of the rows.

    `ceiling` is an upper bound on a pair's similarity. Pairs whose bound is below `min_similarity`
    are dropped.
    """
    member_hash = F.xxhash64("bucket", "id").alias("draw")
    members = _assign_lsh_buckets(sets).select(
        "bucket", member_hash, "owner", id_col, "size", *_PARITY_COLUMNS
    )
    # Repartition and sort first to avoid shuffling and sorting the structs built below.
    members = members.repartition("bucket").sortWithinPartitions("bucket")
    # Order by owner first, so in a multi-owner bucket any row's owner differs from the first or last member's.
    owner_hash = F.xxhash64("bucket", "owner").alias("owner_draw")
    member = F.struct(owner_hash, "draw", "owner", id_col, "size", *_PARITY_COLUMNS)
    bucket_window = Window.partitionBy("bucket")
    return (
        members.withColumn(
            "ends",
            F.array(
                F.min(member).over(bucket_window), F.max(member).over(bucket_window)
            ),
        )
        .filter(f"owner IS NOT NULL AND ends[0].{id_col} <> ends[1].{id_col}")
        .withColumn("match", F.explode("ends"))
        .withColumn("ceiling", _similarity_upper_bound(F.col("match")))
        .filter(
            ~F.equal_null("owner", "match.owner") & (F.col("ceiling") >= min_similarity)
        )
        .select(id_col, F.col("match")[id_col].alias(f"match_{id_col}"), "ceiling")
        .distinct()
    )


def _similarity_upper_bound(other: Column) -> Column:
    """Compute an upper bound on a row's similarity to `other` from set sizes and parity bitmaps.

    Shared tokens flip the same bits, so each differing bit implies a token that only one set has.
    """
    hamming_distance = sum(
        F.bit_count(F.col(name).bitwiseXOR(other[name])) for name in _PARITY_COLUMNS
    )
    total_size = F.col("size") + other["size"]
    max_intersection = F.least(
        "size", other["size"], F.floor((total_size - hamming_distance) / 2)
    )
    return max_intersection / (total_size - max_intersection)


def _parity_word(word_index: int) -> Column:
    """Compute one 64-bit word of the parity bitmap of `tokens`."""

    def flip_token_bit(acc: Column, token: Column) -> Column:
        bit_index = (
            F.pmod(F.hash(token), F.lit(64 * len(_PARITY_COLUMNS))) - 64 * word_index
        )
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        return F.when(bit_index.between(0, 63), acc.bitwiseXOR(mask)).otherwise(acc)

    return F.aggregate("tokens", F.lit(0).cast("long"), flip_token_bit)


def _assign_lsh_buckets(sets: DataFrame) -> DataFrame:
    """Return one row per set and `bucket`.

    Buckets are hashes of each MinHash band, of the full set and, for small sets, of each
    leave-one-out subset.
    """
    signature = F.transform(
        F.sequence(F.lit(1), F.lit(_NUM_MINHASHES)),
        lambda seed: F.array_min(
            F.transform("tokens", lambda token: F.xxhash64(seed, token))
        ),
    )

    def hash_bands(width: int, stride: int) -> Column:
        starts = F.sequence(F.lit(1), F.lit(_NUM_MINHASHES - width + 1), F.lit(stride))
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice("signature", start, width))
        )

    leave_one_out_hashes = F.transform(
        "tokens", lambda token: F.xxhash64(F.array_remove("tokens", token))
    )
    buckets = F.concat(
        *(hash_bands(width, stride) for width, stride in _LSH_BANDS.items()),
        F.array(F.xxhash64("tokens")),
        F.when(F.col("size") <= _SMALL_SET_SIZE, leave_one_out_hashes).otherwise(
            F.array()
        ),
    )
    parity_exprs = {
        name: _parity_word(word_index)
        for word_index, name in enumerate(_PARITY_COLUMNS)
    }
    with_signatures = sets.withColumns(
        {"size": F.size("tokens"), "signature": signature, **parity_exprs}
    )
    return with_signatures.withColumn("bucket", F.explode(buckets))
