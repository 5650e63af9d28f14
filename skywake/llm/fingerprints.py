"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019) as native column expressions.

Standard MinHash treats a text as a set of k-mers, ignoring repetition and order. Order MinHash
treats each occurrence of a k-mer as a distinct element, and each signature slot hashes a few
minimal elements in text order. Two texts match in a slot only if they share those elements in the
same order, so similarity decreases with edit distance.

Each slot's permutation is a rotation of the same hash: its minimal elements are the first ones
after its offset on the hash ring. All slots can therefore share a single sort.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skywake.functions import ColumnOrName
from skywake.llm.columns import WORD, count_below, let

# Character-level tokenization, for short strings or scripts without spaces.
CHARACTER_PATTERN = r"(?s)."

# Pack the hash (high bits) and position (low bits) into one long so arrays sort without structs.
_POSITION_BITS = 30
_HASH_BITS = 33


def order_minhash(
    text: ColumnOrName = "text",
    k: int = 5,
    tuple_size: int = 2,
    slots: int = 64,
    symbol: str = WORD,
) -> Column:
    """Compute a text's signature, an array of `slots` integers, from k-mers of `symbol` matches.

    A text with fewer than `k` tokens forms a single k-mer. Null, empty and blank texts share one
    signature. As a column expression, this needs no shuffle and preserves ids, duplicate rows,
    other columns and empty tables. It runs in O(n log n) for n tokens, even on repetitive text.
    """
    if min(k, tuple_size, slots) < 1:
        raise ValueError("k, tuple_size and slots must be positive")
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(symbol), 0)
    kmers = let(
        F.transform(tokens, lambda token: F.xxhash64(token)),
        lambda hashes: _kmers(hashes, k),
    )
    rehashed_kmers = let(F.sort_array(kmers), _rehash_repeated_kmers)
    return let(
        F.sort_array(rehashed_kmers),
        lambda hash_ring: _signature(hash_ring, tuple_size, slots),
    )


def signature_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching slots: 1 for identical texts, near 0 for unrelated ones."""
    matches = F.filter(
        F.zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
    )
    return F.size(matches) / F.size(left)


def to_hex(signature: ColumnOrName) -> Column:
    """Encode a signature as a string with eight lowercase hex digits per slot."""
    unsigned = F.transform(
        signature, lambda slot: slot.cast("long").bitwiseAND(0xFFFFFFFF)
    )
    digits = F.transform(unsigned, lambda slot: F.lpad(F.hex(slot), 8, "0"))
    return F.lower(F.array_join(digits, ""))


def _pack_hash_position(hash_value: Column, position: Column) -> Column:
    return (
        F.shiftleft(F.shiftrightunsigned(hash_value, 64 - _HASH_BITS), _POSITION_BITS)
        + position
    )


def _unpack_hash(element: Column) -> Column:
    return F.shiftright(element, _POSITION_BITS)


def _unpack_position(element: Column) -> Column:
    return element.bitwiseAND((1 << _POSITION_BITS) - 1)


def _kmers(token_hashes: Column, k: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(token_hashes) - k + 1, F.lit(1)))
    return F.transform(
        starts,
        lambda start: _pack_hash_position(
            F.xxhash64(F.slice(token_hashes, start, k)), start
        ),
    )


def _rehash_repeated_kmers(kmers: Column) -> Column:
    """Rehash repeated k-mers by occurrence number. `kmers` must be sorted so repeats are adjacent."""

    def rehash_if_repeated(kmer: Column, index: Column) -> Column:
        hash_lower_bound = kmer - _unpack_position(kmer)
        occurrence = index - count_below(kmers, hash_lower_bound)
        rehashed = _pack_hash_position(
            F.xxhash64(_unpack_hash(kmer), occurrence), _unpack_position(kmer)
        )
        return F.when(F.get(kmers, index - 1) >= hash_lower_bound, rehashed).otherwise(
            kmer
        )

    return F.transform(kmers, rehash_if_repeated)


def _signature(hash_ring: Column, tuple_size: int, slots: int) -> Column:
    size = F.size(hash_ring)
    spacing = ((1 << _HASH_BITS + _POSITION_BITS) - 1) // slots

    def unpack_element(index: Column) -> Column:
        element = F.get(hash_ring, index % size)
        return F.struct(
            _unpack_position(element).alias("position"),
            _unpack_hash(element).alias("hash"),
        )

    def hash_tuple(start: Column) -> Column:
        indices = F.sequence(start, start + F.least(size, F.lit(tuple_size)) - 1)
        return F.hash(F.sort_array(F.transform(indices, unpack_element))["hash"])

    slot_offsets = F.sequence(F.lit(0), F.lit(spacing * (slots - 1)), F.lit(spacing))
    return F.transform(
        F.transform(slot_offsets, lambda offset: count_below(hash_ring, offset)),
        hash_tuple,
    )
