"""Bloom filter anti join that removes keys from a large table without a full shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from loadledger.operators.skew import fits_broadcast, lookup_join

# Maximum Bloom filter size in 64-bit words, about 30 MB when broadcast. Exceeding its capacity
# sends more false positives through the exact join but does not affect the result.
MOST_FILTER_WORDS = 1_000_000
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def bloom_anti_join(
    df: DataFrame, excluded: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join a large ``df`` with a much smaller ``excluded``. Both are scanned more than once.

    If the keys are too large to broadcast, a Bloom filter of them is broadcast instead. Definite
    non-matches skip the shuffle; only candidate matches are shuffled and compared exactly.
    """
    excluded = excluded.select(*keys)
    # Equal keys only produce the same hash if their data types match.
    if fits_broadcast(excluded) or excluded.dtypes != df.select(*keys).dtypes:
        return lookup_join(df, excluded, keys, "left_anti")
    num_words = min(1 + excluded.count() // _KEYS_PER_WORD, MOST_FILTER_WORDS)
    word, mask = _bloom_word_and_mask(xxhash64(*keys), num_words)
    bloom = broadcast(
        excluded.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    candidates, unmatched = (
        df.join(bloom, might_contain, how) for how in ("left_semi", "left_anti")
    )
    return lookup_join(candidates, excluded, keys, "left_anti").unionByName(unmatched)


def _bloom_word_and_mask(key_hash: Column, num_words: int) -> tuple[Column, Column]:
    """Return a key's word index and bit mask. Six hash bits pick each bit; the rest, the word."""
    offsets = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), offset) for offset in offsets
    )
    return pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), num_words), reduce(
        _bitwise_or, bits
    )


def _bitwise_or(first: Column, second: Column) -> Column:
    return first.bitwiseOR(second)
