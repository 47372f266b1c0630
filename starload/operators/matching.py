"""Semi and anti joins that filter a large history table by key without shuffling all of it."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    equal_null,
    floor,
    get,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from starload.operators.lookup import lookup_join
from starload.operators.scratch import materialize
from starload.operators.sizes import fits_broadcast

# Maximum Bloom filter size in 64-bit words. Gives a 2% false positive rate at 10 million keys.
SIEVE_WORDS = 2**21
# Storing one word per row would double the Bloom filter's broadcast size.
WORDS_PER_ROW = 32


def matching(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match one of the distinct ``keys`` (null-safe left semi join).

    The join reads the candidates twice, so they are materialized to broadcast the Bloom filter
    only once.
    """
    candidates = (
        rows
        if fits_broadcast(keys)
        else materialize(split_by_bloom_filter(rows, keys)[0])
    )
    return lookup_join(candidates, keys, keys.columns, "left_semi", null_safe=True)


def not_matching(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match none of the distinct ``keys`` (null-safe left anti join)."""
    candidates, non_candidates = (
        (rows, rows.limit(0))
        if fits_broadcast(keys)
        else split_by_bloom_filter(rows, keys)
    )
    unmatched = lookup_join(candidates, keys, keys.columns, "left_anti", null_safe=True)
    return unmatched.unionByName(non_candidates)


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches, without shuffling them.

    The ``keys`` are broadcast as a blocked Bloom filter of bounded size, in which each key sets
    three bits of one word. Too many keys only increase the false positive rate.
    """
    key_hash = xxhash64(*keys.columns)
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    word_index = pmod(key_hash, SIEVE_WORDS).cast("int")
    row_index = floor(word_index / WORDS_PER_ROW)
    slot = word_index % WORDS_PER_ROW

    key_masks = keys.select(
        row_index.alias("_row"), slot.alias("_slot"), mask.alias("_mask")
    )
    slot_masks = (
        when(col("_slot") == n, col("_mask")).otherwise(0) for n in range(WORDS_PER_ROW)
    )
    bloom_filter = key_masks.groupBy("_row").agg(
        array(*map(bit_or, slot_masks)).alias("_words")
    )
    joined = rows.join(broadcast(bloom_filter), row_index == col("_row"), "left")
    might_match = equal_null(get("_words", slot).bitwiseAND(mask), mask)
    return joined.filter(might_match).select(*rows.columns), joined.filter(
        ~might_match
    ).select(*rows.columns)
