"""A Bloom filter stored as a small broadcast table, used to avoid shuffling unmatched rows in a large join."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    shiftright,
    shiftrightunsigned,
)

KEYS_PER_WORD = 3
BITS_PER_KEY = 4
# Caps the broadcast at this many rows of two 64-bit integers, regardless of the number of keys.
MAX_WORDS = 2**21


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, hash_col: str, max_words: int = MAX_WORDS
) -> DataFrame:
    """Keep rows whose 64-bit ``hash_col`` is in the materialized ``keys_df``, plus a few false positives.

    ``df`` is not shuffled. Each hash sets bits in a single 64-bit word, so a row costs one lookup. The false positive
    rate is about 1 in 400 for up to ``KEYS_PER_WORD * max_words`` keys, and higher beyond that. Null hashes never pass.
    """
    num_words = min(max(math.ceil(keys_df.count() / KEYS_PER_WORD), 1), max_words)
    bit_positions = (
        shiftright(hash_col, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bitmask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions),
    )
    word_index = shiftrightunsigned(hash_col, 6 * BITS_PER_KEY) % num_words
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == bloom_df["_word"]) & (
        bloom_df["_bits"].bitwiseAND(bitmask) == bitmask
    )
    return df.join(broadcast(bloom_df), might_contain, "left_semi")
