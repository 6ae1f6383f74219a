"""Bloom filtering before joins, to avoid shuffling rows (and their long texts) that cannot match."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creektally.execution import is_broadcastable
from creektally.llm.columns import unique_column_name

# Maximum size of the Bloom filter in 64-bit words, regardless of the number of keys.
FILTER_WORDS = 2**20
_BITS_PER_KEY = 3
# At this many keys per word, the false positive rate is about 50%.
_KEYS_PER_FULL_WORD = 32


def mark_possible_matches(
    df: DataFrame, lookup: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add the column ``flag_col``, which is false only if the row's ``key`` is not in ``lookup``.

    Uses a blocked Bloom filter, broadcast as a table of bounded size. It saturates at about thirty
    million keys. Above that it is skipped and every row is flagged, which does not affect results.
    """
    if (
        not is_broadcastable(lookup)
        and lookup.count() > _KEYS_PER_FULL_WORD * FILTER_WORDS
    ):
        return df.withColumn(flag_col, F.lit(True))
    word_col = unique_column_name(df, "_word")
    bits_col = unique_column_name(df, "_bits")
    word_index, bit_mask = _bloom_filter_position(key)
    bloom_filter = lookup.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(bit_mask).alias(bits_col)
    )
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col(word_col), "left")
    might_match = F.col(bits_col).bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return joined.withColumn(flag_col, might_match).drop(word_col, bits_col)


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``lookup`` and rows that cannot match."""
    flag_col = unique_column_name(df, "_possible")
    flagged = mark_possible_matches(df, lookup, key, flag_col)
    return flagged.filter(flag_col).drop(flag_col), flagged.filter(
        ~F.col(flag_col)
    ).drop(flag_col)


def filter_possible_matches(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return all rows whose ``key`` is in ``lookup``, plus any false positives."""
    return split_by_bloom_filter(df, lookup, key)[0]


def sparse_left_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join to a table that matches few rows, without shuffling rows that cannot match."""
    candidates, unmatched = split_by_bloom_filter(df, lookup, key)
    return candidates.join(lookup, key, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def _bloom_filter_position(key: str) -> tuple[Column, Column]:
    key_hash = F.xxhash64(key)
    positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % FILTER_WORDS
    return word_index, reduce(Column.bitwiseOR, masks)
