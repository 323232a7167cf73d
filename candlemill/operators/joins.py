"""Join helpers: salting for skewed keys and Bloom prefiltering for joins with few matches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_SALT_BUCKETS = 16

# Cap the Bloom filter at this many 64-bit words so it can always be broadcast. Each key sets a few bits in one word.
_SIEVE_WORDS = 2**20
_BITS_PER_KEY = 3


def salted_semi_join(
    df: DataFrame, keys_df: DataFrame, salt_cols: Sequence[str]
) -> DataFrame:
    """Semi-join `df` to `keys_df`, salting on `salt_cols` to spread each join key across several tasks.

    Both sides are reshuffled, so adaptive query execution can further split any partition that is still skewed.
    """
    salted_df = df.withColumn("salt", pmod(F.hash(*salt_cols), lit(_SALT_BUCKETS)))
    salted_keys_df = keys_df.withColumn(
        "salt", explode(lit(list(range(_SALT_BUCKETS))))
    )
    return salted_df.join(salted_keys_df, salted_keys_df.columns, "left_semi").drop(
        "salt"
    )


def prefilter_by_key_hash(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return all rows of `left_df` that match `right_df`, plus some false positives, without shuffling `left_df`.

    Use this to shrink a large table before an exact join. False positives grow with the number of keys in `right_df`.
    """
    return left_df.join(*_build_hash_filter(left_df, right_df, on), "left_semi")


def prefiltered_anti_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run an exact left anti join. `left_df` is read twice, but only rows that pass the Bloom filter are shuffled."""
    bloom_df, might_match = _build_hash_filter(left_df, right_df, on)
    false_positives_df = left_df.join(bloom_df, might_match, "left_semi").join(
        right_df, list(on), "left_anti"
    )
    return false_positives_df.unionByName(
        left_df.join(bloom_df, might_match, "left_anti")
    )


def _build_hash_filter(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter of `right_df`'s keys and the join condition that tests `left_df` against it."""
    # Cast to the left side's types, because equal values of different types hash differently.
    key_hash = xxhash64(*[col(name).cast(left_df.schema[name].dataType) for name in on])
    word_index = pmod(shiftright(key_hash, 32), lit(_SIEVE_WORDS))
    mask = lit(0)
    for i in range(_BITS_PER_KEY):
        bit_index = shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    bloom_df = right_df.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(mask).alias("sieve_bits")
    )
    return broadcast(bloom_df), (col("sieve_word") == word_index) & (
        col("sieve_bits").bitwiseAND(mask) == mask
    )
