"""Use a Bloom filter to drop most non-matching rows before a join shuffles them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    collect_list,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from tillbook.llm.workspace import stored

KEYS_PER_WORD = 4

# Maximum filter size in 64-bit words (4 MB).
MAX_WORDS = 1 << 19


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all rows of `df` whose key is in `keys_df`, plus any Bloom filter false positives.

    `keys_df` should already be materialized, and the key must have the same type on both sides.
    """
    num_words = min(keys_df.count() // KEYS_PER_WORD + 1, MAX_WORDS)
    key_hash = xxhash64(key)
    word_index = pmod(shiftright(key_hash, 6), lit(num_words))
    bit_index = key_hash.bitwiseAND(63).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    nonzero_words = keys_df.groupBy(word_index.alias("id")).agg(
        bit_or(mask).alias("bits")
    )
    all_words = stored(
        df.sparkSession.range(num_words).join(nonzero_words, "id", "left").coalesce(1)
    )
    bitmap = all_words.agg(
        sort_array(collect_list(struct("id", "bits")))["bits"]
    ).scalar()
    return df.filter(bit_get(bitmap[word_index], bit_index) == 1)
