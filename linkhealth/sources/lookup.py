"""Bulk key lookups that prefilter a large table to avoid shuffling non-matching rows.

The lookup keys are aggregated into a blocked Bloom filter (Putze et al., "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007), with one row per block. At two bytes per key, the filter
can be broadcast even when the keys themselves are far too large to broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

# The false positive rate is about 0.1% up to 33 million keys, where the filter reaches this size
# limit. The rate then rises to 1% at 50 million keys and 50% at 170 million.
MAX_FILTER_BYTES = 64 * 1024**2

# A key sets one bit in each 64-bit word of its block.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 32


def filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    *keys: str,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Semi-join `df` with `keys_df` after applying a Bloom prefilter. Null keys never match.

    `keys_df` is read three times, so materialize it first. The prefilter never changes the result.
    """
    candidates_df = bloom_prefilter(
        df, keys_df, *keys, max_filter_bytes=max_filter_bytes
    )
    return candidates_df.join(keys_df.select(*keys), list(keys), "left_semi").select(
        df.columns
    )


def bloom_prefilter(
    df: DataFrame,
    keys_df: DataFrame,
    *keys: str,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return all rows matching `keys_df`, plus a few false positives, without shuffling `df`.

    `keys_df` is read twice: eagerly for its row count, and again to build the filter.
    """
    return split_by_bloom_filter(df, keys_df, *keys, max_filter_bytes=max_filter_bytes)[
        0
    ]


def split_by_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    *keys: str,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches. Null keys match each other."""
    if df.select(*keys).dtypes != keys_df.select(*keys).dtypes:
        raise TypeError(
            f"{keys} would hash differently, as their types differ between the sides"
        )
    max_blocks = max(max_filter_bytes // (8 * _WORDS_PER_BLOCK), 1)
    n_blocks = min(keys_df.count() // _KEYS_PER_BLOCK + 1, max_blocks)

    key_hash = xxhash64(*keys)
    hash_cols = {
        "_block": pmod(key_hash, lit(n_blocks)),
        "_bit_numbers": xxhash64(key_hash),
    }
    bit_masks = {
        f"_word{word}": f"shiftleft(1L, int(shiftright(_bit_numbers, {6 * word}) & 63))"
        for word in range(_WORDS_PER_BLOCK)
    }
    blocks_df = (
        keys_df.withColumns(hash_cols)
        .groupBy(col("_block").alias("_filled_block"))
        .agg(*(expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items()))
    )
    all_bits_set = " AND ".join(
        f"({word} & {mask}) != 0" for word, mask in bit_masks.items()
    )
    might_contain = expr(f"_block = _filled_block AND {all_bits_set}")
    return tuple(
        df.withColumns(hash_cols)
        .join(broadcast(blocks_df), might_contain, how)
        .drop(*hash_cols)
        for how in ("left_semi", "left_anti")
    )
