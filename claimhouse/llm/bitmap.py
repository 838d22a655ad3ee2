"""Bitmap prefiltering for selective joins, to avoid shuffling the unmatched rows of a large table.

The lookup table's join keys are hashed into a fixed-size bitmap, which is broadcast. Each key adds about 1 in 2^28 to
the false positive rate, so the filter saves little with hundreds of millions of keys. Join results are never affected.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# The bitmap has at most 2^22 rows of two longs, regardless of the number of keys.
ROW_BITS = 22


def bitmap_prefilter(
    df: DataFrame, lookup_df: DataFrame, key_hash: Column
) -> DataFrame:
    """Return all rows whose 64-bit ``key_hash`` occurs in ``lookup_df``, plus a few false positives."""
    return _join_bitmap(df, lookup_df, key_hash, "semi")


def join_with_prefilter(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Run a null-safe 'inner', 'left' or 'anti' join against a materialised lookup table. Key types must match."""
    key_hash = xxhash64(*join_keys)
    key_aliases = {key: f"_few_{key}" for key in join_keys}
    join_condition = reduce(
        operator.and_,
        [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()],
    )
    candidates_df = bitmap_prefilter(df, lookup_df, key_hash)
    joined_df = candidates_df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())
    if how == "inner":
        return joined_df
    return joined_df.unionByName(
        _join_bitmap(df, lookup_df, key_hash, "anti"), allowMissingColumns=True
    )


def _join_bitmap(
    df: DataFrame, lookup_df: DataFrame, key_hash: Column, how: str
) -> DataFrame:
    row_index = shiftrightunsigned(key_hash, 64 - ROW_BITS)
    bit_index = pmod(key_hash, lit(64)).cast("int")
    bitmask = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index))
    bitmap_df = lookup_df.groupBy(row_index.alias("bitmap_row")).agg(
        bitmask.alias("bits")
    )
    return df.join(
        broadcast(bitmap_df),
        (row_index == col("bitmap_row")) & (bit_get("bits", bit_index) == 1),
        how,
    )
