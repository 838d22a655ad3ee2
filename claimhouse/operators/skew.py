"""Skew-aware joins that balance work across tasks, even when one key accounts for a large share of the rows."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from claimhouse.sizes import is_broadcastable
from claimhouse.storage import materialise

ROWS_PER_SALT = 10_000
MAX_SALTS = 16_384
MAX_HOT_KEYS = 10_000


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_key: str | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one or a few rows per key, using null-safe equality.

    ``how`` is 'inner', 'left', 'semi' or 'anti'; the join keys come first in the result. If either side is within the
    session's broadcast threshold, Spark chooses the join strategy. Otherwise hot keys are salted and their lookup
    rows are replicated for every salt. Detecting hot keys takes a pass over ``df``, unless ``rows_per_key`` names a
    lookup column of precomputed row counts, in which case the lookup must include every hot key.

    If the lookup is known to be large, pass ``counts`` instead, containing the keys and their row ``count``. The
    lookup is then never broadcast, however well its files are compressed.
    """
    join_keys = list(keys)
    if counts is not None:
        df, lookup_df = _add_salt(
            df, lookup_df, keys, _select_hot_keys(counts, keys, "count")
        )
        lookup_df = lookup_df.hint("merge")
        join_keys.append("_salt")
    elif not (is_broadcastable(lookup_df) or is_broadcastable(df)):
        counts = lookup_df if rows_per_key else df.groupBy(*keys).count()
        df, lookup_df = _add_salt(
            df, lookup_df, keys, _select_hot_keys(counts, keys, rows_per_key or "count")
        )
        join_keys.append("_salt")
    lookup_aliases = {name: f"_lookup_{name}" for name in join_keys}
    join_condition = reduce(
        operator.and_,
        [col(name).eqNullSafe(col(alias)) for name, alias in lookup_aliases.items()],
    )
    joined_df = df.join(
        lookup_df.withColumnsRenamed(lookup_aliases), join_condition, how
    )
    return joined_df.select(
        *keys,
        *[
            name
            for name in joined_df.columns
            if name not in (*join_keys, *lookup_aliases.values())
        ],
    )


def split_hot_keys(
    df: DataFrame, key: str, num_partitions: int, weight: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into unshuffled hot-key rows and the remaining rows repartitioned by key. No key appears in both.

    A key is hot if its row count exceeds the average partition size or ROWS_PER_SALT. Detecting hot keys takes a
    pass over ``df``. Only the hashes of the MAX_HOT_KEYS most frequent keys are kept and broadcast.

    For rows that are exploded downstream, ``weight`` is the number of output rows per input row.
    """
    counts = df.groupBy(key).agg(
        (F.count("*") if weight is None else F.sum(weight)).alias("count")
    )
    threshold = least(
        counts.select(F.sum("count") / num_partitions).scalar(), lit(ROWS_PER_SALT)
    )
    hot_key_counts = (
        counts.filter(col("count") > threshold)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = broadcast(
        materialise(hot_key_counts.select(xxhash64(key).alias("_hot_key")))
    )
    is_hot = xxhash64(key) == col("_hot_key")
    return df.join(hot_keys, is_hot, "semi"), df.join(
        hot_keys, is_hot, "anti"
    ).repartition(num_partitions, key)


def count_hot_keys(df: DataFrame, key_sets: Sequence[Sequence[str]]) -> DataFrame:
    """Compute the ``counts`` for several ``join_lookup`` calls on ``df``, one per key set, in a single pass.

    Only hot keys are returned. Columns outside a grouping set are null, which at worst adds salts to a null key.
    """
    columns = dict.fromkeys(name for keys in key_sets for name in keys)
    return materialise(
        df.groupingSets(key_sets, *columns).count().filter(col("count") > ROWS_PER_SALT)
    )


def _select_hot_keys(counts: DataFrame, keys: Sequence[str], count: str) -> DataFrame:
    """Return the hashes of the most frequent keys and the number of salts for each.

    The result has at most MAX_HOT_KEYS rows of two numbers, so it is always small enough to broadcast. A key
    excluded by the limit has less than 1 / MAX_HOT_KEYS of the rows and is joined unsalted.
    """
    num_salts = least(ceil(F.max(count) / ROWS_PER_SALT), lit(MAX_SALTS)).cast("int")
    return (
        counts.filter(col(count) > ROWS_PER_SALT)
        # Sorting on every column breaks ties and lets Spark reuse the shuffle that builds the lookup.
        .orderBy(desc(count), *counts.columns)
        .limit(MAX_HOT_KEYS)
        .groupBy(xxhash64(*keys).alias("_hot_key"))
        .agg(num_salts.alias("_salts"))
    )


def _add_salt(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> list[DataFrame]:
    """Add a ``_salt`` column to both sides of the join. The salt is 0 for keys that are not hot.

    A row's salt is derived from its input partition id: unlike a row hash this distributes exact duplicates, and
    unlike a random number it is deterministic across task retries.
    """
    is_hot = xxhash64(*keys) == col("_hot_key")
    num_salts = coalesce("_salts", lit(1))
    row_salt = pmod(spark_partition_id(), num_salts)
    exploded_salts = explode(sequence(lit(0), num_salts - 1))
    return [
        side.join(broadcast(hot_keys), is_hot, "left")
        .withColumn("_salt", salt)
        .drop(*hot_keys.columns)
        for side, salt in ((df, row_salt), (lookup_df, exploded_salts))
    ]
