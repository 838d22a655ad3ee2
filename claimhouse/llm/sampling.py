"""Bounded sampling for models and plans that are fitted on a single node and then applied to the full dataset."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftrightunsigned, xxhash64


def uniform_hash(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def bounded_sample(rows: DataFrame, limit: int, *keys: Column | str) -> DataFrame:
    """Return at most ``limit`` rows with the smallest key hashes (bottom-k sampling).

    Rows are pre-filtered within their partitions, so the final top-k task only sees about twice the limit.
    """
    candidates = rows.filter(uniform_hash(*keys) * rows.count() < 2 * limit + 100)
    return candidates.orderBy(uniform_hash(*keys)).limit(limit)


def resolve_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one boolean ``label`` per ``doc_id``. Null labels are dropped and conflicts resolve to positive."""
    return (
        labels.dropna(subset=["doc_id", label_col])
        .groupBy("doc_id")
        .agg((F.max(label_col) > 0).alias("label"))
    )
