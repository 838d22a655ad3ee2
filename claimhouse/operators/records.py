"""Deduplicate records, select their latest versions and unpivot their dimensions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from claimhouse.functions.hashes import FINGERPRINT_COLUMNS, fingerprint
from claimhouse.schema import DIMENSIONS, RECORD_SCHEMA

# Order deliveries from oldest to newest by change time (nulls first), breaking ties by delivery id.
DELIVERY_ORDER = ("changed_at", "delivery_id")


def select_deduplicated(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` once per distinct record, so exact duplicates are not double-counted.

    Only those columns and a 128-bit fingerprint are shuffled, not the whole record. Partial aggregation collapses
    duplicates before the shuffle, however many there are.
    """
    return (
        records.select(*columns, *fingerprint(RECORD_SCHEMA))
        .distinct()
        .drop(*FINGERPRINT_COLUMNS)
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to the ``order_by`` columns, treating nulls as oldest.

    Uses an aggregate rather than a window, so each task shuffles only one row per key.
    """
    sort_cols = [
        *order_by,
        *[name for name in df.columns if name not in (*keys, *order_by)],
    ]
    latest_df = df.groupBy(*keys).agg(F.max(struct(*sort_cols)).alias("_newest"))
    return latest_df.select(
        *[name if name in keys else f"_newest.{name}" for name in df.columns]
    )


def unpivot_dimensions(df: DataFrame, *id_cols: Column | str) -> DataFrame:
    """Unpivot the customer dimensions into ``dimension`` and ``dimension_value``, retaining ``id_cols``."""
    return df.unpivot(list(id_cols), list(DIMENSIONS), "dimension", "dimension_value")
