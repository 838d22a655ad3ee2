"""Apply erasure requests to a bronze layer that stores personal identifiers only as hashes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, create_map, explode, lit, struct

from claimhouse.functions.text import nullify_placeholder
from claimhouse.operators.bronze import hash_identifiers
from claimhouse.operators.skew import count_hot_keys, join_lookup
from claimhouse.schema import IDENTIFIERS
from claimhouse.sinks.partitioned import MonthlyBronze
from claimhouse.sizes import is_broadcastable
from claimhouse.storage import materialise

HASH_COLUMNS = [f"{name}_encrypted" for name in IDENTIFIERS]
IDENTIFIER_KEYS = ["kind", "hash"]


def erase(layer: MonthlyBronze, requests: DataFrame, salt: str = "") -> DataFrame:
    """Delete rows whose tax or resident number matches any request, and return one receipt per request.

    Each receipt counts the matched rows, the distinct matched customer codes and the rows remaining in the layer.
    ``salt`` must be the salt used to hash the layer. Only month partitions with a matching row are rewritten.
    """
    hashed_requests = _hash_requests(requests, salt)
    bronze = layer.read()
    can_broadcast = is_broadcastable(bronze) or all(
        is_broadcastable(_requested_hashes(hashed_requests, name))
        for name in HASH_COLUMNS
    )
    # Without a broadcast, the layer is shuffled by each hash and then by both. Find all their hot keys in one pass.
    key_counts = (
        None
        if can_broadcast
        else count_hot_keys(bronze, [*[[name] for name in HASH_COLUMNS], HASH_COLUMNS])
    )
    matched_rows = _flag_requested_rows(bronze, hashed_requests, key_counts).filter(
        "is_asked"
    )
    matches = materialise(
        matched_rows.groupBy(*HASH_COLUMNS, "customer_code", "sale_month").count()
    )
    if months := [
        row.sale_month for row in matches.select("sale_month").distinct().collect()
    ]:
        partition_rows = bronze.filter(col("sale_month").isin(months))
        layer.replace_months(
            _filter_unmatched_rows(
                partition_rows, hashed_requests, matches, key_counts
            ),
            months,
        )

    receipts = join_lookup(
        hashed_requests,
        _count_matches(hashed_requests.select(*HASH_COLUMNS).distinct(), matches),
        HASH_COLUMNS,
        "left",
    )
    rows_left = lit(layer.read().count()).cast("long").alias("rows_left")
    return receipts.select(
        "request_id", "matched_rows", "matched_customers", rows_left
    ).na.fill(0)


def exclude_erased(bronze: DataFrame, requests: DataFrame, salt: str = "") -> DataFrame:
    """Return the bronze rows that match no request, so a rebuild from source does not restore erased data."""
    return (
        _flag_requested_rows(bronze, _hash_requests(requests, salt))
        .filter(~col("is_asked"))
        .select(bronze.columns)
    )


def _hash_requests(requests: DataFrame, salt: str) -> DataFrame:
    cleaned = requests.select(
        "request_id", *[nullify_placeholder(name).alias(name) for name in IDENTIFIERS]
    )
    return hash_identifiers(cleaned, salt=salt)


def _requested_hashes(hashed_requests: DataFrame, hash_column: str) -> DataFrame:
    return (
        hashed_requests.select(hash_column)
        .dropna()
        .distinct()
        .withColumn(f"{hash_column}_asked", lit(True))
    )


def _flag_requested_rows(
    bronze: DataFrame, hashed_requests: DataFrame, key_counts: DataFrame | None = None
) -> DataFrame:
    """Add an ``is_asked`` flag that is true when either identifier hash matches an erasure request."""
    for name in HASH_COLUMNS:
        bronze = join_lookup(
            bronze,
            _requested_hashes(hashed_requests, name),
            [name],
            "left",
            counts=key_counts,
        )
    return bronze.withColumn(
        "is_asked", coalesce(*[f"{name}_asked" for name in HASH_COLUMNS], lit(False))
    )


def _filter_unmatched_rows(
    bronze: DataFrame,
    hashed_requests: DataFrame,
    matches: DataFrame,
    key_counts: DataFrame | None,
) -> DataFrame:
    """Return unmatched rows, shuffling only if neither the matched hash pairs nor the requests can be broadcast."""
    hash_pairs = matches.select(*HASH_COLUMNS).distinct()
    if is_broadcastable(hash_pairs):
        return join_lookup(bronze, hash_pairs, HASH_COLUMNS, "anti")
    if key_counts is None:
        return _flag_requested_rows(bronze, hashed_requests).filter(~col("is_asked"))
    return join_lookup(bronze, hash_pairs, HASH_COLUMNS, "anti", counts=key_counts)


def _count_matches(requested_pairs: DataFrame, matches: DataFrame) -> DataFrame:
    """Count the rows and distinct customers that match either hash of each requested pair.

    A broker's tax number appears on many customers and in many requests, so a direct join would be many-to-many.
    Use inclusion-exclusion instead: count each hash separately, then subtract the overlap.
    """
    # Spark reuses the customer_hashes shuffle only for identical plans; unpivot or dropna would prevent that reuse.
    hash_by_kind = create_map(
        *[part for name in HASH_COLUMNS for part in (lit(name), name)]
    )
    customer_hashes = matches.select(
        "customer_code", "count", explode(hash_by_kind).alias(*IDENTIFIER_KEYS)
    ).filter("hash IS NOT NULL")
    customer_hashes = customer_hashes.groupBy(*IDENTIFIER_KEYS, "customer_code").agg(
        F.sum("count").alias("rows")
    )
    hash_counts = customer_hashes.groupBy(*IDENTIFIER_KEYS).agg(
        F.sum("rows").alias("rows"), count("customer_code").alias("codes")
    )
    pair_hashes = requested_pairs.withColumn("person", struct(*HASH_COLUMNS)).unpivot(
        "person", HASH_COLUMNS, *IDENTIFIER_KEYS
    )
    pair_hash_counts = materialise(
        join_lookup(pair_hashes, hash_counts, IDENTIFIER_KEYS).select(
            "person.*", *IDENTIFIER_KEYS, "rows", "codes"
        )
    )

    row_overlap = matches.dropna(subset=HASH_COLUMNS).select(
        *HASH_COLUMNS, (-col("count")).alias("rows")
    )
    customers = customer_hashes.drop("rows").filter("customer_code IS NOT NULL")
    customer_overlap = _customers_with_both_hashes(pair_hash_counts, customers).select(
        *HASH_COLUMNS, lit(-1).alias("codes")
    )
    return (
        pair_hash_counts.unionByName(row_overlap, allowMissingColumns=True)
        .unionByName(customer_overlap, allowMissingColumns=True)
        .groupBy(*HASH_COLUMNS)
        .agg(
            F.sum("rows").alias("matched_rows"),
            F.sum("codes").alias("matched_customers"),
        )
    )


def _customers_with_both_hashes(
    pair_hash_counts: DataFrame, customer_hashes: DataFrame
) -> DataFrame:
    """Return one row per hash pair and customer matching both hashes, joining on the more selective hash first."""
    sort_key = struct("codes", *IDENTIFIER_KEYS)
    hash_pairs = pair_hash_counts.groupBy(*HASH_COLUMNS).agg(
        F.min(sort_key).alias("rarer"), F.max(sort_key).alias("other")
    )
    hash_pairs = hash_pairs.filter(col("rarer") != col("other")).select(
        *HASH_COLUMNS, "rarer.kind", "rarer.hash", "other"
    )
    candidates = join_lookup(customer_hashes, hash_pairs, IDENTIFIER_KEYS).select(
        *HASH_COLUMNS, "other.kind", "other.hash", "customer_code"
    )
    return candidates.join(customer_hashes, [*IDENTIFIER_KEYS, "customer_code"], "semi")
