"""A reporting star schema: sale and claim fact tables with customer, policy and day dimensions."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DateType, StructType

from claimhouse.functions.amounts import total
from claimhouse.functions.dates import sale_day
from claimhouse.operators.bronze import explode_claims
from claimhouse.operators.ordering import number_rows
from claimhouse.operators.skew import join_lookup
from claimhouse.schema import ID, NUMBER, TEXT, struct_of
from claimhouse.session import run_concurrently
from claimhouse.sinks.batches import BatchTable
from claimhouse.sizes import is_broadcastable
from claimhouse.storage import DENSE_CODEC, materialise, drop_scratch_tables

DIMENSION_ATTRIBUTES = {
    "customer": struct_of(
        customer_code=ID, age_group=TEXT, city=TEXT, acquisition_channel=TEXT
    ),
    "policy": struct_of(
        policy_id=TEXT, base_coverage_amt=NUMBER, base_premium_amt=NUMBER
    ),
    "day": struct_of(sale_day=DateType()),
}
# Each fact is identified by the composite key (load_no, fact_no).
FACT_KEYS = struct_of(
    load_no=NUMBER, fact_no=ID, customer_key=ID, policy_key=ID, day_key=ID
)
SALE_FACT_SCHEMA = StructType(
    [*FACT_KEYS, *struct_of(sale_id=ID, final_premium_amt=NUMBER)]
)
CLAIM_FACT_SCHEMA = StructType(
    [*FACT_KEYS, *struct_of(claim_no=NUMBER, claim_amount=NUMBER)]
)

# File size underestimates broadcast size: a dimension row takes a few bytes on disk but about 100 when broadcast.
MAX_BROADCAST_ROWS = 100_000


class Dimension:
    """A dimension table with an immutable surrogate key for each distinct attribute combination, including nulls."""

    def __init__(
        self, spark: SparkSession, folder: str, name: str, attributes: StructType
    ):
        self.key = f"{name}_key"
        self.hash = f"{name}_hash"
        self.values = attributes.names
        # Spark's hash functions are type-sensitive and skip nulls, so cast the columns and include null flags.
        typed_columns = [col(field.name).cast(field.dataType) for field in attributes]
        self.hash_of_values = xxhash64(
            *typed_columns, *[column.isNull() for column in typed_columns]
        )
        schema = StructType([*struct_of(**{self.key: ID}), *attributes])
        self.table = BatchTable(
            spark, f"{folder}/dim_{name}", schema, compression=DENSE_CODEC
        )

    def extend(self, load_no: int, facts: DataFrame) -> DataFrame:
        """Insert the new attribute combinations in ``facts`` with the next available surrogate keys.

        Return a scratch table with the ``count`` of each combination, computed in the shuffle that finds the new ones.
        """
        existing = self.table.read()
        has_no_key = col(self.key).isNull()
        combinations = (
            facts.select(*self.values)
            .unionByName(existing, allowMissingColumns=True)
            .groupBy(*self.values)
        )
        aggregated = combinations.agg(
            count_if(has_no_key).alias("count"), bool_and(has_no_key).alias("unseen")
        )
        key_counts = materialise(aggregated.filter(col("count") > 0), DENSE_CODEC)
        new_rows = number_rows(
            key_counts.filter("unseen").select(*self.values), self.key, *self.values
        )
        self.table.append(
            load_no, new_rows.withColumn(self.key, col(self.key) + existing.count())
        )
        return key_counts

    def attach(
        self, facts: DataFrame, join_keys: Sequence[str], key_counts: DataFrame
    ) -> DataFrame:
        """Left join ``facts`` to this dimension on its attributes, surrogate key or attribute hash.

        ``key_counts`` holds the fact ``count`` per attribute combination or surrogate key. Joining on the hash adds
        only the surrogate key, and repeats a fact for every dimension row with that hash.
        """
        lookup = self.table.read()
        can_broadcast = (
            is_broadcastable(lookup) and lookup.count() <= MAX_BROADCAST_ROWS
        )
        if self.hash in join_keys:
            attribute_hash = self.hash_of_values.alias(self.hash)
            lookup = lookup.select(attribute_hash, self.key)
            key_counts = key_counts.select(attribute_hash, "count")
        return join_lookup(
            facts,
            lookup,
            join_keys,
            "left",
            counts=None if can_broadcast else key_counts,
        )


class StarSchema:
    """Two fact tables and three dimensions under ``folder``. None stores tax or resident numbers in any form.

    Each load writes dimensions first and sale facts last. Its facts become visible only once that last write
    completes. An interrupted load must be retried with the same records.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.dimensions = [
            Dimension(spark, folder, name, attributes)
            for name, attributes in DIMENSION_ATTRIBUTES.items()
        ]
        self.sales = BatchTable(
            spark, f"{folder}/fact_sale", SALE_FACT_SCHEMA, compression=DENSE_CODEC
        )
        self.claims = BatchTable(
            spark, f"{folder}/fact_claim", CLAIM_FACT_SCHEMA, compression=DENSE_CODEC
        )

    def load(self, load_no: int, records: DataFrame) -> None:
        """Append one sale fact per record and one claim fact per claim, unless the load is already committed."""
        if self.sales.has(load_no):
            return
        facts = records.select(
            "*", sale_day(), "sale.sale_id", "sale.final_premium_amt"
        )
        dimension_loads = [
            partial(dimension.extend, load_no, facts) for dimension in self.dimensions
        ]
        counts_by_dimension = dict(
            zip(
                self.dimensions, run_concurrently(records.sparkSession, dimension_loads)
            )
        )
        _, _, daily_counts = counts_by_dimension.values()
        (fact_count,) = daily_counts.select(total("count")).first()
        # Shuffle one hash per dimension instead of all its attribute columns.
        hashed_facts = facts.withColumns(
            {dimension.hash: dimension.hash_of_values for dimension in self.dimensions}
        )
        keyed_facts = _add_surrogate_keys(
            load_no, hashed_facts, counts_by_dimension, by_hash=True
        )
        # Every fact matches its own dimension row, so extra rows mean a hash collision. Fall back to attribute joins.
        if keyed_facts.count() != fact_count:
            drop_scratch_tables(keyed_facts)
            keyed_facts = _add_surrogate_keys(
                load_no, facts, counts_by_dimension, by_hash=False
            )
        self.claims.replace(load_no, explode_claims(keyed_facts))
        self.sales.append(load_no, keyed_facts)
        drop_scratch_tables(keyed_facts, *counts_by_dimension.values())

    def sales_report(self) -> DataFrame:
        """Return each sale fact joined to its three dimensions, with its claim count and total claim amount."""
        claims = self.claims.read(self.sales.batches()).groupBy("load_no", "fact_no")
        claim_totals = claims.agg(
            count("*").alias("claim_count"), total("claim_amount").alias("claim_total")
        )
        report = self.sales.read().join(claim_totals, ["load_no", "fact_no"], "left")
        for dimension in self.dimensions:
            report = dimension.attach(
                report,
                [dimension.key],
                self.sales.read().groupBy(dimension.key).count(),
            )
        dimension_columns = [
            name
            for dimension in self.dimensions
            for name in dimension.table.schema.names
        ]
        measures = [
            zeroifnull(name).alias(name) for name in ("claim_count", "claim_total")
        ]
        return report.select(
            "load_no", "sale_id", "final_premium_amt", *dimension_columns, *measures
        )


def _add_surrogate_keys(
    load_no: int,
    facts: DataFrame,
    counts_by_dimension: dict[Dimension, DataFrame],
    by_hash: bool,
) -> DataFrame:
    """Return a scratch table of the facts with their IDs and surrogate keys, joining the smallest dimension first."""
    for dimension, key_counts in reversed(counts_by_dimension.items()):
        facts = dimension.attach(
            facts, [dimension.hash] if by_hash else dimension.values, key_counts
        )
    # Materialise once so that both fact tables get the same generated IDs.
    facts_with_ids = facts.withColumns(
        {"load_no": lit(load_no), "fact_no": monotonically_increasing_id()}
    )
    return materialise(
        facts_with_ids.select(*SALE_FACT_SCHEMA.names, "claims"), DENSE_CODEC
    )
