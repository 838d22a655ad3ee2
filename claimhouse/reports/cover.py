"""Daily book of business: the sales and customers with cover in force."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    lead,
    lit,
    sequence,
    stack,
    when,
)

from claimhouse.functions.amounts import total
from claimhouse.functions.dates import sale_day
from claimhouse.operators.records import select_deduplicated
from claimhouse.operators.skew import join_lookup
from claimhouse.storage import materialise


def compute_book_in_force(
    records: DataFrame, covers: DataFrame, default_days: int = 365
) -> DataFrame:
    """Compute daily records in force, sum insured, and customers covered, gained and lost, until all cover expires.

    Rather than exploding each cover period into days, this emits one delta on its first day and one on the day after
    its last. The in-force totals are running sums of those deltas, aggregated to one row per day.
    """
    periods = materialise(build_cover_periods(records, covers, default_days))
    delta, day = col("step"), col("day")
    sale_deltas = _periods_to_deltas(periods).select(
        day, delta.alias("records"), (delta * col("base_coverage_amt")).alias("insured")
    )
    customer_deltas = _periods_to_deltas(_merge_overlapping_periods(periods)).select(
        day, delta.alias("people")
    )
    deltas_by_day = sale_deltas.unionByName(
        customer_deltas, allowMissingColumns=True
    ).groupBy(day)
    daily = deltas_by_day.agg(
        total("records").alias("records"),
        total("insured").alias("insured"),
        count_if(col("people") > 0).alias("gained"),
        count_if(col("people") < 0).alias("lost"),
    )
    running_window = Window.orderBy(day)
    book = daily.withColumns(
        {
            "days": sequence(day, coalesce(lead(day).over(running_window) - 1, day)),
            "records_in_force": F.sum("records").over(running_window),
            "sum_insured": F.sum("insured").over(running_window),
            "customers": F.sum(col("gained") - col("lost")).over(running_window),
        }
    )

    def zero_fill_change(name: str) -> Column:
        return (
            when(col("cover_day") == day, col(name))
            .otherwise(0)
            .alias(f"customers_{name}")
        )

    return book.withColumn("cover_day", explode("days")).select(
        "cover_day",
        "records_in_force",
        "sum_insured",
        "customers",
        zero_fill_change("gained"),
        zero_fill_change("lost"),
    )


def build_cover_periods(
    records: DataFrame, covers: DataFrame, default_days: int = 365
) -> DataFrame:
    """Return the cover period, [``start``, ``expiry``), of each distinct record with a parseable sale date.

    Expiry is the day after the earliest ``cover_end`` on or after the sale date, so a cancellation takes precedence
    and an invalid end date before the sale is ignored. Without a valid end date, the cover lasts ``default_days``.
    """
    sales = select_deduplicated(
        records,
        "sale.sale_id",
        "customer_code",
        "base_coverage_amt",
        sale_day().alias("start"),
    )
    # The set is bounded by the number of distinct dates, even for a sale with very many rows.
    end_dates = (
        covers.dropna().groupBy("sale_id").agg(collect_set("cover_end").alias("ends"))
    )
    last_day = array_min(F.filter("ends", lambda end: end >= col("start")))
    expiry = coalesce(last_day + 1, col("start") + default_days)
    with_end_dates = join_lookup(
        sales.dropna(subset="start"), end_dates, ["sale_id"], "left"
    )
    return with_end_dates.withColumn("expiry", expiry).drop("ends")


def _periods_to_deltas(periods: DataFrame) -> DataFrame:
    one = lit(1).cast("long")
    return periods.select(
        "*", stack(lit(2), "start", one, "expiry", -one).alias("day", "step")
    )


def _merge_overlapping_periods(periods: DataFrame) -> DataFrame:
    """Merge each customer's overlapping or adjacent periods. A window partition holds at most one row per day."""
    customer_window = Window.partitionBy("customer_code").orderBy("start")
    covered_until = F.max("expiry").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.dropna(subset="customer_code")
        .groupBy("customer_code", "start")
        .agg(F.max("expiry").alias("expiry"))
        .withColumn("after_gap", col("start") > covered_until)
        .withColumn("spell", count_if("after_gap").over(customer_window))
        .groupBy("customer_code", "spell")
        .agg(F.min("start").alias("start"), F.max("expiry").alias("expiry"))
    )
