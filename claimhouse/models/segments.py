"""K-means customer segmentation by purchase and claim behaviour."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    count,
    lit,
    log1p,
    stddev_pop,
    when,
)

from claimhouse.functions.amounts import claim_count, total
from claimhouse.operators.records import select_deduplicated
from claimhouse.session import run_concurrently
from claimhouse.storage import materialise, drop_scratch_tables

FEATURE_COLUMNS = ("record_count", "premium_total", "claim_count")
NUM_INITIALIZATIONS = 4


def segment_customers(
    records: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each customer's record count, premium total, claim count and ``segment``, numbered by increasing activity.

    The three features are log-transformed and standardised. Customers with identical features form one weighted point.
    K-means can converge to a poor local optimum, so several initialisations run concurrently and the best is kept.
    """
    premium = F.col("sale.final_premium_amt")
    sales = select_deduplicated(
        records,
        "customer_code",
        when(premium > 0, premium).alias("premium"),
        claim_count(),
    )
    metrics = sales.groupBy("customer_code").agg(
        count("*"), total("premium"), total("claim_count")
    )
    customers = materialise(
        metrics.toDF("customer_code", *FEATURE_COLUMNS).dropna(subset="customer_code")
    )
    feature_vector = _standardize_features(customers)
    points = materialise(
        customers.groupBy(*FEATURE_COLUMNS)
        .count()
        .select(feature_vector.alias("features"), "count")
    )
    if (num_points := points.count()) < 2:
        return customers.withColumn("segment", lit(0))
    kmeans = KMeans(
        k=min(num_segments, num_points),
        weightCol="count",
        initSteps=4,
        maxIter=100,
        tol=0.005,
    )
    estimators = [
        kmeans.copy({kmeans.seed: seed + i}) for i in range(NUM_INITIALIZATIONS)
    ]
    best_model = min(
        run_concurrently(
            records.sparkSession,
            [partial(estimator.fit, points) for estimator in estimators],
        ),
        key=_model_selection_key,
    )
    drop_scratch_tables(points)

    centroid_sums = [centroid.sum() for centroid in best_model.clusterCenters()]
    cluster_order = sorted(range(len(centroid_sums)), key=centroid_sums.__getitem__)
    segment = (array_position(lit(cluster_order), F.col("prediction")) - 1).cast("int")
    clustered_df = best_model.transform(
        customers.withColumn("features", feature_vector)
    )
    return clustered_df.select(*customers.columns, segment.alias("segment"))


def _standardize_features(customers: DataFrame) -> Column:
    log_features = [log1p(name) for name in FEATURE_COLUMNS]
    stats = customers.agg(
        *[
            array(avg(col), stddev_pop(col), F.max(col) - F.min(col))
            for col in log_features
        ]
    )
    z_scores = [
        (col - mean) / stddev if value_range else lit(0.0)
        for col, (mean, stddev, value_range) in zip(log_features, stats.first())
    ]
    return array_to_vector(array(*z_scores))


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    """Return a sort key that prefers the most non-empty clusters, then the lowest sum of squared distances."""
    return -sum(map(bool, model.summary.clusterSizes)), model.summary.trainingCost
