"""K-means segmentation of billed customers."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.concurrency import run_concurrently
from revtide.sources.billing import BillingSource, Source
from revtide.storage.scratch import cached, materialize

# K-means can converge to a poor local optimum, so keep the best of several initialisations.
NUM_INITIALIZATIONS = 3


def customer_segments(
    spark: SparkSession, source: Source, segments: int = 5
) -> DataFrame:
    """Cluster billed customers by invoice count, mean invoice amount and past-due rate.

    Counts and amounts are log-transformed, and all three features are standardised before k-means.
    Segments are numbered by ascending invoice count so that IDs are comparable across runs.
    """
    customers_df = materialize(_build_billing_features(BillingSource(spark, source)))
    if customers_df.isEmpty():
        return customers_df.withColumn("segment", F.lit(0))
    feature_array = F.expr(
        "array(log1p(invoice_count), log1p(mean_due), past_due_share)"
    )
    unscaled_df = customers_df.withColumn("position", array_to_vector(feature_array))
    scaler = StandardScaler(inputCol="position", outputCol="features", withMean=True)
    scaled_df = scaler.fit(unscaled_df).transform(unscaled_df)
    estimators = [
        KMeans(k=segments, seed=seed, tol=0.01) for seed in range(NUM_INITIALIZATIONS)
    ]
    train_df = scaled_df.select("features")
    with cached(train_df):
        models = run_concurrently(
            spark, (partial(kmeans.fit, train_df) for kmeans in estimators)
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = F.get(segment_ids, "prediction").alias("segment")
    return best_model.transform(scaled_df).select(*customers_df.columns, segment)


def _build_billing_features(billing: BillingSource) -> DataFrame:
    subscriptions_df = billing.current("subscriptions").filter(
        "customer_id IS NOT NULL"
    )
    return (
        billing.current_joined("invoices", subscriptions_df, "subscription_id")
        .filter("amount_due > 0")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("invoice_count"),
            F.avg("amount_due").alias("mean_due"),
            F.expr(
                "count_if(invoice_status = 'past_due') / count(*) AS past_due_share"
            ),
        )
    )
