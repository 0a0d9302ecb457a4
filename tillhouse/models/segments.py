"""Customer segmentation by recency, frequency and monetary value (RFM) with MLlib's k-means."""

import logging
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.customers import rfm_as_of_latest
from tillhouse.analytics.facts import Facts
from tillhouse.functions.columns import case_when
from tillhouse.models.features import assemble_features, repartition_deterministically
from tillhouse.session import map_concurrently

log = logging.getLogger(__name__)

# Next best offer for each segment, ordered by descending mean monetary value.
OFFERS = {
    "Champions": "Premium wealth advisory + co-branded credit card",
    "Loyal": "Loyalty rewards uplift + savings rate boost",
    "Potential": "Cross-sell savings + personal loan pre-approval",
    "At Risk": "Win-back campaign with fee waivers",
    "Hibernating": "Reactivation incentive (cashback on next 3 txns)",
}

RFM_COLUMNS = ("recency_days", "frequency", "monetary")
NUM_RESTARTS = 10


@dataclass(frozen=True)
class Segmentation:
    """Customers with their RFM metrics, `segment` and `next_best_offer`, plus the customer count per segment."""

    rows: DataFrame
    sizes: dict[str, int]


def segment_customers(facts: Facts) -> Segmentation:
    rfm_df, customer_count = rfm_as_of_latest(facts, facts.latest_moment())
    if len(rfm_df.select(*RFM_COLUMNS).distinct().take(len(OFFERS) + 1)) > len(OFFERS):
        clustered = _with_clusters(
            repartition_deterministically(rfm_df, "customer_id", customer_count)
        )
    else:
        # With no more distinct points than segments, each point gets its own cluster.
        clustered = rfm_df.withColumn("cluster", F.xxhash64(*RFM_COLUMNS))
    clusters = clustered.groupBy("cluster").agg(
        F.avg("monetary").alias("mean_value"), F.count("*").alias("size")
    )
    ranked = dict(
        zip(
            OFFERS,
            sorted(clusters.collect(), key=lambda row: (-row.mean_value, row.cluster)),
            strict=False,
        )
    )
    sizes = {segment: cluster.size for segment, cluster in ranked.items()}
    log.info("Customers per segment: %s", sizes)

    def map_clusters(values: dict[str, str]) -> Column:
        cases = [
            (F.col("cluster") == row.cluster, values[segment])
            for segment, row in ranked.items()
        ]
        return case_when(cases).cast("string")

    segment_cols = {
        "segment": map_clusters({name: name for name in OFFERS}),
        "next_best_offer": map_clusters(OFFERS),
    }
    return Segmentation(
        clustered.withColumns(segment_cols).select(*rfm_df.columns, *segment_cols),
        sizes,
    )


def _with_clusters(rfm_df: DataFrame) -> DataFrame:
    """Standardize the RFM metrics and add `cluster` from the best of several concurrent k-means restarts."""
    raw = rfm_df.withColumn(
        "raw", array_to_vector(assemble_features(rfm_df, RFM_COLUMNS))
    )
    scaled = (
        StandardScaler(inputCol="raw", outputCol="features", withMean=True)
        .fit(raw)
        .transform(raw)
    )
    # Cache once here; otherwise MLlib would cache a copy for every restart.
    cached_features = scaled.select("features").persist()

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=len(OFFERS), predictionCol="cluster", initSteps=5, maxIter=300, seed=seed
        ).fit(cached_features)

    try:
        models = map_concurrently(rfm_df.sparkSession, fit, range(NUM_RESTARTS))
    finally:
        cached_features.unpersist()
    # Round the cost so floating-point noise can't break ties between restarts that converge to the same clusters.
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )
    return best_model.transform(scaled)
