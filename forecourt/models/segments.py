"""Customer segmentation by recency, frequency and spend (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from forecourt.sources.scratch import materialize


def segment_customers(
    rfm: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a zero-based k-means ``segment`` to each customer's ``rfm_metrics``.

    The metrics are log-transformed and standardised. Otherwise, a few outlier fleet accounts
    would each get their own cluster, leaving all other customers in a single one.
    """
    rfm = materialize(rfm, "habits")
    log_metrics = [
        log1p(greatest(col(metric).cast("double"), lit(0.0)))
        for metric in ("recency_days", "order_count", "total_spend")
    ]
    stats = rfm.agg(
        *[struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in log_metrics]
    )
    scaled = [
        (x - mean) / sd
        for x, (mean, sd, has_variance) in zip(log_metrics, stats.first())
        if has_variance
    ]
    if not scaled:
        return rfm.withColumn("segment", lit(0))

    features = rfm.withColumn("features", array_to_vector(array(*scaled)))
    k_means = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    )
    return k_means.fit(features).transform(features).drop("features")
