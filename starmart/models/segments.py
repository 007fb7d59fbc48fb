"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.scratch import materialize_with_metrics

RFM_COLUMNS = ("recency_days", "frequency", "monetary")
NUM_SEGMENTS = 5
SEED = 7
# Training converges when no centroid moves more than this many standard deviations.
TOLERANCE = 0.01
MAX_ITERATIONS = 100


def segment_customers(rfm: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Cluster customers on ``RFM_COLUMNS`` and add a zero-based ``segment`` label.

    The measures are heavy-tailed, so they are log-transformed and standardised first.
    """
    log_cols = {name: F.log1p(F.greatest(name, F.lit(0))) for name in RFM_COLUMNS}
    moments = {
        name: F.array(F.avg(col), F.stddev_pop(col)) for name, col in log_cols.items()
    }
    customers, metrics = materialize_with_metrics(rfm, **moments)
    if not any(stddev for _, stddev in metrics.values()):
        return customers.withColumn("segment", F.lit(0))

    def standardise(name: str) -> Column:
        mean, stddev = metrics[name]
        return (log_cols[name] - mean) / stddev if stddev else F.lit(0.0)

    features = F.array(*map(standardise, RFM_COLUMNS))
    features_df = customers.withColumn("features", array_to_vector(features))
    k_means = KMeans(
        k=num_segments,
        seed=SEED,
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
        predictionCol="segment",
    )
    return k_means.fit(features_df).transform(features_df).drop("features")
