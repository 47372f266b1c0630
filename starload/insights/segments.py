"""Dealer segmentation using k-means on sales volume, order size and price level."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    get,
    isnotnull,
    lit,
    log,
    stddev_pop,
    struct,
)

from starload.functions.sales import is_purchase, rev_per_unit, row_count, sums
from starload.operators.scratch import materialize

NUM_SEGMENTS = 5
MAX_ITERATIONS = 60
# Convergence tolerance in standard deviations: fitting stops once no centroid moves more than this.
TOLERANCE = 0.005


def segment_dealers(sales_df: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each dealer's purchase totals and segment, numbered from 0 by ascending volume."""
    dealers_df = materialize(
        sales_df.filter(is_purchase() & isnotnull("dealer_id"))
        .groupBy("dealer_id")
        .agg(row_count(), *sums("units_sold", "revenue"))
    )
    order_size = col("units_sold") / col("row_count")
    features = _standardize_features(
        dealers_df, log("row_count"), log(order_size), log(rev_per_unit())
    )
    if features is None:
        return dealers_df.withColumn("segment", lit(0))

    features_df = dealers_df.withColumn("features", array_to_vector(array(*features)))
    model = KMeans(k=num_segments, maxIter=MAX_ITERATIONS, tol=TOLERANCE, seed=0).fit(
        features_df
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = get(segment_ids, "prediction").alias("segment")
    return model.transform(features_df).select(*dealers_df.columns, segment)


def _standardize_features(df: DataFrame, *features: Column) -> list[Column] | None:
    """Return the features as z-scores, with 0 for constant features; None if all are constant."""
    stats = df.agg(
        *(struct(F.min(x) < F.max(x), avg(x), stddev_pop(x)) for x in features)
    ).first()
    if not any(has_variance for has_variance, _, _ in stats):
        return None
    return [
        (feature - mean) / stddev if has_variance and stddev else lit(0.0)
        for feature, (has_variance, mean, stddev) in zip(features, stats, strict=True)
    ]
