"""Product segmentation by sales frequency, return rate and days since the last sale."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.reports.outflow import IS_RETURN, IS_SALE
from tillstock.runtime.scratch import materialise_with_metrics

FEATURES = ("log_sales", "return_share", "idle_days")


def product_profiles(outflows: DataFrame, as_of: date) -> DataFrame:
    """Compute the three clustering features for each product with at least one sale."""
    return (
        outflows.where("quantity > 0 and day is not null and product is not null")
        .groupBy("product")
        .agg(
            F.expr(f"ln(1 + count_if({IS_SALE})) as log_sales"),
            F.expr(f"count_if({IS_RETURN}) / count(*) as return_share"),
            F.expr(
                f"datediff(date'{as_of}', max(if({IS_SALE}, day, null))) as idle_days"
            ),
        )
        .where("idle_days is not null")
    )


def product_segments(
    outflows: DataFrame, as_of: date, num_segments: int = 5
) -> DataFrame:
    """Run k-means on the standardised features and number the segments by descending sales."""
    stat_exprs = [
        F.when(
            F.min(name) < F.max(name), F.array(F.avg(name), F.stddev_pop(name))
        ).alias(name)
        for name in FEATURES
    ]
    profiles, metrics = materialise_with_metrics(
        product_profiles(outflows, as_of), *stat_exprs
    )
    feature_stats = {name: metrics[name] for name in FEATURES if metrics[name]}
    scaled = [
        (F.col(name) - mean) / stddev for name, (mean, stddev) in feature_stats.items()
    ]
    if not scaled:
        return profiles.withColumn("segment", F.lit(0))

    features_df = profiles.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(k=num_segments, seed=1, tol=1e-2).fit(features_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = [
        sorted(centroids, reverse=True).index(centroid) for centroid in centroids
    ]
    segmented = model.transform(features_df).withColumn(
        "segment", F.get(F.lit(segment_ids), "prediction")
    )
    return segmented.drop("features", "prediction")
