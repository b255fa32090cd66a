"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_money
from tillhouse.mart.dates import join_dates, get_calendar_dates
from tillhouse.reports.customers import known_customer_sales
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

RFM_FEATURES = ("recency_days", "lines", "net_revenue")


def compute_rfm_features(sales_df: DataFrame) -> DataFrame:
    """Compute recency, line count and revenue per customer. Recency is in days before the latest sale overall."""
    max_date = sales_df.agg(F.max("full_date")).scalar()
    customers_df = sales_df.groupBy("customer_key").agg(
        F.max("full_date").alias("last_seen"),
        F.count("*").alias("lines"),
        sum_money().alias("net_revenue"),
    )
    return customers_df.withColumn(
        "recency_days", F.datediff(max_date, "last_seen")
    ).select("customer_key", *RFM_FEATURES)


def assign_segments(customers_df: DataFrame, segments: int, seed: int = 0) -> DataFrame:
    """Add `segment` using k-means. RFM features are log-scaled and standardised so big spenders do not dominate."""
    customers_df = materialize(customers_df)
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in RFM_FEATURES]
    stats = customers_df.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features)
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(log_features, stats)
        if stddev
    ]
    if not scaled_features:
        return customers_df.withColumn("segment", F.lit(0))
    features_df = customers_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def cluster_customers(
    spark: SparkSession, location: str, segments: int = 5
) -> DataFrame:
    """Cluster known customers by their RFM features."""
    warehouse = Warehouse(spark, location)
    return assign_segments(
        compute_rfm_features(
            join_dates(known_customer_sales(warehouse), get_calendar_dates(warehouse))
        ),
        segments,
    )
