"""Predict the return probability of sale lines using logistic regression on point-of-sale features."""

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_or_zero
from tillhouse.functions.rules import COMPLETED, RETURNED, has_status
from tillhouse.mart.dates import join_dates, get_calendar_dates
from tillhouse.operators.lookup import lookup_join
from tillhouse.schema import DIM_PRODUCT, FACT_SALES
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.warehouse import Warehouse

CATEGORICAL_FEATURES = (
    "category",
    "store",
    "sales_staff_name",
    "payment_method",
    "promotion_name",
)
FEATURES = (*CATEGORICAL_FEATURES, "price_level", "discount_level")

# Feature hashing needs no vocabulary of staff or stores, and values unseen in training have no effect.
HASH_BUCKETS = 1 << 14
# Inverse variance of the prior on the log-odds coefficients (L2 regularisation).
PRIOR_PRECISION = 10.0
# Reference price in euros, used to normalise prices and impute missing ones.
TYPICAL_PRICE = 50
_PROBABILITY_EPSILON = 1e-6


def build_line_features(fact_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Add model features to each sale line. Quantity, total and flags are not used, to avoid target leakage."""
    lines_df = lookup_join(
        fact_df,
        {"product_key": products_df.select("product_key", "category")},
        spread_by="sale_key",
    )
    price = F.coalesce(F.abs("base_price"), F.abs("unit_price"), F.lit(TYPICAL_PRICE))
    discount = F.least(F.greatest("discount_rate", F.lit(0)), F.lit(1)).cast("double")
    return lines_df.withColumns(
        {
            "store": F.col("store_key").cast("string"),
            "price_level": F.round(F.log2((price + 1) / TYPICAL_PRICE)),
            "discount_level": F.round(discount * 20) / 4,
        }
    ).fillna("", list(CATEGORICAL_FEATURES))


def score(train_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Fit a model on `train_df`, labelled by `is_returned`, and add `return_probability` to `lines_df`.

    Prices and discounts are binned, so lines aggregate into weighted rows whose count plateaus as sales grow.
    The fact table is scanned once, and training iterates only over the aggregated rows.
    """
    label = F.col("is_returned").cast("double").alias("label")
    weight = F.col("count")
    weighted_df = materialize(train_df.groupBy(*FEATURES, label).count())
    total_count, returned_count = weighted_df.agg(
        sum_or_zero(weight), sum_or_zero(weight * F.col("label"))
    ).first()
    if returned_count in (0, total_count):
        return lines_df.withColumn(
            "return_probability", F.lit((returned_count + 1) / (total_count + 2))
        )
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=HASH_BUCKETS
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_PRECISION / total_count,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    # Save and reload to drop the training summary, which references the session and can break serialisation.
    model_path = f"{create_scratch_folder(lines_df.sparkSession)}/model"
    regression.fit(hasher.transform(weighted_df)).save(model_path)
    model = LogisticRegressionModel.load(model_path)
    probability = vector_to_array(F.col("probability"))[1]
    clipped = F.least(
        F.greatest(probability, F.lit(_PROBABILITY_EPSILON)),
        F.lit(1 - _PROBABILITY_EPSILON),
    )
    return model.transform(hasher.transform(lines_df)).withColumn(
        "return_probability", clipped
    )


def backtest(
    fact_df: DataFrame, products_df: DataFrame, dates_df: DataFrame, holdout_days: int
) -> DataFrame:
    """Score completed and returned lines in the last `holdout_days` with a model trained on earlier data."""
    labelled_df = join_dates(fact_df.filter(has_status(COMPLETED, RETURNED)), dates_df)
    [max_date] = labelled_df.agg(F.max("full_date")).first()
    is_holdout = F.col("full_date") > F.lit(
        max_date and max_date - timedelta(holdout_days)
    )
    lines_df = build_line_features(labelled_df, products_df).withColumn(
        "is_returned", has_status(RETURNED)
    )
    scored_df = score(lines_df.filter(~is_holdout), lines_df.filter(is_holdout))
    return scored_df.select("sale_key", "is_returned", "return_probability")


def predict_returns(
    spark: SparkSession, location: str, holdout_days: int = 90
) -> DataFrame:
    """Predict the return probability of each sale line in the holdout period, alongside its actual outcome."""
    warehouse = Warehouse(spark, location)
    return backtest(
        warehouse.read(FACT_SALES),
        warehouse.read(DIM_PRODUCT),
        get_calendar_dates(warehouse),
        holdout_days,
    )
