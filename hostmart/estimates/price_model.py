"""Predict nightly prices from location and listing type, using ridge regression on ln(price)."""

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
)

from hostmart.market.panel import get_latest_month
from hostmart.schema import LISTING_TYPE_COLUMNS
from hostmart.sources.scratch import materialize

FEATURES = ("area", *LISTING_TYPE_COLUMNS)

# Regularization strength as an equivalent number of zero-effect rows; shrinks rare categories towards the mean.
_PRIOR_ROWS = 5.0
_NUM_HASH_FEATURES = 1 << 15


def predict_latest_prices(panel: DataFrame) -> DataFrame:
    """Return a predicted_price for every listing in the latest month, from a model trained on earlier months.

    Rows with identical features are pre-aggregated into weighted means, giving the same fit with fewer rows to scan.
    """
    latest_month = get_latest_month(panel)
    train_df = materialize(
        panel.filter((col("month_start") < latest_month) & col("price").isNotNull())
        .groupBy(*FEATURES)
        .agg(count("*").alias("weight"), avg(log("price")).alias("label"))
    )
    row_count, min_label, max_label = train_df.agg(
        F.sum("weight"), F.min("label"), F.max("label")
    ).first()
    listings = panel.filter(col("month_start") == latest_month)
    if min_label == max_label:
        predicted_price = exp(lit(min_label))
    else:
        ridge = LinearRegression(
            weightCol="weight",
            regParam=_PRIOR_ROWS / row_count,
            standardization=False,
            maxIter=25,
        )
        listings = ridge.fit(_with_hashed_features(train_df)).transform(
            _with_hashed_features(listings)
        )
        predicted_price = exp(
            least(greatest("prediction", lit(min_label)), lit(max_label))
        )
    return listings.select(
        "listing_id",
        "month_start",
        "price",
        F.round(predicted_price, 2).alias("predicted_price"),
    )


def _with_hashed_features(df: DataFrame) -> DataFrame:
    """Add hashed features. No vocabulary is needed, so any cardinality works; null or unseen values have no effect."""
    guests = greatest("accommodates", lit(1))
    derived = {
        "log_guests": log(guests),
        "room_and_guests": concat_ws("/", "room_type", "accommodates"),
    }
    hasher = FeatureHasher(
        inputCols=["area", "property_type", "room_type", *derived],
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    return hasher.transform(df.withColumns(derived))
