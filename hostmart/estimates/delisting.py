"""Predict the probability that a listing is delisted next month, using logistic regression on binary features."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, exp, lag, lead, lit, struct

from hostmart.market.panel import PANEL_KEY, get_latest_month
from hostmart.sources.scratch import materialize

# Each feature uses only the listing's current and previous rows.
FEATURE_EXPRESSIONS = {
    "inactive": "NOT is_active",
    "was_inactive": "NOT previous.is_active",
    "hardly_booked": "is_active AND stays < 5",
    "never_reviewed": "number_of_reviews = 0",
    "newly_reviewed": "number_of_reviews > previous.number_of_reviews",
    "unrated": "review_scores_rating IS NULL",
    "rated_below_85": "review_scores_rating < 85",
    "rated_below_95": "review_scores_rating < 95",
    "first_seen": "previous IS NULL",
    "back_after_gap": "previous.month_start < add_months(month_start, -1)",
}

# Regularization strength as an equivalent number of rows; keeps rare features from dominating a prediction.
_PRIOR_ROWS = 1.0


def score_latest_labelled_month(panel: DataFrame) -> DataFrame:
    """Return each listing's delisting label and predicted probability for the month before the latest.

    Training rows are pre-aggregated into counts per feature combination, so the training table has a bounded size.
    """
    labelled_df = materialize(_build_features_and_labels(panel))
    scoring_month = add_months(get_latest_month(labelled_df), -1)
    train_counts = materialize(
        labelled_df.filter(col("month_start") < scoring_month)
        .groupBy(*FEATURE_EXPRESSIONS, "gone")
        .count()
    )
    probability = _fit_delisting_probability(
        train_counts.withColumn("label", col("gone").cast("double"))
    )
    scoring_df = labelled_df.filter(col("month_start") == scoring_month)
    return scoring_df.select(*PANEL_KEY, "gone", probability.alias("probability"))


def _build_features_and_labels(panel: DataFrame) -> DataFrame:
    listing_window = Window.partitionBy("listing_id").orderBy("month_start")
    window_columns = {
        "previous": lag(struct("month_start", "is_active", "number_of_reviews")).over(
            listing_window
        ),
        "gone": ~lead("month_start")
        .over(listing_window)
        .eqNullSafe(add_months("month_start", 1)),
    }
    feature_exprs = (
        f"({condition}) IS TRUE AS {feature}"
        for feature, condition in FEATURE_EXPRESSIONS.items()
    )
    return panel.withColumns(window_columns).selectExpr(
        *PANEL_KEY, "gone", *feature_exprs
    )


def _fit_delisting_probability(train_counts: DataFrame) -> Column:
    row_count, min_label, max_label = train_counts.agg(
        F.sum("count"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return lit(min_label).cast("double")
    train_df = VectorAssembler(
        inputCols=list(FEATURE_EXPRESSIONS), outputCol="features"
    ).transform(train_counts)
    model = LogisticRegression(
        weightCol="count", regParam=_PRIOR_ROWS / row_count, standardization=False
    ).fit(train_df)
    logit_terms = (
        col(feature).cast("double") * float(coef)
        for feature, coef in zip(FEATURE_EXPRESSIONS, model.coefficients)
    )
    return 1 / (1 + exp(-sum(logit_terms, lit(model.intercept))))
