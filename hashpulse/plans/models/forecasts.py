"""Next-minute forecasts of the top tags' counts and of which tags will enter the top ten.

Both models hold out the last hour for evaluation and train on the minutes before it.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    pmod,
    timestamp_seconds,
    unix_seconds,
)

from hashpulse.functions.periods import MINUTE, period_end_seconds, period_start
from hashpulse.operators.deliveries import post_tag_occurrences
from hashpulse.operators.ranking import REPORT_SIZE, order_by_count, top_k_per_group
from hashpulse.plans.models.holdout import holdout_cutoff
from hashpulse.sources.tables import read_table
from hashpulse.storage.scratch import materialize

TEST_MINUTES = 60


def build_minute_features(posts: DataFrame) -> DataFrame:
    """Build features and labels for each ``minute_start`` and tag used in the previous minute.

    The features, all known at ``minute_start``, are ``previous_n`` and ``was_top`` for the previous
    minute, ``closing_n`` for its last 15 seconds, and the counts in the 4, 14 and 59 minutes before
    it. The labels are ``actual_n`` and ``entered``.
    """
    in_closing_seconds = pmod(unix_seconds("ts"), lit(MINUTE)) >= MINUTE - 15
    counts = (
        post_tag_occurrences(posts)
        .groupBy("tag", period_end_seconds("ts", MINUTE).alias("second"))
        .agg(count("*").alias("n"), count_if(in_closing_seconds).alias("closing_n"))
    )
    top_tags = top_k_per_group(counts, ["second"], order_by_count())

    def minute_frame(start_offset: int, end_offset: int) -> WindowSpec:
        window_spec = Window.partitionBy("tag").orderBy("second")
        return window_spec.rangeBetween(start_offset * MINUTE, end_offset * MINUTE)

    def count_occurrences(start_offset: int, end_offset: int) -> Column:
        return coalesce(F.sum("n").over(minute_frame(start_offset, end_offset)), lit(0))

    last_minute = period_start(holdout_cutoff(posts, seconds=0), MINUTE)
    history = counts.join(top_tags, counts.columns, "left").select(
        timestamp_seconds("second").alias("minute_start"),
        "tag",
        col("n").alias("previous_n"),
        "closing_n",
        *[
            count_occurrences(-lookback, -1).alias(f"earlier_{lookback}")
            for lookback in (4, 14, 59)
        ],
        col("rank").isNotNull().alias("was_top"),
        count_occurrences(1, 1).alias("actual_n"),
        (count("rank").over(minute_frame(1, 1)) > 0).alias("entered"),
        (col("second") > unix_seconds(last_minute) - TEST_MINUTES * MINUTE).alias(
            "held_out"
        ),
    )
    return history.where(col("minute_start") <= last_minute)


def _to_feature_vector(features: Sequence[Column]) -> Column:
    return array_to_vector(array(*[feature.cast("double") for feature in features]))


def _linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    """Return a model's linear predictor as a column expression, so scoring builds no vectors."""
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return sum(terms, lit(model.intercept))


def forecast_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast and actual next-minute count for each top-ten tag.

    A linear regression weighs the latest count against the rest of the last 15 minutes to discount
    noise. Variance grows with the count, so rows are weighted by its inverse.
    """
    history = build_minute_features(read_table(spark, data_dir, "posts"))
    top_tags = materialize(history.where("was_top"), "leaders")
    features = [col("previous_n"), col("earlier_14")]
    train_df = top_tags.where("not held_out")
    if train_df.where(col("actual_n") > 0).isEmpty():
        forecast = col("previous_n").cast("double")
    else:
        examples = train_df.withColumns(
            {"features": _to_feature_vector(features), "weight": 1 / col("previous_n")}
        )
        regression = LinearRegression(
            labelCol="actual_n", weightCol="weight", fitIntercept=False
        )
        forecast = greatest(
            _linear_predictor(regression.fit(examples), features), lit(0.0)
        )
    return top_tags.where("held_out").select(
        "minute_start", "tag", "previous_n", "actual_n", forecast.alias("forecast_n")
    )


def predict_top_ten_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each tag outside the top ten enters it in the next minute.

    Fits a logistic regression on the tag's recent counts. Falls back to the previous minute's count
    alone if the training data does not contain both classes.
    """
    history = build_minute_features(read_table(spark, data_dir, "posts"))
    candidates = materialize(history.where("not was_top"), "outsiders")
    count_cols = ["previous_n", "closing_n", "earlier_4", "earlier_14", "earlier_59"]
    features = [log1p(column) for column in count_cols]
    # Most candidates occur once with no history, so collapse duplicate rows into one weighted row.
    label = col("entered").cast("int").alias("label")
    train_df = candidates.where("not held_out").groupBy(*count_cols, label).count()
    if train_df.select("label").distinct().count() < 2:
        odds = col("previous_n") / REPORT_SIZE
    else:
        regression = LogisticRegression(weightCol="count", regParam=1e-5, maxIter=30)
        model = regression.fit(
            train_df.withColumn("features", _to_feature_vector(features))
        )
        odds = exp(_linear_predictor(model, features))
    return candidates.where("held_out").select(
        "minute_start",
        "tag",
        "previous_n",
        "entered",
        (1 - 1 / (1 + odds)).alias("probability"),
    )
