"""Classify post sentiment from manual labels and report the sentiment of the top hashtags."""

from dataclasses import dataclass
from functools import partial, reduce
from operator import add
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    concat,
    count_if,
    explode,
    get,
    lit,
    pmod,
    size,
    timestamp_seconds,
    transform,
    when,
    xxhash64,
)

from hashpulse.functions.periods import MINUTE
from hashpulse.functions.text import words
from hashpulse.operators.deliveries import deduplicate_posts
from hashpulse.operators.ranking import order_by_count, top_k_per_group
from hashpulse.operators.windows import SlidingWindows
from hashpulse.plans.models.holdout import holdout_cutoff
from hashpulse.sources.tables import read_table
from hashpulse.storage.logs import HourlyLog
from hashpulse.storage.scratch import Scratch
from hashpulse.streaming.arrivals import first_posts
from hashpulse.streaming.job import JobSetup, StreamJob
from hashpulse.streaming.panes import DueWindows, PaneStep, tag_sums, with_tags
from hashpulse.streaming.replay import Replay

SENTIMENTS = ["negative", "neutral", "positive"]
# Minimum chi-squared statistic for selecting a term as a feature (p < 0.01).
MIN_CHI_SQUARED = 9.21
# Hashing terms into this many buckets bounds the model size without dropping any term.
TERM_BUCKETS = 2**20


def _with_terms(df: DataFrame) -> DataFrame:
    """Add ``terms``: the text's hashed unigrams and, to capture negation, bigrams."""

    def to_bigram(word: Column, index: Column) -> Column:
        return concat(get("words", index), lit(" "), word)

    def hash_term(term: Column) -> Column:
        return pmod(xxhash64(term), lit(TERM_BUCKETS)).cast("string")

    bigrams = transform(F.slice("words", 2, size("words")), to_bigram)
    terms = transform(concat("words", bigrams), hash_term)
    return df.withColumn("words", words("text")).withColumn("terms", terms)


def _select_informative_terms(examples: DataFrame) -> list[str]:
    """Return the hashed terms that a chi-squared test finds associated with the label."""
    label_counts = dict(examples.groupBy("label").count().collect())
    contributions = []
    for label, count in sorted(label_counts.items()):
        expected = F.count("*") * (count / sum(label_counts.values()))
        contributions.append(
            (count_if(col("label") == label) - expected) ** 2 / expected
        )
    selected_terms = (
        examples.select("label", explode("terms").alias("term"))
        .groupBy("term")
        .agg(reduce(add, contributions, lit(0.0)).alias("chi_squared"))
        .where(col("chi_squared") >= MIN_CHI_SQUARED)
    )
    return sorted(row.term for row in selected_terms.collect())


@dataclass(frozen=True)
class SentimentModel:
    """Naive Bayes sentiment classifier with chi-squared feature selection.

    Training uses only counts, so the same labelled data gives the same model for any partitioning.
    """

    stages: PipelineModel

    @classmethod
    def train(cls, labelled: DataFrame) -> Self:
        """Train on rows of ``text`` and ``sentiment``, deduplicating reposted texts."""
        spark = labelled.sparkSession
        label = (array_position(lit(SENTIMENTS), col("sentiment")) - 1).alias("label")
        texts = (
            labelled.where(col("sentiment").isin(SENTIMENTS))
            .select("text", label)
            .distinct()
        )
        with Scratch(spark, "examples") as scratch:
            terms = array_distinct("terms").alias("terms")
            examples = scratch.store(_with_terms(texts).select("label", terms))
            # A placeholder term and an empty example per sentiment keep the model trainable and
            # its class indices stable when labels are scarce.
            vectorizer = CountVectorizerModel.from_vocabulary(
                ["", *_select_informative_terms(examples)],
                inputCol="terms",
                outputCol="features",
                binary=True,
            )
            placeholders = spark.range(len(SENTIMENTS), numPartitions=1).select(
                "id", array()
            )
            features = vectorizer.transform(examples.union(placeholders))
            classifier = NaiveBayes(rawPredictionCol="", probabilityCol="").fit(
                features
            )
            return cls(PipelineModel([vectorizer, classifier]))

    @classmethod
    def load(cls, path: str) -> Self:
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        self.stages.save(path)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` sentiment, based only on ``text``. Requires no shuffle."""
        predicted = get(lit(SENTIMENTS), col("prediction").cast("int")).alias(
            "predicted"
        )
        return self.stages.transform(_with_terms(df)).select(*df.columns, predicted)


def train_sentiment_model(
    spark: SparkSession, data_dir: str, model_dir: str
) -> SentimentModel:
    """Train on labelled posts, holding out the last 30 minutes, and save to a new directory."""
    posts = read_table(spark, data_dir, "posts")
    train_posts = deduplicate_posts(
        posts.where(col("ts") < holdout_cutoff(posts)), "text"
    )
    model = SentimentModel.train(
        train_posts.join(read_table(spark, data_dir, "post_labels"), "post_id")
    )
    model.save(model_dir)
    return model


def post_sentiment(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Return each post's predicted sentiment and whether it was held out from training."""
    model = train_sentiment_model(
        spark, data_dir, model_dir or Scratch(spark, "model").path
    )
    posts = read_table(spark, data_dir, "posts")
    scored = deduplicate_posts(model.score(posts), "predicted")
    return scored.select(
        "post_id", (col("ts") >= holdout_cutoff(posts)).alias("held_out"), "predicted"
    )


def mood_job(setup: JobSetup, posts: DataFrame, model_dir: str) -> StreamJob:
    """Write each completed minute's top ten tags to ``reports``, with counts by sentiment."""
    job = StreamJob(posts.sparkSession, setup, interval=10)
    model = SentimentModel.load(model_dir)
    sentiment_flags = {
        f"n_{name}": (col("predicted") == name).cast("int") for name in SENTIMENTS
    }
    count_fields = ", ".join(f"{name} bigint" for name in ("n", *sentiment_flags))
    schema = f"minute_start timestamp, rank int, tag string, {count_fields}, window_end timestamp"
    reports = job.output("reports", schema, HourlyLog)

    def score_posts(new_posts: DataFrame) -> DataFrame:
        return with_tags(model.score(new_posts).withColumns(sentiment_flags))

    def write_report(due_windows: DueWindows) -> None:
        start = timestamp_seconds(col("pane_end") - MINUTE).alias("minute_start")
        end = timestamp_seconds("pane_end").alias("window_end")
        sums = [F.sum(name).alias(name) for name in ("n", *sentiment_flags)]
        counts = (
            due_windows.last_panes()
            .dropna(subset="tag")
            .groupBy(start, end, "tag")
            .agg(*sums)
        )
        due_windows.store(
            reports, top_k_per_group(counts, ["minute_start"], order_by_count())
        )

    # Untagged posts don't appear in the report, so their text isn't shuffled or scored.
    text = when(col("text").contains("#"), col("text")).alias("text")
    scored = first_posts(job, posts.select("post_id", "ts", text), score_posts)
    summarise = partial(tag_sums, measures=["n", *sentiment_flags])
    PaneStep(job, scored, SlidingWindows((MINUTE,), MINUTE), summarise, write_report)
    return job


def top_tag_sentiment(
    spark: SparkSession, data_dir: str, *, slices: int = 1
) -> DataFrame:
    """Train, save and reload a model, then count sentiments for each minute's top ten hashtags."""
    replay = Replay(spark, data_dir, "posts", slices=slices)
    model_dir = f"{replay.setup.output_dir}/model"
    train_sentiment_model(spark, data_dir, model_dir)
    job = replay.run(mood_job, replay.stream("posts"), model_dir)
    return job.read("reports").drop("window_end")
