"""Gradient-boosted trees that classify candidate spans as PII.

The trees are trained with MLlib and then compiled to ``CASE`` expressions. Detection is therefore
a single projection of built-in functions, with no Python on executors, shuffle or broadcast.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    desc,
    exists,
    exp,
    inline,
    lead,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from hashpulse.llm.personal_data.candidates import KINDS, candidates
from hashpulse.llm.spans import let, redact_spans, drop_nested_spans
from hashpulse.llm.texts import sanitize_text
from hashpulse.storage.scratch import Scratch

# One in this many annotated texts is held out from tree training and used for calibration.
CALIBRATION_SHARE = 3
# Fallback for PII kinds with no positive examples in the calibration set.
DEFAULT_THRESHOLD = 0.5


class Split(NamedTuple):
    """An internal decision tree node. Leaves are represented as floats."""

    feature: int
    at_most: float
    then: "Split | float"
    otherwise: "Split | float"


def _margin(trees: list[Split | float], features: Column) -> Column:
    def compile_node(node: Split | float) -> Column | float:
        if not isinstance(node, Split):
            return node
        goes_left = features[node.feature] <= node.at_most
        return when(goes_left, compile_node(node.then)).otherwise(
            compile_node(node.otherwise)
        )

    return sum(map(compile_node, trees), lit(0.0))


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


@dataclass(frozen=True)
class PiiDetector:
    """A tree ensemble with Platt scaling parameters and a probability threshold per PII kind."""

    trees: list[Split | float]
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def spans(self, text: Column | str = "text") -> Column:
        """Return the PII spans in each full text. Null and empty texts have no spans.

        Rule-based matches are always kept. Spans predicted by the model are added unless nested
        in another span. The result depends only on the text, so duplicate rows get the same spans
        and other columns are ignored.
        """
        thresholds = create_map(
            *[lit(x) for pair in self.thresholds.items() for x in pair]
        )

        def is_pii(candidate: Column) -> Column:
            logit = (
                self.slope * _margin(self.trees, candidate.features) + self.intercept
            )
            return candidate.span.by_rule | (
                _sigmoid(logit) >= thresholds[candidate.span.kind]
            )

        return drop_nested_spans(
            F.filter(let(sanitize_text(text), candidates), is_pii)["span"]
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace PII in ``text`` with ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``."""
        return docs.withColumn("text", redact_spans(col("text"), self.spans()))


def _extract_trees(
    model: GBTClassificationModel, scratch: Scratch
) -> list[Split | float]:
    """Rebuild the trees from the saved model, scaling leaf values by each tree's weight."""
    model.save(f"{scratch.path}/model")
    node_rows = scratch.spark.read.parquet(f"{scratch.path}/model/data").collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}

    def build_tree(tree_id: int, weight: float, node_id: int = 0) -> Split | float:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return weight * node.prediction
        children = [
            build_tree(tree_id, weight, child)
            for child in (node.leftChild, node.rightChild)
        ]
        return Split(
            node.split.featureIndex, node.split.leftCategoriesOrThreshold[0], *children
        )

    return [
        build_tree(tree_id, weight) for tree_id, weight in enumerate(model.treeWeights)
    ]


def _tune_thresholds(scored: DataFrame, recall_weight: float) -> dict[str, float]:
    """Return the ``probability`` threshold that maximizes the F-beta score for each PII kind.

    Each threshold is the midpoint between the best cutoff and the next lower probability.
    """
    counts = scored.groupBy("kind", "probability").agg(
        F.sum("label").alias("hits"), count("*").alias("n")
    )
    kind_window = Window.partitionBy("kind")
    desc_window = kind_window.orderBy(desc("probability"))
    weighted_positives = recall_weight**2 * F.sum("hits").over(kind_window)
    score = F.sum("hits").over(desc_window) / (
        weighted_positives + F.sum("n").over(desc_window)
    )
    threshold = (
        col("probability") + lead("probability", default=0.0).over(desc_window)
    ) / 2
    thresholds = counts.select(
        "kind", struct(score.alias("merit"), threshold.alias("cut")).alias("choice")
    )
    best_thresholds = (
        thresholds.where("choice.merit > 0").groupBy("kind").agg(F.max("choice").cut)
    )
    return dict.fromkeys(KINDS, DEFAULT_THRESHOLD) | dict(best_thresholds.collect())


def train_pii_detector(
    annotated: DataFrame,
    max_candidates: int = 100_000,
    n_trees: int = 12,
    max_depth: int = 5,
    recall_weight: float = 2.0,
) -> PiiDetector:
    """Train a detector on ``text`` and its ground-truth ``spans`` (``kind``, ``start``, ``end``).

    At most ``max_candidates`` candidates are sampled by hash. Candidates from a third of the texts
    are held out to calibrate probabilities (Platt scaling) and tune each kind's threshold,
    weighting recall ``recall_weight`` times as much as precision. Raises ``ValueError`` unless the
    training and calibration sets each contain both positive and negative examples.
    """
    candidates_df = annotated.select(
        xxhash64("text").alias("lot"), "spans", inline(let(sanitize_text(), candidates))
    )
    span = col("span")
    is_positive = exists(
        "spans",
        lambda gold: (gold.kind == span.kind)
        & (gold.start == span.start)
        & (gold.end == span.end),
    )
    label = coalesce(is_positive, lit(False)).cast("double").alias("label")
    held_out = (pmod("lot", lit(CALIBRATION_SHARE)) == 0).alias("held_out")
    labelled = candidates_df.select("lot", "span", "features", label, held_out)

    with Scratch(annotated.sparkSession, "detector") as scratch:
        sample = scratch.store(labelled.orderBy("lot", "span").limit(max_candidates))
        if sample.select("label", "held_out").distinct().count() < 4:
            raise ValueError(
                "too few annotated texts: both true and false spans are needed"
            )
        train_df = sample.where("not held_out").withColumn(
            "features", array_to_vector("features")
        )
        classifier = GBTClassifier(
            maxIter=n_trees,
            maxDepth=max_depth,
            stepSize=0.3,
            checkpointInterval=-1,
            seed=0,
        )
        trees = _extract_trees(classifier.fit(train_df), scratch)

        margin = let(col("features"), lambda features: _margin(trees, features)).alias(
            "margin"
        )
        margins = scratch.store(
            sample.where("held_out").select("span.kind", "label", margin)
        )
        calibration_df = margins.withColumn(
            "features", array_to_vector(array("margin"))
        )
        calibrator = LogisticRegression(maxIter=20, regParam=1e-3, tol=1e-4).fit(
            calibration_df
        )
        slope = float(calibrator.coefficients[0])
        intercept = calibrator.intercept
        scored = margins.withColumn(
            "probability", _sigmoid(slope * col("margin") + intercept)
        )
        return PiiDetector(
            trees, slope, intercept, _tune_thresholds(scored, recall_weight)
        )
