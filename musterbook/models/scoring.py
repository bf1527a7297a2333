"""Train, save and evaluate a logistic regression scorer."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from musterbook.operators.ordered import cumulative_frame
from musterbook.sources.tables import Table
from musterbook.storage import Location, stage

log = logging.getLogger(__name__)

# Round scores so that they do not depend on task completion order.
_SCORE_DIGITS = 6


@dataclass(frozen=True)
class Scorer:
    """Binary classifier that predicts the probability of label 1. An empty pipeline scores every row 0.5."""

    pipeline: PipelineModel

    @classmethod
    def train(
        cls,
        train_df: DataFrame,
        featurizers: Sequence[Transformer],
        penalty: float,
        home: Location,
    ) -> Scorer:
        """Fit on rows with a binary ``label`` and a ``weight``, and save the model in the unused directory ``home``.

        ``featurizers`` must produce ``features``. The model is reloaded after saving, which keeps current and future
        scores consistent and avoids sending tasks the training summary, which references the whole SparkSession.
        """
        train_df = stage(train_df)
        if train_df.agg(F.min("label") < F.max("label")).first()[0]:
            estimator = LogisticRegression(
                weightCol="weight",
                regParam=penalty,
                standardization=False,
                maxIter=30,
                tol=1e-4,
            )
            pipeline = Pipeline(stages=[*featurizers, estimator]).fit(train_df)
        else:
            log.warning(
                "the training examples lack one of the two labels; all scores will be equal"
            )
            pipeline = PipelineModel([])
        pipeline.save((home / "model").uri)
        return cls.load(home)

    @classmethod
    def load(cls, home: Location) -> Scorer:
        """Load the scorer that ``train`` saved in ``home``."""
        return cls(PipelineModel.load((home / "model").uri))

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's score, from 0 to 1, as ``output_col``."""
        if not self.pipeline.stages:
            return df.withColumn(output_col, F.lit(0.5))
        probability = F.round(vector_to_array(F.col("probability"))[1], _SCORE_DIGITS)
        return self.pipeline.transform(df).select(
            *df.columns, probability.alias(output_col)
        )


def compute_ranking_metrics(scored: DataFrame, score_col: str) -> DataFrame:
    """Return one row with weighted ``positives`` and ``negatives`` counts and, if both classes occur, the ROC AUC.

    The AUC is exact. It is computed over the distinct scores, which rounding limits to about a million.
    """
    weight, label = F.col("weight"), F.col("label")
    counts_by_score = scored.groupBy(score_col).agg(
        F.sum(weight * label).alias("positives"),
        F.sum(weight * (1 - label)).alias("negatives"),
    )
    negatives_below = (
        F.sum("negatives").over(cumulative_frame(Window.orderBy(score_col)))
        - F.col("negatives") / 2
    )
    positives, negatives = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("positives", "negatives")
    )
    return counts_by_score.withColumn("wins", F.col("positives") * negatives_below).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        F.try_divide(F.sum("wins"), positives.cast("double") * negatives).alias(
            "area_under_roc"
        ),
    )


def report_metrics(metrics_df: DataFrame, home: Location) -> Row:
    """Write a model's single row of metrics to ``home/quality``, then log and return it."""
    table = Table(home / "quality")
    table.materialize(metrics_df)
    metrics = table.read().first()
    log.info("quality of the model at %s: %s", home.uri, metrics.asDict())
    return metrics
