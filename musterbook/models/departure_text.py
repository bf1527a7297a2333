"""Detect account descriptions that indicate a departure or leave, using disabled status as the training label."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.functions.parsing import flag, utc_timestamp_lit
from musterbook.functions.states import DISABLED, account_state
from musterbook.models.scoring import Scorer, compute_ranking_metrics, report_metrics
from musterbook.models.wording import terms, wording
from musterbook.storage import Location, stage

# Terms are hashed, so the model's size does not grow with the vocabulary.
_NUM_HASH_FEATURES = 2**16


def score_descriptions(
    directory: DataFrame, cutoff: dt.datetime, output_dir: Location
) -> DataFrame:
    """Compute a ``disable_score`` per distinct description, training on accounts last modified before ``cutoff``.

    A high score with nonzero ``enabled_rows`` indicates accounts that probably should be disabled. The model is
    saved to ``output_dir/model``, and its metrics on the held-out accounts to ``output_dir/quality``.
    """
    description_counts = stage(
        directory.filter(F.col("description").isNotNull())
        .groupBy(
            "description",
            flag(account_state(F.col("accountdisabled")) == DISABLED).alias("label"),
            (flag(F.col("accountlastmodified") < utc_timestamp_lit(cutoff)) == 1).alias(
                "is_training"
            ),
        )
        .agg(F.count("*").alias("weight"))
        .withColumn("terms", terms(wording(F.col("description"))))
    )
    train_df = (
        description_counts.filter("is_training")
        .groupBy("terms", "label")
        .agg(F.sum("weight").alias("weight"))
    )
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    scorer = Scorer.train(train_df, [hashing_tf], penalty=0.0005, home=output_dir)

    scored = scorer.score(description_counts, "disable_score")
    report_metrics(
        compute_ranking_metrics(scored.filter(~F.col("is_training")), "disable_score"),
        output_dir,
    )
    return scored.groupBy("description").agg(
        F.sum(F.col("weight") * F.col("label")).alias("disabled_rows"),
        F.sum(F.col("weight") * (1 - F.col("label"))).alias("enabled_rows"),
        F.max("disable_score").alias("disable_score"),
    )
