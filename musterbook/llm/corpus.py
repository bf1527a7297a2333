"""Access to a directory of corpus tables, each stored as ``<name>.parquet``, and defaults for the built-in jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.llm.classifier import Classifier, train_classifier

# Documents have no URL, so the source is used as the host and the language as the path, as in example.org/fr/.
HOST_COLUMN, PATH_COLUMN = "source", "lang"

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 4096


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_classifier(docs: DataFrame, data_dir: str) -> Classifier:
    """Train a junk and toxicity classifier on the rows of ``docs`` that have labels in ``data_dir``."""
    defects = {"junk": F.col("quality") == 0, "toxic": F.col("toxic") == 1}
    return train_classifier(docs, table(docs.sparkSession, data_dir, "labels"), defects)
