"""Text scoring with a language model trained on the corpus. Junk and foreign-language text cost more bits per byte."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.functions.text import column
from musterbook.llm import ppm
from musterbook.llm.blocks import sanitize_text
from musterbook.llm.tallies import (
    MAX_BROADCAST_ROWS,
    WeightTable,
    sum_weights,
    count_units,
)
from musterbook.llm.words import split_words, xxh64
from musterbook.storage import scratch, stage

# Additive smoothing constant for the unigram baseline.
SMOOTHING = 0.1


def score_texts(
    docs: DataFrame,
    train: Column,
    order: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Train on the rows where ``train`` is true, then score every row. ASCII letters are lowercased.

    The models are not pruned: they contain every context and word in the training texts. Returns ``doc_id`` and:

    - ``score``: the log10 probability of the text's bytes and end-of-text marker under PPM with contexts of
      ``order`` bytes. ``bits_per_byte`` expresses the same value as a normalized code length.
    - ``base_score``: the log10 probability under a smoothed unigram baseline. ``n_tokens`` counts the words
      (identified by a 64-bit hash) plus one end-of-text token, ``n_known`` counts those seen in training, and
      ``train_tokens`` is the total number of training tokens.

    A null or empty text is scored as just the end-of-text marker, and long texts are not truncated. A null ``train``
    is treated as false. Rows with a null or duplicate id are trained on and scored individually. Other columns are
    ignored. Without training rows, all bytes are equally likely. Empty input returns no rows.
    """
    if not 0 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"order must be between 0 and {ppm.MAX_ORDER}")
    texts = docs.select(
        sanitize_text(text_col), column(id_col), F.coalesce(train, F.lit(False))
    )
    texts = texts.toDF("text", "doc_id", "train")
    extract_edges = partial(ppm.text_edges, order=order)

    with scratch(docs.sparkSession) as staging_dir:
        counts = count_units(
            texts, {"edges": extract_edges, "words": _tokens}, staging_dir / "counts"
        )
        edges = ppm.edge_probabilities(counts["edges"], order)
        edges = stage(
            edges.select("key", "seen", F.log10("probability").alias("score")),
            staging_dir / "edges",
        )
        words, train_tokens = _unigram_weights(counts["words"])

        models = {
            "edges": WeightTable(extract_edges, edges),
            "words": WeightTable(_tokens, words),
        }
        texts_with_size = texts.select(
            "text", "doc_id", F.octet_length("text").alias("n_bytes")
        )
        scores = sum_weights(
            texts_with_size, models, staging_dir, broadcast_rows
        ).select(
            "doc_id",
            "score",
            (-F.col("score") * math.log2(10) / (F.col("n_bytes") + 1)).alias(
                "bits_per_byte"
            ),
            "base_score",
            F.col("n_tokens").cast("long"),
            F.col("n_known").cast("long"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
        )
        return stage(scores)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes and per-text counts. Each text gets an end-of-text token, hashed as the empty string."""
    words = split_words(texts, lower=True)
    end_token = xxh64(pa.array([b""]))[0]
    return (
        np.insert(words.hashes(), np.cumsum(words.per_text), end_token).view(np.int64),
        words.per_text + 1,
    )


def _unigram_weights(word_counts: DataFrame) -> tuple[DataFrame, int]:
    """Return each token's per-occurrence baseline weights and the total number of training tokens."""
    count = F.col("count")
    total, vocab_size = word_counts.agg(
        F.coalesce(F.sum(count), F.lit(0)), F.count_if(count > 0)
    ).first()
    weights = {
        "base_score": F.log10(
            (count + SMOOTHING) / (total + SMOOTHING * (vocab_size + 1))
        ),
        "n_tokens": F.lit(1.0),
        "n_known": (count > 0).cast("double"),
    }
    return word_counts.withColumns(weights).drop("count"), total
