"""Byte-level prediction by partial matching (PPM), with escape method C and symbol exclusion.

The context trie is stored as a table of edges. An edge key packs a context and its next symbol into one integer, with
the oldest byte least significant, so shifting out that byte gives the same symbol in the next shorter context. A node
has at most 256 edges and an edge has at most 256 extensions, so joins and windows over the trie have no hot keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterbook.llm.arrays import get_string_buffers

SYMBOLS = 256
MAX_ORDER = 6

# This byte never occurs in UTF-8. It pads the initial context and serves as the end-of-text marker.
BOUNDARY = b"\xff"


def text_edges(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-order edge for each byte and end-of-text marker, plus the number of edges per text.

    ASCII letters are lowercased.
    """
    data, offsets = get_string_buffers(
        pc.binary_join_element_wise(
            BOUNDARY * order, texts.cast(pa.binary()), BOUNDARY, b""
        )
    )
    windows = np.ndarray(len(data), "<i8", data.lower() + bytes(8), strides=(1,))
    within_text = np.ones(len(data), bool)
    within_text[offsets[1:, None] - np.arange(1, order + 1)] = False
    return (windows & SYMBOLS ** (order + 1) - 1)[within_text], np.diff(offsets) - order


def edge_probabilities(edges: DataFrame, order: int) -> DataFrame:
    """Return ``key``, ``seen`` and ``probability`` per edge, given the training ``count`` of all edges of that order.

    Counts for shorter contexts are derived by summing. An edge with count 0 backs off to successively shorter
    contexts, and finally to a uniform distribution over the symbols unseen in all of them.
    """
    prev_level = None
    for depth in range(order + 1):
        level = edges.groupBy(F.shiftright("key", 8 * (order - depth)).alias("key"))
        level = (
            level.agg(F.sum("seen").alias("seen"), F.sum("count").alias("count"))
            if depth < order
            else edges
        )
        if prev_level is None:
            level = level.withColumn(
                "parent", _estimate_struct(F.lit(1), F.lit(SYMBOLS), F.lit(1 / SYMBOLS))
            )
        else:
            parents = prev_level.select(
                F.col("key").alias("suffix"), F.col("own").alias("parent")
            )
            level = level.join(parents, F.shiftright("key", 8) == F.col("suffix"))
        prev_level = _add_escape_probabilities(level, depth)
    return prev_level.select("key", "seen", "own.probability")


def _add_escape_probabilities(level: DataFrame, depth: int) -> DataFrame:
    """Compute PPM-C probabilities, weighting each symbol by its count and the escape by the distinct symbol count.

    An escape rules out the symbols seen at the node, so their counts are excluded from its parent's total.
    """
    count, parent = F.col("count"), F.col("parent")
    context_window = Window.partitionBy(F.col("key").bitwiseAND(SYMBOLS**depth - 1))
    totals = {
        "escapes": F.count_if(count > 0).over(context_window),
        "total": F.sum(count + (count > 0).cast("long")).over(context_window),
        "excluded": F.sum(F.when(count > 0, parent["count"])).over(context_window),
    }
    total = F.col("total")
    backoff_probability = (
        parent["probability"] * parent["total"] / (parent["total"] - F.col("excluded"))
    )
    probability = (
        F.when(count > 0, count / total)
        .when(total > 0, F.col("escapes") / total * backoff_probability)
        .otherwise(parent["probability"])
    )
    return level.withColumns(totals).select(
        "key", "seen", _estimate_struct(count, total, probability).alias("own")
    )


def _estimate_struct(count: Column, total: Column, probability: Column) -> Column:
    return F.struct(
        count.alias("count"), total.alias("total"), probability.alias("probability")
    )
