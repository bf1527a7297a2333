"""Predefined corpus reports. Each returns one row per input row, with hashes in place of large texts, spans and ids."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.llm import (
    boilerplate,
    bpe,
    decontamination,
    embeddings,
    language_model,
    pii,
    quality,
    simhash,
)
from musterbook.llm.arrays import (
    make_binary_array,
    to_python_list,
    sizes_to_offsets,
    make_struct_array,
)
from musterbook.llm.blocks import apply_block_udf, broadcast_object, sanitize_text
from musterbook.llm.corpus import (
    BPE_RANKS_FILE,
    CONTEXT_TOKENS,
    HOST_COLUMN,
    PATH_COLUMN,
    SENTENCEPIECE_MODEL_FILE,
    train_quality_classifier,
    table,
)
from musterbook.llm.substrings import deduplicate_substrings
from musterbook.llm.token_counts import count_tokens


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document, such as email addresses, IP addresses, card numbers and phone numbers."""
    pii_kinds = [recognizer.kind for recognizer in pii.HIGH_CONFIDENCE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return pii.find_pii(table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii_kinds
        ),
        F.sha2(format_spans(filter_spans(*pii_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
        F.coalesce(F.array_max("pii.score"), F.lit(0.0)).alias("top_score"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's size in bytes and SentencePiece tokens, and whether it exceeds the context window."""
    return count_tokens(
        table(spark, data_dir, "documents"), SENTENCEPIECE_MODEL_FILE
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a benchmark 10-gram, and the benchmark items matched."""
    contamination = decontamination.find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    item_ids = F.array_sort(
        F.array_distinct(
            F.array_compact(F.col("passages.item_id").cast("array<string>"))
        )
    )
    return contamination.withColumn("items", item_ids).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's keep flag and its probability of being junk or toxic, given its text and site prior."""
    docs = table(spark, data_dir, "documents")
    classifier = train_quality_classifier(docs, data_dir)
    score_fields = ("posterior", "prior", "evidence")
    detail_cols = [
        F.col(label)[field].alias(f"{label}_{field}")
        for label in classifier.rates
        for field in score_fields
    ]
    scores = quality.score_quality(docs, classifier, HOST_COLUMN, PATH_COLUMN)
    return scores.select("doc_id", "keep", "quality", *detail_cols)


def site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines that repeat on more than 2% of its source's pages."""
    docs = table(spark, data_dir, "documents")
    docs = docs.withColumn(
        "n_lines", F.size(boilerplate.split_lines(F.col("text"))).cast("long")
    )
    cleaned = boilerplate.drop_boilerplate(docs, HOST_COLUMN, count_as="n_dropped")
    return cleaned.select("doc_id", "n_lines", "n_dropped", "text")


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under byte-level and word-level models trained on a 90% split."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = language_model.score_texts(
        table(spark, data_dir, "documents"), train=~is_held_out
    )
    return scores.withColumn("held_out", is_held_out).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and the smallest document id in its near-duplicate cluster."""
    clusters = simhash.find_near_duplicates(table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label and flag the representative to keep from each cluster."""
    clusters = embeddings.cluster_similar_vectors(table(spark, data_dir, "embeddings"))
    return clusters.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte-level BPE token count, with hashes of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(BPE_RANKS_FILE)
    vocabulary_bc = broadcast_object(vocabulary)

    def summarize_tokens(token_ids: pa.ListArray) -> pa.Array:
        counts = token_ids.value_lengths().to_numpy().astype(np.int64)
        packed_ids = make_binary_array(
            token_ids.flatten().to_numpy().astype("<u4"), 4 * sizes_to_offsets(counts)
        )
        return make_struct_array(
            n_tokens=counts,
            ids_sha256=_sha256(packed_ids),
            decoded_sha256=_sha256(vocabulary_bc.value.decode(token_ids)),
        )

    # Chained UDFs run in the same Python worker, so the token ids avoid a round trip through the JVM.
    token_ids = bpe.token_ids(sanitize_text("text"), vocabulary)
    summary = apply_block_udf(
        summarize_tokens,
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
        token_ids,
    )
    return (
        table(spark, data_dir, "documents")
        .select("doc_id", summary.alias("summary"))
        .select("doc_id", "summary.*")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as 13-gram duplicates of earlier documents, and hash the rest."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicate_substrings(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _sha256(values: pa.Array) -> pa.Array:
    return pa.array(
        [hashlib.sha256(value).hexdigest() for value in to_python_list(values)],
        pa.string(),
    )
