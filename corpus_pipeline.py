"""Training corpus pipeline: quality filtering, boilerplate removal, deduplication, decontamination and BPE encoding.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``. Each stage reads the full
output of the previous one, and all but the last preserve the input columns. Rows are identified by id and content,
so rows with null or duplicate ids are never conflated. Texts are never truncated, extra columns are passed through
regardless of their names, and every stage accepts an empty table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.llm import boilerplate, bpe, decontamination, quality, simhash
from musterbook.llm.corpus import (
    BPE_RANKS_FILE,
    HOST_COLUMN,
    PATH_COLUMN,
    train_quality_classifier,
    table,
)
from musterbook.session import build_session
from musterbook.storage import prompt_shuffle_cleanup, scratch, stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with low-quality, toxic, null or blank text. Keep duplicates and those scoring exactly 0.5."""
    return quality.drop_low_quality(
        docs, train_quality_classifier(docs, sf_dir), HOST_COLUMN, PATH_COLUMN
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars`` for non-null text. No rows are dropped."""
    cleaned_df = boilerplate.drop_boilerplate(docs, HOST_COLUMN)
    return cleaned_df.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id from each group of exact and near duplicates.

    Null and blank texts form a single group. Null ids sort last, and ties on the id are broken by a hash of the text.
    """
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents sharing an n-gram with a benchmark item. Keep null or empty texts and uncontaminated duplicates."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and the token count ``n_tokens``. Null or empty text yields no tokens.

    No rows are dropped. Existing ``token_ids`` and ``n_tokens`` columns are overwritten.
    """
    encoded_df = bpe.encode_texts(docs, bpe.Vocabulary.load(BPE_RANKS_FILE))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_copy),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the tokenized documents. Each stage's output is written to Parquet and read back."""
    docs, (*filter_stages, (_, final_transform)) = (
        table(spark, sf_dir, "documents"),
        STAGES,
    )
    with scratch(spark) as staging_dir, prompt_shuffle_cleanup(spark):
        for name, transform in filter_stages:
            docs = stage(transform(spark, docs, sf_dir), staging_dir / name)
        return stage(final_transform(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
