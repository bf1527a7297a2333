"""Exact substring deduplication across documents, so that only the first occurrence of a long passage is trained on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from musterbook.functions.text import column
from musterbook.llm.arrays import (
    get_string_buffers,
    make_binary_array,
    sizes_to_offsets,
    make_single_list_array,
    parent_indices,
    concat_ranges,
    make_struct_array,
)
from musterbook.llm.blocks import (
    BLOCK_FILE_LAYOUT,
    map_blocks,
    apply_block_udf,
    sanitize_text,
)
from musterbook.llm.de_bruijn import compacted_paths
from musterbook.llm.frames import column_type_ddl
from musterbook.llm.words import split_words
from musterbook.operators.skew import lookup_join
from musterbook.storage import (
    Location,
    new_staging_location,
    prompt_shuffle_cleanup,
    scratch,
    stage,
)

NGRAM_SIZE = 13


def deduplicate_substrings(
    docs: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
    passes: int = 2,
) -> DataFrame:
    """Remove every word covered by an n-gram of ``ngram_size`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. All n-grams are matched against the original input.
    Returns, for each row of ``docs``: ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed``, and ``repeats``
    as (start, end, source_id, source_start) spans in word offsets. Spans are paths in the compacted de Bruijn graph
    and may overlap. Removing a word also removes its trailing whitespace.

    Null texts are treated as empty, and texts shorter than one n-gram are unchanged. Long texts are not truncated.
    Duplicates within a document, or between rows with the same id, are kept. Rows with a null id are neither
    deduplicated nor used as a source. Other columns are ignored. Empty input returns no rows.

    Args:
        passes: more passes reduce peak shuffle space at the cost of extra scans. The result is the same.
    """
    if ngram_size < 2:
        raise ValueError("a window has at least two words")
    blocks, total_bytes = _materialize_blocks(docs, id_col, text_col)
    with scratch(docs.sparkSession) as scratch_dir, prompt_shuffle_cleanup(
        docs.sparkSession
    ):
        paths = stage(
            compacted_paths(blocks, ngram_size, total_bytes, passes, scratch_dir),
            scratch_dir / "paths",
        )
        duplicate_spans = stage(_verify_duplicate_paths(paths, scratch_dir))

    doc_rows = blocks.select(
        "block", F.posexplode(F.arrays_zip("doc_ids", "texts")).alias("place", "doc")
    )
    doc_rows = doc_rows.join(duplicate_spans, ["block", "place"], "left").withColumn(
        "repeats", F.coalesce("repeats", F.array())
    )
    deduplicated = apply_block_udf(
        _remove_spans,
        "text string, n_words long, n_removed long",
        F.struct("doc.texts", "repeats"),
    )
    return doc_rows.withColumn("cut", deduplicated).select(
        F.col("doc.doc_ids").alias("doc_id"), "cut.*", "repeats"
    )


def _materialize_blocks(
    docs: DataFrame, id_col: str, text_col: str
) -> tuple[DataFrame, int]:
    """Write the texts as numbered blocks, and return the blocks and the total text size in bytes.

    Materializing them keeps block ids and document positions stable across task retries.
    """

    def pack_block(block: pa.RecordBatch) -> pa.RecordBatch:
        n_bytes = len(get_string_buffers(block["text"])[0])
        return pa.record_batch(
            {
                "texts": make_single_list_array(block["text"]),
                "doc_ids": make_single_list_array(block["doc_id"]),
                "size": [n_bytes],
            }
        )

    texts = docs.select(
        sanitize_text(text_col).alias("text"), column(id_col).alias("doc_id")
    )
    block_rows = map_blocks(
        texts,
        pack_block,
        f"texts array<string>, doc_ids array<{column_type_ddl(texts, 'doc_id')}>, size long",
    )
    observation = Observation()
    staging_dir = new_staging_location(docs.sparkSession, "blocks")
    blocks = block_rows.observe(observation, F.sum("size").alias("bytes")).withColumn(
        "block", F.monotonically_increasing_id()
    )
    BLOCK_FILE_LAYOUT.write(blocks, staging_dir)
    return (
        BLOCK_FILE_LAYOUT.read(staging_dir, blocks.schema).drop("size"),
        observation.get["bytes"] or 0,
    )


def _verify_duplicate_paths(paths: DataFrame, scratch_dir: Location) -> DataFrame:
    """Collect, for each document, the paths whose content digest also occurs in a document with a smaller id."""
    paths_with_id = paths.filter(F.col("doc_id").isNotNull())
    first_occurrence = F.min(F.struct("doc_id", "start"))
    digest_stats = paths_with_id.groupBy("digest").agg(
        first_occurrence.alias("source"), F.max("doc_id").alias("last")
    )
    sources = stage(
        digest_stats.filter(F.col("source.doc_id") < F.col("last")).drop("last"),
        scratch_dir / "sources",
    )
    duplicates = lookup_join(paths_with_id, sources, ["digest"]).filter(
        F.col("source.doc_id") < F.col("doc_id")
    )
    source_cols = F.col("source.doc_id").alias("source_id"), F.col(
        "source.start"
    ).alias("source_start")
    duplicate_spans = F.sort_array(
        F.collect_list(F.struct("start", "end", *source_cols))
    )
    return duplicates.groupBy("block", "place").agg(duplicate_spans.alias("repeats"))


def _remove_spans(block: pa.StructArray) -> pa.StructArray:
    texts, spans_per_text = block.flatten()
    (data, byte_offsets), words, spans = (
        get_string_buffers(texts),
        split_words(texts),
        spans_per_text.flatten(),
    )
    word_offsets = sizes_to_offsets(words.per_text)
    base_offsets = word_offsets[
        parent_indices(spans_per_text.value_lengths().to_numpy())
    ]
    n_bins = word_offsets[-1] + 1
    start_counts, end_counts = (
        np.bincount(base_offsets + spans.field(name).to_numpy(), minlength=n_bins)
        for name in ("start", "end")
    )
    removed_indices = np.flatnonzero(np.cumsum(start_counts - end_counts))

    removed_starts = words.byte_starts[removed_indices]
    text_ends = byte_offsets[
        np.searchsorted(word_offsets, removed_indices, side="right")
    ]
    removed_sizes = (
        np.minimum(
            np.append(words.byte_starts, len(data))[removed_indices + 1], text_ends
        )
        - removed_starts
    )
    n_removed_before = np.searchsorted(removed_indices, word_offsets)
    remaining_bytes = np.delete(
        np.frombuffer(data, np.uint8), concat_ranges(removed_starts, removed_sizes)
    )
    cleaned_texts = make_binary_array(
        remaining_bytes,
        byte_offsets - sizes_to_offsets(removed_sizes)[n_removed_before],
    ).cast(pa.string())
    return make_struct_array(
        text=cleaned_texts, n_words=words.per_text, n_removed=np.diff(n_removed_before)
    )
