"""Detect benchmark contamination in a training corpus by searching its positional index for benchmark n-grams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.functions.text import column
from musterbook.llm.blocks import sanitize_text
from musterbook.llm.frames import row_key, exclude_keys
from musterbook.llm.postings import PositionalIndex, extract_terms
from musterbook.storage import scratch, stage

NGRAM_SIZE = 10


def extract_benchmark_ngrams(
    benchmark: DataFrame, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Return the distinct word n-grams (``terms``) per ``item_id``. An item below ``ngram_size`` is one n-gram."""
    items = benchmark.select(
        "item_id", extract_terms(sanitize_text("text")).alias("words")
    ).filter(F.size("words") > 0)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    )
    ngrams = F.transform(starts, lambda start: F.slice("words", start, ngram_size))
    return items.select("item_id", F.explode(ngrams).alias("terms")).distinct()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    slop: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, matching benchmark ``passages`` and matched word count ``n_hit``.

    ``benchmark`` has ``item_id`` and ``text``. A passage is a (start, end, item_id, exact) match from
    ``PositionalIndex.search``; ``slop`` allows that many extra words within an n-gram. The index is temporary. To
    check several benchmarks, build a ``PositionalIndex`` once and query it with ``extract_benchmark_ngrams`` output.

    Null or empty documents and items have no words. Long texts are indexed in full. Rows with a null or duplicate id
    are evaluated independently. Items that tie for a passage are all listed, duplicate items once, and items without
    an id under null. Other columns are ignored. Empty ``docs`` yields no rows; an empty benchmark yields no passages.
    """
    with scratch(docs.sparkSession) as scratch_dir:
        index = PositionalIndex.build(docs, scratch_dir / "index", id_col, text_col)
        matches = index.search(
            stage(
                extract_benchmark_ngrams(benchmark, ngram_size), scratch_dir / "windows"
            ),
            slop,
        )
        passages = F.sort_array(
            F.collect_list(F.struct("start", "end", "item_id", "exact"))
        )
        matches_by_doc = matches.groupBy("segment", "place").agg(
            passages.alias("passages")
        )
        report = index.documents().join(matches_by_doc, ["segment", "place"], "left")
        report = report.select(
            "doc_id", "n_words", F.coalesce("passages", F.array()).alias("passages")
        )
        return stage(
            report.withColumn("n_hit", _count_covered_words(F.col("passages")))
        )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    slop: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows flagged by ``find_contamination``. Other rows, including duplicates, are returned unchanged."""
    key = row_key(id_col, text_col)
    report = find_contamination(
        docs.select(key.alias("doc_id"), column(text_col).alias("text")),
        benchmark,
        ngram_size,
        slop,
    )
    return exclude_keys(docs, key, report.filter(F.col("n_hit") > 0).select("doc_id"))


def _count_covered_words(passages: Column) -> Column:
    """Count the words covered by at least one passage. ``passages`` must be sorted by start."""

    def add_passage(acc: Column, passage: Column) -> Column:
        max_end = F.greatest(acc["reached"], passage["end"])
        n_covered = (
            acc["words"] + max_end - F.greatest(acc["reached"], passage["start"])
        )
        return F.struct(n_covered.alias("words"), max_end.alias("reached"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        passages, F.struct(zero.alias("words"), zero.alias("reached")), add_passage
    )["words"]
