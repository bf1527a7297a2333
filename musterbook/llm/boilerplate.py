"""Remove boilerplate lines that repeat across a host's pages, such as menus, footers and notices.

Uses only built-in Spark SQL functions. Line hashes are counted with partial aggregation, so even a line on every page
of the largest host shuffles only one row per task. The per-host lookup stays small regardless of page count: its size
is at most the host's mean number of lines per page divided by the ratio threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.functions.text import column
from musterbook.llm.frames import pack_row, unpack_row
from musterbook.operators.skew import lookup_join
from musterbook.storage import scratch, stage

MAX_RATIO = 0.02
MIN_PAGES = 5

# Bucket each host's line hashes so that membership checks stay cheap for hosts with a lot of boilerplate.
_BUCKETS_PER_HOST = 256


def find_boilerplate_lines(
    docs: DataFrame,
    host_col: str = "host",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    text_col: str = "text",
) -> DataFrame:
    """Return ``host``, ``line_hash``, ``pages`` and ``ratio`` for lines on more than ``max_ratio`` of a host's pages.

    A line must also appear on at least ``min_pages`` pages; otherwise small hosts would lose all their text.
    """
    host = column(host_col).alias("host")
    blank_hash = _line_hash(F.lit(""))
    hashes = F.array_distinct(F.transform(split_lines(column(text_col)), _line_hash))
    lines_df = docs.select(host, F.explode_outer(hashes).alias("line_hash")).filter(
        F.col("line_hash") != blank_hash
    )
    counts_df = lines_df.groupBy("host", "line_hash").agg(F.count("*").alias("pages"))
    with scratch(docs.sparkSession) as scratch_dir:
        repeated_df = stage(
            counts_df.filter(F.col("pages") >= min_pages), scratch_dir / "repeated"
        )
        totals_df = stage(
            docs.groupBy(host).agg(F.count("*").alias("host_pages")),
            scratch_dir / "totals",
        )
        ratios_df = lookup_join(repeated_df, totals_df, ["host"]).withColumn(
            "ratio", F.col("pages") / F.col("host_pages")
        )
        return stage(ratios_df.filter(F.col("ratio") > max_ratio).drop("host_pages"))


def drop_boilerplate(
    docs: DataFrame,
    host_col: str = "host",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    text_col: str = "text",
    count_as: str | None = None,
) -> DataFrame:
    """Remove the lines ``find_boilerplate_lines`` flags for each host, optionally adding their count as ``count_as``.

    Text is split on line feeds, and lines are compared by 64-bit hash after trimming spaces, tabs and carriage returns.
    A line counts once per page. Blank lines and lines whose ratio equals ``max_ratio`` are kept.

    Every row, including duplicates, counts as a page and is kept even if all its lines are removed. Null and empty
    texts have no lines and are unchanged; long texts are not truncated. Null hosts form one group. Other columns pass
    through unchanged, but an existing ``count_as`` column is overwritten. Empty input produces empty output.
    """
    boilerplate_df = find_boilerplate_lines(
        docs, host_col, max_ratio, min_pages, text_col
    )
    buckets_df = boilerplate_df.groupBy(
        "host", _line_bucket(F.col("line_hash")).alias("list")
    )
    buckets_df = buckets_df.agg(F.collect_list("line_hash").alias("hashes"))
    lookup_df = buckets_df.groupBy("host").agg(
        F.map_from_entries(F.collect_list(F.struct("list", "hashes"))).alias("lists")
    )

    def is_content(line: Column) -> Column:
        hashes = F.try_element_at("lists", _line_bucket(_line_hash(line)))
        return hashes.isNull() | ~F.array_contains(hashes, _line_hash(line))

    text = F.col("row")[text_col]
    pages_df = lookup_join(
        pack_row(docs, host=column(host_col)), stage(lookup_df), ["host"]
    )
    pages_df = pages_df.withColumn("lines", split_lines(text)).withColumn(
        "content", F.filter("lines", is_content)
    )
    output_cols = {text_col: F.when(text.isNotNull(), F.array_join("content", "\n"))}
    if count_as:
        output_cols[count_as] = (F.size("lines") - F.size("content")).cast("long")
    return unpack_row(pages_df, output_cols)


def split_lines(text: Column) -> Column:
    """Split text into lines, returning an empty array for null or empty text."""
    return F.when(text != "", F.split(text, "\n")).otherwise(F.array())


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def _line_bucket(line_hash: Column) -> Column:
    return F.pmod(line_hash, _BUCKETS_PER_HOST)
