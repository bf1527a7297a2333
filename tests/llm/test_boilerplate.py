from __future__ import annotations

from pyspark.sql import functions as F

from musterbook.llm import queries
from musterbook.llm.boilerplate import drop_boilerplate, split_lines
from tests.support import assert_matches_sql, assert_same_rows


def test_site_boilerplate_matches_reference_sql(spark, corpus):
    assert_matches_sql(
        queries.site_boilerplate(spark, corpus), "site_boilerplate", corpus
    )


def test_detects_boilerplate_per_host(spark, as_if_huge):
    pages = [
        ("a", "menu\nhalf\n\ntwice\ntwice\ntwice", "half\n\ntwice\ntwice\ntwice", 6, 1),
        ("a", " menu\r\nhalf\n", "half\n", 3, 1),
        ("a", "menu\n\nmenu", "", 3, 2),
        ("a", None, None, 0, 0),
        ("b", "menu", "menu", 1, 0),
        (None, "menu\nown", "own", 2, 1),
        (None, "menu", "", 1, 1),
    ]
    schema = "host string, text string, lines map<int, int>"
    docs_df = spark.createDataFrame(
        [(host, text, {1: 2}) for host, text, *_ in pages], schema
    )
    docs_df = docs_df.withColumn("n_lines", F.size(split_lines(F.col("text"))))
    cleaned_df = drop_boilerplate(
        docs_df, max_ratio=0.5, min_pages=2, count_as="n_dropped"
    )
    assert_same_rows(
        cleaned_df.selectExpr("host", "text", "n_lines", "n_dropped", "lines[1]"),
        [(host, *expected, 2) for host, _, *expected in pages],
    )
