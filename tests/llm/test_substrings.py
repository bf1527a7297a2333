from __future__ import annotations

import random

import pytest

from musterbook.llm import queries
from musterbook.llm.blocks import BLOCK_BYTES_SETTING
from musterbook.llm.substrings import deduplicate_substrings
from tests.llm import plain
from tests.support import assert_matches_sql


def test_repeated_passages_match_reference_sql(spark, corpus):
    assert_matches_sql(
        queries.repeated_passages(spark, corpus), "repeated_passages", corpus
    )


@pytest.mark.parametrize(("window", "passes"), [(2, 1), (6, 3)])
def test_reports_correct_sources_for_graph_with_branches_and_cycles(
    spark, settings, window, passes
):
    rng = random.Random(window)
    docs = [
        rng.choices(
            "abc" if window > 2 else "abcdefghijklmnopqrst", k=rng.randint(0, 30)
        )
        for _ in range(60)
    ]
    settings({BLOCK_BYTES_SETTING: "150"})
    docs_df = spark.createDataFrame(
        [(n, " ".join(words)) for n, words in enumerate(docs)],
        "doc_id int, text string",
    )
    results = sorted(deduplicate_substrings(docs_df, window, passes=passes).collect())
    seen = set()
    for words, row in zip(docs, results, strict=True):
        ngrams = plain.word_ngrams(words, window)
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        assert row.text.split() == [
            word for index, word in enumerate(words) if index not in removed
        ]
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        for start, end, source_id, source_start in row.repeats:
            assert (
                source_id < row.doc_id
                and docs[source_id][source_start:][: end - start] == words[start:end]
            )
        seen.update(ngrams)


def test_removes_duplicate_passage_as_one_span_and_preserves_other_whitespace(spark):
    passage = " ".join(f"w{n}" for n in range(50))
    docs_df = spark.createDataFrame(
        [("a", f"one {passage} two"), ("b", f"x\n\ny\t{passage}\nz  z\n")],
        ["doc_id", "text"],
    )
    result = deduplicate_substrings(docs_df).filter("doc_id = 'b'").first()
    assert result.text == "x\n\ny\tz  z\n" and result.repeats == [(2, 52, "a", 1)]
