from __future__ import annotations

import random

import pytest

from musterbook.llm import queries
from musterbook.llm.blocks import BLOCK_BYTES_SETTING
from musterbook.llm.postings import PositionalIndex
from musterbook.storage import Location
from tests.support import assert_matches_sql, assert_same_rows


def reference_passages(words: list[str], phrase: list[str], slop: int) -> list[list]:
    passages = {True: [], False: []}
    for start in (position for position, word in enumerate(words) if word == phrase[0]):
        end = start
        search_window = words[: start + len(phrase) + slop]
        for term in phrase:
            end = (
                search_window.index(term, end) + 1
                if end is not None and term in search_window[end:]
                else None
            )
        if end is not None:
            spans = passages[end - start == len(phrase)]
            if spans and start < spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], end)
            else:
                spans.append([start, end, end - start == len(phrase)])
    return passages[True] + passages[False]


def test_benchmark_overlap_matches_reference_sql(spark, corpus):
    assert_matches_sql(
        queries.benchmark_overlap(spark, corpus), "benchmark_overlap", corpus
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_batched_phrase_search_on_reopened_index_matches_full_scan(
    spark, settings, tmp_path, slop
):
    rng = random.Random(slop)
    index_dir = Location(spark, str(tmp_path / "index"))
    docs = {
        f"d{n}": rng.choices("abcdef", (9, 5, 3, 2, 1, 1), k=rng.randint(0, 40))
        for n in range(30)
    }
    phrases = {n: rng.choices("abcdefg", k=rng.randint(1, 5)) for n in range(150)}
    settings({BLOCK_BYTES_SETTING: "200"})
    doc_rows = [(doc_id, " ".join(words)) for doc_id, words in docs.items()]
    PositionalIndex.build(
        spark.createDataFrame(doc_rows, "doc_id string, text string").coalesce(2),
        index_dir,
    )

    settings({BLOCK_BYTES_SETTING: "32"})
    phrases_df = spark.createDataFrame(
        list(phrases.items()), "item_id int, terms array<string>"
    )
    matches_df = (
        PositionalIndex.open(index_dir)
        .search(phrases_df, slop)
        .drop("segment", "place")
    )
    expected = [
        (doc_id, item_id, *passage)
        for doc_id, words in docs.items()
        for item_id, phrase in phrases.items()
        for passage in reference_passages(words, phrase, slop)
    ]
    assert any(not row[-1] for row in expected) == bool(slop)
    assert_same_rows(matches_df, expected)
