from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from musterbook.llm import ppm, queries
from musterbook.llm.corpus import table
from musterbook.llm.language_model import score_texts
from tests.llm import made_up, plain


def byte_ngrams(text: str | None, order: int) -> list[bytes]:
    padded = b"\xff" * order + plain.ascii_lower(text).encode() + b"\xff"
    return [padded[start : start + order + 1] for start in range(len(padded) - order)]


def reference_scores(docs: list[tuple], order: int) -> list[tuple]:
    """Compute textbook PPM scores and unigram baseline scores for ``(doc_id, text, is_train)`` rows."""
    train_texts = [text for _, text, is_train in docs if is_train]
    word_counts = Counter(word for text in train_texts for word in tokenize_words(text))
    trie = defaultdict(Counter)
    for ngram, count in Counter(
        ngram for text in train_texts for ngram in byte_ngrams(text, order)
    ).items():
        for start in range(order + 1):
            trie[ngram[start:-1]][ngram[-1]] += count

    @cache
    def log_prob(ngram: bytes) -> float:
        probability, excluded = 1.0, set()
        for symbol_counts in filter(
            None, (trie[ngram[start:-1]] for start in range(order + 1))
        ):
            total = sum(
                count
                for symbol, count in symbol_counts.items()
                if symbol not in excluded
            ) + len(symbol_counts)
            if ngram[-1] in symbol_counts:
                return math.log10(probability * symbol_counts[ngram[-1]] / total)
            probability, excluded = probability * len(
                symbol_counts
            ) / total, excluded | set(symbol_counts)
        return math.log10(probability / (256 - len(excluded)))

    rows, total = [], word_counts.total()
    for doc_id, text, _ in docs:
        counts = [word_counts[word] for word in tokenize_words(text)]
        base_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(word_counts) + 1)))
            for count in counts
        )
        rows.append(
            (
                doc_id,
                len(counts),
                sum(map(bool, counts)),
                total,
                base_score,
                sum(map(log_prob, byte_ngrams(text, order))),
            )
        )
    return rows


def tokenize_words(text: str | None) -> list[str | None]:
    return [*plain.split_words(plain.ascii_lower(text)), None]


def assert_same_scores(scores_df, expected: list[tuple]) -> None:
    actual = scores_df.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    ).collect()
    actual, expected = (
        sorted(rows, key=lambda row: str(row[:3])) for rows in (actual, expected)
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4:] for row in actual] == [
        pytest.approx(row[4:], rel=1e-9) for row in expected
    ]


def test_scores_match_reference_trie(spark, corpus):
    def is_held_out(doc_id):
        return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % 10 == 0

    docs = [
        (*row, is_held_out(row[0]) is False)
        for row in made_up.read(corpus, "documents", "doc_id", "text")
    ]
    scores_df = queries.language_scores(spark, corpus)
    assert_same_scores(scores_df, reference_scores(docs, order=4))
    assert all(row.held_out == is_held_out(row.doc_id) for row in scores_df.collect())


@pytest.mark.parametrize(
    ("order", "learned_below", "broadcast_rows"), [(2, 30, 20), (0, -100, 0)]
)
def test_scores_match_reference_above_broadcast_limit(
    spark, odd_corpus, as_if_huge, order, learned_below, broadcast_rows
):
    rows = made_up.read(odd_corpus, "documents", "doc_id", "text")
    docs = [
        (doc_id, text, doc_id is not None and doc_id < learned_below)
        for doc_id, text in rows
    ]
    is_train = F.col("doc_id") < learned_below
    scores_df = score_texts(
        table(spark, odd_corpus, "documents"),
        is_train,
        order,
        broadcast_rows=broadcast_rows,
    )
    assert_same_scores(scores_df, reference_scores(docs, order))


def test_probabilities_sum_to_one_per_context(spark):
    counts = Counter(byte_ngrams("abracadabra abba", 2))
    contexts = (b"ab", b"zb", b"zz")
    counts.update(
        {context + bytes([symbol]): 0 for context in contexts for symbol in range(256)}
    )
    rows = [
        (int.from_bytes(ngram, "little"), 1, count) for ngram, count in counts.items()
    ]
    edges = ppm.edge_probabilities(
        spark.createDataFrame(rows, "key long, seen long, count long"), 2
    ).collect()
    for context in contexts:
        total_probability = sum(
            row.probability
            for row in edges
            if row.key.to_bytes(3, "little")[:2] == context
        )
        assert total_probability == pytest.approx(1)
