"""Test token counts and byte-level BPE against SentencePiece and tiktoken."""

from __future__ import annotations

import base64
import itertools
import random
import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from musterbook.llm import bpe, queries
from musterbook.llm.corpus import BPE_RANKS_FILE, SENTENCEPIECE_MODEL_FILE, table
from musterbook.llm.hashtable import HashTable
from musterbook.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_frequent_pretokens,
)
from musterbook.llm.tokenizer_files import read_tokenizer_file
from tests.llm import made_up, plain
from tests.support import assert_same_rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "▁",
    "\xa0",
    "　",
    "\x1c",
    "\x85",
    "the",
    "é",
    "'s",
    "'",
    "12",
    "😀",
    "<s>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=6
)


@pytest.fixture(scope="module")
def pieces():
    return sentencepiece.SentencePieceProcessor(
        model_proto=read_tokenizer_file(SENTENCEPIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(
        read_tokenizer_file(SENTENCEPIECE_MODEL_FILE), pa.array([b" the", b" ", b"\n"])
    )


@pytest.fixture(scope="module")
def library():
    lines = map(bytes.split, read_tokenizer_file(BPE_RANKS_FILE).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(BPE_RANKS_FILE)


@given(st.sets(st.integers(-(2**63), 2**63 - 1)), st.lists(st.integers(-3, 3)))
def test_hash_table_lookup_matches_dict(keys, probe_keys):
    index_by_key = {key: index for index, key in enumerate(keys)}
    actual = HashTable(np.array(list(index_by_key), np.int64)).find(
        np.array([*index_by_key, *probe_keys], np.int64)
    )
    assert actual.tolist() == [
        index_by_key.get(key, -1) for key in [*index_by_key, *probe_keys]
    ]


def test_token_counts_match_sentencepiece(spark, corpus, pieces):
    docs = [
        (doc_id, text or "")
        for doc_id, text in made_up.read(corpus, "documents", "doc_id", "text")
    ]
    sizes = [
        (doc_id, len(text.encode()), len(pieces.encode(text))) for doc_id, text in docs
    ]
    assert_same_rows(
        queries.token_counts(spark, corpus), [(*row, row[2] > 4096) for row in sizes]
    )


@settings(deadline=None)
@given(texts=TEXTS)
def test_both_counter_tiers_match_sentencepiece_on_unusual_whitespace(
    counter, pieces, texts
):
    assert counter.count(pa.array(texts, pa.string())).to_pylist() == [
        len(pieces.encode(text)) for text in texts
    ]


def test_heavy_hitters_are_bounded_and_counting_avoids_shuffle(
    spark, odd_corpus, as_if_huge
):
    docs_df = table(spark, odd_corpus, "documents")
    frequent = find_frequent_pretokens(docs_df.repartition(3), size=30)
    assert len(frequent) <= 30 and {b" the", b" of", b" and"} <= set(
        frequent.to_pylist()
    )
    counts_df = count_tokens(docs_df, SENTENCEPIECE_MODEL_FILE, frequent=frequent)
    assert counts_df.columns == docs_df.columns
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus, library):
    expected = []
    for doc_id, text in made_up.read(corpus, "documents", "doc_id", "text"):
        ids = library.encode_ordinary(text or "")
        expected.append(
            (
                doc_id,
                len(ids),
                plain.sha256(np.array(ids, "<u4").tobytes()),
                plain.sha256(text or ""),
            )
        )
    assert_same_rows(queries.bpe_round_trip(spark, corpus), expected)


@settings(deadline=None)
@given(texts=TEXTS)
def test_chunking_preserves_tokenization(vocabulary, library, texts):
    assert vocabulary.encode(
        pa.array(texts, pa.string())
    ).to_pylist() == library.encode_ordinary_batch(texts)


def test_word_and_contraction_splits_match_tiktoken_on_short_texts(vocabulary, library):
    texts = [
        "".join(chars)
        for size in range(6)
        for chars in itertools.product("lS' \n.1éª", repeat=size)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


def test_custom_split_pattern_applies_to_single_words(library):
    custom_vocabulary = bpe.Vocabulary.load(BPE_RANKS_FILE, pattern="..?")
    expected = [
        token
        for pretoken in ("th", "er", "e")
        for token in library.encode_ordinary(pretoken)
    ]
    assert custom_vocabulary.encode(pa.array(["there"])).to_pylist() == [expected]


def test_encoding_matches_tiktoken_for_all_assigned_code_points(vocabulary, library):
    assigned = [
        char
        for char in map(chr, range(sys.maxunicode))
        if unicodedata.category(char) not in ("Cn", "Co", "Cs")
    ]
    texts = [text for char in assigned for text in (f"{char}'s  {char}", f" a{char}n")]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


def test_merges_leftmost_pair_first_across_pretoken_lengths(vocabulary, library):
    rng = random.Random(1)
    sizes = [*range(1, 70), 127, 128, 255, 256, 257, 5000]
    texts = [
        text
        for size in sizes
        for text in ("a" * size, "=" * size, "".join(rng.choices("aenrt", k=size)))
    ]
    assert vocabulary.encode(
        pa.array(texts)
    ).to_pylist() == library.encode_ordinary_batch(texts)


def test_decode_handles_valid_null_and_out_of_range_ids(spark, vocabulary):
    docs_df = spark.createDataFrame([("Grüße 😀",), (None,)], "text string")
    encoded_ids = [
        row.token_ids for row in bpe.encode_texts(docs_df, vocabulary).collect()
    ]
    id_lists = [*encoded_ids, None, [1, None], [-1], [10**6]]
    decoded_df = bpe.decode_ids(
        spark.createDataFrame([(ids,) for ids in id_lists], "token_ids array<int>"),
        vocabulary,
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        "Grüße 😀".encode(),
        b"",
        b"",
        None,
        None,
        None,
    ]
