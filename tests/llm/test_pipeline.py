from __future__ import annotations

import random

import pytest

import corpus_pipeline
from musterbook.llm import bpe
from musterbook.llm.corpus import BPE_RANKS_FILE, table
from tests.llm import made_up, plain
from tests.support import assert_same_rows, query_sql_result


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, tmp_path, as_if_huge
):
    rng, (docs, labels) = random.Random(8), made_up.generate_labelled_documents(
        300, seed=9
    )
    expected = [doc[:2] for doc, label in zip(docs, labels) if label[1:] == (1, 0)]
    labels = labels[:250] + labels[:3] + [(None, 0, 1), (1299, None, None)]
    clean = [made_up.generate_prose(rng, 600 if n == 0 else 80) for n in range(12)]
    benchmark_text = made_up.benchmark()[0][1]
    retained = [
        (1, clean[0]),
        (5, clean[1]),
        (5, clean[2]),
        (None, clean[3]),
        (6, made_up.generate_prose(rng, 5000)),
    ]
    duplicates = [
        (1, clean[0]),
        (2, clean[0]),
        (3, clean[0] + " the"),
        (None, clean[0]),
    ]
    rejected = [
        (5, f"{clean[4]} {benchmark_text}"),
        (None, f"{clean[5]} blockhead"),
        (7, None),
        (8, ""),
    ]
    with_footer = [(n + 10, clean[n]) for n in range(6, 12)]
    docs += [(*row, "fr", "mirror") for row in duplicates]
    extra_docs = (
        retained
        + rejected
        + [(doc_id, f"{text}\n{made_up.FOOTER}") for doc_id, text in with_footer]
    )
    tables = {
        "documents": docs + [(*row, None, None) for row in extra_docs],
        "labels": labels,
    }
    corpus_dir = made_up.write_corpus(
        tmp_path, tables | {"benchmark": made_up.benchmark()}
    )

    results = bpe.decode_ids(
        corpus_pipeline.run(spark, corpus_dir), bpe.Vocabulary.load(BPE_RANKS_FILE)
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.decoded.decode()) for row in results],
        expected + retained + with_footer,
    )
    assert all(
        row.n_chars == len(row.decoded.decode()) and row.n_tokens == len(row.token_ids)
        for row in results
    )
    assert {
        row[name]
        for row in results
        for name in set(made_up.CONFLICTING_COLUMNS) - {"n_tokens", "token_ids"}
    } == {"own"}


@pytest.fixture
def run_on_odd_rows(spark, odd_corpus):
    """Return a function that runs one stage on all edge-case rows. In a full run, only the first stage sees them all."""

    def run_stage(stage, *columns: str):
        docs_df = table(spark, odd_corpus, "documents")
        result_df = stage(spark, docs_df, odd_corpus)
        assert result_df.dtypes == docs_df.dtypes or stage is corpus_pipeline.tokenize
        return result_df.selectExpr(*columns)

    return run_stage


def test_quality_stage_drops_only_null_and_blank_texts(run_on_odd_rows, odd_corpus):
    expected = [
        row
        for row in made_up.read(odd_corpus, "documents", "doc_id", "text")
        if plain.split_words(row[1])
    ]
    assert_same_rows(
        run_on_odd_rows(corpus_pipeline.filter_quality, "doc_id", "text"), expected
    )


def test_boilerplate_stage_preserves_all_rows(run_on_odd_rows, odd_corpus):
    expected = query_sql_result(
        "site_boilerplate",
        odd_corpus,
        "SELECT doc_id, text, coalesce(length(text), 0) FROM result",
    )
    assert_same_rows(
        run_on_odd_rows(corpus_pipeline.strip_boilerplate, "doc_id", "text", "n_chars"),
        expected,
    )


def test_deduplication_stage_keeps_one_row_per_component(run_on_odd_rows, odd_corpus):
    ids, texts = zip(*made_up.read(odd_corpus, "documents", "doc_id", "text"))
    fingerprints = list(map(plain.fingerprint, texts))
    components = (
        plain.simhash_components(node_ids, fingerprints, 4)
        for node_ids in (range(len(ids)), ids)
    )
    assert_same_rows(
        run_on_odd_rows(corpus_pipeline.keep_one_copy, "doc_id"),
        zip(dict(zip(*components)).values()),
    )


def test_deduplication_stage_shuffles_texts_once(run_on_odd_rows, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduplicated_df = run_on_odd_rows(corpus_pipeline.keep_one_copy, "text")
    assert (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )


def test_decontamination_stage_preserves_null_texts_and_duplicates(
    run_on_odd_rows, odd_corpus
):
    expected = query_sql_result(
        "benchmark_overlap",
        odd_corpus,
        "SELECT doc_id FROM result WHERE NOT contaminated",
    )
    assert_same_rows(
        run_on_odd_rows(corpus_pipeline.drop_benchmark_leaks, "doc_id"), expected
    )


def test_tokenization_stage_emits_no_tokens_for_null_or_empty_text(
    run_on_odd_rows, odd_corpus
):
    expected = [
        (doc_id, bool(text))
        for doc_id, text in made_up.read(odd_corpus, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        run_on_odd_rows(corpus_pipeline.tokenize, "doc_id", "n_tokens > 0"), expected
    )


def test_pipeline_handles_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
