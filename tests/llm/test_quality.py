from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from musterbook.llm import quality, queries
from musterbook.llm.classifier import Classifier, train_classifier
from musterbook.llm.corpus import table
from tests.llm import made_up, plain
from tests.support import assert_same_rows, collect_rows

DEFECT_PREDICATES = {"junk": "quality = 0", "toxic": "toxic = 1"}


class StubEvidence(Classifier):
    """Classifier stub that casts the text to an evidence score, so pooling can be tested in isolation."""

    def evidence(self, text):
        return F.struct(text.cast("double").alias("junk"))


def test_classifies_held_out_documents_accurately(spark, data_root):
    docs_df, labels_df = (
        table(spark, str(data_root / "sf0.1"), name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    defects = {name: F.expr(predicate) for name, predicate in DEFECT_PREDICATES.items()}
    scores_df = quality.score_quality(
        docs_df,
        train_classifier(docs_df, labels_df.filter(~is_held_out), defects),
        "source",
        "lang",
    )
    test_labels_df = labels_df.filter(is_held_out).select(
        "doc_id",
        *(predicate.alias(f"is_{name}") for name, predicate in defects.items()),
    )
    keep_rates = (
        scores_df.join(test_labels_df, "doc_id")
        .groupBy("is_junk", "is_toxic")
        .agg(F.avg(F.col("keep").cast("int")))
    )
    keep_rates = {
        (is_junk, is_toxic): rate for is_junk, is_toxic, rate in keep_rates.collect()
    }
    assert (
        keep_rates[False, False] > 0.99
        and keep_rates[True, False] < 0.08
        and keep_rates[False, True] < 0.05
    ), keep_rates


def test_learns_toxic_word_from_few_examples(spark):
    rows, labels = made_up.generate_labelled_documents(240, seed=4)
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, path string, host string"
    )
    train_labels_df = spark.createDataFrame(
        labels[:120], "doc_id long, quality int, toxic int"
    )
    classifier = train_classifier(
        docs_df, train_labels_df, {"toxic": F.expr(DEFECT_PREDICATES["toxic"])}
    )
    filtered_df = quality.drop_low_quality(docs_df, classifier).select("doc_id")
    assert_same_rows(
        filtered_df, [(doc_id,) for doc_id, _, toxic in labels if not toxic]
    )


def test_site_priors_are_weighted_by_document_count(spark, as_if_huge):
    site_counts = {
        ("spam", "a"): (90, 10),
        ("spam", "new"): (0, 0),
        ("tiny", "a"): (2, 0),
        ("news", "stories"): (2, 198),
        ("news", "comments"): (40, 10),
        ("library", "a"): (3, 297),
        ("unknown", "a"): (0, 0),
        (None, None): (1, 99),
    }
    rows = [
        (None, text, *site)
        for site, (n_junk, n_clean) in site_counts.items()
        for text in ["1000"] * n_junk + ["-1000"] * n_clean
    ]
    rows += [(f"{host}/{path}", "0", host, path) for host, path in site_counts]
    docs_df = spark.createDataFrame(
        rows, "doc_id string, text string, host string, path string"
    )
    scores = quality.score_quality(docs_df, StubEvidence({"junk": 0.2}, {})).collect()

    prior = {row.doc_id: row.junk.prior for row in scores}
    assert prior["unknown/a"] == pytest.approx(138 / 752, abs=0.01)
    assert (
        prior["library/a"] < 0.03
        and prior["None/None"] < 0.03
        and prior["spam/a"] > 0.85
    )
    assert prior["unknown/a"] < prior["tiny/a"] < prior["spam/new"] < prior["spam/a"]
    assert prior["news/stories"] < 0.05 and prior["news/comments"] > 0.6
    keep_by_id = {row.doc_id: row.keep for row in scores}
    assert not keep_by_id["spam/new"] and keep_by_id["unknown/a"]
    assert all(
        row.keep == (row.junk.evidence < 0) for row in scores if row.doc_id is None
    )


@pytest.mark.parametrize("name", ["odd_corpus", "empty_corpus"])
def test_rejects_only_blank_texts_when_labels_are_missing(spark, request, name):
    corpus_dir = request.getfixturevalue(name)
    docs = made_up.read(corpus_dir, "documents", "doc_id", "text")
    expected = [(doc_id, bool(plain.split_words(text))) for doc_id, text in docs]
    assert_same_rows(
        queries.document_quality(spark, corpus_dir).select("doc_id", "keep"), expected
    )


def test_parses_host_and_first_path_segment_from_url(spark):
    urls_df = spark.createDataFrame(
        zip(["https://WWW.Example.org/fr/1?x=/y", "http://a.b", "no url", None]),
        "url string",
    )
    sites_df = urls_df.withColumns(quality.parse_site_columns(F.col("url"))).drop("url")
    assert collect_rows(sites_df) == [
        ("www.example.org", "fr"),
        ("a.b", ""),
        (None, None),
        (None, None),
    ]
