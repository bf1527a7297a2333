"""Document quality scoring with hierarchical empirical Bayes.

The classifier gives a log likelihood ratio for each fault, and the prior depends on the document's site (host and
path). Each path's fault rate varies around its host's rate, which in turn varies around the corpus rate. Both levels
use beta priors whose strength is estimated from the overdispersion across hosts, and across paths within a host. A
site with many documents is therefore dominated by its own data, while a sparse one is shrunk toward its parent.

Texts are scanned once and never shuffled. Pooling uses pre-aggregated sums, so very large hosts do not cause skew.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.functions.text import column
from musterbook.llm.blocks import sanitize_text
from musterbook.llm.classifier import Classifier
from musterbook.llm.frames import row_key, exclude_keys
from musterbook.llm.words import NOT_SPACE
from musterbook.operators.skew import lookup_join
from musterbook.storage import Location, scratch, stage

# Bounds on prior strength, as an effective sample size in documents.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1e6


def parse_site_columns(url: Column) -> dict[str, Column]:
    """Extract a URL's ``host`` and first ``path`` segment for ``withColumns``. Both are null if parsing fails."""
    path = F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/?([^/]*)", 1)
    return {"host": F.lower(F.try_parse_url(url, F.lit("HOST"))), "path": path}


def score_quality(
    docs: DataFrame,
    classifier: Classifier,
    host_col: str = "host",
    path_col: str = "path",
    min_quality: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score each row of ``docs``, returning ``doc_id``, one struct per fault, ``quality`` and ``keep``.

    Each struct holds the text's ``evidence``, the site's leave-one-out ``prior`` and the ``posterior``.
    ``quality`` is the probability of having no fault, and ``keep`` is true when it is at least ``min_quality``.

    Null, empty or blank texts have quality 0, and long texts are not truncated. A null host or path is treated as a
    regular grouping key. Rows with a null or duplicate id are scored and counted toward their site individually.
    Other columns are ignored. Empty input returns no rows.
    """
    text = sanitize_text(text_col)
    faults = list(classifier.rates)
    evidence_df = docs.select(
        column(id_col).alias("doc_id"),
        column(host_col).alias("host"),
        column(path_col).alias("path"),
        text.rlike(NOT_SPACE).alias("has_words"),
        classifier.evidence(text).alias("evidence"),
    )
    text_only_probs = {
        fault: _bayes_update(F.lit(rate), F.col("evidence")[fault])
        for fault, rate in classifier.rates.items()
    }

    def score_fault(fault: str) -> Column:
        site = F.col("posteriors")[fault]
        evidence = F.col("evidence")[fault]
        prior = (site["faulty"] - text_only_probs[fault]) / (site["weight"] - 1)
        return _struct(
            evidence=evidence, prior=prior, posterior=_bayes_update(prior, evidence)
        ).alias(fault)

    with scratch(docs.sparkSession) as staging_dir:
        evidence_df = stage(evidence_df, staging_dir / "evidence")
        counts = evidence_df.select(
            "host",
            "path",
            F.lit(1).alias("docs"),
            _struct(**text_only_probs).alias("faulty"),
        )
        sites = stage(
            _site_posteriors(counts, faults, staging_dir), staging_dir / "sites"
        )
        fault_scores = lookup_join(evidence_df, sites, ["host", "path"]).select(
            "doc_id", "has_words", *map(score_fault, faults)
        )
        no_fault_prob = reduce(
            operator.mul, (1 - F.col(fault)["posterior"] for fault in faults)
        )
        scored = fault_scores.withColumn(
            "quality", F.when(F.col("has_words"), no_fault_prob).otherwise(0.0)
        ).drop("has_words")
        return stage(scored.withColumn("keep", F.col("quality") >= min_quality))


def drop_low_quality(
    docs: DataFrame,
    classifier: Classifier,
    host_col: str = "host",
    path_col: str = "path",
    min_quality: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Filter ``docs`` to the rows that ``score_quality`` marks as ``keep``, preserving all columns and duplicates."""
    key = row_key(id_col, text_col, host_col, path_col)
    keyed = docs.select(key, *map(column, (text_col, host_col, path_col))).toDF(
        "doc_id", "text", "host", "path"
    )
    scores = score_quality(keyed, classifier, min_quality=min_quality)
    return exclude_keys(docs, key, scores.filter(~F.col("keep")).select("doc_id"))


def _site_posteriors(
    counts: DataFrame, faults: Sequence[str], staging_dir: Location
) -> DataFrame:
    """Compute each fault's beta posterior per host and path, as ``weight`` (alpha + beta) and ``faulty`` (alpha)."""
    n_docs = F.sum("docs")
    n_faulty = _struct(**{fault: F.sum(F.col("faulty")[fault]) for fault in faults})
    paths = stage(
        counts.groupBy("host", "path").agg(
            n_docs.alias("docs"), n_faulty.alias("faulty")
        ),
        staging_dir / "paths",
    )
    hosts = stage(
        paths.groupBy("host").agg(
            n_docs.alias("host_docs"), n_faulty.alias("host_faulty")
        ),
        staging_dir / "hosts",
    )
    site_stats = lookup_join(paths, hosts, ["host"])
    total_docs, total_faulty = paths.agg(n_docs, n_faulty).first()

    def estimate_posterior(fault: str) -> Column:
        path_docs = F.col("docs")
        path_faulty = F.col("faulty")[fault]
        host_docs = F.col("host_docs")
        host_faulty = F.col("host_faulty")[fault]
        corpus_rate = ((total_faulty[fault] or 0) + 0.5) / ((total_docs or 0) + 1)
        host_strength = _prior_strength(
            hosts, host_docs, host_faulty, F.lit(corpus_rate)
        )
        host_weight = host_docs + host_strength
        host_alpha = host_faulty + host_strength * corpus_rate
        path_strength = _prior_strength(
            site_stats, path_docs, path_faulty, host_alpha / host_weight
        )

        # A path's prior is estimated from the host's other paths. Its variance reflects both
        # between-path variation and uncertainty in the host's estimated rate.
        remaining_weight = host_weight - path_docs
        strength = 1 / (1 / path_strength + 1 / remaining_weight)
        prior_alpha = strength * (host_alpha - path_faulty) / remaining_weight
        return _struct(weight=path_docs + strength, faulty=path_faulty + prior_alpha)

    return site_stats.select(
        "host",
        "path",
        _struct(**{fault: estimate_posterior(fault) for fault in faults}).alias(
            "posteriors"
        ),
    )


def _prior_strength(
    groups: DataFrame, n_docs: Column, n_faulty: Column, expected_rate: Column
) -> float:
    """Estimate beta-binomial prior strength by the method of moments. More overdispersion gives a weaker prior."""
    overdispersion = (n_faulty - n_docs * expected_rate) ** 2 / (
        n_docs * expected_rate * (1 - expected_rate)
    ) - 1
    correlation = (
        groups.filter(n_docs > 1)
        .agg(F.sum(overdispersion) / F.sum(n_docs - 1))
        .first()[0]
        or 0.0
    )
    return max(1 / max(correlation, 1 / STRONGEST_PRIOR) - 1, WEAKEST_PRIOR)


def _bayes_update(prior: Column, evidence: Column) -> Column:
    """Return the posterior probability given a prior probability and a log likelihood ratio."""
    return prior / (prior + (1 - prior) * F.exp(-evidence))


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
