"""A document classifier for defects such as junk or abusive content, trained on labelled examples.

A logistic regression combines two kinds of features: text statistics (character class ratios, word length and
repetition), and words that co-occur with the defect far more often than expected by chance.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.functions.text import column
from musterbook.llm.arrays import (
    get_string_buffers,
    make_list_array,
    parent_indices,
    make_struct_array,
)
from musterbook.llm.blocks import apply_block_udf, broadcast_object, sanitize_text
from musterbook.llm.hashtable import HashTable
from musterbook.llm.words import LOWER_CASE_OR_DIGIT, split_words
from musterbook.storage import scratch, stage

MAX_EXAMPLES = 40_000
MAX_WORD_FEATURES = 50_000

# Word significance thresholds, in nats. A word's weight ramps from 0 at a 1 in 20 chance to 1 at 1 in 22,000.
FAINT_SURPRISE, FULL_SURPRISE = 3.0, 10.0

_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,;:?'\"()-",
    "!#$%&*+/<=>@[\\]^_`{|}~",
)
_FEATURES_TYPE = "words array<long>, shape array<double>"
_DEFAULT_BASE_RATE = 0.01
_L2_PENALTY = 1.0
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class _Features:
    """Features for each text in a block: a row of text statistics (``shape``) and its distinct hashed ``words``."""

    shape: np.ndarray
    words: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> _Features:
        words = split_words(texts, LOWER_CASE_OR_DIGIT, lower=True)
        hashes = words.hashes().view(np.int64)
        text_idx = parent_indices(words.per_text)
        vocabulary, codes = np.unique(hashes, return_inverse=True)
        pairs, term_freqs = np.unique(text_idx << 32 | codes, return_counts=True)
        n_distinct = np.bincount(pairs >> 32, minlength=len(texts))
        max_term_freq = np.ones(len(texts), np.int64)
        np.maximum.at(max_term_freq, pairs >> 32, term_freqs)
        n_repeats = np.bincount(
            text_idx[1:][(np.diff(codes) == 0) & (np.diff(text_idx) == 0)],
            minlength=len(texts),
        )

        char_counts = _count_character_classes(texts)
        n_words = words.per_text + 1.0
        n_bytes = char_counts.sum(axis=1) + 1.0
        repetition = np.column_stack((n_distinct, max_term_freq - 1, n_repeats))
        ratios = np.hstack(
            (char_counts / n_bytes[:, None], repetition / n_words[:, None])
        )
        stats = np.column_stack(
            (ratios, np.sqrt(ratios), np.log(n_words), np.log(n_bytes / n_words))
        )
        return cls(stats, vocabulary[pairs & 0xFFFFFFFF], n_distinct)

    @classmethod
    def of_column(cls, structs: pa.StructArray) -> _Features:
        words = structs.field("words")
        stats = structs.field("shape").flatten().to_numpy().reshape(len(structs), -1)
        return cls(stats, words.flatten().to_numpy(), words.value_lengths().to_numpy())

    def as_column(self) -> pa.StructArray:
        stats = make_list_array(
            self.shape.ravel(), np.full(len(self.shape), self.shape.shape[1])
        )
        return make_struct_array(
            words=make_list_array(self.words, self.per_text), shape=stats
        )


class _WordFeatures:
    """Words that predict a defect, with their document frequencies in the positive examples and overall."""

    def __init__(self, counts: pa.Table, base_rate: float):
        words, self._faulty, self._examples = (
            values.to_numpy() for values in counts.columns
        )
        self._table = HashTable(words)
        self._rate = base_rate

    def inputs(
        self, features: _Features, labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Build the feature matrix: text statistics plus aggregates of the lift and precision of each text's words.

        Pass ``labels`` during training to use leave-one-out counts and avoid target leakage. Spuriously correlated
        words then mislead as often in training as on unseen text, so the model learns how to weight weak signals.
        """
        word_idx = self._table.find(features.words)
        text_idx = parent_indices(features.per_text)[word_idx >= 0]
        word_idx = word_idx[word_idx >= 0]
        n_positive = self._faulty[word_idx]
        n_total = self._examples[word_idx]
        if labels is not None:
            n_positive = n_positive - labels[text_idx]
            n_total = n_total - 1
        lift = np.log(
            (n_positive / self._rate + 1)
            / ((n_total - n_positive) / (1 - self._rate) + 1)
        )
        confidence = np.interp(
            self._surprise(n_positive, n_total), (FAINT_SURPRISE, FULL_SURPRISE), (0, 1)
        )
        precision_score = confidence * (n_positive / (n_total + 1)) ** 2

        max_lift, max_precision = np.zeros((2, len(features.shape)))
        np.maximum.at(max_lift, text_idx, confidence * lift)
        np.maximum.at(max_precision, text_idx, precision_score)
        pooled_lift = np.log1p(
            np.bincount(text_idx, confidence * np.exp(lift), len(max_lift))
            / (features.per_text + 1)
        )
        pooled_precision = np.log1p(
            np.bincount(text_idx, precision_score**2, len(max_precision))
        )
        return np.column_stack(
            (
                features.shape,
                max_lift,
                max_lift**2,
                pooled_lift,
                max_precision,
                pooled_precision,
            )
        )

    def _surprise(self, n_positive: np.ndarray, n_total: np.ndarray) -> np.ndarray:
        classes = (n_positive, self._rate), (n_total - n_positive, 1 - self._rate)
        nats = sum(
            count * np.log(np.maximum(count, 1) / (np.maximum(n_total, 1) * prior))
            for count, prior in classes
        )
        return np.where(n_positive > n_total * self._rate, nats, 0)


@dataclass(frozen=True)
class _DefectModel:
    """A linear model of one defect's log-likelihood ratio, based on text statistics and word features."""

    cues: _WordFeatures
    weights: np.ndarray
    bias: float

    def evidence(self, features: _Features) -> np.ndarray:
        return self.cues.inputs(features) @ self.weights + self.bias


@dataclass(frozen=True)
class Classifier:
    """One model per defect, with each defect's base rate in the training data."""

    rates: Mapping[str, float]
    models: Mapping[str, _DefectModel]

    def evidence(self, text: Column) -> Column:
        """Return a struct with each defect's log-likelihood ratio. Positive suggests the defect; zero is neutral."""
        defects = list(self.rates)
        models = broadcast_object(self.models)

        def score_block(texts: pa.Array) -> pa.Array:
            features = _Features.of_texts(texts)
            scores = {
                defect: model.evidence(features)
                for defect, model in models.value.items()
            }
            return make_struct_array(
                **{
                    defect: scores.get(defect, np.zeros(len(texts)))
                    for defect in defects
                }
            )

        return apply_block_udf(
            score_block, ", ".join(f"{defect} double" for defect in defects), text
        )


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    defects: Mapping[str, Column],
    max_examples: int = MAX_EXAMPLES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Classifier:
    """Train one model per defect on at most ``max_examples`` labelled documents, sampled by a hash of their id.

    ``defects`` maps a name to a condition on ``labels``, such as ``{"junk": F.col("quality") == 0}``. Null ids and
    labels are ignored. Duplicate texts become one example, which is positive if any duplicate is. A defect that
    lacks positive or negative examples always scores zero and gets a low default base rate.
    """
    with scratch(docs.sparkSession) as scratch_dir:
        label_aggs = [F.max(defect).alias(defect) for defect in defects]
        texts = docs.select(
            column(id_col).alias("_id"), sanitize_text(text_col).alias("_text")
        )
        targets = labels.select(
            column(id_col).alias("_id"),
            *(expr.alias(defect) for defect, expr in defects.items()),
        )
        matched = (
            targets.groupBy("_id")
            .agg(*label_aggs)
            .join(texts.select("_id").distinct(), "_id")
        )
        sample = stage(
            matched.orderBy(F.xxhash64("_id"), "_id").limit(max_examples),
            scratch_dir / "chosen",
        )

        features = apply_block_udf(
            lambda block: _Features.of_texts(block).as_column(),
            _FEATURES_TYPE,
            F.col("_text"),
        )
        featurized = texts.join(F.broadcast(sample), "_id").withColumns(
            {"_copy": F.xxhash64("_text"), "_features": features}
        )
        one_per_id = featurized.groupBy("_id").agg(
            F.min("_copy").alias("_copy"),
            F.min_by("_features", "_copy").alias("_features"),
            *label_aggs,
        )
        deduplicated = one_per_id.groupBy("_copy").agg(
            F.first("_features").alias("_features"), *label_aggs
        )
        examples = stage(deduplicated, scratch_dir / "examples")

        base_rates, models = {}, {}
        for defect in defects:
            labelled = examples.select(
                "_features.*", F.col(defect).cast("int").alias("label"), "_copy"
            ).dropna()
            n_total, n_positive = labelled.agg(
                F.count("*"), F.count_if(F.col("label") == 1)
            ).first()
            base_rates[defect] = (
                n_positive / n_total if 0 < n_positive < n_total else _DEFAULT_BASE_RATE
            )
            if 0 < n_positive < n_total:
                models[defect] = _fit_defect_model(labelled, base_rates[defect])
        return Classifier(base_rates, models)


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    """Count each text's bytes by character class. The last column counts bytes that are in no class."""
    data, offsets = get_string_buffers(texts)
    byte_to_class = np.full(256, len(_CHARACTER_CLASSES), np.uint8)
    n_classes = len(_CHARACTER_CLASSES) + 1
    for class_idx, chars in enumerate(_CHARACTER_CLASSES):
        byte_to_class[list(chars.encode())] = class_idx
    bins = np.repeat(np.arange(len(texts)) * n_classes, np.diff(offsets))
    bins += np.frombuffer(data.translate(byte_to_class), np.uint8)
    return np.bincount(bins, minlength=len(texts) * n_classes).reshape(-1, n_classes)


def _fit_defect_model(examples: DataFrame, base_rate: float) -> _DefectModel:
    """Fit one defect's model. Words are counted on the executors; only compact feature vectors are collected."""
    word_features = _select_word_features(examples, base_rate)
    broadcast_features = broadcast_object(word_features)

    def build_feature_vectors(block: pa.StructArray) -> pa.Array:
        matrix = broadcast_features.value.inputs(
            _Features.of_column(block), block.field("label").to_numpy()
        )
        return make_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))

    feature_vector = apply_block_udf(
        build_feature_vectors, "array<double>", F.struct("words", "shape", "label")
    )
    table = (
        examples.select("_copy", "label", feature_vector.alias("inputs"))
        .toArrow()
        .sort_by("_copy")
    )
    matrix = (
        table["inputs"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    weights, bias = _fit_logistic_regression(matrix, table["label"].to_numpy())
    return _DefectModel(
        word_features, weights, bias - math.log(base_rate / (1 - base_rate))
    )


def _select_word_features(examples: DataFrame, base_rate: float) -> _WordFeatures:
    """Select the top ``MAX_WORD_FEATURES`` significant words, leaving out up to one negative example per word."""
    words = examples.select(F.explode("words").alias("word"), "label")
    counts = words.groupBy("word").agg(
        F.sum("label").alias("faulty"), F.count("*").alias("examples")
    )
    n_positive = F.col("faulty")
    n_total = F.greatest(F.col("examples") - 1, "faulty")

    def divergence(count: Column, prior: float) -> Column:
        return F.when(count > 0, count * F.log(count / (n_total * prior))).otherwise(
            0.0
        )

    significance = divergence(n_positive, base_rate) + divergence(
        n_total - n_positive, 1 - base_rate
    )
    candidates = counts.filter(
        (n_positive > n_total * base_rate) & (significance > FAINT_SURPRISE)
    )
    return _WordFeatures(
        candidates.orderBy(significance.desc(), "word")
        .limit(MAX_WORD_FEATURES)
        .toArrow(),
        base_rate,
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit weights and bias by Newton's method with step halving, using an L2 penalty on standardised features."""
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    design = np.column_stack(((features - mean) / scale, np.ones(len(features))))

    def loss(weights: np.ndarray) -> float:
        margins = design @ weights
        return (
            np.sum(np.logaddexp(0, margins) - labels * margins)
            + _L2_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T @ (
            design * (probs * (1 - probs))[:, None]
        ) + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (probs - labels) + _L2_PENALTY * weights
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-1] / scale, weights[-1] - weights[:-1] @ (mean / scale)
