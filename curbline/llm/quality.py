"""Text quality classifier: an SVM on naive Bayes features (NBSVM; Wang and Manning, 2012).

Features are binary indicators of word n-grams and word-shape n-grams. Shapes capture all-caps text,
stray symbols and repeated words independently of the vocabulary. Each feature is scaled by its
log-count ratio between good and bad texts, and a linear hinge-loss model is fitted by dual
coordinate descent (Hsieh et al., 2008). Probabilities are calibrated on cross-validation margins.

Training uses a bounded sample of the labelled rows. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    xxhash64,
)

from curbline.llm.batches import (
    to_binary_array,
    byte_view,
    rebatch_by_size,
    release_memory,
)
from curbline.llm.corpus import null_to_empty, checkpoint_and_cleanup
from curbline.llm.words import Words, mix64, ngram_hashes

log = logging.getLogger(__name__)

# Word n-grams hash into the lower half of the feature space, shape n-grams into the upper half.
_HALF_BITS = 20
_NUM_FEATURES = 2 << _HALF_BITS
_MIN_TEXTS = 3
_NUM_FOLDS = 3

# Map letters and digits to their character class; other ASCII characters map to themselves.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[128:] = ord("a")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")


def _word_shapes(
    data: np.ndarray, words: Words, hashes: np.ndarray, remaining: np.ndarray
) -> np.ndarray:
    """Hash each word's first two and last two byte classes, and whether the next word repeats it."""
    first, last = words.starts, words.ends - 1
    shape = np.zeros(len(first), np.uint64)
    shape[:-1] = (hashes[1:] == hashes[:-1]) & (remaining[:-1] > 1)
    for positions in (
        first,
        np.minimum(first + 1, last),
        np.maximum(last - 1, first),
        last,
    ):
        shape = (shape << 8) | _BYTE_CLASSES[data[positions]]
    return mix64(shape)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices, concatenated, and the row index of each."""
    data, bounds = byte_view(texts)
    words = Words.of(data, bounds)
    hashes = words.hashes(data)
    remaining = words.left_in_text()
    word_counts = np.diff(words.bounds)
    shapes = _word_shapes(data, words, hashes, remaining)
    rows = np.arange(len(texts), dtype=np.uint64)
    word_rows = np.repeat(rows, word_counts)

    def build_unique_keys(
        row_ids: np.ndarray, ngrams: np.ndarray, namespace: int
    ) -> np.ndarray:
        keys = np.sort(
            (((row_ids << 1) | namespace) << _HALF_BITS) | (ngrams >> (64 - _HALF_BITS))
        )
        return keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]

    bigrams = build_unique_keys(word_rows, ngram_hashes(hashes, remaining, 2), 0)
    # Binary indicators don't capture text length or repetitiveness, so add a feature for each.
    length_bucket = np.log2(word_counts + 1).astype(np.uint64)
    bigram_rows = (bigrams >> (_HALF_BITS + 1)).view(np.int64)
    diversity_bucket = (
        8 * np.bincount(bigram_rows, minlength=len(texts)) // (word_counts + 1)
    ).astype(np.uint64)
    keys = np.concatenate(
        [bigrams, build_unique_keys(word_rows, hashes, 0)]
        + [
            build_unique_keys(word_rows, ngram_hashes(shapes, remaining, width), 1)
            for width in (1, 2, 3)
        ]
        + [
            build_unique_keys(rows, mix64(length_bucket + 1), 1),
            build_unique_keys(rows, mix64(~diversity_bucket), 1),
        ]
    )
    keys = np.sort(keys).view(np.int64)
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    return keys & (_NUM_FEATURES - 1), keys >> (_HALF_BITS + 1)


def _scale_features(
    features: np.ndarray, row_ids: np.ndarray | int, ratios: np.ndarray
) -> np.ndarray:
    """Return the features' log-count ratios, L2-normalized per text and feature type (word or shape)."""
    values = ratios[features]
    group_ids = 2 * row_ids + (features >> _HALF_BITS)
    return (
        values
        / np.sqrt(np.maximum(np.bincount(group_ids, values * values), 1e-12))[group_ids]
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class QualityModel:
    """Fixed-size log-count ratio and weight vectors, plus a linear map from margin to log odds."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        features, row_ids = _extract_features(texts)
        terms = self.weights[features] * _scale_features(features, row_ids, self.ratios)
        return _logistic(self.slope * np.bincount(row_ids, terms) + self.intercept)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_rows: int = 10_000,
    max_features: int = 20_000_000,
    cost: float = 1.0,
) -> QualityModel:
    """Train the model on the documents that ``labels`` marks 1 (good) or 0 (bad).

    Samples up to ``max_rows`` labelled documents by id hash, then keeps as many complete texts as
    fit within a total of ``max_features`` features. Only this sample is collected to the driver.

    Null ids, labels with no matching document and labels other than 0 and 1 are ignored. If an id
    has several labels, the minimum is used. If either class has no examples, a warning is logged
    and every text gets the same score, which is 0.5 when there are no examples at all.
    """
    valid_labels = (
        labels.filter(col(id_col).isNotNull() & col(label_col).cast("int").isin(0, 1))
        .groupBy(col(id_col).alias("id"))
        .agg(F.min(col(label_col).cast("int")).alias("label"))
    )
    texts = docs.select(col(id_col).alias("id"), null_to_empty(text_col).alias("text"))
    matched_labels = valid_labels.join(texts.select("id"), "id", "left_semi")
    sampled_labels = (
        matched_labels.select("*", xxhash64("id").alias("lot"))
        .orderBy("lot", "id")
        .limit(max_rows)
    )

    def featurize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            features, row_ids = _extract_features(batch["text"])
            bounds = np.searchsorted(row_ids, np.arange(batch.num_rows + 1))
            packed = to_binary_array(features.astype(np.int32), bounds)
            yield batch.select(["lot", "label"]).append_column("features", packed)

    examples = checkpoint_and_cleanup(
        texts.join(broadcast(sampled_labels), "id")
        .mapInArrow(featurize_batches, "lot long, label int, features binary")
        .groupBy("lot", "label")
        .agg(F.max("features").alias("features"))
    )
    model = _fit(*_collect_examples(examples, max_features), cost)
    release_memory()
    return model


def _collect_examples(
    examples: DataFrame, max_features: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect features and boolean labels in id-hash (``lot``) order, within ``max_features``."""
    sizes = examples.select("lot", length("features") / 4).orderBy("lot").collect()
    cutoff = np.searchsorted(
        np.cumsum([size for _, size in sizes]), max_features, "right"
    )
    if cutoff < len(sizes):
        examples = examples.filter(col("lot") < sizes[cutoff].lot)
    sample = examples.toArrow()
    order = np.argsort(sample["lot"].to_numpy())
    rows = [np.frombuffer(row.as_buffer(), np.int32) for row in sample["features"]]
    return [rows[index] for index in order], sample["label"].to_numpy()[order] == 1


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text", threshold: float = 0.3
) -> DataFrame:
    """Add the ``score`` (probability that the text is good) and ``predicted`` columns.

    ``predicted`` is 1 if the score is at least ``threshold``, otherwise 0.
    All input rows are preserved, and each score depends only on that row's full text. Null text is
    scored as empty. Existing output columns are overwritten. Empty input yields empty output.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        local_model = QualityModel(**broadcast_params.value)
        batches = rebatch_by_size([pa.record_batch({"text": texts})], "text", 2**20)
        return pa.array(
            np.concatenate(
                [[], *(local_model.score(batch["text"]) for batch in batches)]
            )
        )

    # Mark the UDF nondeterministic so it runs once per text, even if a filter and projection use it.
    scored = docs.withColumn(
        "score", score.asNondeterministic()(null_to_empty(text_col))
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def is_held_out(doc_id: Column) -> Column:
    """Return whether the id is in the 20% holdout set, chosen by checksum and not trained on."""
    return coalesce(crc32(doc_id.cast("string").cast("binary")) % 5 == 0, lit(False))


def _fit(rows: Sequence[np.ndarray], is_good: np.ndarray, cost: float) -> QualityModel:
    if is_good.all() or not is_good.any():
        log.warning(
            "%d of %d examples are good, so all texts score alike",
            is_good.sum(),
            len(is_good),
        )
        zeros = np.zeros(_NUM_FEATURES, np.float32)
        return QualityModel(
            zeros, zeros, 0.0, np.log((is_good.sum() + 1) / ((~is_good).sum() + 1))
        )

    folds = np.empty(len(rows), int)
    folds[np.argsort(is_good, kind="stable")] = np.arange(len(rows)) % _NUM_FOLDS
    margins = np.zeros(len(rows))
    for fold in range(_NUM_FOLDS):
        train_indices = np.flatnonzero(folds != fold)
        ratios, weights, bias = _fit_svm(
            [rows[index] for index in train_indices], is_good[train_indices], cost
        )
        for index in np.flatnonzero(folds == fold):
            margins[index] = (
                weights[rows[index]] @ _scale_features(rows[index], 0, ratios) + bias
            )
    slope, intercept = _fit_sigmoid(margins, is_good)
    ratios, weights, bias = _fit_svm(rows, is_good, cost)
    return QualityModel(ratios, weights, slope, intercept + slope * bias)


def _log_count_ratios(rows: Sequence[np.ndarray], is_good: np.ndarray) -> np.ndarray:
    """Compute each feature's log ratio of normalized counts in good versus bad texts."""
    counts = np.zeros((2, _NUM_FEATURES), np.float32)
    for row, label in zip(rows, is_good, strict=True):
        counts[int(label), row] += 1
    is_frequent = counts.sum(axis=0) >= _MIN_TEXTS
    ratios = np.zeros(_NUM_FEATURES, np.float32)
    for low, high in pairwise((0, _NUM_FEATURES // 2, _NUM_FEATURES)):
        selected = low + np.flatnonzero(is_frequent[low:high])
        smoothed = counts[:, selected] + 1
        normalized = smoothed / smoothed.sum(axis=1, keepdims=True)
        ratios[selected] = np.log(normalized[1] / normalized[0])
    return ratios


def _fit_svm(
    rows: Sequence[np.ndarray], is_good: np.ndarray, cost: float, epochs: int = 12
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit and return (ratios, weights, bias). Each step solves the dual exactly for one example."""
    ratios = _log_count_ratios(rows, is_good)
    rows = [row[ratios[row] != 0] for row in rows]
    values = [_scale_features(row, 0, ratios).astype(np.float32) for row in rows]
    hessian_diag = [float(value @ value) + 1 for value in values]
    signs = np.where(is_good, 1.0, -1.0).tolist()
    weights = np.zeros(_NUM_FEATURES, np.float32)
    bias = 0.0
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for index in rng.permutation(len(rows)).tolist():
            row, value, sign = rows[index], values[index], signs[index]
            gradient = sign * (float(weights.take(row) @ value) + bias) - 1
            dual = min(max(duals[index] - gradient / hessian_diag[index], 0.0), cost)
            if step := (dual - duals[index]) * sign:
                weights[row] += step * value
                bias += step
                duals[index] = dual
    return ratios, weights, bias


def _fit_sigmoid(margins: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept using Newton's method with a bounded step size."""
    targets = np.where(
        is_good, (is_good.sum() + 1) / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2)
    )
    design = np.column_stack((margins, np.ones(len(margins))))
    coefs = np.zeros(2)
    for _ in range(100):
        probs = _logistic(design @ coefs)
        hessian = design.T @ (design * (probs * (1 - probs))[:, None]) + 1e-6 * np.eye(
            2
        )
        step = np.linalg.solve(hessian, design.T @ (targets - probs))
        coefs += step / max(1.0, np.abs(step).max())
    return float(coefs[0]), float(coefs[1])
