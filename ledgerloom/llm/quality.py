"""Document quality classification using co-training (Blum and Mitchell, 1998).

One classifier uses text content features and the other uses page metadata. In each round, both
score all unlabelled documents and each is refitted with the other's confident pseudo-labels. Their
calibrated logits are then combined. Training reads the texts once; later passes reuse the features.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import batch_udf, prepare_for_python_udf, sanitize_text
from ledgerloom.llm.joins import checkpoint_and_broadcast_if_small
from ledgerloom.llm.learning import (
    LinearModel,
    clean_binary_labels,
    fit_logistic,
    sample_per_class,
    sigmoid,
)
from ledgerloom.llm.quality_features import (
    CONTENT_SLICE,
    METADATA_SLICE,
    ORIGIN_BUCKETS,
    NUM_FEATURES,
    extract_features,
)
from ledgerloom.llm.words import as_bytes
from ledgerloom.sources.scratch import stage

_FEATURE_VIEWS = (CONTENT_SLICE, METADATA_SLICE)
_SCORE_INDEXES = {"score": 2, "content_score": 0, "metadata_score": 1}
_TRAINING_COLUMNS = ["features", "label"]
_CALIBRATION_STRIDE = 4
_RIDGE_PENALTY = 3.0
_CALIBRATION_RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    Training uses at most ``max_labelled`` labelled rows per class, sampled by a hash of ``doc_id``,
    with every fourth row reserved for calibration. In each of the ``exchanges`` rounds, a view
    pseudo-labels up to ``pseudo_labels`` more rows per class whose calibrated probability is at
    least ``confidence``. Probabilities are calibrated to the sample's class distribution.
    ``origins`` lists the columns that describe a page's provenance.
    """

    exchanges: int = 3
    confidence: float = 0.95
    max_labelled: int = 5000
    pseudo_labels: int = 500
    origins: Sequence[str] = ("source", "lang")


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier per view, plus a model that combines their logits."""

    views: list[LinearModel]
    combination: LinearModel

    def probabilities(self, features_col: Column | str = "features") -> Column:
        """Return an array column of high-quality probabilities: content, metadata and combined."""

        def predict_batch(packed_features: pa.Array) -> pa.Array:
            features = _unpack_features(packed_features)
            logits = _compute_view_logits(self.views, features)
            probs = sigmoid(np.column_stack([logits, self.combination(logits)]))
            probs[~features.any(axis=1)] = 0.0
            return pa.ListArray.from_arrays(range(0, probs.size + 1, 3), probs.ravel())

        return batch_udf(lambda: predict_batch, "array<double>")(features_col)


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``content_score`` and ``metadata_score`` for each row.

    Scores range from 0 to 1. ``labels`` provides a ``label`` for a subset of ``doc_id`` values,
    where 1 means high quality. Null and conflicting labels are ignored. If either class has no
    examples, training is skipped and every text scores 0.5.

    Texts are never truncated; null text or text without words scores 0. A null origin is treated
    as a regular value. Null and duplicate ids pass through, and empty input returns an empty
    result.
    """
    featurized = _join_labels(featurize_documents(documents, config.origins), labels)
    scored = featurized.withColumn(
        "chances", co_train(featurized, config).probabilities()
    )
    score_cols = [
        F.get("chances", index).alias(name) for name, index in _SCORE_INDEXES.items()
    ]
    return scored.select("doc_id", *score_cols)


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    threshold: float = 0.5,
) -> DataFrame:
    """Keep rows whose `score_quality` score is at least ``threshold``, preserving all columns.

    Rows are scored during the scan. Recomputing the features avoids joining the corpus to its
    scores, which would shuffle every text.
    """
    model = co_train(
        _join_labels(featurize_documents(documents, config.origins), labels), config
    )
    probs = model.probabilities(_extract_packed_features(config.origins))
    return prepare_for_python_udf(documents).filter(
        F.get(probs, _SCORE_INDEXES["score"]) >= threshold
    )


def featurize_documents(documents: DataFrame, origin_cols: Sequence[str]) -> DataFrame:
    """Return ``doc_id``, ``has_words`` and the ``features`` of both views as packed floats."""
    return prepare_for_python_udf(
        documents.select("doc_id", sanitize_text(), *origin_cols)
    ).select(
        "doc_id",
        F.col("text").rlike(r"\S").alias("has_words"),
        _extract_packed_features(origin_cols).alias("features"),
    )


def _extract_packed_features(origin_cols: Sequence[str]) -> Column:
    def featurize_batch(pages: pa.StructArray) -> pa.Array:
        features = extract_features(
            as_bytes(pages.field("text")), pages.field("origins").to_pylist()
        )
        return pa.array([row.tobytes() for row in features], pa.binary())

    buckets = [
        F.pmod(F.xxhash64(F.lit(name), name), F.lit(ORIGIN_BUCKETS))
        for name in origin_cols
    ]
    origin_buckets = F.array(*buckets).cast("array<int>").alias("origins")
    return batch_udf(lambda: featurize_batch, "binary")(
        F.struct(sanitize_text(), origin_buckets)
    )


def _join_labels(featurized: DataFrame, labels: DataFrame) -> DataFrame:
    return stage(
        featurized.join(
            checkpoint_and_broadcast_if_small(clean_binary_labels(labels)),
            "doc_id",
            "left",
        )
    )


def co_train(featurized: DataFrame, config: CoTrainingConfig) -> QualityModel:
    """Train on the output of `featurize_documents` with an added nullable ``label`` column."""
    non_empty = featurized.filter("has_words")
    is_labelled = F.col("label").isNotNull()
    sample = _collect_sorted(
        sample_per_class(non_empty.filter(is_labelled), ["label"], config.max_labelled)
    )
    if len(sample["label"].unique()) < 2:
        untrained_models = [
            LinearModel(np.zeros(view.stop - view.start), 0.0)
            for view in _FEATURE_VIEWS
        ]
        return QualityModel(
            untrained_models, LinearModel(np.zeros(len(_FEATURE_VIEWS)), 0.0)
        )

    pseudo_labels_by_view = [sample.select(_TRAINING_COLUMNS)[:0]] * len(_FEATURE_VIEWS)
    model = _fit(sample, pseudo_labels_by_view)
    for iteration in range(1, config.exchanges + 1):
        candidates = _select_pseudo_labels(
            non_empty.filter(~is_labelled), model, config.confidence
        )
        sampled = sample_per_class(
            candidates, ["pupil", "label"], config.pseudo_labels, seed=iteration
        )
        pseudo_labels = _collect_sorted(sampled)
        for view_index, existing_rows in enumerate(pseudo_labels_by_view):
            new_rows = pseudo_labels.filter(
                pseudo_labels["pupil"].to_numpy() == view_index
            ).select(_TRAINING_COLUMNS)
            pseudo_labels_by_view[view_index] = pa.concat_tables(
                [existing_rows, new_rows], promote_options="default"
            )
        model = _fit(sample, pseudo_labels_by_view)
    return model


def _select_pseudo_labels(
    unlabelled: DataFrame, model: QualityModel, min_confidence: float
) -> DataFrame:
    """Select each view's confident predictions as pseudo-labels for the other view.

    A prediction is dropped if the student view (``pupil``) is more confident of the opposite label.
    """
    scored = unlabelled.select(
        "doc_id", "features", model.probabilities().alias("chances")
    )
    student_view = F.col("pupil")
    is_positive = F.col("chance") > 0.5
    return (
        scored.withColumn("pupil", F.explode(F.lit([0, 1])))
        .withColumn("chance", F.get("chances", 1 - student_view))
        .filter(F.greatest("chance", 1 - F.col("chance")) >= min_confidence)
        .filter(is_positive == (F.col("chance") + F.get("chances", student_view) > 1))
        .select("doc_id", "features", "pupil", is_positive.cast("int").alias("label"))
    )


def _fit(sample: pa.Table, pseudo_labels_by_view: list[pa.Table]) -> QualityModel:
    features = _unpack_features(sample["features"])
    labels = sample["label"].to_numpy()
    holdout_mask = np.arange(len(labels)) % _CALIBRATION_STRIDE == 0
    # If a class is too small to split, use all rows for both training and calibration.
    has_small_class = np.bincount(labels).min() < 2 * _CALIBRATION_STRIDE
    train_mask = ~holdout_mask | has_small_class
    calibration_mask = holdout_mask | has_small_class

    view_models = []
    for columns, pseudo_labels in zip(_FEATURE_VIEWS, pseudo_labels_by_view):
        train_features = np.vstack(
            [features[train_mask], _unpack_features(pseudo_labels["features"])]
        )[:, columns]
        base_model = fit_logistic(
            train_features,
            np.r_[labels[train_mask], pseudo_labels["label"].to_numpy()],
            _RIDGE_PENALTY,
        )
        logits = base_model(features[calibration_mask, columns])[:, None]
        (scale,) = _fit_temperature_scaling(logits, labels[calibration_mask])
        view_models.append(
            LinearModel(scale * base_model.weights, scale * base_model.intercept)
        )
    logits = _compute_view_logits(view_models, features[calibration_mask])
    return QualityModel(
        view_models,
        LinearModel(_fit_temperature_scaling(logits, labels[calibration_mask]), 0.0),
    )


def _fit_temperature_scaling(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit scale factors to calibrate logits. Mirroring the data preserves the decision boundary."""
    mirrored = np.vstack([logits, -logits]), np.r_[labels, 1 - labels]
    return fit_logistic(*mirrored, _CALIBRATION_RIDGE_PENALTY).weights


def _compute_view_logits(
    view_models: list[LinearModel], features: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [
            model(features[:, columns])
            for model, columns in zip(view_models, _FEATURE_VIEWS)
        ]
    )


def _collect_sorted(sample: DataFrame) -> pa.Table:
    return sample.toArrow().sort_by([("label", "ascending"), ("doc_id", "ascending")])


def _unpack_features(packed_features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(packed_features.to_pylist()), np.float32).reshape(
        -1, NUM_FEATURES
    )
