"""Semi-supervised document quality classifier using co-training (Blum and Mitchell, 1998).

One classifier uses text content features, the other page metadata and layout features. In each
round, both score all unlabelled documents, and a sample of each one's high-confidence predictions
becomes pseudo-labels for the other. Both are calibrated on held-out ground-truth labels and then
combined in a weighted ensemble.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.llm.batches import (
    binary_array,
    buffers,
    list_array,
    map_chunks,
    encode_utf8,
)
from corkboard.llm.logistic import LinearModel, fit_calibration, fit_logistic, sigmoid
from corkboard.llm.quality_features import (
    CATEGORY_BUCKETS,
    extract_content_features,
    extract_metadata_features,
)
from corkboard.llm.samples import collect_sample
from corkboard.workspace import materialize, scratch_scope

VIEWS = ("content", "metadata")
_FOLDS = 4
_FEATURE_TYPE = np.float16


@dataclass(frozen=True)
class PageColumns:
    """Names of the categorical and numeric page metadata columns."""

    categories: Sequence[str] = ("source", "lang")
    numbers: Sequence[str] = ("n_chars",)


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view classifiers and the ensemble that combines them.

    ``taught`` counts the pseudo-labels that each view generated for the other. The model has no
    classifiers if the training data lacked either positive or negative examples.
    """

    page: PageColumns
    views: Sequence[LinearModel] = ()
    combination: LinearModel | None = None
    taught: Sequence[int] = (0, 0)


@scratch_scope()
def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    page: PageColumns = PageColumns(),
    *,
    max_labelled: int = 10_000,
    rounds: int = 3,
    confidence: float = 0.95,
    growth: float = 0.1,
) -> QualityModel:
    """Co-train a model on ``labels`` (doc_id, quality 0 or 1) and all unlabelled documents.

    At most ``max_labelled`` labelled documents are sampled. In each round, each view pseudo-labels
    about ``growth`` times the sample size, preserving the class ratio. Only predictions with a
    calibrated probability of at least ``confidence`` are eligible.

    Null labels and labels for unknown documents are ignored, and conflicting labels resolve to the
    minimum. Documents with a null id or no words are dropped, and the rest are deduplicated by id.
    """
    is_positive = F.col("quality").cast("int") > 0
    doc_labels = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.min(is_positive).alias("label")
    )
    views = map_chunks(
        lambda: _pack_view_features,
        "content binary, metadata binary",
        *_build_input_columns(page),
    )
    features_df = materialize(
        docs.filter(F.col("doc_id").isNotNull() & _has_words())
        .select(F.col("doc_id").cast("long").alias("id"), views.alias("views"))
        .repartition("id")
        .dropDuplicates(["id"])
        .join(doc_labels, "id", "left")
        .select("id", "label", "views.*")
    )
    sample = collect_sample(features_df.dropna(subset="label"), max_labelled)
    y_true = sample["label"].to_numpy(zero_copy_only=False).astype(bool)
    if y_true.all() or not y_true.any():
        return QualityModel(page)

    learners = [_ViewLearner(_unpack_features(sample[view]), y_true) for view in VIEWS]
    quotas = [
        math.ceil(growth * np.count_nonzero(y_true == label)) for label in (False, True)
    ]
    unlabelled_df = features_df.filter(F.col("label").isNull()).drop("label")
    used_ids = np.empty(0, np.int64)
    pseudo_label_counts = [0, 0]
    for seed in range(rounds):
        teachers = [learner.classifier for learner in learners]
        pseudo_labels = _sample_pseudo_labels(
            unlabelled_df, teachers, confidence, quotas, seed
        )
        pseudo_labels = pseudo_labels.filter(
            ~np.isin(pseudo_labels["id"].to_numpy(), used_ids)
        )
        used_ids = np.append(used_ids, pseudo_labels["id"].to_numpy())
        for teacher, student in ((0, 1), (1, 0)):
            if examples := pseudo_labels.filter(
                pseudo_labels["teacher"].to_numpy() == teacher
            ):
                features = _unpack_features(examples[VIEWS[student]].combine_chunks())
                learners[student].learn(features, examples["label"].to_numpy())
                pseudo_label_counts[teacher] += len(examples)
    held_out_logits = np.column_stack([learner.held_out for learner in learners])
    classifiers = [learner.classifier for learner in learners]
    return QualityModel(
        page, classifiers, fit_calibration(held_out_logits, y_true), pseudo_label_counts
    )


def predict_quality_scores(model: QualityModel) -> Column:
    """Return the probabilities of high quality as a struct (score, content_score, metadata_score).

    Scores are computed per row from ``text`` and the model's page columns without a shuffle, so
    duplicate rows and other columns have no effect. Texts are never truncated. Null or blank texts
    score 0. A null category is treated as a separate category, and a null number as 0. A model
    without classifiers scores all non-blank documents 0.5.
    """
    names = ["score", *(f"{view}_score" for view in VIEWS)]

    def score_batch(
        texts: pa.Array, categories: pa.Array, numbers: pa.Array, has_words: pa.Array
    ):
        logits = np.zeros((len(names), len(texts)))
        if model.views:
            features = _extract_view_features(texts, categories, numbers)
            logits[1:] = [
                classifier(view) for classifier, view in zip(model.views, features)
            ]
            logits[0] = model.combination(logits[1:].T)
        probabilities = sigmoid(logits) * has_words.to_numpy(zero_copy_only=False)
        return pa.StructArray.from_arrays(list(probabilities), names)

    schema = ", ".join(f"{name} double" for name in names)
    return map_chunks(
        lambda: score_batch, schema, *_build_input_columns(model.page), _has_words()
    )


class _ViewLearner:
    """Holds one view's training data, calibrated ``classifier`` and out-of-fold logits."""

    def __init__(self, features: np.ndarray, y_true: np.ndarray):
        self._truth = y_true
        self._features = features[:0]
        self._labels = y_true[:0]
        # Stratify: round-robin assignment in label order spreads the minority class across folds.
        self._folds = np.argsort(np.argsort(y_true, kind="stable")) % _FOLDS
        self.learn(features, y_true)

    def learn(self, features: np.ndarray, labels: np.ndarray) -> None:
        self._features = features = np.concatenate([self._features, features])
        self._labels = labels = np.concatenate([self._labels, labels])
        logits = np.empty((len(self._truth), 1))
        for fold in np.unique(self._folds):
            holdout = np.flatnonzero(self._folds == fold)
            fold_model = fit_logistic(
                np.delete(features, holdout, axis=0), np.delete(labels, holdout)
            )
            logits[holdout, 0] = fold_model(features[holdout])
        model = fit_logistic(features, labels)
        calibrator = fit_calibration(logits, self._truth)
        [slope] = calibrator.weights
        self.classifier = LinearModel(
            slope * model.weights, slope * model.bias + calibrator.bias
        )
        self.held_out = calibrator(logits)


def _sample_pseudo_labels(
    unlabelled_df: DataFrame,
    teachers: Sequence[LinearModel],
    confidence: float,
    quotas: Sequence[int],
    seed: int,
) -> pa.Table:
    """Sample about ``quotas[label]`` high-confidence predictions for each view and label.

    Rows are sampled by hash within their partitions. Taking only the most confident predictions
    would yield similar documents that add little training signal.
    """

    def predict_proba(*views: pa.Array) -> pa.Array:
        logits = np.column_stack(
            [teacher(_unpack_features(view)) for teacher, view in zip(teachers, views)]
        )
        return list_array(
            sigmoid(logits).ravel(), np.arange(len(logits) + 1) * len(views)
        )

    confident_df = (
        unlabelled_df.withColumn(
            "good", map_chunks(lambda: predict_proba, "array<double>", *VIEWS)
        )
        .select("id", *VIEWS, F.posexplode("good").alias("teacher", "good"))
        .filter(F.greatest("good", 1 - F.col("good")) >= confidence)
        .withColumn("label", F.col("good") > 0.5)
    )
    is_sampled = F.lit(False)
    for teacher, label, total in (
        confident_df.groupBy("teacher", "label").count().collect()
    ):
        in_quota = F.pmod(F.xxhash64("id", F.lit(seed)), total) < quotas[label]
        is_sampled |= (
            (F.col("teacher") == teacher) & (F.col("label") == label) & in_quota
        )
    return confident_df.filter(is_sampled).toArrow().sort_by("id")


def _has_words() -> Column:
    return F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))


def _build_input_columns(page: PageColumns) -> list[Column]:
    buckets = [
        F.pmod(F.xxhash64(F.lit(name), name), CATEGORY_BUCKETS)
        for name in page.categories
    ]
    numbers = [F.nanvl(F.col(name).cast("double"), F.lit(0.0)) for name in page.numbers]
    return [
        encode_utf8("text"),
        F.array(*buckets).cast("array<long>"),
        F.array(*(F.greatest(number, F.lit(0.0)) for number in numbers)).cast(
            "array<double>"
        ),
    ]


def _extract_view_features(
    texts: pa.Array, categories: pa.Array, numbers: pa.Array
) -> list[np.ndarray]:
    views = (
        extract_content_features(texts),
        extract_metadata_features(texts, categories, numbers),
    )
    return [view.astype(_FEATURE_TYPE) for view in views]


def _pack_view_features(*columns: pa.Array) -> pa.Array:
    packed = [
        binary_array(view.ravel(), np.arange(len(view) + 1) * view.shape[1])
        for view in _extract_view_features(*columns)
    ]
    return pa.StructArray.from_arrays(packed, VIEWS)


def _unpack_features(packed: pa.Array) -> np.ndarray:
    return buffers(packed, _FEATURE_TYPE)[0].reshape(len(packed), -1)
