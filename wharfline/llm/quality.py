"""Document quality classifier trained from few labels using co-training (Blum and Mitchell, 1998).

Each defect has two classifiers, one per feature view in `quality_views`. Both are first fit on a bounded
sample of labelled documents. In each co-training round, Spark scores the remaining documents with both,
and each classifier's most confident predictions become pseudo-labels for the other. A quarter of the
labels is held out from training and used to calibrate the classifiers and fit their ensemble weights.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from wharfline.functions.sql import aggregate, with_columns
from wharfline.llm.corpus import (
    top_n_per_group,
    deduplicate_by_id,
    select_and_cast,
    exclude_ids,
)
from wharfline.llm.logistic import fit_binary, sigmoid
from wharfline.llm.quality_views import (
    FEATURE_SCHEMA,
    VIEWS,
    FeatureView,
    ViewClassifier,
    describe,
)
from wharfline.llm.tasks import map_chunks
from wharfline.runtime import materialize_with_size_stats

# Maps each defect to its label column and the value that marks the positive class.
DEFECTS = {"junk": ("quality", 0), "toxic": ("toxic", 1)}

_METADATA_COLUMNS = ("source", "lang", "n_chars")
_HOLDOUT_INTERVAL = 4
_PSEUDO_LABEL_WEIGHT = 0.25


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    Attributes:
        defects: Defects to train models for, in the same format as `DEFECTS`.
        labelled_sample: Maximum number of labelled documents to fit on, sampled by hash.
        exchanges: Number of rounds in which the two classifiers exchange pseudo-labels.
        examples_per_exchange: Maximum number of pseudo-labels per classifier and class in each round.
        confidence: Minimum calibrated probability for a pseudo-label.
    """

    defects: Mapping[str, tuple[str, int]] = field(default_factory=DEFECTS.copy)
    labelled_sample: int = 8000
    exchanges: int = 3
    examples_per_exchange: int = 100
    confidence: float = 0.97


@dataclass(frozen=True)
class DefectModel:
    """Per-view classifiers with their calibration parameters (bias, slope) and ensemble weights."""

    classifiers: list[ViewClassifier]
    calibrations: list[np.ndarray]
    combination: np.ndarray

    def view_logits(self, views: list[FeatureView]) -> list[np.ndarray]:
        """Return the calibrated log-odds of the defect for each view."""
        return [
            bias + slope * classifier.logits(view)
            for classifier, (bias, slope), view in zip(
                self.classifiers, self.calibrations, views
            )
        ]

    def risk(self, views: list[FeatureView]) -> np.ndarray:
        """Return the defect probability from both views combined."""
        return sigmoid(_add_intercept(*self.view_logits(views)) @ self.combination)


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return `doc_id`, one `<defect>_risk` per defect, `score` and `keep` for each document.

    `score` is the probability of having no defect, and `keep` is true when it is at least 0.5. Null texts and
    texts with no words score zero. `source`, `lang` and `n_chars` are used if present, with null treated as a
    regular value; a non-integer `n_chars` is treated as null. Null labels are ignored, and conflicting labels
    resolve to defective. A defect whose labels do not cover both classes has zero risk. Rows with a null id are
    dropped and the rest are deduplicated by id (`deduplicate_by_id`). Empty input returns an empty result.
    """
    return _score_documents(deduplicate_by_id(documents), labels, config)


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return the documents that `score_quality` marks as `keep`, preserving all columns."""
    documents = deduplicate_by_id(documents)
    return exclude_ids(
        documents, _score_documents(documents, labels, config).filter("NOT keep")
    )


def co_train(
    features: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> dict[str, DefectModel]:
    """Train a model on `quality_views.describe` features for each defect whose labels cover both classes."""
    sample = _sample_labelled(features, labels, config)
    labelled = {
        defect: sample.filter(sample[defect].is_valid()) for defect in config.defects
    }
    labelled = {
        defect: batch
        for defect, batch in labelled.items()
        if len(batch[defect].unique()) == 2
    }
    pseudo_labels: list[pa.RecordBatch] = []
    models = {
        defect: _fit_defect_model(defect, batch, pseudo_labels)
        for defect, batch in labelled.items()
    }
    for _ in range(config.exchanges if models else 0):
        used_ids = pa.table(
            {
                "doc_id": pa.concat_arrays(
                    [batch["doc_id"] for batch in (sample, *pseudo_labels)]
                )
            }
        )
        unlabelled = features.join(
            broadcast(features.sparkSession.createDataFrame(used_ids)),
            "doc_id",
            "left_anti",
        )
        pseudo_labels.append(
            _collect_with_views(
                _select_pseudo_labels(unlabelled, models, config), features
            )
        )
        models = {
            defect: _fit_defect_model(defect, batch, pseudo_labels)
            for defect, batch in labelled.items()
        }
    return models


def _score_documents(
    documents: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> DataFrame:
    metadata_types = {
        name: "string" for name in _METADATA_COLUMNS if name in documents.columns
    }
    df = select_and_cast(
        documents, doc_id="bigint", text="string", **metadata_types
    ).fillna({"text": ""})
    df = df.selectExpr(
        "*",
        *[
            f"string(NULL) AS {name}"
            for name in _METADATA_COLUMNS
            if name not in metadata_types
        ],
    )
    df = with_columns(df, n_chars="try_cast(n_chars AS bigint)")
    features = materialize_with_size_stats(map_chunks(df, describe, FEATURE_SCHEMA))
    score_fn = partial(
        _score_batch, co_train(features, labels, config), list(config.defects)
    )
    risk_fields = "".join(f"{defect}_risk double, " for defect in config.defects)
    return map_chunks(
        features,
        score_fn,
        f"doc_id bigint, {risk_fields}score double, keep boolean",
        "content_tokens",
    )


def _score_batch(
    models: dict[str, DefectModel], defects: list[str], piece: pa.RecordBatch
) -> pa.RecordBatch:
    views = _extract_views(piece)
    risks = {
        f"{name}_risk": (
            models[name].risk(views) if name in models else np.zeros(len(piece))
        )
        for name in defects
    }
    score = np.prod([1 - risk for risk in risks.values()], axis=0) * piece[
        "has_words"
    ].to_numpy(zero_copy_only=False)
    return pa.record_batch(
        {"doc_id": piece["doc_id"], **risks, "score": score, "keep": score >= 0.5}
    )


def _sample_labelled(
    features: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> pa.RecordBatch:
    typed_labels = select_and_cast(
        labels,
        doc_id="bigint",
        **{column: "int" for column, _ in config.defects.values()},
    )
    defect_exprs = {
        defect: f"max({column} = {value})"
        for defect, (column, value) in config.defects.items()
    }
    valid_labels = aggregate(typed_labels, ["doc_id"], **defect_exprs).dropna(
        "all", subset=list(defect_exprs)
    )
    valid_labels = valid_labels.join(
        features.filter("has_words"), "doc_id", "left_semi"
    )
    return _collect_with_views(
        valid_labels.orderBy(xxhash64("doc_id")).limit(config.labelled_sample), features
    )


def _select_pseudo_labels(
    unlabelled: DataFrame, models: dict[str, DefectModel], config: CoTrainingConfig
) -> DataFrame:
    """Select the most confident predictions for each defect, view (`teacher`) and class."""

    def predict_view_logits(piece: pa.RecordBatch) -> pa.RecordBatch:
        views = _extract_views(piece)
        num_rows = len(piece)
        return pa.concat_batches(
            pa.record_batch(
                {
                    "doc_id": piece["doc_id"],
                    "defect": [defect] * num_rows,
                    "teacher": [teacher] * num_rows,
                    "logit": logits,
                }
            )
            for defect, model in models.items()
            for teacher, logits in zip(VIEWS, model.view_logits(views))
        )

    schema = "doc_id bigint, defect string, teacher string, logit double"
    predictions = map_chunks(
        unlabelled.filter("has_words"), predict_view_logits, schema, "content_tokens"
    )
    confident = predictions.filter(
        f"abs(logit) >= ln({config.confidence} / (1 - {config.confidence}))"
    )
    order_by = "abs(logit) DESC, doc_id"
    return top_n_per_group(
        confident,
        ["defect", "teacher", "logit > 0"],
        order_by,
        config.examples_per_exchange,
    )


def _collect_with_views(sample: DataFrame, features: DataFrame) -> pa.RecordBatch:
    table = (
        features.join(broadcast(materialize_with_size_stats(sample)), "doc_id")
        .toArrow()
        .sort_by("doc_id")
    )
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.column_names
    )


def _fit_defect_model(
    defect: str, labelled: pa.RecordBatch, pseudo_labels: list[pa.RecordBatch]
) -> DefectModel:
    targets = labelled[defect].to_numpy(zero_copy_only=False)
    rank_in_class = np.where(targets, np.cumsum(targets), np.cumsum(~targets))
    holdout_mask = rank_in_class % _HOLDOUT_INTERVAL == 0
    classifiers = [
        _fit_view(view, defect, labelled.filter(~holdout_mask), pseudo_labels)
        for view in VIEWS
    ]
    holdout_targets = targets[holdout_mask]
    holdout_views = _extract_views(labelled.filter(holdout_mask))
    raw_logits = [
        _add_intercept(classifier.logits(view))
        for classifier, view in zip(classifiers, holdout_views)
    ]
    calibrations = [
        fit_binary(logits, holdout_targets, ridge=1, prior=[0, 1])
        for logits in raw_logits
    ]
    calibrated_logits = _add_intercept(*map(np.matmul, raw_logits, calibrations))
    # Assuming independent views, sum their log-odds and subtract the double-counted class prior.
    prior_weights = [-np.log(targets.mean() / (1 - targets.mean())), 1, 1]
    return DefectModel(
        classifiers,
        calibrations,
        fit_binary(calibrated_logits, holdout_targets, ridge=1, prior=prior_weights),
    )


def _fit_view(
    view: str,
    defect: str,
    labelled: pa.RecordBatch,
    pseudo_labels: list[pa.RecordBatch],
) -> ViewClassifier:
    """Fit one view's classifier on the ground-truth labels and the other view's pseudo-labels."""
    from_other_view = (pc.field("defect") == defect) & (pc.field("teacher") != view)
    pseudo_batches = [
        batch
        for labels in pseudo_labels
        for batch in pa.table(labels).filter(from_other_view).to_batches()
    ]
    columns = [f"{view}_measures", f"{view}_tokens"]
    examples = FeatureView.of(
        pa.concat_batches(
            batch.select(columns) for batch in (labelled, *pseudo_batches)
        ),
        view,
    )
    targets = np.concatenate(
        [labelled[defect], *[batch["logit"].to_numpy() > 0 for batch in pseudo_batches]]
    ).astype(float)
    weights = np.where(np.arange(len(targets)) < len(labelled), 1, _PSEUDO_LABEL_WEIGHT)
    return ViewClassifier.fit(examples, targets, weights)


def _extract_views(features: pa.RecordBatch) -> list[FeatureView]:
    return [FeatureView.of(features, name) for name in VIEWS]


def _add_intercept(*columns: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(columns[0])), *columns])
