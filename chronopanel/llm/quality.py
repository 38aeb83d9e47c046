"""A semi-supervised document classifier that learns from few labels by co-training (Blum and Mitchell, 1998).

One classifier uses content features and the other uses only page features. In each round, both score all unlabelled
documents, and each (the teacher) pseudo-labels for the other (the student) the documents on which it is confident and
the student is least confident. The two views are then calibrated and combined on held-out labels to score every
document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronopanel.llm import arrays
from chronopanel.llm.corpus import filter_documents
from chronopanel.llm.logistic import SparseLogisticModel, calibrate, prior_logit
from chronopanel.llm.quality_views import VIEWS, build_document_views
from chronopanel.sources.storage import materialize

# One in every `_HOLDOUT` labels is held out for calibration.
_HOLDOUT = 4

# Minimum margin between a teacher's logit and the base-rate logit. Without it, pseudo-labels would erase a rare class.
_MIN_EVIDENCE = 1.0


class ViewModel(NamedTuple):
    """The classifier for one view and one criterion.

    `slope` and `intercept` calibrate its raw logits. `joint_slope` and `joint_intercept` give its contribution to the
    combined logit of both views.
    """

    criterion: str
    view: str
    features: list[int]
    weights: list[float]
    bias: float
    slope: float
    intercept: float
    joint_slope: float
    joint_intercept: float
    base_logit: float


_MODEL_SCHEMA = (
    "criterion string, view string, features array<int>, weights array<double>, bias double, slope double, "
    "intercept double, joint_slope double, joint_intercept double, base_logit double"
)


def _taken(list_column: pa.ChunkedArray, indices: np.ndarray) -> pa.ListArray:
    """Select the rows of `list_column` at `indices`, copying the data only once.

    Arrow's `take` allocates several times the output size, which its allocator retains for the life of the worker.
    """
    rows = [
        row
        for chunk in list_column.chunks
        for row in np.split(*arrays.from_list_array(chunk))[1:-1]
    ]
    selected_rows = [rows[index] for index in indices]
    values = np.concatenate(
        [np.zeros(0, list_column.type.value_type.to_pandas_dtype()), *selected_rows]
    )
    return arrays.to_list_array(
        values, arrays.lengths_to_offsets(list(map(len, selected_rows)))
    )


def _fit_criterion(examples: pa.Table) -> pa.Table:
    """Fit each view on the true labels and the pseudo-labels assigned to it, then calibrate on held-out labels."""
    order = np.lexsort([examples[column].to_numpy() for column in ("doc_id", "draw")])
    student_views = examples["pupil"].fill_null("").to_numpy()[order]
    labels = examples["label"].to_numpy()
    labelled_indices = order[student_views == ""]
    is_holdout = np.arange(len(labelled_indices)) % _HOLDOUT == _HOLDOUT - 1
    holdout_indices = labelled_indices[is_holdout]
    classifiers = {}
    for view in VIEWS:
        train_indices = np.concatenate(
            [labelled_indices[~is_holdout], order[student_views == view]]
        )
        classifiers[view] = SparseLogisticModel.fit(
            _taken(examples[view], train_indices), labels[train_indices]
        )

    holdout_logits = [
        classifiers[view].logits(_taken(examples[view], holdout_indices))
        for view in VIEWS
    ]
    holdout_labels = labels[holdout_indices]
    *joint_slopes, joint_intercept = calibrate(
        np.column_stack(holdout_logits), holdout_labels
    )
    criterion = examples["criterion"][0].as_py()
    shared_params = (joint_intercept / len(VIEWS), prior_logit(holdout_labels))
    models = [
        ViewModel(
            criterion,
            view,
            *classifiers[view],
            *calibrate(raw_logits[:, None], holdout_labels),
            joint_slope,
            *shared_params,
        )
        for view, raw_logits, joint_slope in zip(VIEWS, holdout_logits, joint_slopes)
    ]
    return pa.Table.from_pylist([model._asdict() for model in models])


def _fit(examples: DataFrame) -> list[ViewModel]:
    """Fit the models for every criterion that has examples, using one task per criterion."""
    models = examples.groupBy("criterion").applyInArrow(_fit_criterion, _MODEL_SCHEMA)
    return [ViewModel(*row) for row in models.collect()]


def _predict_logits(
    views: DataFrame, models: Sequence[ViewModel], criteria: Sequence[str]
) -> DataFrame:
    """Return `doc_id` and, per criterion, the calibrated logits of each view and of `both` (0 if there is no model)."""
    field_names = [*VIEWS, "both"]

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = {
                criterion: np.zeros((len(field_names), batch.num_rows))
                for criterion in criteria
            }
            for model in models:
                classifier = SparseLogisticModel(
                    np.array(model.features, np.int32),
                    np.array(model.weights),
                    model.bias,
                )
                raw_logits = classifier.logits(batch[model.view])
                logits[model.criterion][field_names.index(model.view)] = (
                    model.slope * raw_logits + model.intercept
                )
                logits[model.criterion][-1] += (
                    model.joint_slope * raw_logits + model.joint_intercept
                )
            structs = {
                criterion: pa.StructArray.from_arrays(
                    list(logits[criterion]), field_names
                )
                for criterion in criteria
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **structs})

    fields_ddl = ", ".join(f"{field_name}: double" for field_name in field_names)
    return views.mapInArrow(
        predict_batches,
        ", ".join(
            [
                "doc_id bigint",
                *(f"`{criterion}` struct<{fields_ddl}>" for criterion in criteria),
            ]
        ),
    )


def _criteria(labels: DataFrame) -> list[str]:
    if criteria := [column for column in labels.columns if column != "doc_id"]:
        return criteria
    raise ValueError("labels need a column for at least one criterion")


def _build_training_examples(labels: DataFrame, views: DataFrame) -> DataFrame:
    """Join document views to `labels`, a broadcastable table of `doc_id`, `criterion`, `pupil` and `label`."""
    joined = views.join(F.broadcast(labels), "doc_id")
    deduplicated = joined.groupBy(*labels.columns).agg(
        F.min(F.struct(*VIEWS)).alias("views")
    )
    return materialize(
        deduplicated.select(*labels.columns, "views.*", F.hash("doc_id").alias("draw"))
    )


@dataclass(frozen=True)
class CoTraining:
    """Learns a set of criteria that a document must all meet, such as quality and civility.

    Labels are a table of `doc_id` and one column per criterion: 1 or true if the document meets it, 0 or false if not,
    and null if unknown. Conflicting labels resolve to the minimum, and labels for unknown documents are ignored. If a
    criterion has no labels, every document scores 0.5 on it.

    Training uses the `max_labels` labelled documents with the lowest hashes. Each of the `exchanges` co-training rounds
    adds at most `pseudo_labels` examples per view and class. These limits bound the size of the task that fits a
    criterion. A pseudo-label requires a probability of at least `confidence` from one view and must not be contradicted
    with that confidence by the other. `metadata` lists the columns used as page features.
    """

    metadata: tuple[str, ...] = ("source", "lang")
    max_labels: int = 16_000
    exchanges: int = 2
    pseudo_labels: int = 250
    confidence: float = 0.99
    threshold: float = 0.5

    def __post_init__(self) -> None:
        if (
            min(self.max_labels, self.pseudo_labels) < 1
            or not 0.5 < self.confidence < 1
        ):
            raise ValueError(
                "max_labels and pseudo_labels must be positive, and confidence between 0.5 and 1"
            )

    def classify(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return `doc_id`, `keep` and, for each criterion `x`, the probabilities `x_score`, `x_content` and `x_page`.

        A document is kept if every `x_score` is at least `threshold`. Every input row is scored, including labelled
        documents and duplicates. A document with null or empty text is scored on its page features alone.
        """
        views = materialize(build_document_views(docs, self.metadata))
        criteria = _criteria(labels)
        logits = _predict_logits(views, self.fit(views, labels), criteria)
        field_by_suffix = {"score": "both", **dict(zip(VIEWS, VIEWS))}
        probabilities = {
            f"{criterion}_{suffix}": 1
            / (1 + F.exp(-F.col(criterion)[field_by_suffix[suffix]]))
            for criterion in criteria
            for suffix in field_by_suffix
        }
        keep = (
            F.array_min(
                F.array(
                    *[probabilities[f"{criterion}_score"] for criterion in criteria]
                )
            )
            >= self.threshold
        )
        return logits.withColumns({"keep": keep, **probabilities}).select(
            "doc_id", "keep", *probabilities
        )

    def drop_rejected(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the rows of `docs` that meet every criterion, unchanged."""
        return filter_documents(docs, self.classify(docs, labels).where("keep"))

    def fit(self, views: DataFrame, labels: DataFrame) -> list[ViewModel]:
        """Co-train the models on the output of `build_document_views`."""
        criteria = _criteria(labels)
        min_label_exprs = [
            F.min(F.col(criterion).cast("boolean")).cast("int").alias(criterion)
            for criterion in criteria
        ]
        labels = (
            labels.groupBy("doc_id")
            .agg(*min_label_exprs)
            .join(views, "doc_id", "left_semi")
        )
        sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(self.max_labels)
        sample = sample.unpivot("doc_id", criteria, "criterion", "label").dropna()
        examples = _build_training_examples(
            sample.withColumn("pupil", F.lit(None).cast("string")), views
        )

        models = _fit(examples)
        labelled_ids = labels.select("doc_id")
        for _ in range(self.exchanges if models else 0):
            pseudo_labels = self._lessons(
                _predict_logits(views, models, criteria).join(
                    labelled_ids, "doc_id", "left_anti"
                ),
                models,
            )
            examples = examples.unionByName(
                _build_training_examples(pseudo_labels, views)
            )
            labelled_ids = labelled_ids.union(pseudo_labels.select("doc_id"))
            models = _fit(examples)
        return models

    def _lessons(self, logits: DataFrame, models: Sequence[ViewModel]) -> DataFrame:
        """Select the most informative pseudo-labels for each view.

        Returns `doc_id`, `criterion`, `pupil` (the student view) and `label`.
        """
        logits = materialize(logits)
        confidence_logit = math.log(self.confidence / (1 - self.confidence))
        pseudo_label_dfs = []
        for teacher, (label, sign) in product(models, [(0, -1), (1, 1)]):
            (student_view,) = set(VIEWS) - {teacher.view}
            teacher_margin, student_margin = (
                sign * F.col(teacher.criterion)[view]
                for view in (teacher.view, student_view)
            )
            is_candidate = (
                teacher_margin
                >= max(confidence_logit, sign * teacher.base_logit + _MIN_EVIDENCE)
            ) & (student_margin > -confidence_logit)
            selected = (
                logits.where(is_candidate)
                .orderBy(student_margin, "doc_id")
                .limit(self.pseudo_labels)
            )
            pseudo_label_dfs.append(
                selected.select(
                    "doc_id",
                    F.lit(teacher.criterion),
                    F.lit(student_view),
                    F.lit(label),
                )
            )
        return materialize(
            reduce(DataFrame.union, pseudo_label_dfs).toDF(
                "doc_id", "criterion", "pupil", "label"
            )
        )
