"""Test held-out accuracy, parity with a single-process reference, and a corpus that requires pseudo-label exchange."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chronopanel.llm.corpus import DOCUMENTS
from chronopanel.llm.logistic import SparseLogisticModel, calibrate, sigmoid
from chronopanel.llm.quality import CoTraining
from chronopanel.llm.quality_views import build_document_views
from chronopanel.llm.queries import quality_criteria
from chronopanel.session import create_small_dataframe
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    documents,
    ids,
    random_words,
    add_duplicate_and_null_id_rows,
)

LABELS_SCHEMA = "doc_id bigint, good int"


def test_predicts_held_out_labels(spark, small_dir):
    labels = quality_criteria(spark, small_dir)
    scores = CoTraining().classify(
        DOCUMENTS.read(spark, small_dir), labels.where("doc_id % 4 > 0")
    )
    held_out = scores.join(labels.where("doc_id % 4 = 0"), "doc_id").toPandas()
    assert np.mean((held_out.quality_score >= 0.5) == held_out.quality) >= 0.97
    assert (
        np.mean((held_out.civility_score >= 0.5) == held_out.civility)
        > held_out.civility.mean()
    )
    assert held_out.query("quality == 1 and civility == 1").keep.mean() >= 0.98


def test_content_view_learns_unlabelled_words_from_page_view_pseudo_labels(spark):
    def make_row(doc_id, source, marker):
        return doc_id, " ".join([*random_words(doc_id, 30), marker]), source

    # Labelled spam comes from one source and contains "spama". Its unlabelled spam contains "spamb", as does one page from another source.
    rows = [make_row(doc_id, "farm", "spama") for doc_id in range(400)]
    rows += [
        make_row(doc_id, "news", f"fine{doc_id % 10}") for doc_id in range(400, 1000)
    ]
    rows += [make_row(doc_id, "farm", "spamb") for doc_id in range(1000, 1200)] + [
        make_row(1200, "blog", "spamb")
    ]
    docs = create_small_dataframe(
        spark, rows, "doc_id bigint, text string, source string"
    )
    labels = create_small_dataframe(
        spark, [(doc_id, int(doc_id >= 400)) for doc_id in range(800)], LABELS_SCHEMA
    )
    baseline_df, co_trained_df = (
        CoTraining(("source",), exchanges=n).classify(docs, labels) for n in (0, 2)
    )
    assert baseline_df.where("doc_id = 1200").first().good_content > 0.5
    assert co_trained_df.where("doc_id = 1200").first().good_content < 0.05
    assert ids(co_trained_df.where("keep")) == list(range(400, 1000))
    assert_same_rows(
        CoTraining(("source",)).classify(docs.repartition(5), labels.repartition(2)),
        co_trained_df,
    )


def fit_dense_logistic(design, labels, ridge, prior_mean):
    """Fit a ridge logistic regression with damped Newton steps. The last column of the dense design matrix is the intercept."""
    weights = np.array(prior_mean, dtype=float)
    for _ in range(150):
        probs = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (probs * (1 - probs)) @ design + np.diag(ridge)
        step = np.linalg.solve(
            hessian, design.T @ (probs - labels) + ridge * (weights - prior_mean)
        )
        weights -= step / max(2, np.abs(step).max())
    return weights


def g_statistic(has_feature, labels):
    observed = np.array(
        [
            [np.sum((has_feature == row) & (labels == column)) for column in (0, 1)]
            for row in (0, 1)
        ]
    )
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / len(labels)
    return 2 * np.sum(
        observed[observed > 0] * np.log(observed[observed > 0] / expected[observed > 0])
    )


def reference_co_training(views, labels, config):
    """Return per-view and combined logits for each document, given each view's feature sets and the labels in sampling order."""
    held_out = dict(list(labels.items())[3::4])
    ones = np.ones(len(views[0]))
    training_sets = [
        {doc: label for doc, label in labels.items() if doc not in held_out}
        for _ in views
    ]
    labelled_ids = set(labels)

    def compute_raw_logits(feature_sets, examples):
        train_ids = list(examples)
        train_labels = np.array(list(examples.values()))
        columns = [
            np.array([feature in doc_features for doc_features in feature_sets])
            for feature in set().union(*feature_sets)
        ]
        design = np.column_stack(
            [
                *(
                    has_feature
                    for has_feature in columns
                    if g_statistic(has_feature[train_ids], train_labels) > 15
                ),
                ones,
            ]
        )
        zeros = np.zeros(design.shape[1] - 1)
        prior_logit = np.log((train_labels.sum() + 1) / ((1 - train_labels).sum() + 1))
        return design @ fit_dense_logistic(
            design[train_ids],
            train_labels,
            np.r_[zeros + 0.05, 1],
            np.r_[zeros, prior_logit],
        )

    def calibrate_logits(*logits):
        design = np.column_stack([*logits, ones])
        prior_mean = np.r_[np.full(len(logits), 1 / len(logits)), 0]
        return design @ fit_dense_logistic(
            design[list(held_out)],
            list(held_out.values()),
            np.ones(len(prior_mean)),
            prior_mean,
        )

    base_logit = np.log(
        (sum(held_out.values()) + 1) / (len(held_out) - sum(held_out.values()) + 1)
    )
    logit_threshold = np.log(config.confidence / (1 - config.confidence))
    for _ in range(config.exchanges):
        logits = [
            calibrate_logits(compute_raw_logits(*view))
            for view in zip(views, training_sets)
        ]
        unlabelled_ids = sorted(set(range(len(ones))) - labelled_ids)
        for student, label, sign in ((0, 0, -1), (0, 1, 1), (1, 0, -1), (1, 1, 1)):
            teacher_margin, student_margin = sign * logits[1 - student], (
                sign * logits[student]
            ).round(9)
            candidates = [
                doc
                for doc in unlabelled_ids
                if teacher_margin[doc] >= max(logit_threshold, sign * base_logit + 1)
                and student_margin[doc] > -logit_threshold
            ]
            training_sets[student] |= dict.fromkeys(
                sorted(candidates, key=student_margin.item)[: config.pseudo_labels],
                label,
            )
        labelled_ids = labelled_ids.union(*training_sets)
    assert all(
        len(examples) > len(labels) - len(held_out) for examples in training_sets
    )
    raw_logits = [compute_raw_logits(*view) for view in zip(views, training_sets)]
    return *map(calibrate_logits, raw_logits), calibrate_logits(*raw_logits)


def test_scores_match_single_process_reference(spark):
    rng = np.random.default_rng(1)
    true_labels = rng.integers(2, size=900)
    words = [
        [f"cue{n}" for n in range(4) if rng.random() < (0.15, 0.85 - 0.07 * n)[label]]
        for label in true_labels
    ]
    sources = [
        rng.choice(3, p=((0.7, 0.25, 0.05), (0.04, 0.2, 0.76))[label])
        for label in true_labels
    ]
    rows = [
        (doc, " ".join([*words[doc], *random_words(doc, 30, 40)]), f"s{sources[doc]}")
        for doc in range(900)
    ]
    docs = create_small_dataframe(
        spark, rows, "doc_id bigint, text string, source string"
    )
    labels = create_small_dataframe(
        spark, list(enumerate(true_labels[:500].tolist())), LABELS_SCHEMA
    )

    classifier = CoTraining(("source",), pseudo_labels=20, confidence=0.85)
    views = build_document_views(docs, ["source"]).orderBy("doc_id").toPandas()
    ordered_labels = dict(labels.orderBy(F.hash("doc_id")).collect())
    expected = reference_co_training(
        [list(map(set, views[view])) for view in ("content", "page")],
        ordered_labels,
        classifier,
    )
    scores = classifier.classify(docs, labels).orderBy("doc_id").toPandas()
    actual = scores[["good_content", "good_page", "good_score"]].T.to_numpy()
    assert actual == pytest.approx(sigmoid(np.array(expected)), abs=1e-3)


def test_fit_keeps_all_informative_features_and_converges():
    labels = np.arange(40) % 2
    rows = pa.chunked_array([[np.arange(30_000) + 30_000 * label for label in labels]])
    model = SparseLogisticModel.fit(rows, labels)
    residuals = sigmoid(model.logits(rows)) - labels
    gradient = (
        np.where(model.features < 30_000, residuals[::2].sum(), residuals[1::2].sum())
        + 0.05 * model.weights
    )
    assert len(model.features) == 60_000 and np.abs(gradient).max() < 1e-3


def test_calibration_corrects_overconfidence():
    rng = np.random.default_rng(0)
    true_logits = rng.normal(1, 2, 20_000)
    slope, intercept = calibrate(
        (5 * true_logits - 10)[:, None],
        rng.random(len(true_logits)) < sigmoid(true_logits),
    )
    assert (slope, intercept) == pytest.approx((0.2, 2), rel=0.06)


@pytest.mark.parametrize(
    ("labels", "kept"),
    [([], [0, 1, 1, 2]), ([(1, 1), (1, 0), (0, 0), (2, None), (9, 1), (None, 1)], [])],
)
def test_handles_edge_case_documents_and_labels(spark, labels, kept):
    docs = documents(spark, [None, "", "x " * 500_000]).withColumns(
        {"source": F.lit(None), "lang": F.lit("en")}
    )
    filtered_df = CoTraining(exchanges=1).drop_rejected(
        add_duplicate_and_null_id_rows(docs, 1),
        create_small_dataframe(spark, labels, LABELS_SCHEMA),
    )
    assert filtered_df.columns == docs.columns
    assert ids(filtered_df) == kept
