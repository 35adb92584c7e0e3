import random
import re
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from synthledger.llm import jobs, quality
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import read_input_records, collect_dicts


def make_positive_unlabelled_data(prior, size=4000):
    """Return positive samples, unlabelled samples and the latter's true labels.

    The last feature is a constant intercept term.
    """
    rng = np.random.default_rng(0)
    labels = rng.random(size) < prior
    positive = rng.normal(size=(size, 3))
    unlabelled = rng.normal(size=(size, 3)) + np.outer(~labels, [4, -3, 0])
    return (
        np.column_stack([positive, np.ones(size)]),
        np.column_stack([unlabelled, np.ones(size)]),
        labels,
    )


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.85])
def test_recovers_prior_and_labels_without_negative_samples(prior):
    positive, unlabelled, labels = make_positive_unlabelled_data(prior)
    estimate = quality.estimate_class_prior(positive, unlabelled)
    assert estimate == pytest.approx(prior, abs=0.04)
    assert (
        (unlabelled @ quality.minimise_pu_risk(positive, unlabelled, estimate) > 0)
        == labels
    ).mean() > 0.97


def test_negative_risk_is_clamped_at_zero_when_prior_is_overestimated():
    positive, unlabelled, _ = make_positive_unlabelled_data(0.5)
    weights = quality.minimise_pu_risk(positive, unlabelled, 0.7)
    positive_mean, unlabelled_mean = (
        np.mean(1 / (1 + np.exp(-features @ weights)))
        for features in (positive, unlabelled)
    )
    assert unlabelled_mean - 0.7 * positive_mean > -0.03


def test_trailing_spam_lowers_score_of_long_text(spark):
    # Synthetic spam: a single repeated word.
    spam_texts = ["spam " * count for count in range(50, 110)]
    clean_texts = [generate_text(seed, 80 + seed) for seed in range(300)]
    model = quality.train_quality_model(
        documents(spark, clean_texts[::2]),
        documents(spark, clean_texts[1::2] + spam_texts),
    )
    texts = [generate_text(999, 300), generate_text(999, 300) + " spam" * 3000]
    scores = [
        row["score"]
        for row in collect_dicts(quality.score(documents(spark, texts), model))
    ]
    assert scores[0] > 0.5 > scores[1]


def test_decision_boundary_matches_grid_search():
    def pu_risk(weights):
        positive_mean, unlabelled_mean = (
            np.mean(1 / (1 + np.exp(-features @ weights))) for features in samples
        )
        return 0.5 * (1 - positive_mean) + max(0, unlabelled_mean - 0.5 * positive_mean)

    samples = [
        features[:, [0, 3]] for features in make_positive_unlabelled_data(0.5)[:2]
    ]
    best_weights = min(
        product(np.linspace(-3, 3, 25), np.linspace(-8, 8, 65)), key=pu_risk
    )
    slope, intercept = quality.minimise_pu_risk(*samples, 0.5)
    assert slope * best_weights[0] > 0 and intercept / slope == pytest.approx(
        best_weights[1] / best_weights[0], abs=0.25
    )


def test_prose_like_gibberish_scores_low(spark, data_dir):
    docs = jobs.read_table(spark, data_dir)
    positive_df = docs.join(
        jobs.read_table(spark, data_dir, "labels").filter("quality = 1"), "doc_id"
    )
    model = quality.train_quality_model(positive_df, docs)
    rng = random.Random(0)
    texts = [row.text for row in positive_df.take(100)]
    # Deliberately corrupt the texts by replacing each lowercase letter with a random consonant.
    gibberish = [
        re.sub("[a-z]", lambda _: rng.choice("bcdfghjklmnpqrstvwxz"), text)
        for text in texts
    ]
    scores = model.predict(pa.array([*texts, *gibberish], pa.binary())).to_numpy()
    assert np.mean(scores[:100] > 0.5) >= 0.9 and scores[100:].max() < 0.5


def test_handles_edge_case_rows(odd_docs, no_docs):
    rows = collect_dicts(
        quality.score(
            odd_docs,
            quality.train_quality_model(odd_docs.filter("doc_id > 5"), odd_docs),
        )
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= row["score"] <= 1 and row["draw"] == "draw" for row in rows)
    assert {row["score"] for row in rows if row["doc_id"] in (1, 2, 3)} == {0}
    untrained_model = quality.train_quality_model(no_docs, odd_docs)
    assert {
        row["score"] for row in collect_dicts(quality.score(odd_docs, untrained_model))
    } == {0, 0.5}
    assert not collect_dicts(quality.score(no_docs, untrained_model))


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_input_records(data_dir, "labels")
    }
    rows = collect_dicts(jobs.quality_scores(spark, data_dir))
    assert len(rows) == len(read_input_records(data_dir, "documents"))
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        assert row["predicted"] == (row["score"] >= 0.5)
    for label in (0, 1):
        class_rows = [
            row
            for row in rows
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        assert (
            sum(row["predicted"] == label for row in class_rows) / len(class_rows)
            >= 0.9
        )
