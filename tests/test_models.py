"""Learners beat the majority class (minus 0.01) and agree with their own outputs."""

import pytest
from pyspark.sql import functions as F

from spinlog.jobs import classify


def _majority(df):
    share = df.agg(F.avg("label")).first()[0]
    return max(share, 1 - share)


def _accuracy(df):
    return df.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]


@pytest.mark.parametrize("name", ["logistic_lbfgs_click", "random_forest_click", "boosted_trees_click"])
def test_click_models_beat_majority(spark, sf001, name):
    test = classify.click_examples(spark, sf001).filter("file = 'test'")
    scored = getattr(classify, name)(spark, sf001)
    assert scored.count() == test.count()
    assert _accuracy(scored) >= _majority(test) - 0.01


def test_logistic_probability_agrees_with_prediction(spark, sf001):
    scored = classify.logistic_lbfgs_click(spark, sf001)
    assert scored.filter((F.col("probability") > 0.5) != (F.col("prediction") == 1.0)).count() == 0


def test_forest_is_repeatable(spark, sf001):
    a = classify.random_forest_click(spark, sf001).collect()
    b = classify.random_forest_click(spark, sf001).collect()
    assert sorted(a) == sorted(b)


def test_perceptron_accuracy_and_boundary_agree(spark, sf001):
    terms = {r.term: r.weight for r in classify.perceptron_phishing(spark, sf001).collect()}
    assert len(terms) == 32
    scores = classify.boundary_scores(spark, sf001)
    share = scores.agg(F.avg(F.col("correct").cast("double"))).first()[0]
    assert abs(share - terms["training_accuracy"]) < 1e-12
    assert terms["training_accuracy"] >= _majority(classify.phishing_examples(spark, sf001)) - 0.01


def test_holdout_confusion_laws(spark, sf001):
    h = classify.holdout_accuracy(spark, sf001).first()
    c = classify.confusion_counts(spark, sf001).first()
    assert c.tp + c.fp + c.fn + c.tn == h.test_rows
    assert abs((c.tp + c.tn) / h.test_rows - h.accuracy) < 1e-12
    m = classify.classification_metrics(spark, sf001).first()
    assert abs(m.accuracy - h.accuracy) < 1e-12


def test_learning_curve_rows(spark, sf001):
    rows = classify.phishing_learning_curve(spark, sf001).orderBy("train_fraction").collect()
    total = classify.phishing_examples(spark, sf001).count()
    assert [round(r.train_fraction, 1) for r in rows] == [0.1 * i for i in range(1, 10)] or \
        [r.train_fraction for r in rows] == [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
    assert all(r.train_rows + r.test_rows == total for r in rows)
    assert all(0.5 < r.accuracy <= 1.0 for r in rows)
