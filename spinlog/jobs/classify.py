"""Classification jobs over the raw click and phishing CSV line tables."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlog.operators.stages import ensure, stage, write_table
from spinlog.plans import examples as ex
from spinlog.plans import linear, models
from spinlog.sources.tables import read_table
from spinlog.workspace import table_path

SEED = 42
TRAIN_FRACTION = 0.7
CURVE_FRACTIONS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def click_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage: valid click examples; malformed lines go to a quarantine table beside it.

    Models read this table, so a filter on their output can never be pushed
    into the line parsing and meet an unparsed line.
    """
    path = table_path(spark, data_dir, "click_examples", ["click_lines"])
    def write() -> None:
        lines = read_table(spark, data_dir, "click_lines")
        write_table(ex.malformed_click_lines(lines),
                    table_path(spark, data_dir, "click_lines_quarantine", ["click_lines"]))
        write_table(ex.click_examples(lines), path, ["file"])

    ensure(spark, path, write)
    return spark.read.parquet(path).select("line_id", "file", "event_ref", "label", "features")


def phishing_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.phishing_examples(read_table(spark, data_dir, "phishing_lines"))


def seeded_split(spark, data_dir):
    return ex.seeded_split(phishing_examples(spark, data_dir), SEED, TRAIN_FRACTION)


def logistic_gd(spark, data_dir):
    examples = phishing_examples(spark, data_dir).cache()
    try:
        fit = linear.fit_logistic_gd(examples)
    finally:
        examples.unpersist()
    return linear.weights_frame(spark, fit.weights, fit.steps)


def _saved_fit(spark, data_dir, name: str, fit) -> list[float]:
    """The numbers that ``fit()`` returns, fitted once for each state of the phishing lines."""
    path = table_path(spark, data_dir, name, ["phishing_lines"])
    saved = stage(spark, path, lambda: spark.createDataFrame(
        [(i, float(v)) for i, v in enumerate(fit())], "place int, value double"))
    return [r["value"] for r in saved.orderBy("place").collect()]


def _holdout(spark, data_dir) -> DataFrame:
    """All rows with in_train, scored by gradient-descent logistic regression fitted
    on the seeded 70% split; the weights are saved and shared by all reports."""
    u = ex.seeded_unit(F.col("line_id"), SEED)
    examples = phishing_examples(spark, data_dir).withColumn("in_train", u < TRAIN_FRACTION)
    weights = _saved_fit(spark, data_dir, "holdout_weights",
                         lambda: linear.fit_logistic_gd(examples.filter("in_train")).weights)
    return linear.predict_linear(examples, weights)


def holdout_accuracy(spark, data_dir):
    scored = _holdout(spark, data_dir)
    train = F.col("in_train")
    return scored.agg(
        F.count_if(train).alias("train_rows"), F.count_if(~train).alias("test_rows"),
        F.try_divide(F.count_if(~train & (F.col("label") == F.col("prediction"))).cast("double"),
                     F.count_if(~train).cast("double")).alias("accuracy"))


def confusion_counts(spark, data_dir):
    scored = _holdout(spark, data_dir)
    return linear.confusion(scored.filter(~F.col("in_train")))


def classification_metrics(spark, data_dir):
    return linear.metrics(confusion_counts(spark, data_dir))


def phishing_learning_curve(spark, data_dir, fractions=CURVE_FRACTIONS):
    """Held-out accuracy at each training fraction; all fits share each pass over the data."""
    u = ex.seeded_unit(F.col("line_id"), SEED)
    examples = phishing_examples(spark, data_dir).withColumn("u", u).cache()
    try:
        fits = linear.fit_logistic_gd_many(examples, [F.col("u") < f for f in fractions])
        aggs = []
        for i, (f, fit) in enumerate(zip(fractions, fits)):
            test = F.col("u") >= f
            predicted_one = linear.dot(fit.weights) > 0
            aggs += [F.count_if(~test).alias(f"train{i}"), F.count_if(test).alias(f"test{i}"),
                     F.count_if(test & (predicted_one == (F.col("label") == 1.0)))
                     .alias(f"right{i}")]
        row = examples.agg(*aggs).first()
    finally:
        examples.unpersist()
    out = [(f, row[f"train{i}"], row[f"test{i}"],
            (row[f"right{i}"] / row[f"test{i}"]) if row[f"test{i}"] else None)
           for i, f in enumerate(fractions)]
    return spark.createDataFrame(
        out, "train_fraction double, train_rows bigint, test_rows bigint, accuracy double")


def _perceptron(spark, data_dir) -> tuple[list[float], float]:
    """Weights and bias of the saved perceptron."""
    def fit() -> list[float]:
        found = linear.fit_perceptron(phishing_examples(spark, data_dir))
        return [*found.weights, found.bias]

    *weights, bias = _saved_fit(spark, data_dir, "perceptron_weights", fit)
    return weights, bias


def perceptron_phishing(spark, data_dir):
    """Perceptron weights (bias and f00..), plus its training accuracy as a row."""
    weights, bias = _perceptron(spark, data_dir)
    examples = phishing_examples(spark, data_dir)
    acc = (linear.boundary_scores(examples, weights, bias)
           .agg(F.avg(F.col("correct").cast("double"))).first()[0])
    rows = [("bias", float(bias))]
    rows += [(f"f{j:02d}", float(w)) for j, w in enumerate(weights)]
    rows.append(("training_accuracy", float(acc)))
    return spark.createDataFrame(rows, "term string, weight double")


def boundary_scores(spark, data_dir):
    return linear.boundary_scores(phishing_examples(spark, data_dir), *_perceptron(spark, data_dir))


def _click_frames(spark, data_dir):
    raw = click_examples(spark, data_dir)
    train = models.as_ml_frame(raw.filter(F.col("file") == "train"))
    test = models.as_ml_frame(raw.filter(F.col("file") == "test"))
    return train, test


def logistic_lbfgs_click(spark, data_dir):
    train, test = _click_frames(spark, data_dir)
    return models.score(models.logistic_lbfgs().fit(train), test, with_probability=True)


def random_forest_click(spark, data_dir):
    train, test = _click_frames(spark, data_dir)
    return models.score(models.random_forest(seed=SEED).fit(train), test)


def boosted_trees_click(spark, data_dir):
    train, test = _click_frames(spark, data_dir)
    return models.score(models.boosted_trees(seed=SEED).fit(train), test)


def click_model_comparison(spark: SparkSession, data_dir: str, trials: int = 10) -> DataFrame:
    """Stage: ten timed trials of each click model with test metrics."""
    def build() -> DataFrame:
        train, test = _click_frames(spark, data_dir)
        rows = models.compare_models(train, test, trials=trials, base_seed=SEED)
        return spark.createDataFrame(rows, models.COMPARISON_SCHEMA)
    return stage(spark, table_path(spark, data_dir, f"click_model_comparison_{trials}", ["click_lines"]), build)


def click_model_ranking(spark, data_dir):
    return models.model_ranking(click_model_comparison(spark, data_dir))


def click_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage: every test row's probability of label 1 by each click model, fitted once on the training file."""
    def build() -> DataFrame:
        train, test = _click_frames(spark, data_dir)
        learners = {"logistic": models.logistic_lbfgs(), "forest": models.random_forest(seed=SEED),
                    "boosted": models.boosted_trees(seed=SEED)}
        scored = [models.score(learner.fit(train), test, with_probability=True).withColumn("model", F.lit(name))
                  for name, learner in learners.items()]
        return functools.reduce(DataFrame.unionByName, scored).select("model", "line_id", "label", "probability")
    return stage(spark, table_path(spark, data_dir, "click_scores", ["click_lines"]), build)


def click_cutoff_curve(spark, data_dir):
    return models.cutoff_curve(click_scores(spark, data_dir))


def click_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage: the forest's loss of test F1 for each shuffled feature."""
    def build() -> DataFrame:
        train, _ = _click_frames(spark, data_dir)
        test = click_examples(spark, data_dir).filter(F.col("file") == "test")
        return models.feature_importance(models.random_forest(seed=SEED).fit(train), test, seed=SEED)
    return stage(spark, table_path(spark, data_dir, "click_feature_importance", ["click_lines"]), build)
