"""Classification of fixed-length series, the readings of each series being the input vector.

Two kinds of model are fitted and the validation rows decide between them by cross-entropy. A
multilayer perceptron finds patterns that may start anywhere; it is trained in short warm-started steps,
and the best step counts. A logistic regression with an L1 penalty drops readings that tell nothing about
the class, which a perceptron with few training rows would learn by heart; penalty and rounds are chosen too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.operators.metrics import classification_metrics
from pricetide.operators.series import SHUFFLE_SEED, shuffled, validation_roles


@dataclass
class SeriesConfig:
    n_features: int = 128
    hidden: int = 128
    n_classes: int = 2
    iterations_per_step: int = 5
    max_iterations: int = 100
    patience: int = 10  # iterations without improvement before stopping
    penalties: tuple = (0.1, 0.03, 0.01, 0.003)  # of the logistic regression
    rounds: tuple = (10, 100)  # most iterations of the logistic regression
    seed: int = 42
    shuffle_seed: int = SHUFFLE_SEED  # order in which the validation rows are taken
    validation_fraction: float = 0.2


def _vectors(df: DataFrame) -> DataFrame:
    return df.select(
        "series_id", F.col("label").cast("double").alias("label"), array_to_vector("readings").alias("features")
    )


def _log_loss(model, df: DataFrame) -> float:
    scored = model.transform(df).select(
        F.element_at(vector_to_array("probability"), (F.col("label") + 1).cast("int")).alias("p")
    )
    return scored.agg(F.avg(-F.log(F.greatest("p", F.lit(1e-15))))).first()[0]


def _perceptrons(rows: DataFrame, cfg: SeriesConfig) -> Iterator:
    """The perceptron after each step of training."""
    weights = None
    while True:
        est = MultilayerPerceptronClassifier(
            layers=[cfg.n_features, cfg.hidden, cfg.n_classes], maxIter=cfg.iterations_per_step, seed=cfg.seed, blockSize=128
        )
        if weights is not None:
            est.setInitialWeights(weights)
        model = est.fit(rows)
        weights = model.weights
        yield model


def fit_series_classifier(train: DataFrame, cfg: SeriesConfig = SeriesConfig()):
    """Fit on the fit rows; kind of model, penalty and length of training are those with the least validation cross-entropy.

    ``train`` has series_id, label (0 .. n_classes-1) and readings.
    Returns (model, iterations trained, best validation log loss).
    """
    roles = validation_roles(shuffled(train, cfg.shuffle_seed), cfg.validation_fraction)
    fit_rows = _vectors(roles.where(F.col("role") == "fit")).cache()
    val_rows = _vectors(roles.where(F.col("role") == "validation")).cache()
    best, best_loss, best_iter, done, since = None, float("inf"), 0, 0, 0
    for model in _perceptrons(fit_rows, cfg):
        done += cfg.iterations_per_step
        loss = _log_loss(model, val_rows)
        if loss < best_loss:
            best, best_loss, best_iter, since = model, loss, done, 0
        else:
            since += cfg.iterations_per_step
        if done >= cfg.max_iterations or since >= cfg.patience:
            break
    for penalty, rounds in product(cfg.penalties, cfg.rounds):
        model = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=rounds).fit(fit_rows)
        loss = _log_loss(model, val_rows)
        if loss < best_loss:
            best, best_loss, best_iter = model, loss, rounds
    fit_rows.unpersist()
    val_rows.unpersist()
    return best, best_iter, best_loss


def evaluate_series_classifier(model, test: DataFrame) -> DataFrame:
    scored = model.transform(_vectors(test)).select(
        "label",
        "prediction",
        F.element_at(vector_to_array("probability"), (F.col("label") + 1).cast("int")).alias("p_true"),
    )
    return classification_metrics(scored, "label", "p_true", "prediction")


def classify_series(train: DataFrame, test: DataFrame, cfg: SeriesConfig = SeriesConfig(), save_path: str | None = None) -> DataFrame:
    """Fit, optionally save and reload, and test: one row of test_rows, accuracy and log_loss."""
    model, _, _ = fit_series_classifier(train, cfg)
    if save_path:
        model.write().overwrite().save(save_path)
        model = type(model).load(save_path)
    return evaluate_series_classifier(model, test)
