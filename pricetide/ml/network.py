"""Applying a saved feed-forward network to batches of feature rows.

A network is a list of dense layers ``(weights, bias, activation)``, saved as
one JSON document. Scoring uses ``predict_batch_udf``: each Python worker builds
the network once and receives feature rows in Arrow batches, so there is no
per-row call and the rows stay partitioned as Spark laid them out.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACTIVATIONS = {
    "linear": lambda x: x,
    "relu": lambda x: np.maximum(x, 0.0),
    "tanh": np.tanh,
    "sigmoid": lambda x: 1.0 / (1.0 + np.exp(-x)),
}


def save_network(spark: SparkSession, layers: list[dict], path: str) -> None:
    """``layers``: dicts with ``weights`` (inputs x outputs), ``bias`` and ``activation``."""
    doc = json.dumps([
        {"weights": np.asarray(l["weights"], dtype=float).tolist(),
         "bias": np.asarray(l["bias"], dtype=float).tolist(),
         "activation": l.get("activation", "linear")}
        for l in layers
    ])
    spark.createDataFrame([(doc,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def load_network(spark: SparkSession, path: str) -> list[dict]:
    return json.loads(spark.read.text(path).first()[0])


def network_forecast(layers: list[dict], features: list[str], batch_size: int = 4096) -> Column:
    """A column with the network's single output for the given feature columns."""
    n_inputs = len(features)

    def make_predict_fn():
        mats = [(np.asarray(l["weights"], dtype=float), np.asarray(l["bias"], dtype=float),
                 ACTIVATIONS[l["activation"]]) for l in layers]

        def predict(x: np.ndarray) -> np.ndarray:
            h = x.reshape(-1, n_inputs).astype(float)
            for w, b, act in mats:
                h = act(h @ w + b)
            return h[:, 0]

        return predict

    scorer = predict_batch_udf(make_predict_fn, return_type=T.DoubleType(), batch_size=batch_size,
                               input_tensor_shapes=[[n_inputs]])
    return scorer(F.array(*[F.col(c).cast("double") for c in features]))


def linear_network_from_pipeline(model) -> list[dict]:
    """Fold a fitted (assembler, standard scaler, linear regression) pipeline into
    one dense linear layer over the raw feature values."""
    scaler, linear = model.stages[1], model.stages[2]
    mean = np.asarray(scaler.mean.toArray(), dtype=float)
    std = np.asarray(scaler.std.toArray(), dtype=float)
    coef = np.asarray(linear.coefficients.toArray(), dtype=float)
    scale = np.divide(coef, std, out=np.zeros_like(coef), where=std > 0)
    weights = scale.reshape(-1, 1)
    bias = np.array([linear.intercept - float(np.sum(scale * mean))])
    return [{"weights": weights, "bias": bias, "activation": "linear"}]
