import numpy as np
import pytest
from pyspark.sql import functions as F

from pricetide.ml.network import load_network, network_forecast, save_network


def test_network_matches_numpy(spark, tmp_path):
    rng = np.random.default_rng(0)
    layers = [
        {"weights": rng.normal(size=(3, 4)), "bias": rng.normal(size=4), "activation": "relu"},
        {"weights": rng.normal(size=(4, 1)), "bias": rng.normal(size=1), "activation": "linear"},
    ]
    path = str(tmp_path / "net")
    save_network(spark, layers, path)
    loaded = load_network(spark, path)
    x = rng.normal(size=(50, 3))
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double").repartition(3)
    got = df.select("a", "b", "c", network_forecast(loaded, ["a", "b", "c"], batch_size=7).alias("f")).toPandas()
    h = np.maximum(got[["a", "b", "c"]].to_numpy() @ layers[0]["weights"] + layers[0]["bias"], 0)
    expected = (h @ layers[1]["weights"] + layers[1]["bias"])[:, 0]
    assert got["f"].to_numpy() == pytest.approx(expected)


def test_linear_export_reproduces_second_model(spark):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    from pricetide.ml.network import linear_network_from_pipeline

    rows = [(float(i), float(i % 3), 2.0 * i - (i % 3) + 1.0) for i in range(30)]
    df = spark.createDataFrame(rows, "x double, y double, label double")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=["x", "y"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.001, solver="normal"),
    ]).fit(df)
    scored = model.transform(df).withColumn("f", network_forecast(linear_network_from_pipeline(model), ["x", "y"]))
    diff = scored.agg(F.max(F.abs(F.col("f") - F.col("prediction")))).first()[0]
    assert diff < 1e-6
