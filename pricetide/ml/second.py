"""The second forecaster: a regression on standardised features.

It is reported beside the trees but never decides an action. The model is a
least-squares linear regression on standardised inputs with a small ridge
penalty, solved exactly from the normal equations aggregated on executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.schemas import LABEL, MODEL_FEATURES

# Ridge penalty on the standardised inputs; small, it only keeps the normal
# equations well conditioned when features are constant or collinear.
PENALTY = 0.001


def _pipeline(penalty: float) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=MODEL_FEATURES, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LinearRegression(featuresCol="features", labelCol=LABEL, regParam=penalty, elasticNetParam=0.0,
                         maxIter=100, standardization=False, solver="normal"),
    ])


def fit_second_model(train: DataFrame, penalty: float = PENALTY) -> PipelineModel:
    """Least squares on standardised features of ``train``."""
    return _pipeline(penalty).fit(train)


def predict_second(model: PipelineModel, rows: DataFrame, out: str = "second_prediction") -> DataFrame:
    scored = model.transform(rows).drop("raw_features", "features")
    return scored if out == "prediction" else scored.withColumnRenamed("prediction", out)
