"""Gradient-boosted regression trees that forecast a card's next price move.

Per dataset, the candidates of a small grid (learning rate x depth) are scored by mean R2 over
k folds of the training rows. The best is refitted on all of them, saved, reloaded and evaluated
on the held-out rows. Folds follow a seeded hash of the row key, so they don't depend on partitioning.

A model may have thousands of trees. While a fold is scored, trees are added as long as a
doubling of their number improves the forecasts of a tenth of its training rows, kept aside. The
refitted model has as many trees as did best there in the median fold.

With squared loss, rows with equal features act like one row with their mean label and their number
as its weight. All prices of a card share their features, so this shrinks the data before any fit.
The search runs on executors, one task for each fold and learning rate, on at most
``TreeConfig.tuning_rows`` such rows of a dataset; the final fit uses all of them, with MLlib.
"""

from __future__ import annotations

import json
import math
import uuid
from dataclasses import asdict, dataclass, field
from itertools import product
from statistics import median

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.hashing import seeded_hash
from pricetide.ml.boosting import Boosting, boost, thresholds
from pricetide.schemas import LABEL, MODEL_FEATURES
from pricetide.session import checkpointed

FOLD_SEED = 11
BATCH_STEP = 0.2  # how far trees that are grown at once may move the forecasts towards their targets
FIRST_TREES = 100  # grown before the number of trees starts to double


@dataclass
class TreeConfig:
    """Search space and tree settings.

    ``trees`` is the most that a model may have, ``tuning_rows`` the most rows with different
    features that the search looks at in each dataset.
    """

    learning_rates: list = field(default_factory=lambda: [0.1, 0.01, 0.02])
    max_depths: list = field(default_factory=lambda: [5, 8, 16, 30])
    folds: int = 5
    trees: int = 3000
    feature_fraction: str = "0.3"
    min_rows_per_leaf: int = 412
    seed: int = 42
    tuning_rows: int = 50_000

    def key(self) -> str:
        # The rules that are not settings: how folds are dealt and how many trees are kept.
        return json.dumps({**asdict(self), "rules": "hashed folds, median of doublings, batches"}, sort_keys=True)


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features", handleInvalid="keep")


def collapsed(rows: DataFrame, *keys: str) -> DataFrame:
    """One row for all rows that agree in ``keys`` and features: ``rows`` of them, the sum of labels and of squares."""
    return rows.groupBy(*keys, *MODEL_FEATURES).agg(
        F.count(F.lit(1)).cast("double").alias("rows"), F.sum(LABEL).alias("total"), F.sum(F.col(LABEL) ** 2).alias("squares")
    )


def tuning_sample(train: DataFrame, cfg: TreeConfig) -> DataFrame:
    """Collapsed rows of every dataset with their ``fold``; a tenth of each fold ``validates``.

    A dataset with more than ``tuning_rows`` different features gives about that many, chosen by a hash of the features.
    """
    hashed = seeded_hash(FOLD_SEED, F.col("player_id"), F.col("pos"))
    place = F.xxhash64(*MODEL_FEATURES)
    sizes = train.groupBy("dataset").agg(F.approx_count_distinct(place, 0.01).alias("__size"))
    kept = F.pmod(place, F.lit(1_000_000)) * F.col("__size") < F.lit(1e6 * cfg.tuning_rows)
    rows = train.withColumn("fold", F.pmod(hashed, F.lit(cfg.folds)).cast("int")).withColumn(
        "validates", F.floor(hashed / cfg.folds) % 10 == 1
    )
    return collapsed(rows.join(F.broadcast(sizes), "dataset").filter(kept), "dataset", "fold", "validates")


def tuning_tasks(sample: DataFrame, cfg: TreeConfig) -> DataFrame:
    """``sample`` once for each fold to hold out and learning rate; every ``task`` of a dataset has a partition of its own.

    The largest datasets come first, so that their long tasks are not the last to start.
    """
    cells = [
        F.struct(F.lit(k).alias("__cell"), F.lit(fold).alias("held_out"), F.lit(float(rate)).alias("learning_rate"))
        for k, (fold, rate) in enumerate(product(range(cfg.folds), cfg.learning_rates))
    ]
    sizes = sample.groupBy("dataset").count().orderBy(F.desc("count"), "dataset").collect()  # a row per dataset
    place = F.array_position(F.lit([r.dataset for r in sizes]).cast("array<string>"), F.col("dataset")) - 1
    tasks = sample.select("*", F.inline(F.array(*cells)))
    tasks = tasks.withColumn("task", (place * len(cells) + F.col("__cell")).cast("int")).drop("__cell")
    return tasks.repartitionById(max(1, len(sizes) * len(cells)), F.col("task"))


def search(train: DataFrame, cfg: TreeConfig) -> DataFrame:
    """Per dataset, fold and candidate: the R2 on the fold and the best number of trees.

    R2 is missing on a fold without rows, with one label only or holding all rows.
    """
    share = float(cfg.feature_fraction)

    def score(table: pa.Table) -> pa.Table:
        column = {name: table[name].to_numpy() for name in table.column_names if name != "dataset"}
        held_out = column["fold"] == column["held_out"][0]
        aside = ~held_out & column["validates"]
        learned = ~held_out & ~aside
        if not learned.any():  # nothing but rows kept aside: they are fitted instead
            learned = ~held_out
        # Trees see features only, so rows of all parts that agree in them become one, with a sum for each part.
        every = np.column_stack([column[c] for c in MODEL_FEATURES])
        x, place = np.unique(every, axis=0, return_inverse=True)

        def sums(part: np.ndarray) -> list[np.ndarray]:
            return [np.bincount(place[part], column[c][part], len(x)) for c in ("rows", "total", "squares")]

        def error(part: list[np.ndarray], forecast: np.ndarray) -> float:
            rows, total, squares = part
            return float((squares - 2 * forecast * total + rows * forecast**2).sum())

        weight, total, _ = sums(learned)
        target = np.divide(total, weight, out=np.zeros(len(x)), where=weight > 0)
        validation, test = sums(aside), sums(held_out)
        n = test[0].sum()
        spread = error(test, np.full(len(x), test[1].sum() / n)) if n else 0.0
        edges = thresholds(every)
        splits = weight.sum() >= 2 * cfg.min_rows_per_leaf and aside.any()
        most = cfg.trees if splits else 1  # without a split every tree is the same constant
        out, reached = [], math.inf
        for depth in sorted(cfg.max_depths, reverse=True):
            # Trees that kept to a limit on their own are the same under it.
            if reached > depth and weight.any():
                how = Boosting(column["learning_rate"][0], depth, cfg.min_rows_per_leaf, share, cfg.seed)
                errors, held, reached = [], [], 0
                for tree, forecast in boost(x, weight, target, how, edges):
                    errors.append(error(validation, forecast))
                    held.append(error(test, forecast))
                    reached = max(reached, tree.depth)
                    best = errors.index(min(errors)) + 1
                    if len(errors) == most or _doubled(len(errors)) and best <= len(errors) // 2:
                        break
            r2 = 1 - held[best - 1] / spread if weight.any() and spread > 1e-9 * test[2].sum() else None
            out.append({"max_depth": depth, "r2": r2, "trees": best if weight.any() else 1})
        keys = {"dataset": table["dataset"][0].as_py(), "learning_rate": float(column["learning_rate"][0])}
        return pa.Table.from_pylist([keys | row for row in out], pa.schema([
            ("dataset", pa.string()), ("learning_rate", pa.float64()), ("max_depth", pa.int32()), ("r2", pa.float64()), ("trees", pa.int32()),
        ]))

    return tuning_tasks(checkpointed(tuning_sample(train, cfg)), cfg).groupBy("task").applyInArrow(
        score, "dataset string, learning_rate double, max_depth int, r2 double, trees int"
    )


def _doubled(trees: int) -> bool:
    return trees > FIRST_TREES and trees % FIRST_TREES == 0 and (trees // FIRST_TREES).bit_count() == 1


def tune(train: DataFrame, cfg: TreeConfig) -> dict[str, list[dict]]:
    """Every candidate's mean R2 and number of trees per dataset of ``train``, the best one ``chosen``.

    Folds without an R2 stay out of the mean. Where none is left, no candidate has a score and the first is taken.
    """
    found: dict[tuple, list] = {}
    for row in search(train, cfg).collect():  # folds x candidates per dataset
        found.setdefault((row.dataset, row.learning_rate, row.max_depth), []).append(row)
    scores = {}
    for dataset in sorted({key[0] for key in found}):
        grid = []
        for rate, depth in product(cfg.learning_rates, cfg.max_depths):
            rows = found[dataset, float(rate), depth]
            values = [r.r2 for r in rows if r.r2 is not None]
            grid.append({
                "learning_rate": float(rate), "max_depth": int(depth), "trees": int(median(r.trees for r in rows)),
                "mean_r2": math.fsum(values) / len(values) if values else None,
            })
        best = max(grid, key=lambda s: -math.inf if s["mean_r2"] is None else s["mean_r2"])
        best["chosen"] = True
        scores[dataset] = grid
    return scores


def fit_candidate(train: DataFrame, cfg: TreeConfig, learning_rate: float, max_depth: int, trees: int) -> PipelineModel:
    """One candidate with ``trees`` trees, fitted on all rows of ``train``.

    Trees with a small learning rate hardly change what is left for the next one. So as many as move the
    forecasts by ``BATCH_STEP`` at most are grown at once, level by level in the same Spark jobs, and
    together they count as much as they would one after another.
    """
    rows = checkpointed(
        assembler().transform(collapsed(train)).select("features", "rows", (F.col("total") / F.col("rows")).alias("rest"))
    )
    share = cfg.min_rows_per_leaf / rows.agg(F.sum("rows")).first()[0]
    grown, weights = [], []
    while len(grown) < trees:
        batch = min(max(1, int(BATCH_STEP / learning_rate)), trees - len(grown))
        forest = RandomForestRegressor(
            labelCol="rest", featuresCol="features", weightCol="rows", numTrees=batch, bootstrap=False,
            featureSubsetStrategy=cfg.feature_fraction, minWeightFractionPerNode=min(share, 0.499), seed=cfg.seed + len(grown),
            maxDepth=max_depth if share <= 0.5 else 0,
        ).fit(rows)
        step = 1 - (1 - learning_rate) ** batch if grown else 1.0
        grown += forest._java_obj.trees()
        weights += [step / batch] * batch
        if len(grown) < trees:
            left = F.col("rest") - step * F.col("prediction")
            rows = checkpointed(forest.transform(rows).select("features", "rows", left.alias("rest")))
    return PipelineModel(stages=[assembler(), _boosted(grown, weights)])


def _boosted(trees: list, weights: list[float]) -> GBTRegressionModel:
    """The boosted model made of the JVM's ``trees``."""
    spark = SparkSession.active()
    regression = spark._jvm.org.apache.spark.ml.regression
    tree_array = spark.sparkContext._gateway.new_array(regression.DecisionTreeRegressionModel, len(trees))
    weight_array = spark.sparkContext._gateway.new_array(spark._jvm.double, len(trees))
    for k, (tree, weight) in enumerate(zip(trees, weights)):
        tree_array[k], weight_array[k] = tree, weight
    model = GBTRegressionModel(regression.GBTRegressionModel(f"boosted_{uuid.uuid4().hex[:12]}", tree_array, weight_array))
    return model.setFeaturesCol("features")


def predict(model: PipelineModel, rows: DataFrame, out: str = "prediction") -> DataFrame:
    scored = model.transform(rows)
    return scored.withColumnRenamed("prediction", "__p").drop("features").withColumn(out, F.col("__p")).drop("__p")


def save_model(spark, model, path: str, meta: dict) -> None:
    """Save ``model`` under ``path/model`` and its description under ``path/meta``.

    The description is written last, so its presence marks a complete save.
    """
    model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{path}/meta"
    )


def read_meta(spark, path: str) -> dict | None:
    try:
        row = spark.read.text(f"{path}/meta").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return json.loads(row[0]) if row else None


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(f"{path}/model")
