"""Jobs that train, save, reload and apply the forecasting models.

Models are trained per dataset and saved under the working folder keyed by a
fingerprint of the dataset's training rows and the model settings. A later job
on the same input reloads them instead of training again; a changed input gets
a new fingerprint, so stale models are never reused.
"""

from __future__ import annotations

import hashlib
import time
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce
from itertools import chain, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.ml import trees
from pricetide.ml.second import fit_second_model, predict_second
from pricetide.operators.encoding import fit_category_codes, load_category_codes
from pricetide.operators.features import explode_features
from pricetide.operators.metrics import regression_metrics
from pricetide.operators.ranking import row_number_within
from pricetide.operators.report import REPORT_COLUMNS, card_summaries, decide, first_per_action, rank_report
from pricetide.operators.splits import expanding_folds, holdout_roles
from pricetide.plans.card_jobs import _prepare_codes, dataset_status, feature_card_rows, reduced_cards
from pricetide.schemas import FEATURE_TABLE_COLUMNS, LABEL
from pricetide.session import checkpointed, rewrite_table, work_root
from pricetide.sources.files import CSV_TEXT, write_csv

DEFAULT_TREES = trees.TreeConfig()

# Models fitted or loaded at the same time; each fit is itself a set of Spark jobs.
DATASET_THREADS = 8


def _each_dataset(datasets, fn):
    """``fn`` for every dataset, several at once (Spark runs their jobs concurrently)."""
    with ThreadPoolExecutor(max_workers=DATASET_THREADS) as pool:
        return list(pool.map(fn, datasets))


class ModelRun:
    """The training data of one input folder and the models fitted on it."""

    def __init__(
        self, spark: SparkSession, tables_dir: str, cfg: trees.TreeConfig = DEFAULT_TREES, only: list[str] | None = None,
        platform: str = "pc",
    ):
        """``only`` names the datasets to take (all by default), ``platform`` whose prices are forecast."""
        self.platform = platform
        self.spark, self.tables_dir, self.cfg = spark, tables_dir, cfg
        self.root = work_root(spark, tables_dir)
        self.reduced = reduced_cards(spark, tables_dir)
        if only is not None:
            self.reduced = self.reduced.where(F.col("dataset").isin(only))
        self.codes = _prepare_codes(spark, tables_dir, self.reduced)
        # Materialised once: histories are costly to parse, and every model of the run sees the same rows.
        self.card_rows = checkpointed(feature_card_rows(self.reduced, platform, codes=self.codes))
        feats = explode_features(self.card_rows)
        self.training = checkpointed(feats.where(F.col(LABEL).isNotNull()))
        self.split = holdout_roles(self.training)
        summary = self.split.groupBy("dataset").agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("role") == "train").alias("train"),
            F.sum(F.pmod(F.xxhash64(*FEATURE_TABLE_COLUMNS, "role"), F.lit(2147483647))).alias("h"),
        ).collect()
        self.fingerprints = {r["dataset"]: f"{r['n']}:{r['h']}" for r in summary}
        # A dataset needs training rows to fit a model; one without is left out.
        self.datasets = sorted(r["dataset"] for r in summary if r["train"] > 0)
        self.fitted_trees = {}  # models that this run has fitted itself, as they were before they were saved

    def rows(self, dataset: str, role: str | None = None) -> DataFrame:
        out = self.split.where(F.col("dataset") == dataset)
        return out if role is None else out.where(F.col("role") == role)

    @cached_property
    def scoring_rows(self) -> DataFrame:
        """The unlabelled feature row of every priced card, materialised, as each dataset's models read it."""
        last = self.card_rows.where(F.size("kept") > 0).withColumn("kept", F.slice("kept", -1, 1))
        return checkpointed(explode_features(last))

    def _path(self, kind: str, dataset: str, settings: str) -> str:
        digest = hashlib.sha1(f"{self.fingerprints[dataset]}|{settings}".encode()).hexdigest()[:16]
        return f"{self.root}/models/{kind}/{self.platform}/{dataset}/{digest}"

    # ---- trees

    def tree_path(self, dataset: str) -> str:
        return self._path("tree", dataset, self.cfg.key())

    def ensure_trees(self) -> dict:
        metas = {d: trees.read_meta(self.spark, self.tree_path(d)) for d in self.datasets}
        missing = [d for d, meta in metas.items() if meta is None]
        if not missing:
            return metas
        start = time.perf_counter()
        train = self.split.where(F.col("role") == "train")
        grids = trees.tune(train.where(F.col("dataset").isin(missing)), self.cfg)
        tuning_seconds = time.perf_counter() - start
        counts = {r["dataset"]: r for r in self.split.groupBy("dataset").agg(
            F.count_if(F.col("role") == "train").alias("train"), F.count_if(F.col("role") == "test").alias("test")
        ).collect()}

        def fit(d):
            start = time.perf_counter()
            best = next(s for s in grids[d] if s.get("chosen"))
            model = trees.fit_candidate(self.rows(d, "train"), self.cfg, best["learning_rate"], best["max_depth"], best["trees"])
            meta = {
                "dataset": d,
                "train_rows": counts[d]["train"],
                "test_rows": counts[d]["test"],
                "grid": grids[d],
                "best_learning_rate": best["learning_rate"],
                "best_max_depth": best["max_depth"],
                "trees": best["trees"],
                "tuning_seconds": tuning_seconds,  # of all datasets tuned together
                "train_seconds": time.perf_counter() - start,
            }
            trees.save_model(self.spark, model, self.tree_path(d), meta)
            self.fitted_trees[d] = model
            return meta

        return metas | dict(zip(missing, _each_dataset(missing, fit)))

    def tree_scored(self, rows_of, out: str = "prediction") -> DataFrame:
        """Rows chosen by ``rows_of(dataset)`` scored by that dataset's reloaded tree model."""
        self.ensure_trees()
        parts = _each_dataset(self.datasets, lambda d: trees.predict(trees.load_model(self.tree_path(d)), rows_of(d), out))
        return self.together(parts, out)

    def together(self, parts: list[DataFrame], out: str) -> DataFrame:
        """The scored rows of all datasets; an empty table if none of them has a model."""
        return reduce(DataFrame.unionByName, parts or [self.split.limit(0).withColumn(out, F.lit(None).cast("double"))])

    # ---- second model

    def second_path(self, dataset: str) -> str:
        return self._path("second", dataset, "ridge-v1")

    def ensure_second(self) -> None:
        def fit(d):
            path = self.second_path(d)
            if trees.read_meta(self.spark, path) is None:
                train = self.rows(d, "train")
                model = fit_second_model(train)
                trees.save_model(self.spark, model, path, {"dataset": d})

        _each_dataset(self.datasets, fit)

    def second_scored(self, rows_of, out: str = "second_prediction") -> DataFrame:
        self.ensure_second()
        parts = _each_dataset(
            self.datasets, lambda d: predict_second(trees.load_model(self.second_path(d)), rows_of(d), out)
        )
        return self.together(parts, out)


# ---------------------------------------------------------------- jobs


def train_tree_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune, fit, save, reload and evaluate boosted trees per dataset."""
    run = ModelRun(spark, tables_dir)
    metas = run.ensure_trees()
    scored = run.tree_scored(lambda d: run.rows(d, "test"))
    metrics = regression_metrics(scored, ["dataset"], "prediction", LABEL).drop("rows")
    info = spark.createDataFrame(
        [(d, m["train_rows"], m["test_rows"], float(m["best_learning_rate"]), int(m["best_max_depth"]),
          float(m["tuning_seconds"] + m["train_seconds"])) for d, m in metas.items()],
        "dataset string, train_rows bigint, test_rows bigint, best_learning_rate double, best_max_depth int, "
        "train_seconds double",
    )
    info.write.mode("overwrite").parquet(f"{run.root}/models/tree_training_log")
    return info.join(metrics, "dataset").select(
        "dataset", "train_rows", "test_rows", "best_learning_rate", "best_max_depth",
        "rmse", "mse", "mae", "mape", "mape_actual",
    )


def tree_grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated mean R2 of every tree candidate per dataset, the best marked."""
    run = ModelRun(spark, tables_dir)
    metas = run.ensure_trees()
    rows = [
        (d, s["learning_rate"], s["max_depth"], s["mean_r2"], bool(s.get("chosen", False)))
        for d, m in metas.items()
        for s in m["grid"]
    ]
    return spark.createDataFrame(
        rows, "dataset string, learning_rate double, max_depth int, mean_r2 double, chosen boolean"
    )


def train_second_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, save, reload and evaluate the second regressor per dataset."""
    run = ModelRun(spark, tables_dir)
    scored = run.second_scored(lambda d: run.rows(d, "test"))
    err = F.col("second_prediction") - F.col(LABEL)
    metrics = scored.groupBy("dataset").agg(
        F.count(F.lit(1)).cast("bigint").alias("test_rows"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        (100 * F.avg(F.abs(err) / F.abs(F.col(LABEL)))).alias("mape_pct"),
    )
    train_rows = run.split.where(F.col("role") == "train").groupBy("dataset").agg(
        F.count(F.lit(1)).cast("bigint").alias("train_rows")
    )
    return train_rows.join(metrics, "dataset").select("dataset", "train_rows", "test_rows", "mse", "mae", "mape_pct")


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both saved forecasters of each dataset on the same held-out rows."""
    return held_out_metrics(ModelRun(spark, tables_dir))


def held_out_metrics(run: ModelRun) -> DataFrame:
    """Error metrics of both saved models per dataset."""
    tree = run.tree_scored(lambda d: run.rows(d, "test")).withColumn("model", F.lit("tree"))
    second = run.second_scored(lambda d: run.rows(d, "test"), "prediction").withColumn("model", F.lit("second"))
    both = tree.select("dataset", "model", "prediction", LABEL).unionByName(
        second.select("dataset", "model", "prediction", LABEL)
    )
    return regression_metrics(both, ["dataset", "model"], "prediction", LABEL)


def score_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each priced card's latest feature row scored by its dataset's tree model."""
    run = ModelRun(spark, tables_dir)
    rows = run.scoring_rows
    scored = run.tree_scored(lambda d: rows.where(F.col("dataset") == d), "tree_prediction")
    return scored.select("dataset", "player_id", "pos", "tree_prediction")


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved tree models and category encoders give the same results after reloading."""
    run = ModelRun(spark, tables_dir)
    metas = run.ensure_trees()
    fitted_codes = fit_category_codes(run.reduced)
    reloaded_codes = load_category_codes(spark, f"{run.root}/encoders/categories")

    def compare(d):
        fitted = run.fitted_trees.get(d)
        if fitted is None:  # saved by an earlier run
            chosen = metas[d]["best_learning_rate"], metas[d]["best_max_depth"], metas[d]["trees"]
            fitted = trees.fit_candidate(run.rows(d, "train"), run.cfg, *chosen)
        path = f"{run.root}/models/roundtrip/{d}"
        trees.save_model(spark, fitted, path, {"dataset": d})
        before = trees.predict(fitted, run.rows(d), "__before")
        both = trees.predict(trees.load_model(path), before, "__after")
        diff = both.agg(
            F.count(F.lit(1)).alias("rows"), F.max(F.abs(F.col("__before") - F.col("__after"))).alias("max_abs_diff")
        )
        fc = fitted_codes.where(F.col("dataset") == d).alias("f")
        rc = reloaded_codes.where(F.col("dataset") == d).alias("r")
        mismatches = fc.join(
            rc, (F.col("f.column_name") == F.col("r.column_name")) & (F.col("f.category") == F.col("r.category")), "full"
        ).where(~F.col("f.code").eqNullSafe(F.col("r.code"))).count()
        r = diff.first()
        return d, r["rows"], float(r["max_abs_diff"] or 0.0), mismatches == 0

    out = _each_dataset(run.datasets, compare)
    return spark.createDataFrame(out, "dataset string, rows bigint, max_abs_diff double, codes_equal boolean")


def network_score(spark: SparkSession, tables_dir: str, network_path: str | None = None) -> DataFrame:
    """Apply a saved network to every card's scoring row, one forecast per row.

    Without ``network_path`` each dataset's second model is exported as a
    linear network, saved, reloaded and applied, so the forecasts reproduce
    the second model's predictions through the batch-inference path.
    """
    from pricetide.ml.network import linear_network_from_pipeline, load_network, network_forecast, save_network
    from pricetide.schemas import MODEL_FEATURES

    run = ModelRun(spark, tables_dir)
    rows = run.scoring_rows
    parts = []
    for d in run.datasets:
        path = network_path
        if path is None:
            run.ensure_second()
            path = f"{run.root}/networks/{d}"
            save_network(spark, linear_network_from_pipeline(trees.load_model(run.second_path(d))), path)
        layers = load_network(spark, path)
        parts.append(rows.where(F.col("dataset") == d).withColumn("forecast", network_forecast(layers, MODEL_FEATURES)))
    return run.together(parts, "forecast").select("dataset", "player_id", "pos", "forecast")


def prediction_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out forecasts and actual moves ranked by forecast, per dataset."""
    run = ModelRun(spark, tables_dir)
    scored = run.tree_scored(lambda d: run.rows(d, "test")).select(
        "dataset", "player_id", "pos", "prediction", F.col(LABEL).alias("actual")
    )
    ranked = row_number_within(
        scored, ["dataset"], [F.col("prediction").asc(), F.col("player_id").asc(), F.col("pos").asc()], "rank"
    )
    return ranked.select("dataset", "player_id", "pos", "rank", "prediction", "actual")


def time_series_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chosen tree candidate on expanding time-series folds of each dataset."""
    run = ModelRun(spark, tables_dir)
    metas = run.ensure_trees()
    folds = checkpointed(expanding_folds(run.training, 2))

    def evaluate(part):
        d, f = part
        m = metas[d]
        fold_rows = folds.where((F.col("dataset") == d) & (F.col("fold") == f))
        train = fold_rows.where(F.col("role") == "train")
        test = fold_rows.where(F.col("role") == "test")
        if train.limit(1).count() == 0 or test.limit(1).count() == 0:
            return []
        model = trees.fit_candidate(train, run.cfg, m["best_learning_rate"], m["best_max_depth"], m["trees"])
        scored = trees.predict(model, test).withColumn("fold", F.lit(f))
        counts = train.agg(F.count(F.lit(1)).alias("train_rows")).withColumn("dataset", F.lit(d)).withColumn("fold", F.lit(f))
        return [regression_metrics(scored, ["dataset", "fold"], "prediction", LABEL).join(counts, ["dataset", "fold"])]

    parts = chain.from_iterable(_each_dataset(product(run.datasets, (0, 1)), evaluate))
    schema = "dataset string, fold int, rows long, rmse double, mse double, mae double, mape double, mape_actual double, train_rows long"
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], schema)).select(
        "dataset", F.col("fold").cast("int"), F.col("train_rows").cast("bigint"),
        F.col("rows").alias("test_rows"), "rmse", "mse", "mae", "mape", "mape_actual",
    )


TRADE_REPORT_COLUMNS = [
    "dataset", "player_id", "name", "data_version", "rating", "position", "current_price", "avg_price_change",
    "tree_prediction", "second_prediction", "tax", "min_change", "action", "rank",
]


def model_trade_report(run: ModelRun) -> DataFrame:
    rows = run.scoring_rows
    tree = run.tree_scored(lambda d: rows.where(F.col("dataset") == d), "tree_prediction").select(
        "dataset", "player_id", "tree_prediction"
    )
    second = run.second_scored(lambda d: rows.where(F.col("dataset") == d)).select(
        "dataset", "player_id", "second_prediction"
    )
    summary = card_summaries(run.card_rows).join(tree, ["dataset", "player_id"], "left").join(
        second, ["dataset", "player_id"], "left"
    )
    report = rank_report(decide(summary, "tree_prediction"), "tree_prediction")
    return report.select(*TRADE_REPORT_COLUMNS)


def trade_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked report driven by the saved tree model, the second forecast alongside.

    The report is written per dataset together with the first two rows of each
    action. Cards of a dataset without a model have no forecast and the action Nothing.
    """
    run = ModelRun(spark, tables_dir)
    report = model_trade_report(run)
    path = f"{run.root}/reports/trade_report"
    written = rewrite_table(report, path)
    first_per_action(written, 2).write.mode("overwrite").parquet(f"{run.root}/reports/trade_report_top")
    return written


EXPORT_HEADERS = {
    "player_id": "Player ID",
    "name": "Name",
    "data_version": "Data-version",
    "rating": "Rating",
    "position": "Position",
    "current_price": "Current Price",
    "avg_price_change": "Average Price Change",
    "tree_prediction": "Tree Prediction",
    "second_prediction": "Second Prediction",
    "action": "Action",
}


def write_report_csv(report: DataFrame, path: str, keep_others: bool = False) -> None:
    """Write each dataset's report as headed CSV, replacing what is at ``path``.

    With ``keep_others``, reports of datasets that ``report`` lacks stay there.

    Rows are range-partitioned by (dataset, rank) and sorted, so each dataset's part
    files, read in name order, list its rows in rank order.
    """
    ordered = report.repartitionByRange("dataset", "rank").sortWithinPartitions("dataset", "rank")
    write_csv(ordered.select("dataset", *EXPORT_HEADERS), path, {h: c for c, h in EXPORT_HEADERS.items()}, keep_others=keep_others)


def export_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each dataset's trade report as headed CSV in rank order and count its rows.

    Earlier exports of datasets that this run does not report stay as they are.
    """
    run = ModelRun(spark, tables_dir)
    path = f"{run.root}/exports/trade_report_csv"
    report = checkpointed(model_trade_report(run))
    write_report_csv(report, path, keep_others=True)
    exported = read_export(spark, path).join(F.broadcast(report.select("dataset").distinct()), "dataset", "left_semi")
    return exported.groupBy("dataset").agg(F.count(F.lit(1)).cast("bigint").alias("rows_written"))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    schema = (
        "`Player ID` bigint, Name string, `Data-version` string, Rating double, Position string, "
        "`Current Price` double, `Average Price Change` double, `Tree Prediction` double, "
        "`Second Prediction` double, Action string"
    )
    return spark.read.schema(schema + ", dataset string").options(**CSV_TEXT).csv(path)


def run_all_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every dataset: check it, prepare features, train both models and
    write the trade report; datasets failing the checks are skipped.

    Returns one row per dataset with its status and the rows it reported.
    """
    status = dataset_status(spark, tables_dir)
    passed = [r["dataset"] for r in status.where(F.col("status") == "ok").select("dataset").collect()]
    run = ModelRun(spark, tables_dir, only=passed)
    rewrite_table(explode_features(run.card_rows), f"{run.root}/features/run_all")
    report = rewrite_table(model_trade_report(run), f"{run.root}/reports/run_all")
    counts = report.groupBy("dataset").agg(F.count(F.lit(1)).cast("bigint").alias("report_rows"))
    return status.join(counts, "dataset", "left").select(
        "dataset", "status", "card_rows", "malformed_rows", "priced_cards",
        F.coalesce("report_rows", F.lit(0)).cast("bigint").alias("report_rows"),
    )
