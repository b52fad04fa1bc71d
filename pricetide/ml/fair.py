"""What a card should cost, judged by the other cards of its dataset.

The cards of a dataset are dealt to groups by a hash of their id, and each group is estimated by
boosted trees fitted on the other groups, so no card's price has a say in its own estimate. The trees
learn the logarithm of the price: prices span four powers of ten, and a premium is a ratio.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.ml.boosting import Boosting, boost, forecast
from pricetide.operators.ranking import row_number_within
from pricetide.schemas import CARD_KEY, MODEL_FEATURES
from pricetide.session import broadcast_if_small, checkpointed

GROUP_SALT = 5


@dataclass(frozen=True)
class FairPriceConfig:
    """Groups per dataset, trees of each model, and the most cards that a model is fitted on."""

    groups: int = 5
    trees: int = 100
    learning_rate: float = 0.1
    max_depth: int = 5
    min_cards_per_leaf: int = 5
    feature_share: float = 0.5
    fitted_cards: int = 50_000


def with_groups(cards: DataFrame, groups: int) -> DataFrame:
    """Add ``group``, so that every card has cards of its dataset in other groups, if there are any.

    Where the hash puts a whole (small) dataset into one group, the card with its smallest hash moves to the next.
    """
    place = F.xxhash64(F.lit(GROUP_SALT), "player_id")
    dealt = cards.withColumn("__place", F.struct(place, F.col("player_id"))).withColumn("group", F.pmod(place, F.lit(groups)))
    alone = dealt.groupBy("dataset").agg(F.min("group").alias("__low"), F.max("group").alias("__high"), F.min("__place").alias("__first"))
    moved = (F.col("__low") == F.col("__high")) & (F.col("__place") == F.col("__first"))
    group = F.when(moved, F.pmod(F.col("group") + 1, F.lit(groups))).otherwise(F.col("group"))
    return dealt.join(broadcast_if_small(alone), "dataset").select(*cards.columns, group.cast("int").alias("group"))


def fit_fair_models(cards: DataFrame, cfg: FairPriceConfig) -> dict[tuple[str, int], list]:
    """The trees that estimate each (dataset, group), fitted on cards of the other groups in one task each.

    Of more than ``fitted_cards`` such cards, about that many are taken, chosen by a hash of their id.
    """
    sizes = cards.groupBy("dataset").agg(F.count(F.lit(1)).alias("__size"))
    chance = F.pmod(F.xxhash64(F.lit(GROUP_SALT + 1), "player_id"), F.lit(1_000_000)) / 1e6
    share = cfg.fitted_cards / (1 - 1 / cfg.groups)
    sample = cards.join(broadcast_if_small(sizes), "dataset").filter(chance * F.col("__size") < share)
    others = sample.withColumn("estimated", F.explode(F.sequence(F.lit(0), F.lit(cfg.groups - 1)))).filter("estimated != group")
    how = Boosting(cfg.learning_rate, cfg.max_depth, cfg.min_cards_per_leaf, cfg.feature_share)

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("player_id")  # sums in a fixed order give the same trees on every run
        x = np.column_stack([table[c].to_numpy() for c in MODEL_FEATURES])
        target = np.log(table["current_price"].to_numpy())
        trees = [tree for tree, _ in islice(boost(x, np.ones(len(x)), target, how), cfg.trees)]
        return pa.table({"dataset": table["dataset"][:1], "estimated": table["estimated"][:1], "trees": [pickle.dumps(trees)]})

    fitted = others.select("dataset", "estimated", "player_id", "current_price", *MODEL_FEATURES)
    fitted = fitted.repartition(8 * cfg.groups, "dataset", "estimated").groupBy("dataset", "estimated")
    # A few models of bounded size for each dataset.
    models = fitted.applyInArrow(fit, "dataset string, estimated int, trees binary").collect()
    return {(m.dataset, m.estimated): pickle.loads(m.trees) for m in models}


def _estimate(models: dict[tuple[str, int], list], cfg: FairPriceConfig, keys: list[tuple[str, int]], x: np.ndarray) -> np.ndarray:
    """The price of each row of ``x`` by the model of its (dataset, group); NaN where there is none."""
    prices = np.full(len(x), np.nan)
    rows_of: dict[tuple, list[int]] = {}
    for row, key in enumerate(keys):
        rows_of.setdefault(key, []).append(row)
    for key, rows in rows_of.items():
        if key in models:
            prices[rows] = np.exp(forecast(models[key], cfg.learning_rate, x[rows]))
    return prices


def _grouped_features(cards: DataFrame, cfg: FairPriceConfig) -> DataFrame:
    return with_groups(cards.select(*CARD_KEY, "current_price", *[F.col(c).cast("double") for c in MODEL_FEATURES]), cfg.groups)


def _keys(batch: pa.RecordBatch) -> list[tuple[str, int]]:
    return list(zip(batch["dataset"].to_pylist(), batch["group"].to_pylist()))


def fair_prices(cards: DataFrame, cfg: FairPriceConfig = FairPriceConfig()) -> DataFrame:
    """Estimated price and premium of every card.

    ``cards`` has dataset, player_id, current_price (above 0) and the model features, one row per card. Returns
    dataset, player_id, current_price, fair_price and premium, the share by which the price exceeds the estimate. The only
    card of a dataset has neither.
    """
    grouped = _grouped_features(cards, cfg)
    models = cards.sparkSession.sparkContext.broadcast(fit_fair_models(grouped, cfg))

    def estimated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([batch[c].to_numpy() for c in MODEL_FEATURES])
            prices = _estimate(models.value, cfg, _keys(batch), x)
            yield pa.RecordBatch.from_arrays(
                [batch["dataset"], batch["player_id"], batch["current_price"], pa.array(prices, from_pandas=True)],
                names=["dataset", "player_id", "current_price", "fair_price"],
            )

    priced = grouped.mapInArrow(estimated, "dataset string, player_id long, current_price double, fair_price double")
    return priced.withColumn("premium", F.when(F.col("fair_price") > 0, F.col("current_price") / F.col("fair_price") - 1))


def with_donors(cards: DataFrame) -> DataFrame:
    """Add ``other_<feature>``: the features of another card of the dataset, each card giving its own to exactly one.

    Cards are numbered in two pseudo-random orders, and those with the same number are paired.
    """

    def numbered(rows: DataFrame, salt: int) -> DataFrame:
        return row_number_within(rows, ["dataset"], [F.xxhash64(F.lit(GROUP_SALT + salt), "player_id"), F.col("player_id")], "__place")

    donors = cards.select(*CARD_KEY, *[F.col(c).alias(f"other_{c}") for c in MODEL_FEATURES])
    return numbered(cards, 2).join(numbered(donors, 3).drop("player_id"), ["dataset", "__place"]).drop("__place")


def price_drivers(cards: DataFrame, cfg: FairPriceConfig = FairPriceConfig()) -> DataFrame:
    """How much worse the estimates of ``fair_prices`` get when one feature is shuffled among a dataset's cards.

    Returns one row per dataset and feature: dataset, feature, base_error and shuffled_error (mean absolute errors),
    importance (their difference) and rank. The models are not fitted again. The only card of a dataset has no
    estimate, so such datasets have no rows.
    """
    grouped = checkpointed(_grouped_features(cards, cfg))
    models = cards.sparkSession.sparkContext.broadcast(fit_fair_models(grouped, cfg))

    def errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, price = _keys(batch), batch["current_price"].to_numpy()
            x = np.column_stack([batch[c].to_numpy() for c in MODEL_FEATURES])
            base = np.abs(price - _estimate(models.value, cfg, keys, x))
            known = ~np.isnan(base)
            dataset = np.array([d for d, _ in keys], dtype=object)
            for i, feature in enumerate(MODEL_FEATURES):
                shuffled = x.copy()
                shuffled[:, i] = batch[f"other_{feature}"].to_numpy()
                added = np.abs(price - _estimate(models.value, cfg, keys, shuffled)) - base
                for d in set(dataset[known]):
                    of = known & (dataset == d)
                    yield pa.RecordBatch.from_pylist([{
                        "dataset": d, "feature": feature, "cards": int(of.sum()), "base": float(base[of].sum()), "added": float(added[of].sum()),
                    }])

    sums = with_donors(grouped).mapInArrow(errors, "dataset string, feature string, cards long, base double, added double")
    means = sums.groupBy("dataset", "feature").agg(
        (F.sum("base") / F.sum("cards")).alias("base_error"), (F.sum("added") / F.sum("cards")).alias("importance")
    )
    # Sums taken in another order may differ in their last digit, so one feature's base serves all.
    whole = Window.partitionBy("dataset")
    means = means.withColumn("base_error", F.max("base_error").over(whole))
    rank = F.row_number().over(whole.orderBy(F.col("importance").desc(), "feature"))
    return means.select(
        "dataset", "feature", "base_error", (F.col("base_error") + F.col("importance")).alias("shuffled_error"), "importance", rank.alias("rank")
    )
