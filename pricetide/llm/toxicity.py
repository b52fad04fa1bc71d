"""Toxicity categories predicted by a classifier chain.

The chain holds one linear model per category, in a fixed order. Each model sees
the words of a text and the probabilities that the earlier models gave. For
training, those earlier probabilities are predicted out of fold, so that a model
learns from the errors it will meet and not from fitted answers. The same predictions
set the threshold of the verdict.

Words count by presence, as whole words and as openings of 4 to 6 letters, which
catch the endings of inflected languages. The features are the openings and words
most typical of toxic texts in the training sample.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.linear import fit_logistic, sigmoid

# Categories named by words; a toxic training text belongs to each whose words it holds. The last link
# of the chain is the label itself.
CATEGORIES = {
    "insult": frozenset("idiot moron stupid clown fool dumb imbecile".split()),
    "contempt": frozenset("loser pathetic worthless trash scum disgusting garbage vermin".split()),
}
CHAIN = (*CATEGORIES, "toxic")

TRAINING_ROWS = 8_000  # labelled texts to learn from, at most
FEATURES = 600
LEAST_GAIN = 4.5  # features less typical of toxic texts than this are often so by chance
FOLDS = 5
DECAY = 1e-5
WORD = re.compile(r"[^\W\d_]+")
OPENINGS = (4, 5, 6)


def features_of(text: str | None) -> set[str]:
    """Words of a text in lower case, and their openings marked by ``*``."""
    found = set(WORD.findall((text or "").lower()))
    return found | {f"{w[:k]}*" for w in found for k in OPENINGS if len(w) > k}


@dataclass(frozen=True)
class Chain:
    """A fitted chain: the place of each feature, each link's weights, intercept last, and the
    probability of the last link from which on a text counts as toxic."""

    places: dict[str, int]
    weights: tuple[np.ndarray, ...]
    threshold: float

    def predict(self, present: list[list[int]]) -> np.ndarray:
        """One row of probabilities per text, one column per link, given the places of its features."""
        n, width = len(present), len(self.places)
        lengths = np.fromiter(map(len, present), np.int64, n)
        rows = np.repeat(np.arange(n), lengths)
        places = np.fromiter((p for one in present for p in one), np.int64, int(lengths.sum()))
        out = np.zeros((n, len(self.weights)))
        for k, w in enumerate(self.weights):
            sums = np.bincount(rows, w[places], n) if len(places) else np.zeros(n)
            out[:, k] = sigmoid(sums + out[:, :k] @ w[width:-1] + w[-1])
        return out

    def places_in(self, text: str | None) -> list[int]:
        """The places of a text's features."""
        places = self.places
        words = set(WORD.findall((text or "").lower()))
        found = {places[w] for w in words if w in places}
        for k in OPENINGS:
            openings = {f"{w[:k]}*" for w in words if len(w) > k}
            found.update(places[w] for w in openings & places.keys())
        return sorted(found)


def best_threshold(scores: np.ndarray, truth: np.ndarray) -> float:
    """The cut with the best F1, half-way between the two scores that it parts.

    Without toxic rows nothing can be called toxic, so no score reaches the cut.
    """
    if not truth.any():
        return math.inf
    order = np.argsort(-scores, kind="stable")
    ranked, hits = scores[order], np.cumsum(truth[order])
    f1 = 2 * hits / (np.arange(1, len(ranked) + 1) + truth.sum())
    f1[:-1][ranked[:-1] == ranked[1:]] = 0  # equal scores stay on one side
    k = int(f1.argmax())
    return float((ranked[k] + ranked[k + 1]) / 2 if k + 1 < len(ranked) else ranked[k])


def fit(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, seed: int = 5) -> Chain:
    """Fit the chain on a seeded sample of at most ``rows`` labelled texts.

    ``documents`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; null rows are
    left out). Without labelled texts every probability is a half.
    """
    usable = labels.filter("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    total = max(usable.count(), 1)
    order = F.xxhash64(F.lit(seed), "doc_id")
    # Twice the share keeps the sorted remainder small whatever the number of labels.
    near = usable.filter(F.pmod(order, F.lit(1 << 20)) < F.lit(int(min(1.0, 2.0 * rows / total) * (1 << 20)) + 1))
    chosen = near.orderBy(order, "doc_id").limit(rows)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    @F.pandas_udf("array<string>")
    def features(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield part.map(lambda t: sorted(features_of(t)), na_action=None)

    held = sample.select("doc_id", "toxic", features("text").alias("features")).persist()
    counts = held.groupBy("toxic").count().collect()
    number = {r["toxic"]: r["count"] for r in counts}
    toxic, clean = number.get(1, 0), number.get(0, 0)
    seen = held.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")
    )
    odds = F.log((F.col("bad") + 0.5) / (toxic + 1.0)) - F.log((F.col("good") + 0.5) / (clean + 1.0))
    typical = seen.filter(F.col("bad") >= 2).withColumn("gain", odds * F.sqrt("bad")).filter(F.col("gain") > LEAST_GAIN)
    places = {r["feature"]: k for k, r in enumerate(typical.orderBy(F.desc("gain"), "feature").limit(FEATURES).collect())}
    named = sorted(set().union(*CATEGORIES.values()))
    kept = F.array_intersect("features", F.array(*[F.lit(f) for f in [*places, *named]]))
    data = held.select("doc_id", "toxic", kept.alias("features")).orderBy("doc_id").toPandas()
    held.unpersist()

    x = np.zeros((len(data), len(places)), np.float32)
    y = np.zeros((len(data), len(CHAIN)))
    y[:, -1] = data["toxic"]
    for row, (found, label) in enumerate(zip(data["features"], data["toxic"])):
        x[row, [places[f] for f in found if f in places]] = 1.0
        y[row, :-1] = [label and not names.isdisjoint(found) for names in CATEGORIES.values()]
    fold = np.arange(len(data)) % FOLDS
    links = []
    for k in range(len(CHAIN)):
        links.append(fit_logistic(x, y[:, k], DECAY))
        unseen = np.zeros((len(data), 1), np.float32)
        for f in range(FOLDS):
            part = fit_logistic(x[fold != f], y[fold != f, k], DECAY)
            unseen[fold == f, 0] = sigmoid(x[fold == f] @ part[:-1] + part[-1])
        x = np.hstack([x, unseen])
    return Chain(places, tuple(links), best_threshold(x[:, -1], y[:, -1]))


def score(texts: DataFrame, chain: Chain, *carried: str) -> DataFrame:
    """Add a struct ``toxicity`` with the probability of every category to the carried columns.

    ``texts`` has a column text. Null and empty texts score as texts without any feature.
    """
    shared = texts.sparkSession.sparkContext.broadcast(chain)  # FEATURES words and their weights

    @F.pandas_udf(", ".join(f"{c} double" for c in CHAIN))
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for part in parts:
            yield pd.DataFrame(model.predict([model.places_in(t) for t in part]), columns=list(CHAIN))

    return texts.select(*carried, predict("text").alias("toxicity"))


def classify(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on the labelled documents and score all: doc_id, one probability per category, and
    is_toxic (the last link reaches the chain's threshold). Repeated rows are scored alike."""
    chain = fit(documents, labels)
    scored = score(documents, chain, "doc_id")
    return scored.select("doc_id", "toxicity.*").withColumn("is_toxic", F.col("toxic") >= chain.threshold)


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the chain does not find toxic, with their columns."""
    chain = fit(documents, labels)
    scored = score(documents.select(F.struct(*documents.columns).alias("row"), "text"), chain, "row")
    return scored.filter(F.col("toxicity.toxic") < chain.threshold).select("row.*")
