"""Text quality learned from trusted positives and unlabelled texts.

Good texts are known for certain only where they were marked; every other text
is unlabelled, and holds good and bad ones. The classifier minimises the
non-negative unbiased risk of that setting: with the share of good texts
(the class prior) estimated from the data, the loss on bad texts is the loss on
unlabelled ones less that of the good ones among them, and never below zero.

Measures of the text's form are built from SQL functions, and so is the score.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.exprs import let
from pricetide.llm.linear import fit_logistic, sigmoid
from pricetide.llm.text import count_of, only, words
from pricetide.session import checkpointed

TRAINING_ROWS = 20_000  # of each kind, positive and unlabelled, that the weights are fitted on at most


# Character classes that are rare in good texts: symbols, shouts, separators.
MARKS = ("#*$%&<>=~", "!?", "|_")


def form(text: Column) -> Column:
    """Measures of a text's form, each between 0 and 1, as an array.

    The share of characters in each of ``MARKS`` and of capitals, the shares of words that repeat the one before and
    of distinct words, and the length on a logarithmic scale. Each enters with its square root
    too, which tells a little from nothing.
    """
    text = F.coalesce(text, F.lit(""))

    def measured(found: Column) -> Column:
        w, marks = found["words"], found["marks"]
        size, n = F.greatest(F.length(text), F.lit(1)), F.greatest(F.size(w), F.lit(1))
        shares = [
            *[count_of(marks, kind) / size for kind in MARKS],
            count_of(text, "A-Z") / size,
            F.size(F.filter(w, lambda x, i: F.coalesce(x == F.get(w, i - 1), F.lit(False)))) / n,
            F.size(F.array_distinct(w)) / n,
        ]
        extent = F.least(F.log1p(F.size(w)) / 12.0, F.lit(1.0))
        return let(F.array(*shares, extent), lambda s: F.concat(s, F.transform(s, lambda x: F.sqrt(x))))

    return let(F.struct(words(text).alias("words"), only(text, "".join(MARKS)).alias("marks")), measured)


@dataclass(frozen=True)
class Model:
    """A linear score over standardised measures; ``prior`` is the estimated share of good texts."""

    weights: tuple[float, ...]
    intercept: float
    prior: float

    def score(self, measures: Column) -> Column:
        return 1.0 / (1.0 + F.exp(-linear(measures, self.weights, self.intercept)))


def linear(measures: Column, weights: Iterable[float], intercept: float) -> Column:
    """The weighted sum of the measures, plus the intercept."""
    total = F.lit(float(intercept))
    for k, w in enumerate(weights):
        total = total + F.get(measures, k) * F.lit(float(w))
    return total


def estimate_prior(positive: np.ndarray, scored: DataFrame) -> float:
    """Share of good texts among all rows of ``scored`` (score), from the scores of trusted good texts.

    No part of the scores can hold fewer rows than its good texts, so the
    smallest ratio of the two shares above any threshold bounds the prior. Thresholds
    that leave under a tenth of the good texts are too noisy to count.
    """
    cuts = np.quantile(positive, np.linspace(0.0, 0.9, 46))
    good = 1 - np.searchsorted(np.sort(positive), cuts) / len(positive)
    above = scored.agg(*[F.avg((F.col("score") >= F.lit(float(c))).cast("double")) for c in cuts]).first()
    return float(np.clip((np.array(above) / np.maximum(good, 1e-9)).min(), 0.05, 0.98))


def moments(measured: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of each of the ``width`` measures over all rows."""
    parts = [F.get("form", k) for k in range(width)]
    found = np.array(measured.agg(*map(F.avg, parts), *map(F.stddev_pop, parts)).first(), float)
    return found[:width], found[width:]


def fit_nnpu(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.03) -> np.ndarray:
    """Weights, intercept last, that minimise the non-negative unbiased risk with logistic loss."""
    p, u = (np.hstack([x, np.ones((len(x), 1))]) for x in (positive, unlabelled))
    w, m, v = (np.zeros(p.shape[1]) for _ in range(3))
    for t in range(1, steps + 1):
        on_p, on_u = sigmoid(p @ w), sigmoid(u @ w)
        # Loss of calling a row bad: log(1 + e^z), with the score as its slope.
        bad = np.logaddexp(0, u @ w).mean() - prior * np.logaddexp(0, p @ w).mean()
        bad_slope = u.T @ on_u / len(u) - prior * (p.T @ on_p) / len(p)
        slope = -bad_slope if bad < 0 else bad_slope + prior * (p.T @ (on_p - 1)) / len(p)
        slope = slope + 1e-4 * np.append(w[:-1], 0)
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        w = w - rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w


def _sample(rows: DataFrame, limit: int, seed: int) -> np.ndarray:
    """Measures of at most ``limit`` rows in a seeded order."""
    total = max(rows.count(), 1)
    order = F.xxhash64(F.lit(seed), "doc_id")
    near = rows.filter(F.pmod(order, F.lit(1 << 20)) < F.lit(int(min(1.0, 2.0 * limit / total) * (1 << 20)) + 1))
    found = near.orderBy(order, "doc_id").limit(limit).select("form").toPandas()["form"]
    return np.stack(found.to_list()).astype(float) if len(found) else np.zeros((0, 0))


def fit(measured: DataFrame, positives: DataFrame, limit: int = TRAINING_ROWS, seed: int = 3) -> Model:
    """Fit a model on ``measured`` (doc_id, form), given the ids of trusted good texts.

    Mean and spread of the measures and the share of good texts come from all rows; the weights are
    fitted on at most ``limit`` good and ``limit`` unlabelled texts. Without positives there is nothing to learn, and every text scores a half.
    """
    good = _sample(measured.join(positives.select("doc_id").distinct(), "doc_id"), limit, seed)
    mixed = _sample(measured, limit, seed + 1)
    if not len(good) or not len(mixed):
        return Model((), 0.0, 0.5)
    centre, spread = moments(measured, good.shape[1])
    spread = np.maximum(spread, 1e-3)
    p, u = ((x - centre) / spread for x in (good, mixed))
    # A plain classifier of marked against unlabelled ranks the rows for the prior.
    marked = fit_logistic(np.vstack([p, u]), np.repeat([1.0, 0.0], [len(p), len(u)]))
    slopes = marked[:-1] / spread
    prior = estimate_prior(good @ slopes, measured.select(linear(F.col("form"), slopes, 0.0).alias("score")))
    w = fit_nnpu(p, u, prior)
    return Model(tuple((w[:-1] / spread).tolist()), float(w[-1] - (w[:-1] * centre / spread).sum()), prior)


def classify(documents: DataFrame, positives: DataFrame) -> DataFrame:
    """Score the whole text of every document: doc_id and score (0 to 1, higher for better texts).

    ``documents`` has doc_id and text, ``positives`` the doc_ids of trusted good texts. Null and
    empty texts are scored by their form like any other; repeated rows score alike.
    """
    measured = checkpointed(documents.select("doc_id", form(F.col("text")).alias("form")))
    return measured.select("doc_id", fit(measured, positives).score(F.col("form")).alias("score"))
