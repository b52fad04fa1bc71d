"""Jobs over the card table: unpacking, features, reports and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.functions.exprs import shifted_pairs
from pricetide.operators import cards as card_ops
from pricetide.operators import profile
from pricetide.operators.encoding import (
    fit_category_codes,
    load_category_codes,
    save_category_codes,
)
from pricetide.operators.features import card_feature_rows, explode_features
from pricetide.operators.ranking import values_at_places
from pricetide.operators.report import action_summary, baseline_report, first_per_action
from pricetide.schemas import (
    ATTRIBUTE_COLUMNS,
    CARD_KEY,
    FEATURE_TABLE_COLUMNS,
    HISTORY_COLUMN,
    PLATFORMS,
    STAT_COLUMNS,
)
from pricetide.session import broadcast_if_small, checkpointed, rewrite_table, work_root, written_once
from pricetide.sources.tables import files_version, read_cards

NUMERIC_FEATURE_COLUMNS = FEATURE_TABLE_COLUMNS[4:]  # data_version through price_change


HISTORIES = list(HISTORY_COLUMN.values())
FEATURE_INPUTS = ["name", "data_version", "position", *ATTRIBUTE_COLUMNS, *STAT_COLUMNS, *HISTORIES]


def reduced_cards(spark: SparkSession, tables_dir: str, columns: list[str] | None = FEATURE_INPUTS) -> DataFrame:
    """Cards reduced to one row per card, keeping ``columns`` (None keeps all).

    Choosing a card's row takes all its columns, so the reduced table is written once for
    each version of the card table, and jobs read only the columns they need from it.
    """
    cards = read_cards(spark, tables_dir)
    path = f"{work_root(spark, tables_dir)}/reduced_cards/{files_version(cards)}"
    reduced = written_once(card_ops.reduce_cards(cards), path)
    return reduced if columns is None else reduced.select(*CARD_KEY, *[c for c in reduced.columns if c in columns])


def feature_card_rows(reduced: DataFrame, platform: str = "pc", dedup: bool = True, codes: DataFrame | None = None) -> DataFrame:
    codes = codes if codes is not None else fit_category_codes(reduced)
    return card_feature_rows(reduced, codes, platform, dedup)


def priced_card_rows(reduced: DataFrame, platform: str = "pc") -> DataFrame:
    """As ``feature_card_rows``, for jobs that use no category codes and so need not fit any."""
    return card_feature_rows(reduced, None, platform)


def training_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keys of ``training_rows``."""
    rows = explode_features(priced_card_rows(reduced_cards(spark, tables_dir)))
    return rows.where(F.col("price_change").isNotNull()).select(*CARD_KEY, "pos")


# ---------------------------------------------------------------- unpacking


def price_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every platform's daily price history of each card as one row per entry."""
    return card_ops.price_points(reduced_cards(spark, tables_dir, HISTORIES))


def platform_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games, goals and assists of each card as numbers for all platforms."""
    return card_ops.platform_stats(reduced_cards(spark, tables_dir, STAT_COLUMNS))


def history_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of each card's history per platform (null when unparsable)."""
    return card_ops.history_lengths(reduced_cards(spark, tables_dir, HISTORIES))


def quarantine_bad_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unparsable history cells with their reason, written aside with counts."""
    bad = card_ops.quarantine_cells(read_cards(spark, tables_dir))
    out = work_root(spark, tables_dir)
    written = rewrite_table(bad, f"{out}/quarantine/cells")
    written.groupBy("dataset", "platform", "reason").count().write.mode("overwrite").parquet(
        f"{out}/quarantine/counts"
    )
    return written.select("dataset", "player_id", "platform", "reason", "cell")


def cards_by_name(spark: SparkSession, tables_dir: str, name: str = "Ostavio Brenhardt") -> DataFrame:
    """PC price points of the cards carrying exactly ``name``.

    A card whose kept row has the name has at least one raw row with it, so
    the name filter is pushed to the scan first to find candidate cards, and
    only those cards are reduced.
    """
    cards = read_cards(spark, tables_dir)
    candidates = cards.where(F.col("name") == F.lit(name)).select(*CARD_KEY).distinct()
    reduced = card_ops.reduce_cards(
        cards.join(broadcast_if_small(candidates), CARD_KEY, "left_semi"),
        ["name", "data_version", "rating", "pc_prices"],
    ).where(F.col("name") == F.lit(name))
    from pricetide.functions.history import parse_history

    return reduced.select(
        *CARD_KEY, "name", "data_version", "rating", F.explode(parse_history(F.col("pc_prices"))["entries"]).alias("e")
    ).select("dataset", "player_id", F.col("e.pos").alias("pos"), "name", "data_version", "rating",
             F.col("e.date").alias("date"), F.col("e.price").alias("price"))


# ---------------------------------------------------------------- features


def _prepare_codes(spark: SparkSession, tables_dir: str, reduced: DataFrame) -> DataFrame:
    """Fit, save and reload the category codes of every dataset in ``reduced``."""
    path = f"{work_root(spark, tables_dir)}/encoders/categories"
    save_category_codes(fit_category_codes(reduced), path)
    datasets = reduced.select("dataset").distinct()
    return load_category_codes(spark, path).join(F.broadcast(datasets), "dataset", "left_semi")


def build_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled PC feature table, written partitioned by dataset.

    Unparsable PC histories are quarantined, the category encoder is saved per
    dataset, and the written table is replaced as a whole, so a rerun after a stop
    or a changed input leaves no old rows.
    """
    out = work_root(spark, tables_dir)
    cards = read_cards(spark, tables_dir)
    reduced = reduced_cards(spark, tables_dir)
    codes = _prepare_codes(spark, tables_dir, reduced)
    bad = card_ops.quarantine_cells(cards, ["pc"])
    bad.write.mode("overwrite").partitionBy("dataset").parquet(f"{out}/quarantine/features_pc")
    features = explode_features(card_feature_rows(reduced, codes, "pc"))
    return rewrite_table(features, f"{out}/features/pc").select(*FEATURE_TABLE_COLUMNS)


def build_features_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table with day-to-day labels (repeated prices kept), written by dataset."""
    out = work_root(spark, tables_dir)
    reduced = reduced_cards(spark, tables_dir)
    features = explode_features(feature_card_rows(reduced, "pc", dedup=False))
    return rewrite_table(features, f"{out}/features_daily/pc").select(*FEATURE_TABLE_COLUMNS)


def all_platform_card_rows(reduced: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    parts = [card_feature_rows(reduced, codes, p).withColumn("platform", F.lit(p)) for p in PLATFORMS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_features_all_platforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PC, Xbox and PlayStation feature tables in one run, written by dataset and platform."""
    out = work_root(spark, tables_dir)
    reduced = reduced_cards(spark, tables_dir)
    features = explode_features(all_platform_card_rows(reduced, fit_category_codes(reduced)), extra=["platform"])
    cols = ["dataset", "platform"] + FEATURE_TABLE_COLUMNS[1:]
    return rewrite_table(features, f"{out}/features_all", ("dataset", "platform")).select(*cols)


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows that carry a label (each card's last kept price removed)."""
    rows = feature_card_rows(reduced_cards(spark, tables_dir))
    return explode_features(rows).where(F.col("price_change").isNotNull())


def scoring_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card's one unlabelled feature row: its last kept price."""
    rows = feature_card_rows(reduced_cards(spark, tables_dir))
    last = rows.withColumn("kept", F.slice("kept", -1, 1))
    return explode_features(last).drop("future_price", "price_change")


def card_price_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card's kept positions, prices and labels as ordered lists."""
    rows = priced_card_rows(reduced_cards(spark, tables_dir)).where(F.size("kept") > 0)
    return rows.select(
        *CARD_KEY,
        F.transform("kept", lambda e: e["pos"]).alias("positions"),
        F.transform("kept", lambda e: e["price"]).alias("prices"),
        F.transform("kept", lambda e: e["price_change"]).alias("changes"),
    )


def category_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-dataset codes of version and position: saved, reloaded and checked by decoding."""
    reduced = reduced_cards(spark, tables_dir)
    codes = _prepare_codes(spark, tables_dir, reduced)
    # Decode every code with the reloaded encoder and compare with its category.
    decoded = codes.alias("c").join(
        codes.alias("d"),
        (F.col("c.dataset") == F.col("d.dataset"))
        & (F.col("c.column_name") == F.col("d.column_name"))
        & (F.col("c.code") == F.col("d.code")),
        "left",
    )
    mismatched = decoded.where(~F.col("c.category").eqNullSafe(F.col("d.category"))).limit(1).count()
    if mismatched:
        raise RuntimeError("a saved category code does not decode to its category")
    return codes.select("dataset", "column_name", "category", "code")


def feature_slice(spark: SparkSession, tables_dir: str, offset: int = 100, count: int = 50) -> DataFrame:
    """Rows ``offset`` to ``offset + count - 1`` of the feature table in key order.

    The number of rows per card tells which cards hold these places, so only their rows are
    unpacked and numbered; a deep offset costs no more than a small one.
    """
    cards = priced_card_rows(reduced_cards(spark, tables_dir)).where(F.size("kept") > 0)
    sizes = checkpointed(cards.select(*CARD_KEY, F.size("kept").cast("long").alias("rows")))
    datasets = checkpointed(sizes.groupBy("dataset").agg(F.sum("rows").alias("rows")))  # one row per dataset
    start = F.sum("rows").over(Window.orderBy("dataset")) - F.col("rows")
    span = F.struct((offset - F.col("start")).alias("first"), (offset + count - 1 - F.col("start")).alias("last"))
    datasets = datasets.withColumn("start", start).withColumn("spans", F.array(span))
    found = values_at_places(sizes, "dataset", "player_id", datasets).join(datasets.select("dataset", "start"), "dataset")
    found = found.select(*CARD_KEY, (F.col("start") + F.col("before")).alias("before"))

    page = explode_features(cards.join(broadcast_if_small(found), CARD_KEY), extra=["before"])
    place = F.row_number().over(Window.partitionBy(*CARD_KEY).orderBy("pos")) - 1
    return page.withColumn("row_number", (F.col("before") + place).cast("bigint")).where(
        F.col("row_number").between(offset, offset + count - 1)
    ).select("row_number", *CARD_KEY, "pos", "price", "price_change")


# ---------------------------------------------------------------- reports


def trade_report_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked buy / sell / nothing report with the mean price change as forecast."""
    return baseline_report(priced_card_rows(reduced_cards(spark, tables_dir)))


def trade_report_all_platforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The baseline report for each platform, ranked within dataset and platform."""
    rows = all_platform_card_rows(reduced_cards(spark, tables_dir))
    return baseline_report(rows, group_cols=("dataset", "platform")).select(
        "dataset", "platform", *[c for c in baseline_report_columns() if c != "dataset"]
    )


def baseline_report_columns():
    from pricetide.operators.report import REPORT_COLUMNS

    return REPORT_COLUMNS


def top_actions(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """The first ``k`` report rows of each action in each dataset."""
    report = trade_report_baseline(spark, tables_dir)
    return first_per_action(report, k).select(
        "dataset", "action", "player_id", "rank", "current_price", "avg_price_change", "prediction", "min_change"
    )


def action_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards, mean price and mean forecast per action of the baseline report."""
    return action_summary(trade_report_baseline(spark, tables_dir))


def platform_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card's mean positive price per platform and the PC premium over PlayStation."""
    reduced = reduced_cards(spark, tables_dir, HISTORIES)
    from pricetide.functions.history import parse_history

    def avg_positive(cell):
        pos = F.filter(parse_history(F.col(cell))["entries"], lambda e: e["price"] > 0)
        total = F.aggregate(pos, F.lit(0.0), lambda acc, e: acc + e["price"])
        return F.when(F.size(pos) > 0, total / F.size(pos))

    out = reduced.select(
        *CARD_KEY,
        avg_positive(HISTORY_COLUMN["pc"]).alias("avg_pc"),
        avg_positive(HISTORY_COLUMN["xbox"]).alias("avg_xbox"),
        avg_positive(HISTORY_COLUMN["ps"]).alias("avg_ps"),
    )
    return out.withColumn("pc_premium", F.col("avg_pc") / F.col("avg_ps") - 1)


def card_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each reported card's price moves from day to day on each platform.

    A card is too volatile when the sample deviation of its moves exceeds the minimum
    move that its report asks for (by more than rounding); null with fewer than two moves.
    """
    reduced = reduced_cards(spark, tables_dir)
    key = [*CARD_KEY, "platform"]
    report = baseline_report(all_platform_card_rows(reduced), group_cols=("dataset", "platform"))
    moves = card_ops.price_moves(reduced).groupBy(*key).agg(
        F.count("move").alias("moves"), F.stddev_samp("move").alias("move_stddev")
    )
    return report.join(moves, key).select(
        *key, "moves", "move_stddev", "current_price", "min_change",
        (F.col("move_stddev") > F.col("min_change") * (1 + 1e-9)).alias("too_volatile"),
    )


# ---------------------------------------------------------------- profiles


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing cells per column of the raw card table and in total."""
    return profile.null_profile(read_cards(spark, tables_dir))


def _pc_points(spark, tables_dir):
    return card_ops.price_points(reduced_cards(spark, tables_dir, ["pc_prices"]), ["pc"])


def describe_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of daily PC prices per dataset."""
    return profile.describe(_pc_points(spark, tables_dir), ["dataset"], "price")


def approx_describe_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As describe_prices with approximate quartiles (rank error under 1%)."""
    return profile.describe(_pc_points(spark, tables_dir), ["dataset"], "price", approx=True)


def describe_history_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of PC history lengths per dataset (empty histories count 0)."""
    lengths = card_ops.history_lengths(reduced_cards(spark, tables_dir, ["pc_prices"]), ["pc"]).where(
        F.col("entries").isNotNull()
    )
    return profile.describe(lengths, ["dataset"], "entries")


def conditional_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards with zero statistics and one-point or non-empty histories, before and
    after the price filter."""
    reduced = reduced_cards(spark, tables_dir)
    stats = card_ops.platform_stats(reduced)
    lengths = card_ops.history_lengths(reduced, ["pc"]).select(*CARD_KEY, "entries")
    per_card = stats.join(lengths, CARD_KEY).groupBy("dataset").agg(
        F.count(F.lit(1)).alias("cards"),
        F.count_if(F.col("games_pc") == 0).alias("zero_games"),
        F.count_if(F.col("goals_pc") == 0).alias("zero_goals"),
        F.count_if(F.col("assists_pc") == 0).alias("zero_assists"),
        F.count_if(F.col("entries") == 1).alias("one_point"),
        F.count_if(F.col("entries") >= 1).alias("nonempty"),
    )
    feats = explode_features(priced_card_rows(reduced)).groupBy("dataset").agg(
        F.count(F.lit(1)).alias("feature_rows"),
        F.count_if(F.col("games") == 0).alias("feature_zero_games"),
        F.count_if(F.col("goals") == 0).alias("feature_zero_goals"),
    )
    out = per_card.join(feats, "dataset", "left")
    return out.select(
        "dataset",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in out.columns if c != "dataset"],
    )


def price_extrema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest PC history, lowest positive PC price and the count of positive prices."""
    reduced = reduced_cards(spark, tables_dir, ["pc_prices"])
    longest = card_ops.history_lengths(reduced, ["pc"]).groupBy("dataset").agg(
        F.max("entries").alias("longest")
    )
    points = card_ops.price_points(reduced, ["pc"]).groupBy("dataset").agg(
        F.min(F.when(F.col("price") > 0, F.col("price"))).alias("min_positive"),
        F.count_if(F.col("price") > 0).alias("positive_prices"),
    )
    out = longest.join(points, "dataset", "left")
    return out.select(
        "dataset",
        F.col("longest").cast("int"),
        "min_positive",
        F.coalesce("positive_prices", F.lit(0)).cast("bigint").alias("positive_prices"),
    )


def distinct_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct card names and versions per dataset (exact strings; null counts once)."""
    return reduced_cards(spark, tables_dir, ["name", "data_version"]).groupBy("dataset").agg(
        profile.count_distinct_with_null("name").alias("names"),
        profile.count_distinct_with_null("data_version").alias("versions"),
    )


def feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation matrix of the feature table's numeric columns per dataset."""
    feats = explode_features(feature_card_rows(reduced_cards(spark, tables_dir)))
    return profile.correlation_matrix(feats, ["dataset"], NUMERIC_FEATURE_COLUMNS)


def dataset_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and distinct rows, cards and repeated ids of each dataset."""
    cards = read_cards(spark, tables_dir)
    ncols = len(cards.columns)
    # Distinct rows are told apart by a SHA-256 digest of the whole row, so the
    # shuffle carries 32 bytes per row instead of its long history texts.
    digest = F.sha2(F.to_json(F.struct(*cards.columns), {"ignoreNullFields": "false"}), 256)
    per_row = cards.groupBy(*CARD_KEY, digest.alias("__row")).agg(F.count(F.lit(1)).alias("__copies"))
    per_card = per_row.groupBy(*CARD_KEY).agg(
        F.sum("__copies").alias("__rows"), F.count(F.lit(1)).alias("__distinct")
    )
    return per_card.groupBy("dataset").agg(
        F.sum("__rows").cast("bigint").alias("rows"),
        F.sum("__distinct").cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).cast("bigint").alias("cards"),
        F.count_if(F.col("__distinct") >= 2).cast("bigint").alias("repeated_ids"),
        F.lit(ncols).cast("int").alias("columns"),
    )


def duplicate_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards with two or more raw rows in a dataset: raw and distinct rows and the
    scrape_date of the row the reduction keeps."""
    cards = read_cards(spark, tables_dir)
    per_row = cards.groupBy(*cards.columns).agg(F.count(F.lit(1)).alias("__copies"))
    rest = [c for c in cards.columns if c not in CARD_KEY + ["scrape_date", "pc_prices"]]
    per_card = per_row.groupBy(*CARD_KEY).agg(
        F.sum("__copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.max(F.struct("scrape_date", "pc_prices", *rest)).alias("__kept"),
    )
    return per_card.where(F.col("rows") >= 2).select(
        *CARD_KEY, "rows", "distinct_rows", F.col("__kept.scrape_date").alias("kept_scrape_date")
    )


def dataset_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each dataset passes the preparation rules, with the counts behind it.

    A dataset fails when one reduced card has an unparsable PC history or when
    no card has a positive PC price; failed datasets are written to a status
    table so later steps skip them while the others continue.
    """
    cards = read_cards(spark, tables_dir)
    raw = cards.groupBy("dataset").agg(F.count(F.lit(1)).alias("card_rows"))
    parsed = reduced_cards(spark, tables_dir, ["pc_prices"]).select(
        "dataset", card_ops.parse_history(F.col("pc_prices")).alias("h")
    )
    checks = parsed.groupBy("dataset").agg(
        F.count_if(~F.col("h.status").isin("ok", "empty")).alias("malformed_rows"),
        F.count_if(F.exists("h.entries", lambda e: e["price"] > 0)).alias("priced_cards"),
    )
    out = raw.join(checks, "dataset", "left").select(
        "dataset",
        F.col("card_rows").cast("bigint"),
        F.coalesce("malformed_rows", F.lit(0)).cast("bigint").alias("malformed_rows"),
        F.coalesce("priced_cards", F.lit(0)).cast("bigint").alias("priced_cards"),
    )
    out = out.withColumn(
        "status",
        F.when((F.col("malformed_rows") > 0) | (F.col("priced_cards") == 0), "failed").otherwise("ok"),
    )
    path = f"{work_root(spark, tables_dir)}/status/datasets"
    out.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.schema(out.schema).parquet(path)


# ---------------------------------------------------------------- market index


def _positive_points(spark, tables_dir):
    return card_ops.price_points(reduced_cards(spark, tables_dir, HISTORIES)).where(F.col("price") > 0)


def daily_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards priced, exact median and mean price per dataset, platform and day."""
    return _positive_points(spark, tables_dir).groupBy("dataset", "platform", "date").agg(
        F.count(F.lit(1)).alias("priced_cards"),
        F.percentile("price", 0.5).alias("median_price"),
        F.avg("price").alias("mean_price"),
    )


def approx_daily_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards priced and approximate median price per dataset, platform and day."""
    return _positive_points(spark, tables_dir).groupBy("dataset", "platform", "date").agg(
        F.count(F.lit(1)).alias("priced_cards"),
        F.percentile_approx("price", 0.5, 10000).cast("double").alias("approx_median"),
    )


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of kept PC prices per dataset and version."""
    feats = explode_features(priced_card_rows(reduced_cards(spark, tables_dir)).withColumn("data_version", F.col("data_version_text")))
    q = F.percentile_approx("price", [0.1, 0.5, 0.9], 10000)
    return feats.groupBy("dataset", "data_version").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "dataset", "data_version", "n",
        F.col("__q")[0].cast("double").alias("p10"),
        F.col("__q")[1].cast("double").alias("p50"),
        F.col("__q")[2].cast("double").alias("p90"),
    )


# ---------------------------------------------------------------- splits and naive forecast


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable train/test split of each dataset's training rows, a quarter held out."""
    from pricetide.operators.splits import holdout_roles

    return holdout_roles(training_keys(spark, tables_dir)).select("dataset", "player_id", "pos", "h", "role")


def time_series_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two expanding-window folds over each dataset's training rows in card order."""
    from pricetide.operators.splits import expanding_folds

    return expanding_folds(training_keys(spark, tables_dir), 2).select("dataset", "fold", "player_id", "pos", "role")


def baseline_forecast_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of the naive forecast that repeats a card's previous price move."""
    from pricetide.operators.metrics import regression_metrics

    rows = priced_card_rows(reduced_cards(spark, tables_dir))
    # Training rows of a card are its kept points but the last; pair each with
    # the one before it, inside the card's array (no shuffle of points).
    changes = F.filter(F.transform("kept", lambda e: e["price_change"]), lambda c: c.isNotNull())
    pairs = rows.select(
        "dataset",
        F.explode(
            F.slice(
                shifted_pairs(changes, lambda prev, cur: F.struct(prev.alias("p"), cur.alias("a"))),
                1,
                F.greatest(F.size(changes) - 1, F.lit(0)),
            )
        ).alias("x"),
    ).select("dataset", F.col("x.p").alias("prediction"), F.col("x.a").alias("actual"))
    return regression_metrics(pairs, ["dataset"], "prediction", "actual")
