import math

import pytest
from pyspark.sql import functions as F

from pricetide.functions.hashing import seeded_hash
from pricetide.operators.metrics import regression_metrics
from pricetide.operators.ranking import row_number_within
from pricetide.operators.splits import expanding_folds, holdout_roles


def test_regression_metrics(spark):
    df = spark.createDataFrame([("x", 2.0, 1.0), ("x", 4.0, 6.0), ("x", -5.0, -5.0)], "g string, p double, a double")
    r = regression_metrics(df, ["g"], "p", "a").first()
    assert r.rows == 3
    assert r.mse == pytest.approx(5 / 3)
    assert r.rmse == pytest.approx(1.290994, abs=1e-6)
    assert r.mae == pytest.approx(1.0)
    assert r.mape == pytest.approx(1 / 3)
    assert r.mape_actual == pytest.approx(4 / 9)


def test_seeded_hash(spark):
    r = spark.range(1).select(seeded_hash(42, F.lit(7), F.lit(3)).alias("h")).first()
    assert r.h == 843983919


def test_folds_of_ten_rows(spark):
    rows = spark.createDataFrame([("d", i, 0) for i in range(10)], "dataset string, player_id long, pos int")
    got = expanding_folds(rows, 2).collect()
    by = {(r.fold, r.role): sorted(r.player_id for r in got if (r.fold, r.role) == (r.fold, r.role)) for r in got}
    places = {}
    for r in got:
        places.setdefault((r.fold, r.role), []).append(r.player_id)
    assert sorted(places[(0, "train")]) == [0, 1, 2, 3]
    assert sorted(places[(0, "test")]) == [4, 5, 6]
    assert sorted(places[(1, "train")]) == list(range(7))
    assert sorted(places[(1, "test")]) == [7, 8, 9]
    assert by


def test_row_numbers_match_a_window_under_any_partitioning(spark):
    from pyspark.sql import Window

    # Made-up rows with a hot group holding most of them.
    data = [("hot" if i % 3 else f"g{i % 7}", i, (i * 37) % 101) for i in range(3000)]
    df = spark.createDataFrame(data, "g string, k long, v long")
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), "k")
    expected = {(r.g, r.k): r.n for r in df.withColumn("n", F.row_number().over(w)).collect()}
    for parts in (1, 3, 16):
        got = row_number_within(df.repartition(parts), ["g"], [F.col("v").desc(), F.col("k").asc()], "n", partitions=parts)
        assert {(r.g, r.k): r.n for r in got.collect()} == expected


def test_holdout_is_a_quarter_and_stable(spark):
    rows = spark.createDataFrame([("d", i // 5, i % 5) for i in range(103)], "dataset string, player_id long, pos int")
    a = {(r.player_id, r.pos): r.role for r in holdout_roles(rows).collect()}
    b = {(r.player_id, r.pos): r.role for r in holdout_roles(rows.repartition(7)).collect()}
    assert a == b
    assert sum(1 for v in a.values() if v == "test") == 26


@pytest.mark.parametrize("groups", [[], ["dataset"]])
def test_holdout_takes_the_lowest_numbers_of_each_group(spark, groups):
    rows = spark.range(1001).select(F.when(F.col("id") < 3, "a").otherwise("b").alias("dataset"), F.col("id").alias("player_id"))
    found = {}
    for r in holdout_roles(rows, groups, ["player_id"]).collect():
        found.setdefault(r.dataset if groups else "", []).append((r.h, r.player_id, r.role))
    for members in found.values():
        held = math.ceil(len(members) / 4)
        assert [role for *_, role in sorted(members)] == ["test"] * held + ["train"] * (len(members) - held)


def test_readers_of_a_split_do_not_search_for_its_cut_again(spark):
    rows = spark.range(40).selectExpr("'d' AS dataset", "id AS player_id", "0 AS pos")
    plan = holdout_roles(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "Aggregate" not in plan
