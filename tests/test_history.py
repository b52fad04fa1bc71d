from pyspark.sql import functions as F

from pricetide.functions.exprs import with_computed
from pricetide.functions.history import parse_history, with_history
from pricetide.operators.features import labelled_points


def parse(spark, cells):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, cell string")
    rows = df.select("i", parse_history(F.col("cell")).alias("h")).orderBy("i").collect()
    return [(r.h.status, None if r.h.entries is None else [(e.pos, e.date, e.price) for e in r.h.entries]) for r in rows]


def test_golden_cells(spark):
    got = parse(spark, [
        "['Oct 1, 2021', 1000, 'Oct 2, 2021', 1100.5]",
        "['Oct 1, 2021', 0]",
        "[]",
        "no comma here",
        "  ['Oct 1, 2021', 5]  ",
        "['Oct 1, 2021', 1e3]",
    ])
    assert got[0] == ("ok", [(0, "Oct 1, 2021", 1000.0), (1, "Oct 2, 2021", 1100.5)])
    assert got[1] == ("ok", [(0, "Oct 1, 2021", 0.0)])
    assert got[2] == ("empty", [])
    assert got[3] == ("brackets", None)
    assert got[4] == ("ok", [(0, "Oct 1, 2021", 5.0)])
    assert got[5] == ("ok", [(0, "Oct 1, 2021", 1000.0)])


def test_malformed_cells_give_first_failing_check(spark):
    got = parse(spark, [
        None,
        "['Oct 1, 2021', 1000, 'Oct 2, 2021', 1100",  # cut off: no closing bracket
        "['Oct 1, 2021']",
        "['Oct 1, 2021', 1000, Oct 2, 2021, 5]",
        "['Oct 1, 2021', -]",
        "['Oct 1, 2021', abc]",
        "['Oct 1, 2021', NaN]",
        "['Oct 1, 2021', 1e999]",
        "[abc]",
    ])
    assert [g[0] for g in got] == ["null", "brackets", "arity", "date", "price", "price", "price", "price", "empty"]
    assert all(g[1] is None for g in got[:8])
    assert got[8][1] == []


def test_pack_then_parse_is_identity(spark):
    from tests.helpers import pack

    points = [(f"Jan {d}, 2023", float(d * 250)) for d in range(1, 40)]
    [(status, entries)] = parse(spark, [pack(points)])
    assert status == "ok"
    assert [(e[1], e[2]) for e in entries] == points


def test_histories_are_parsed_once_however_often_filters_use_them(spark):
    cards = spark.createDataFrame([(1, "['Oct 1, 2021', 5, 'Oct 2, 2021', 7]"), (2, "[]"), (3, None)], "i int, cell string")
    points = with_history(cards, "cell", "h").where(F.col("h.status").isin("ok", "empty"))
    points = with_computed(points, "kept", labelled_points(F.col("h.entries"))).where(F.size("kept") > 0)
    rows = points.select("i", F.inline("kept")).where(F.col("price_change").isNotNull())
    assert [(r.i, r.pos, r.price_change) for r in rows.collect()] == [(1, 0, -2.0)]
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
