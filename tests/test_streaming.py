"""Streaming jobs against their batch equivalents, with update files arriving
out of order and one file delivered twice."""

import os
import tempfile
from datetime import datetime

from pricetide.operators.updates import merge_parts
from pricetide.plans import stream_jobs, update_jobs
from pricetide.schemas import PRICE_UPDATES_SCHEMA
from pricetide.session import work_root
from pricetide.sources.tables import read_price_updates
from pricetide.streaming.updates import CardLog
from tests.helpers import card_rows, normalised, pack


def _deliver(updates, names, folder, start):
    for i, name in enumerate(names):
        updates.where(updates.batch_file.isin(name)).coalesce(1).write.parquet(
            f"{folder}/price_updates_{start + i:03d}.parquet"
        )


def test_streams_equal_batch_across_restarts(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="pricetide-stream-")
    spark.read.parquet(f"{sf0001}/cards.parquet").write.parquet(f"{folder}/cards.parquet")
    updates = read_price_updates(spark, sf0001)
    files = sorted(r[0] for r in updates.select("batch_file").distinct().collect())
    newest, oldest = files[len(files) // 2:], files[: len(files) // 2]

    # First delivery: the newer half of the files, in two files.
    _deliver(updates, [newest[::2], newest[1::2]], folder, 0)
    jobs = [stream_jobs.stream_upsert_prices, stream_jobs.stream_trade_report,
            stream_jobs.stream_price_points, stream_jobs.stream_update_batches]
    for job in jobs:
        job(spark, folder).count()

    # Second delivery after a stop: the older (late) half, and a file delivered again.
    _deliver(updates, [oldest, newest[:1]], folder, 2)
    assert len(os.listdir(folder)) == 5

    streamed = stream_jobs.stream_upsert_prices(spark, folder).toPandas()
    batch = update_jobs.upsert_latest_prices(spark, sf0001).toPandas()
    assert normalised(streamed).equals(normalised(batch[streamed.columns]))

    report = stream_jobs.stream_trade_report(spark, folder).toPandas()
    expected = update_jobs.refreshed_trade_report(spark, sf0001).toPandas()
    assert normalised(report).equals(normalised(expected[report.columns]))

    points = stream_jobs.stream_price_points(spark, folder).toPandas()
    expected_points = update_jobs.merged_price_points(spark, sf0001).toPandas()
    assert normalised(points).equals(normalised(expected_points[points.columns]))

    counts = stream_jobs.stream_update_batches(spark, folder).toPandas().set_index("batch_file")
    assert counts.loc[newest[0], "rows"] == 2 * updates.where(updates.batch_file == newest[0]).count()
    assert counts.loc[files[-1], "rows"] == updates.where(updates.batch_file == files[-1]).count()

    # A rerun finds no new files and returns the same table.
    again = stream_jobs.stream_upsert_prices(spark, folder).toPandas()
    assert normalised(again).equals(normalised(streamed))


def test_a_dataset_left_without_prices_has_no_report(spark, tmp_path):
    priced = pack([("Oct 1, 2021", 500), ("Oct 2, 2021", 700)])
    card_rows(spark, [
        {"dataset": d, "player_id": 1, "name": "N", "scrape_date": "2021-10-03", "pc_prices": priced} for d in ("a", "b")
    ]).write.parquet(f"{tmp_path}/cards.parquet")
    update = {"batch_file": "u1", "dataset": "a", "player_id": 1, "new_pc_prices": "[]",
              "scraped_at": datetime(2021, 11, 1), "loaded_at": datetime(2021, 11, 1)}
    first = [tuple({**update, "dataset": "b", "new_pc_prices": priced}.get(c) for c in PRICE_UPDATES_SCHEMA.names)]
    spark.createDataFrame(first, PRICE_UPDATES_SCHEMA).write.parquet(f"{tmp_path}/price_updates_1.parquet")
    before = stream_jobs.stream_trade_report(spark, str(tmp_path))
    assert sorted(r.dataset for r in before.collect()) == ["a", "b"]
    spark.createDataFrame([tuple(update.get(c) for c in PRICE_UPDATES_SCHEMA.names)], PRICE_UPDATES_SCHEMA).write.parquet(
        f"{tmp_path}/price_updates_2.parquet"
    )
    after = stream_jobs.stream_trade_report(spark, str(tmp_path))
    assert [r.dataset for r in after.collect()] == ["b"]
    assert sorted(r.dataset for r in before.collect()) == ["a", "b"]  # an earlier result can still be read


def _updates(spark, number, rows):
    """Updates scraped on day ``number`` of November; unspecified columns are null."""
    at = datetime(2021, 11, number)
    common = {"batch_file": f"u{number}", "dataset": "a", "scraped_at": at, "loaded_at": at}
    return spark.createDataFrame(
        [tuple({**common, **r}.get(c) for c in PRICE_UPDATES_SCHEMA.names) for r in rows], PRICE_UPDATES_SCHEMA
    )


def _update_file(spark, folder, number, rows):
    _updates(spark, number, rows).write.parquet(f"{folder}/price_updates_{number}.parquet")


def test_points_of_changed_cards_are_replaced_before_unpacking(spark, tmp_path):
    cell = lambda *prices: pack([(f"Oct {k}, 2021", p) for k, p in enumerate(prices, 1)])
    card_rows(spark, [
        {"dataset": "a", "player_id": 1, "scrape_date": "2021-10-03", "pc_prices": cell(1, 2, 3), "ps_prices": cell(4)},
        {"dataset": "a", "player_id": 2, "scrape_date": "2021-10-03", "pc_prices": cell(5)},
        {"dataset": "a", "player_id": 2, "scrape_date": "2021-10-04", "pc_prices": cell(6), "xbox_prices": "broken"},
        {"dataset": "a", "player_id": None, "scrape_date": "2021-10-03", "pc_prices": cell(7)},
        {"dataset": "a", "player_id": None, "scrape_date": "2021-10-03", "pc_prices": cell(7)},
        {"dataset": "b", "player_id": 1, "scrape_date": "2021-10-03", "pc_prices": "[]"},
    ]).write.parquet(f"{tmp_path}/cards.parquet")
    points = lambda: stream_jobs.stream_price_points(spark, str(tmp_path))
    got = lambda: sorted(((r.player_id or 0), r.platform, r.pos, r.price) for r in points().collect())

    _update_file(spark, tmp_path, 2, [{"player_id": 1, "new_pc_prices": cell(8)}, {"player_id": None, "new_pc_prices": cell(9)}])
    unnamed, kept = (0, "pc", 0, 7.0), (1, "ps", 0, 4.0)
    assert got() == [unnamed, (1, "pc", 0, 8.0), kept, (2, "pc", 0, 6.0)]
    # The first card comes again from an older scrape; the second from two, and a third is new.
    _update_file(spark, tmp_path, 1, [{"player_id": 1, "new_pc_prices": cell(1, 1)}, {"player_id": 2}, {"player_id": 3, "new_xbox_prices": cell(2)}])
    _update_file(spark, tmp_path, 3, [{"player_id": 2, "new_pc_prices": "[]"}] * 2)
    assert got() == [unnamed, (1, "pc", 0, 8.0), kept, (3, "xbox", 0, 2.0)]

    plan = points()._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("LeftAnti") > plan.rindex("Generate")  # histories of changed cards are not unpacked


def test_logged_updates_are_merged_in_one_aggregation(spark, tmp_path):
    cards = card_rows(spark, [{"dataset": "a", "player_id": k, "scrape_date": "2021-10-03", "pc_prices": "[]"} for k in (1, 2)])
    log, none = CardLog(spark, f"{tmp_path}/log"), _updates(spark, 1, [])
    assert log.state(none).count() == 0
    newer = log.add(_updates(spark, 3, [{"player_id": 1, "new_pc_prices": "newer"}, {"player_id": 1}, {"new_pc_prices": "unnamed"}]), 0)
    assert [r.player_id for r in newer.collect()] == [1]
    log.add(_updates(spark, 2, [{"player_id": k, "new_pc_prices": "older"} for k in (1, 3)]), 1)
    merged = merge_parts(cards, log.state(none))
    assert sorted((r.player_id, r.pc_prices) for r in merged.collect()) == [(1, "newer"), (2, "[]"), (3, "older")]
    assert merged._jdf.queryExecution().optimizedPlan().toString().count("Aggregate ") == 1


def test_each_dataset_is_reported_once(spark, tmp_path):
    cell = lambda *prices: pack([(f"Oct {k}, 2021", p) for k, p in enumerate(prices, 1)])
    cards = card_rows(spark, [
        {"dataset": d, "player_id": k, "name": f"{d}{k}", "scrape_date": "2021-10-03", "pc_prices": cell(500, 700 + (k or 0))}
        for d in ("a", "b", "c") for k in (1, 2, 2, None)
    ])
    cards.write.parquet(f"{tmp_path}/cards.parquet")
    # Of "c" there are only rows without a card, and "d" is unknown to the card table.
    rows = [{"dataset": "b", "player_id": 1, "new_pc_prices": cell(900, 300)}, {"dataset": "c", "new_pc_prices": cell(9)},
            {"dataset": "d", "player_id": 1, "new_pc_prices": cell(200, 400)}]
    later = [{"dataset": "a", "player_id": 2, "new_pc_prices": cell(800, 200)}, {"dataset": "b", "player_id": 1, "new_pc_prices": "[]"}]
    report = lambda: normalised(stream_jobs.stream_trade_report(spark, str(tmp_path)).toPandas())
    expected = lambda updates: normalised(update_jobs.report_after(cards, updates).toPandas())

    _update_file(spark, tmp_path, 1, rows)
    assert report().equals(expected(_updates(spark, 1, rows)))
    first = spark.read.parquet(f"{work_root(spark, str(tmp_path))}/streams/report/*/first_report")
    assert {r.dataset for r in first.collect()} == {"a", "c"}  # those that no update has changed

    _update_file(spark, tmp_path, 2, later)
    assert report().equals(expected(_updates(spark, 1, rows).union(_updates(spark, 2, later))))
