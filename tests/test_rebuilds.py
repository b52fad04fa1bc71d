"""Jobs that write a table and read it back: clean input, odd names and changed input."""
from pricetide.plans import card_jobs, csv_jobs, model_jobs, stream_jobs, update_jobs
from pricetide.schemas import PRICE_UPDATES_SCHEMA
from pricetide.sources.files import read_card_csv
from tests.helpers import card_rows, pack


def card(i, dataset, prices, **more):
    return {"player_id": i, "dataset": dataset, "name": f"Card {i}", "data_version": "Gold Rare ", "position": "ST",
            "rating": 80, "pc_prices": prices, "xbox_prices": "[]", "ps_prices": "[]",
            "scrape_date": "2022-01-01", "scraped_url": "u"} | more


GOOD = pack([("Oct 1, 2021", 1000), ("Oct 2, 2021", 1100), ("Oct 3, 2021", 900)])


def save(spark, folder, rows):
    card_rows(spark, rows).write.mode("overwrite").parquet(f"{folder}/cards.parquet")
    return str(folder)


def test_features_follow_the_input(spark, tmp_path):
    folder = save(spark, tmp_path, [card(1, "007", f"\t{GOOD}\n"), card(2, "2022", GOOD)])
    found = card_jobs.build_features(spark, folder)
    assert {r.dataset for r in found.collect()} == {"007", "2022"}
    save(spark, tmp_path, [card(1, "007", "['Oct 1, 2021', 10"), card(2, "2022", GOOD)])
    assert {r.dataset for r in card_jobs.build_features(spark, folder).collect()} == {"2022"}
    assert [r.dataset for r in card_jobs.quarantine_bad_cards(spark, folder).collect()] == ["007"]


def test_jobs_without_anything_to_write(spark, tmp_path):
    folder = save(spark, tmp_path, [card(1, "a", GOOD)])
    spark.createDataFrame([], PRICE_UPDATES_SCHEMA).write.parquet(f"{folder}/price_updates.parquet")
    assert card_jobs.quarantine_bad_cards(spark, folder).count() == 0
    assert update_jobs.refresh_prices(spark, folder).count() == 0


def test_report_keeps_cards_without_a_model(spark, tmp_path):
    one_price = pack([("Oct 1, 2021", 1000)])
    folder = save(spark, tmp_path, [card(1, "a", one_price), card(2, "b", one_price)])
    rows = model_jobs.trade_report(spark, folder).collect()
    assert {(r.player_id, r.tree_prediction, r.action) for r in rows} == {(1, None, "Nothing"), (2, None, "Nothing")}
    assert {tuple(r) for r in model_jobs.export_reports(spark, folder).collect()} == {("a", 1), ("b", 1)}
    run = model_jobs.ModelRun(spark, folder)
    back = model_jobs.read_export(spark, f"{run.root}/exports/trade_report_csv")
    assert {r["Data-version"] for r in back.collect()} == {"Gold Rare "}


def test_card_files_with_their_own_column_order(spark, tmp_path):
    (tmp_path / "players_a.csv").write_text("Player ID,Name\n1,Ann\n,Nobody\n")
    (tmp_path / "players_b.csv").write_text("Name,Player ID\nBob,2\n")
    rows = read_card_csv(spark, str(tmp_path)).select("dataset", "player_id", "name").collect()
    assert {tuple(r) for r in rows} == {("players_a", 1, "Ann"), ("players_a", None, "Nobody"), ("players_b", 2, "Bob")}


def test_csv_folder_to_reports(spark, tmp_path):
    # Made-up cards: text with outer blanks, quotes, a comma and a line break, in files with their own column order.
    name = ' "Ann", the\nfirst '
    quoted = name.replace('"', '""')
    (tmp_path / "007.csv").write_text(f'Player ID,Name,PC dialy prices\n1,"{quoted}","{GOOD}"\nPlayer ID,Name,PC dialy prices\n')
    (tmp_path / "b.csv").write_text(f'PC dialy prices,Player ID\n"{GOOD}",2\n')
    (tmp_path / "notes.csv").write_text("about\nno cards here\n")
    report = csv_jobs.run_csv_folder(spark, str(tmp_path))
    assert {(r.dataset, r.player_id, r.name, r.current_price) for r in report.collect()} == {
        ("007", 1, name, 1000.0), ("b", 2, "0", 1000.0)}  # reports show a missing name as 0


def test_refreshed_csv_files_read_back(spark, tmp_path):
    cards, updates = tmp_path / "cards", tmp_path / "updates"
    cards.mkdir()
    updates.mkdir()
    (cards / "007.csv").write_text('Player ID,Name,PC dialy prices\n1, Ann ,[]\n2,Bob,[]\n')
    (updates / "u.csv").write_text(f'Player ID,dataset,New PC dialy prices\n1,007,"{GOOD}"\n1,007,\n')
    rows = csv_jobs.refresh_csv_files(spark, str(cards), str(updates)).collect()
    assert {(r.dataset, r.player_id, r.name, r.pc_prices) for r in rows} == {("007", 1, " Ann ", GOOD), ("007", 1, " Ann ", None)}


def test_streams_follow_a_changed_card_table(spark, tmp_path):
    folder = save(spark, tmp_path, [card(1, "007", GOOD)])
    spark.createDataFrame([], PRICE_UPDATES_SCHEMA).write.parquet(f"{folder}/price_updates.parquet")
    jobs = [stream_jobs.stream_upsert_prices, stream_jobs.stream_trade_report, stream_jobs.stream_price_points]
    assert [{r.player_id for r in job(spark, folder).collect()} for job in jobs] == [{1}] * 3
    save(spark, tmp_path, [card(2, "007", GOOD)])
    assert [{(r.dataset, r.player_id) for r in job(spark, folder).collect()} for job in jobs] == [{("007", 2)}] * 3


def test_failed_datasets_are_skipped(spark, tmp_path):
    folder = save(spark, tmp_path, [card(1, "good", GOOD), card(2, "bad", "['Oct 1, 2021', 10")])
    rows = model_jobs.run_all_datasets(spark, folder).collect()
    assert {(r.dataset, r.status, r.report_rows) for r in rows} == {("good", "ok", 1), ("bad", "failed", 0)}


def test_saved_models_predict_as_fitted(spark, tmp_path):
    folder = save(spark, tmp_path, [card(i, "a", GOOD) for i in range(12)])
    assert [(r.max_abs_diff, r.codes_equal) for r in model_jobs.model_roundtrip(spark, folder).collect()] == [(0.0, True)]
