"""Reading raw scrape files. All rows here are made up for the test."""

import csv
import gzip

from pricetide.operators.cards import price_points, reduce_cards
from pricetide.operators.series import parse_lines, valid_series
from pricetide.plans.csv_jobs import run_csv_folder
from pricetide.session import work_root
from pricetide.sources.files import CARD_HEADERS, CSV_TEXT, read_card_csv, read_series_tsv, read_update_csv, write_csv


def test_card_csv(spark, tmp_path):
    headers = list(CARD_HEADERS) + ["Pace"]
    rows = [
        ["7", "Ada, the first", "Gold Rare", "ST", "88", "['Oct 1, 2021', 1000, 'Oct 2, 2021', 1100]", "[]", "[]",
         "['1,234', '567', '89']", "['-', '-', '-']", "['1', '2', '3']", "", "", "", "12", "13", "14", "[1, 2]",
         "Oct 1, 2021", "2021-10-03", "http://example.invalid/7", "91"],
        headers,  # the header repeated as a data row
        ["8", 'Bo "B"', "Icon", "CM", "91", "[]", "[]", "[]", "", "", "", "", "", "", "", "", "", "", "", "2021-10-03",
         "http://example.invalid/8", ""],
    ]
    path = tmp_path / "players_2022.csv"
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(headers)
        w.writerows(rows)
    cards = read_card_csv(spark, str(path))
    got = {r.player_id: r for r in cards.collect()}
    assert set(got) == {7, 8}
    assert got[7].dataset == "players_2022" and got[7].name == "Ada, the first" and got[7].rating == 88
    assert got[7].pace == 91 and got[8].name == 'Bo "B"'
    points = price_points(reduce_cards(cards.drop("pace")), ["pc"]).collect()
    assert sorted((p.pos, p.price) for p in points) == [(0, 1000.0), (1, 1100.0)]


def test_update_csv(spark, tmp_path):
    path = tmp_path / "updated_prices_2022.csv"
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(["Player ID", "Name", "New PC dialy prices", "New Xbox dialy prices", "New PS dialy prices"])
        w.writerow(["7", "Ada", "['Oct 1, 2021', 1000]", "", "[]"])
    r = read_update_csv(spark, str(path), "players_2022").first()
    assert (r.batch_file, r.dataset, r.player_id, r.new_xbox_prices) == ("updated_prices_2022.csv", "players_2022", 7, None)
    assert r.loaded_at is not None and r.scraped_at == r.loaded_at


def test_series_tsv(spark, tmp_path):
    good = "\t".join(["1"] + ["0.5"] * 128)
    (tmp_path / "S_TRAIN.tsv").write_text(good + "\n" + good + "\n")
    (tmp_path / "S_TEST.tsv").write_text("\t".join(["-1.0000000e+00"] + ["0.25"] * 128) + "\n")
    lines = read_series_tsv(spark, str(tmp_path / "*.tsv"))
    series = valid_series(parse_lines(lines)).collect()
    assert sorted((s.split, s.label) for s in series) == [("test", -1), ("train", 1), ("train", 1)]


def test_a_damaged_file_is_set_aside(spark, tmp_path):
    text = "Player ID,Name,Data-version,Position,Rating,PC dialy prices,Scrape Date\n" + "".join(
        f"{i},N{i},Gold,ST,80,\"['Oct 1, 2021', {500 + i}, 'Oct 2, 2021', {600 + i}]\",2021-10-03\n" for i in range(400)
    )
    (tmp_path / "players_2021.csv").write_text(text)
    damaged = bytearray(gzip.compress(text.encode()))
    damaged[len(damaged) // 2 :] = b"\x00" * 40  # deliberately corrupted
    (tmp_path / "players_2022.csv.gz").write_bytes(bytes(damaged))
    (tmp_path / "notes.csv").write_text("a,b\n1,2\n")
    report = run_csv_folder(spark, str(tmp_path))
    assert {r.dataset for r in report.select("dataset").distinct().collect()} == {"players_2021"} and report.count() == 400
    listed = spark.read.parquet(f"{work_root(spark, str(tmp_path))}/csv_folder/skipped_files").collect()
    assert {r.file.rsplit("/", 1)[-1]: r.reason[:9] for r in listed} == {"players_2022.csv.gz": "cannot be", "notes.csv": "no Player"}


def test_an_export_keeps_the_files_of_other_datasets(spark, tmp_path):
    path = f"{tmp_path}/export"
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "dataset string, name string")
    write_csv(rows(("a", "x"), ("b", "y")), path, {"Name": "name"}, keep_others=True)
    write_csv(rows(("b", "z, 1")), path, {"Name": "name"}, keep_others=True)
    read = lambda: sorted(tuple(r) for r in spark.read.options(**CSV_TEXT).csv(path).select("dataset", "Name").collect())
    assert read() == [("a", "x"), ("b", "z, 1")]
    write_csv(rows(("b", "w")), path, {"Name": "name"})
    assert read() == [("b", "w")]


def test_written_csv_files_stay_small(spark, tmp_path):
    rows = spark.range(25_000).coalesce(1).selectExpr("id", "concat('a\\n', id) AS name", "'d' AS dataset")
    write_csv(rows, str(tmp_path / "out"), {"Player ID": "id"})
    files = list((tmp_path / "out" / "dataset=d").glob("*.csv"))
    assert len(files) == 3
    back = spark.read.options(**CSV_TEXT).csv(str(tmp_path / "out"))
    assert back.selectExpr("count(*)", "count(DISTINCT `Player ID`, name)").first() == (25_000, 25_000)
