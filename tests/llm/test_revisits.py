from datetime import datetime, timedelta

from pricetide.llm import revisits

START = datetime(2024, 1, 1, 10, 30)
SCHEMA = "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, digest string, valid string"


def capture(i, url, minutes, status, tag=None, **headers):
    found = {k.replace("_", "-"): v for k, v in headers.items()} | ({"ETag": tag} if tag else {})
    at = None if minutes is None else START + timedelta(minutes=minutes)
    return (i, url, at, status, found, f"d{i}" if status == 200 else None, "x")


def test_revisits_find_the_latest_earlier_response(spark):
    u = "http://www.Example.com/a/?b=1&a=2#top"
    rows = [
        capture(1, u, 0, 200, '"x"', Content_Length="10", Server="one"),
        capture(2, "https://example.com/a?a=2&b=1", 5, 304, 'W/"x"', Content_Length="0", Server="two"),
        capture(3, u, 2000, 304, '"y"'),
        capture(4, u, 3000, 200, '"z"'), capture(5, u, 3000, 304, '"x"'), capture(6, u, 3001, 304),
        capture(7, "http://other.com", 1, 304), capture(8, None, 1, 304), capture(9, u, None, 304), capture(10, u, 3002, 404),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.record_id: r for r in revisits.resolve(df).collect()}
    assert {k: r.source_id for k, r in got.items()} == {2: 1, 3: 1, 5: 1, 6: 4, 7: None, 8: None, 9: None}
    assert {k: r.valid for k, r in got.items()} == {2: True, 3: False, 5: True, 6: None, 7: None, 8: None, 9: None}
    assert {h.name: h.value for h in got[2].headers} == {"content-length": "10", "server": "two", "etag": 'W/"x"'}
    assert [h.value for h in got[3].headers] == ['"y"']
    assert revisits.resolve(df.limit(0)).count() == 0


def test_many_captures_of_one_url_match_a_plain_search(spark):
    rows = [capture(i, "http://a.com/", (i * 37) % 900, 200 if i % 5 == 0 else 304, '"x"') for i in range(300)]
    full = sorted((r[2], r[0]) for r in rows if r[3] == 200)
    want = {r[0]: max((f for f in full if f[0] < r[2]), default=(None, None))[1] for r in rows if r[3] == 304}
    got = {r.record_id: r.source_id for r in revisits.resolve(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == want
