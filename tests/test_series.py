from pricetide.operators.series import parse_lines, shuffled, validation_roles


def line(label, values, tail=""):
    return "\t".join([label] + [repr(v) for v in values]) + tail


def test_parse_lines(spark):
    good = [0.5] * 128
    rows = [
        (1, "train", line("1", good)),
        (2, "test", line("-1.0000000e+00", good, "\t")),        # stray tab at the end
        (3, "train", line("1", good[:100])),                     # too few readings
        (4, "train", line("1", good[:127] + [float("nan")])),   # a NaN reading
        (5, "train", line("2", good)),                           # unknown class
        (1, "train", line("1", good)),                           # exact repeat
    ]
    df = spark.createDataFrame(rows, "series_id long, split string, line string")
    got = {r.series_id: (r.reason, r.label, None if r.readings is None else len(r.readings))
           for r in parse_lines(df).collect()}
    assert got == {
        1: (None, 1, 128),
        2: (None, -1, 128),
        3: ("field_count", None, None),
        4: ("not_a_number", None, None),
        5: ("label", None, None),
    }


def test_validation_is_last_fifth(spark):
    df = spark.createDataFrame([(i, 0) for i in range(10)], "series_id long, label int")
    roles = validation_roles(shuffled(df)).collect()
    assert sorted(r.rank for r in roles if r.role == "validation") == [9, 10]
