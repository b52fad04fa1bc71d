from pyspark.sql import functions as F

from pricetide.functions.triples import triple_elements, triple_value


def values(spark, cell):
    df = spark.createDataFrame([(cell,)], "cell string")
    el = triple_elements(F.col("cell"))
    r = df.select(*[triple_value(el, i).alias(f"v{i}") for i in range(3)]).first()
    return (r.v0, r.v1, r.v2)


def test_triple_formats(spark):
    assert values(spark, "['1,234', '567', '89']") == (1234.0, 567.0, 89.0)
    assert values(spark, "['1,234','567','89']") == (1234.0, 567.0, 89.0)
    assert values(spark, "['1,234', '567', 89]") == (1234.0, 567.0, 89.0)
    assert values(spark, "['-', '-', '-']") == (0.0, 0.0, 0.0)
    assert values(spark, None) == (0.0, 0.0, 0.0)
    assert values(spark, "['1', '2']") == (0.0, 0.0, 0.0)
    assert values(spark, "\t['1,234', '\t567\n', ' 89']\r\n") == (1234.0, 567.0, 89.0)
