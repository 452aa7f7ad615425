"""Which texts count as numbers in request bodies."""

from tendara.functions.body import BODY, number, parse_body


def test_only_decimal_texts_are_numbers(spark):
    values = {'"NaN"': None, '"12d"': None, '"Infinity"': None, '" 12.5 "': 12.5, '"1e2"': 100.0, "7": 7.0, '""': None, "null": None, "true": None}
    rows = spark.createDataFrame([(k, f'{{"x": {k}}}') for k in values], "k string, body string")
    assert {r.k: r.n for r in rows.withColumn(BODY, parse_body("body")).select("k", number("x").alias("n")).collect()} == values
