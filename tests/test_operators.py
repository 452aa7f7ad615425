"""Ranking, nesting and body helpers on small rows built here, odd rows included."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from tendara.functions.body import BODY, number, parse_body, present, text, truthy
from tendara.operators.ranking import first_per_key, max_before, number_rows, page_rows, top_n_per_key


def _rows(spark):
    # A hot key holding most rows, a null key, ties and null order values.
    data = [("hot", i % 7 if i % 5 else None, f"id{i:04d}") for i in range(300)]
    data += [(None, 3, "n1"), (None, None, "n2"), ("cold", 1, "c1"), ("cold", 1, "c0")]
    return spark.createDataFrame(data, "k string, v int, id string")


def test_number_rows_matches_row_number(spark):
    df = _rows(spark)
    order = [F.col("v").desc_nulls_first(), F.col("id").asc()]
    got = {r.id: r.position for r in number_rows(df, order, within=["k"]).collect()}
    want = {r.id: r.p for r in df.withColumn(
        "p", F.row_number().over(Window.partitionBy("k").orderBy(*order))).collect()}
    assert got == want
    glob = {r.id: r.position for r in number_rows(df, order).collect()}
    want_g = {r.id: r.p for r in df.withColumn("p", F.row_number().over(Window.orderBy(*order))).collect()}
    assert glob == want_g


def test_page_rows_is_a_slice_of_the_whole_order(spark):
    df = _rows(spark)
    order = [F.col("v").asc_nulls_last(), F.col("id").asc()]
    whole = {r.position: r.id for r in number_rows(df, order).collect()}
    page = page_rows(df, order, page=3, limit=25).collect()
    assert [r.position for r in page] == list(range(51, 76))
    assert all(whole[r.position] == r.id for r in page)


def test_top_n_and_first_per_key(spark):
    df = _rows(spark)
    top = top_n_per_key(df, ["k"], [F.col("id").asc()], 2).collect()
    assert sorted((r.k or "", r.id) for r in top) == [("", "n1"), ("", "n2"), ("cold", "c0"), ("cold", "c1"),
                                                      ("hot", "id0000"), ("hot", "id0001")]
    first = {r.k: r.id for r in first_per_key(df, ["k"], [F.col("v").isNull(), F.col("v"), F.col("id")],
                                               ["id"]).collect()}
    assert first["cold"] == "c0" and first["hot"] == "id0007" and first[None] == "n1"


def test_body_truthiness_and_numbers(spark):
    # Bodies made up for the test, including malformed and non-object JSON.
    bodies = ['{"a": "0", "b": 0, "c": " ", "d": "", "e": false, "f": null, "g": [], "h": "12.5", "i": "x"}',
              '{"a"', None, '[1]']
    df = spark.createDataFrame([(b,) for b in bodies], "body string").withColumn(BODY, parse_body("body"))
    r = df.select(*[truthy(c).alias(c) for c in "abcdefgz"], present("f").alias("pf"),
                  number("h").alias("h"), number("i").alias("i"), text("b").alias("tb")).collect()
    assert tuple(r[0])[:8] == (True, False, True, False, False, False, True, False)
    assert r[0].pf is False and r[0].h == 12.5 and r[0].i is None and r[0].tb == "0"
    for bad in r[1:]:
        assert not any(tuple(bad)[:8])


def test_month_end_clamp(spark):
    r = spark.createDataFrame([(dt.datetime(2026, 1, 31, 10, 30),)], "ts timestamp").select(
        (F.col("ts") + F.make_ym_interval(F.lit(0), F.lit(1))).alias("end")).first()
    assert r.end == dt.datetime(2026, 2, 28, 10, 30)


def test_max_before_matches_window(spark):
    # Rows made up for the test: ties in the order key are broken by id; nulls in the value.
    data = [(i // 3, f"r{i:03d}", (i * 37) % 101 if i % 11 else None) for i in range(200)]
    df = spark.createDataFrame(data, "t int, id string, v int")
    order = [F.col("t").asc(), F.col("id").asc()]
    got = {r.id: r.before for r in max_before(df, order, "v", "before").collect()}
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    want = {r.id: r.before for r in df.withColumn("before", F.max("v").over(w)).collect()}
    assert got == want
