"""Positions from sub-buckets equal a plain row_number over each key."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from aloft.operators.ordinal import explode_range, positioned


def test_positions_match_row_number(spark):
    rng = random.Random(5)
    rows = [(k, round(rng.uniform(0, 60), 1), rng.choice([1.0, 2.0, None])) for k in (1, 2, 3) for _ in range(300)]
    rows += [(4, rng.uniform(0, 60), 0.0) for _ in range(3000)]          # one hot key
    df = spark.createDataFrame(rows, "k INT, t DOUBLE, v DOUBLE")
    order = [F.col("t").asc_nulls_first(), F.col("v").asc_nulls_first()]
    got, *_ = positioned(df, ["k"], order, F.floor(F.col("t") / 2), "pos")
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("k").orderBy(*order)) - 1)
    a = sorted((r.k, r.pos, r.t, r.v) for r in got.collect())
    b = sorted((r.k, r.pos, r.t, r.v) for r in want.collect())
    assert a == b


def test_explode_range(spark):
    df = spark.createDataFrame([(1, 0), (2, 1), (3, 10000)], "k INT, n INT")
    out = explode_range(df, F.col("n"), "i", chunk=999, spread_keys=["k"])
    counts = {r.k: (r.c, r.lo, r.hi) for r in out.groupBy("k").agg(
        F.count("*").alias("c"), F.min("i").alias("lo"), F.max("i").alias("hi")).collect()}
    assert 1 not in counts and counts[2] == (1, 0, 0) and counts[3] == (10000, 0, 9999)
