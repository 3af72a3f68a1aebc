"""Money expressions against exact decimal arithmetic."""

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from medledger.functions.columns import mean_money, pct_money, sum_money

CASES = [("12344999.97", "100000000"), ("1", "3"), ("-1", "8"), ("0.005", "1"), ("2", "-3"), ("0", "5"), ("7", "0"), (None, "2")]


def test_ratios_are_rounded_once(spark):
    rows = spark.createDataFrame([(k, *map(lambda v: v and Decimal(v), c)) for k, c in enumerate(CASES)],
                                 "id int, n decimal(30,8), d decimal(30,8)")
    summed = rows.groupBy("id").agg(sum_money("n").alias("n"), sum_money("d").alias("d"))
    got = {r.id: r.p for r in summed.select("id", pct_money("n", "d").alias("p")).collect()}
    for k, (n, d) in enumerate(CASES):
        exact = None if n is None or Decimal(d) == 0 else float(
            (Decimal(n) * 100 / Decimal(d)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        assert got[k] == exact
    mean = rows.where("id = 0").select(mean_money(F.col("n"), F.lit(100000000) / 100).alias("m")).first().m
    assert mean == 12.34
