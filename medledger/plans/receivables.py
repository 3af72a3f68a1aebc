"""Monthly closing of receivables, as the books stood at the time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.functions.columns import money, round_money
from medledger.plans.silver import Silver

FIRST_MONTH, LAST_MONTH = date(2024, 1, 1), date(2024, 6, 1)


def _midnight(day: Column) -> Column:
    """00:00 UTC of a date, whatever the session's time zone."""
    return F.timestamp_seconds(F.unix_date(day) * 86_400)


def receivables_rollforward(transactions: DataFrame, first: date = FIRST_MONTH, last: date = LAST_MONTH) -> DataFrame:
    """Opening balance, movements and closing balance per hospital and month, from the history of transactions.

    The balances are summed over all versions valid at a month's start and end,
    the movements over the transactions' changes between the two.  A month in
    which both don't agree, such as one with overlapping versions, fails the run.
    """
    months = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month")))
    versions = transactions.where(F.col("TransactionKey").isNotNull()).select(
        "hospital_source", "TransactionKey", "inserted_date", "modified_date", months.alias("month"),
        *[F.coalesce(money(c), money(F.lit(0))).alias(c) for c in ("Amount", "PaidAmount")])

    def valid(moment: Column) -> Column:
        return (F.col("inserted_date") < moment) & (F.col("modified_date").isNull() | (F.col("modified_date") >= moment))

    versions = versions.withColumns({
        "at_start": valid(_midnight(F.col("month"))), "at_end": valid(_midnight(F.add_months("month", 1)))}).where("at_start or at_end")
    books = F.struct("Amount", "PaidAmount")
    owed = F.col("Amount") - F.col("PaidAmount")
    changes = versions.groupBy("hospital_source", "month", "TransactionKey").agg(
        F.sum(F.when(F.col("at_start"), owed)).alias("opening"), F.sum(F.when(F.col("at_end"), owed)).alias("closing"),
        F.max_by(F.when(F.col("at_start"), books), F.when(F.col("at_start"), F.col("inserted_date"))).alias("old"),
        F.max_by(F.when(F.col("at_end"), books), F.when(F.col("at_end"), F.col("inserted_date"))).alias("new"))
    nothing = money(F.lit(0))
    is_new = F.col("old").isNull()

    def change(name: str) -> Column:
        return F.coalesce(F.col(f"new.{name}"), nothing) - F.coalesce(F.col(f"old.{name}"), nothing)

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), nothing)

    closed = changes.groupBy("hospital_source", "month").agg(
        total(F.col("opening")).alias("opening"), F.count_if(is_new).alias("new_transactions"),
        total(F.when(is_new, change("Amount"))).alias("charges"), total(F.when(~is_new, change("Amount"))).alias("corrections"),
        total(change("PaidAmount")).alias("payments"), total(F.col("closing")).alias("closing"),
        F.count("new").alias("open_at_end")).where("open_at_end > 0")
    balanced = F.col("closing") == F.col("opening") + F.col("charges") + F.col("corrections") - F.col("payments")
    problem = F.concat(F.lit("receivables do not balance: "), F.coalesce("hospital_source", F.lit("no hospital")), F.lit(" "), F.col("month"))
    return closed.select(
        "hospital_source", "month", round_money("opening").alias("opening"), "new_transactions",
        *[round_money(c).alias(c) for c in ("charges", "corrections", "payments")],
        F.when(balanced, round_money("closing")).otherwise(F.raise_error(problem).cast("double")).alias("closing"))


def receivables_rollforward_job(spark: SparkSession, root: str) -> DataFrame:
    return receivables_rollforward(Silver(spark, root).transactions)
