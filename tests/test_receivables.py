"""The monthly closing of receivables."""

import os
from collections import defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from medledger.plans.receivables import receivables_rollforward, receivables_rollforward_job
from medledger.plans.silver import Silver

MONTHS = [date(2024, m, 1) for m in range(1, 8)]
SCHEMA = ("hospital_source string, TransactionKey string, Amount double, PaidAmount double, "
          "inserted_date timestamp, modified_date timestamp")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_closing_equals_the_books_at_each_month_end(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    books = [defaultdict(dict) for _ in MONTHS]
    for t in Silver(spark, root).transactions.collect():
        for month, book in zip(MONTHS, books):
            moment = datetime(month.year, month.month, 1)
            if t.TransactionKey is not None and t.inserted_date < moment and (t.modified_date is None or t.modified_date >= moment):
                book[t.hospital_source][t.TransactionKey] = [Decimal(repr(x or 0)) for x in (t.Amount, t.PaidAmount)]
    want = {}
    for month, before, after in zip(MONTHS, books, books[1:]):
        for hospital, end in after.items():
            start = before.get(hospital, {})
            new = end.keys() - start.keys()
            sums = (sum(a - p for a, p in start.values()), sum(end[k][0] for k in new),
                    sum(end[k][0] - start[k][0] for k in start), sum(p for _, p in end.values()) - sum(p for _, p in start.values()),
                    sum(a - p for a, p in end.values()))
            opening, *rest = (float(Decimal(x).quantize(Decimal("0.01"), ROUND_HALF_UP)) for x in sums)
            want[hospital, month] = (opening, len(new), *rest)
    got = receivables_rollforward_job(spark, root).collect()
    assert want and {(r.hospital_source, r.month): tuple(r)[2:] for r in got} == want


def test_movements_by_hand_and_a_month_that_does_not_balance(spark):
    day = lambda m, d: datetime(2024, m, d)
    rows = [("hos_a", "1", 100.0, 0.0, day(1, 5), day(2, 9)), ("hos_a", "1", 90.0, 40.0, day(2, 9), None),
            ("hos_a", "2", None, 5.0, day(2, 1), None), ("hos_a", None, 7.0, 0.0, day(1, 1), None)]
    got = receivables_rollforward(spark.createDataFrame(rows, SCHEMA), MONTHS[0], MONTHS[2]).orderBy("month").collect()
    assert [tuple(r)[2:] for r in got] == [
        (0, 1, 100, 0, 0, 100), (100, 1, 0, -10, 45, 45), (45, 0, 0, 0, 0, 45)]
    overlapping = [*rows, ("hos_a", "1", 80.0, 0.0, day(2, 7), None)]
    with pytest.raises(Exception, match="receivables do not balance: hos_a 2024-02-01"):
        receivables_rollforward(spark.createDataFrame(overlapping, SCHEMA)).collect()
