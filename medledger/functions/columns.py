"""Column expressions used across the silver and gold layers.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Money is summed as decimal and rounded once (half up), so results do not
depend on the order in which partial sums meet.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money is carried as decimal while summing; 8 decimals keep doubles with two
# decimals exact, and 22 integer digits leave room for very large totals.
MONEY = DecimalType(30, 8)
MS_PER_DAY = 86_400_000
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
AMOUNT_TEXT = r"^-?[0-9]+(\.[0-9]{1,2})?$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def source_key(id_col: str | Column, source: str | Column) -> Column:
    """Cross-source key ``id-source``; NULL when either part is NULL."""
    return F.concat(col(id_col), F.lit("-"), col(source))


def any_null(cols: Iterable[str]) -> Column:
    """True when any of the columns is NULL; empty text counts as a value."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def second_token(c: str | Column) -> Column:
    """Second hyphen-separated token (``H1-PROV0007`` -> ``PROV0007``); NULL if none."""
    return F.get(F.split(col(c), "-", -1), 1)


def full_name(first: str | Column, last: str | Column) -> Column:
    """Display name ``First, Last``; NULL when either part is NULL."""
    return F.concat(col(first), F.lit(", "), col(last))


def money(c: str | Column) -> Column:
    return col(c).cast(MONEY)


def money_text(c: str | Column) -> Column:
    """Text read as a decimal number; unreadable text gives NULL."""
    return col(c).try_cast(MONEY)


def sum_money(c: str | Column) -> Column:
    """Exact decimal sum (NULL when there is no non-NULL value)."""
    return F.sum(money(c))


def round_money(c: str | Column) -> Column:
    """Round a decimal half up to 2 places and hand it out as a double."""
    return F.round(col(c), 2).cast("double")


def pct_count(n: str, d: str) -> Column:
    """``n / d * 100`` rounded half up to 2 places for non-negative counts; NULL when d is 0.

    Integer arithmetic keeps the rounding exact.
    """
    return F.when(F.col(d) > 0, F.expr(f"((20000 * `{n}` + `{d}`) div (2 * `{d}`))") / F.lit(100.0)).otherwise(
        F.lit(None).cast("double")
    )


def rounded_ratio(n: Column, d: Column, scale: int) -> Column:
    """``n / d * scale`` rounded half up to 2 places.

    The quotient comes from an exact remainder: decimal division keeps few
    places, and rounding its result would round twice.
    """
    top, bottom = F.abs(n) * (200 * scale) + F.abs(d), F.abs(d) * 2
    return ((top - top % bottom) / bottom).cast("double") * F.signum(n) * F.signum(d) / 100


def pct_money(n: str | Column, d: str | Column) -> Column:
    """Decimal ``n / d * 100`` rounded half up to 2 places; NULL when d is 0 or NULL."""
    n, d = col(n), col(d)
    return F.when(d != 0, rounded_ratio(n, d, 100))


def mean_money(total: str | Column, count: str | Column) -> Column:
    """Exact mean of a decimal sum over a count, rounded half up to 2 places."""
    total, count = col(total), col(count)
    return F.when(count > 0, rounded_ratio(total, count, 1))


def date_of_millis(c: str | Column) -> Column:
    """UTC date of epoch milliseconds (the session runs in UTC)."""
    return F.to_date(F.timestamp_millis(col(c)))


def iso_date(c: str | Column) -> Column:
    """A real calendar date written ``yyyy-MM-dd``, else NULL."""
    c = col(c)
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def is_status(c: str | Column, status: str, trim: bool = False) -> Column:
    """Status test ignoring case; white space counts unless ``trim``."""
    c = col(c)
    if trim:
        c = F.trim(c)
    return F.coalesce(F.lower(c) == F.lit(status.lower()), F.lit(False))


def load_date_parts(ts: str | Column):
    """Load date of a timestamp as ``ddMMyyyy`` text and as year, month and day numbers."""
    ts = col(ts)
    return (F.date_format(ts, "ddMMyyyy").alias("load_date"), F.year(ts).alias("year"),
            F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"))


def row_digest(columns: Iterable[str | Column]) -> Column:
    """16 bytes that are equal for equal rows only; NULL differs from empty text."""
    return F.unhex(F.md5(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})))
