"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_key(c: str | Column) -> Column:
    """A status as compared by the rules: surrounding spaces removed, lower case."""
    return F.lower(F.trim(col(c)))


def is_status(c: str | Column, value: str) -> Column:
    """True when the status equals ``value`` ignoring case and spaces; NULL for NULL."""
    return status_key(c) == F.lit(value.lower())


def is_not_status(c: str | Column, value: str) -> Column:
    """True when the status is some other value; NULL for a NULL status."""
    return status_key(c) != F.lit(value.lower())


def status_in(c: str | Column, values: tuple[str, ...]) -> Column:
    return status_key(c).isin([v.lower() for v in values])


def canonical(c: str | Column, allowed: tuple[str, ...]) -> Column:
    """The canonical spelling when the value matches an allowed one ignoring case
    and surrounding spaces; any other value is kept as it is."""
    key = status_key(c)
    out = None
    for value in allowed:
        cond = key == F.lit(value.lower())
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out.otherwise(col(c))


def nights(check_in: str | Column = "check_in_date", check_out: str | Column = "check_out_date") -> Column:
    """Nights of a stay: check-out minus check-in in days (NULL if either is NULL)."""
    return F.datediff(col(check_out), col(check_in))


def _micros_of_day(c: Column) -> Column:
    return ((F.hour(c) * 3600 + F.minute(c) * 60).cast("long") * 1_000_000
            + F.date_format(c, "ssSSSSSS").cast("long"))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Wall-clock microseconds from start to end of two zone-less timestamps,
    from their calendar days and times of day, so no time zone (and no
    daylight-saving change) enters."""
    s, e = col(start), col(end)
    days = F.datediff(F.to_date(e), F.to_date(s)).cast("long")
    return days * 86_400_000_000 + _micros_of_day(e) - _micros_of_day(s)


def whole_hours(start: str | Column = "start_time", end: str | Column = "end_time") -> Column:
    """Whole hours from start to end, truncated toward zero."""
    us = micros_between(start, end)
    hours = F.floor(F.abs(us) / F.lit(3_600_000_000)).cast("long")
    return F.when(us < 0, -hours).otherwise(hours)


def month_text(c: str | Column) -> Column:
    """Year and month of a date or timestamp as ``yyyy-MM``."""
    return F.date_format(col(c), "yyyy-MM")


def money(c: str | Column, precision: int = 18) -> Column:
    return col(c).cast(f"decimal({precision},2)")


def zero_money() -> Column:
    return F.lit(Decimal("0.00")).cast("decimal(18,2)")


def order_amount(lines: str | Column = "lines") -> Column:
    """Sum of price_charged over an order's lines (already line totals), 0.00 with none."""
    return F.aggregate(
        col(lines), zero_money(),
        lambda acc, x: (acc + F.coalesce(x["price_charged"], F.lit(Decimal("0.00")))).cast("decimal(18,2)"),
    )


def unscaled(c: str | Column, scale: int) -> Column:
    """A decimal with ``scale`` places as an exact integer (decimal(38,0)) of its smallest unit."""
    return (col(c) * F.lit(10 ** scale)).cast("decimal(38,0)")


def round_ratio(num: str | Column, den: str | Column, scale: int, num_scale: int = 0,
                precision: int = 18) -> Column:
    """Exact ``num / 10**num_scale / den`` rounded half away from zero to ``scale`` places.

    ``num`` and ``den`` are integral columns (counts, or amounts given in their
    smallest unit with ``num_scale`` places). Rounding happens once, in integers,
    so no intermediate rounding can move the last digit. NULL when ``den`` is 0
    or NULL.
    """
    n = col(num).cast("decimal(38,0)")
    d = (col(den).cast("decimal(38,0)") * F.lit(10 ** num_scale)).cast("decimal(38,0)")
    a = (F.abs(n) * F.lit(2 * 10 ** scale) + d).cast("decimal(38,0)")
    b = (d * F.lit(2)).cast("decimal(38,0)")
    whole = ((a - a % b) / b).cast("decimal(38,0)")
    signed = F.when(n < 0, -whole).otherwise(whole)
    value = (signed * F.lit(Decimal(1).scaleb(-scale))) if scale > 0 else signed
    out = value.cast(f"decimal({precision},{scale})")
    return F.when(d != 0, out)


def mean_rounded(total: str | Column, count: str | Column, total_scale: int, scale: int = 2,
                 precision: int = 18) -> Column:
    """Mean of values summing to ``total`` (a decimal with ``total_scale`` places, or an
    integer when 0) over ``count`` rows, rounded half away from zero."""
    n = unscaled(total, total_scale) if total_scale else col(total)
    return round_ratio(n, count, scale, num_scale=total_scale, precision=precision)


def wall_clock(value) -> Column:
    """A wall-clock timestamp literal without a zone (timestamp_ntz), read from
    its text so the session time zone plays no part."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
