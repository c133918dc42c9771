"""Interval joins on half-open date ranges ``[in, out)``.

Two ranges on the same key overlap when ``a_in < b_out and a_out > b_in``. A
plain equi-join on the key compares every pair of a key's ranges, which grows
with the square of a room's history. Here the join key also carries a calendar
month: of any overlapping pair, the range starting earlier (or equal) must be a
proper range that contains the other's start, so one side is exploded over the
months it covers and the other is keyed by the month of its start. Each
overlapping pair then meets in exactly one month, and a key's candidates are
only the ranges touching that month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_index(d: Column) -> Column:
    """Months since year 0 of a date, as an integer."""
    return F.year(d) * 12 + F.month(d) - 1


def covered_months(d_in: Column, d_out: Column) -> Column:
    """The month indexes a proper range ``[d_in, d_out)`` touches."""
    return F.sequence(month_index(d_in), month_index(F.date_sub(d_out, 1)))


def _explode_months(df: DataFrame, d_in: str, d_out: str, name: str) -> DataFrame:
    return df.filter(F.col(d_in) < F.col(d_out)).withColumn(
        name, F.explode(covered_months(F.col(d_in), F.col(d_out))))


def _start_month(df: DataFrame, d_in: str, d_out: str, name: str) -> DataFrame:
    return df.filter(F.col(d_in).isNotNull() & F.col(d_out).isNotNull()).withColumn(
        name, month_index(F.col(d_in)))


def overlap_join(left: DataFrame, right: DataFrame, keys: list[str],
                 l_in: str, l_out: str, r_in: str, r_out: str) -> DataFrame:
    """All pairs of a ``left`` and a ``right`` row with equal ``keys`` whose ranges
    overlap, each once. Column names of the two sides must be distinct apart
    from ``keys``."""
    m = "_month"

    def overlaps() -> Column:
        return (F.col(l_in) < F.col(r_out)) & (F.col(l_out) > F.col(r_in))

    left_first = _explode_months(left, l_in, l_out, m).join(
        _start_month(right, r_in, r_out, m), keys + [m]
    ).filter((F.col(l_in) <= F.col(r_in)) & overlaps())
    right_first = _start_month(left, l_in, l_out, m).join(
        _explode_months(right, r_in, r_out, m), keys + [m]
    ).filter((F.col(l_in) > F.col(r_in)) & overlaps())
    return left_first.unionByName(right_first).drop(m)


def self_overlap_pairs(df: DataFrame, keys: list[str], id_col: str, d_in: str, d_out: str) -> DataFrame:
    """Each unordered pair of rows of ``df`` with equal ``keys`` and overlapping
    ranges, once, as columns ``a_*`` (lower id) and ``b_*`` (higher id)."""
    m = "_month"
    cols = [id_col, d_in, d_out]
    a = df.select(*keys, *[F.col(c).alias(f"l_{c}") for c in cols])
    b = df.select(*keys, *[F.col(c).alias(f"r_{c}") for c in cols])
    li, lo, lid = F.col(f"l_{d_in}"), F.col(f"l_{d_out}"), F.col(f"l_{id_col}")
    ri, ro, rid = F.col(f"r_{d_in}"), F.col(f"r_{d_out}"), F.col(f"r_{id_col}")
    joined = _explode_months(a, f"l_{d_in}", f"l_{d_out}", m).join(
        _start_month(b, f"r_{d_in}", f"r_{d_out}", m), keys + [m])
    earlier = (li < ri) | ((li == ri) & (lid < rid))
    pairs = joined.filter(earlier & (li < ro) & (lo > ri))
    low_is_left = lid < rid

    def pick(left_c: Column, right_c: Column, low: bool) -> Column:
        return F.when(low_is_left == F.lit(low), left_c).otherwise(right_c)

    return pairs.select(
        *keys,
        pick(lid, rid, True).alias(f"a_{id_col}"), pick(rid, lid, True).alias(f"b_{id_col}"),
        pick(li, ri, True).alias(f"a_{d_in}"), pick(lo, ro, True).alias(f"a_{d_out}"),
        pick(ri, li, True).alias(f"b_{d_in}"), pick(ro, lo, True).alias(f"b_{d_out}"),
    )


def nights_between(d_in: Column, d_out: Column) -> Column:
    """Every date ``d`` with ``d_in <= d < d_out``; empty for NULL or inverted ranges."""
    return F.when(d_in < d_out, F.sequence(d_in, F.date_sub(d_out, 1))).otherwise(
        F.array().cast("array<date>"))
