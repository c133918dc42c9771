"""Text fragments for the reference SQL (DuckDB dialect) kept beside the
queries as their tests: exact rounding, whole hours, status keys."""

from __future__ import annotations


def round_ratio(num: str, den: str, scale: int, num_scale: int = 0, precision: int = 18) -> str:
    """``num / 10**num_scale / den`` rounded half away from zero, in integers."""
    d = f"(CAST({den} AS HUGEINT) * {10 ** num_scale})"
    n = f"CAST({num} AS HUGEINT)"
    q = f"(sign({n}) * ((2 * abs({n}) * {10 ** scale} + {d}) // (2 * {d})))"
    value = f"CAST({q} AS DECIMAL(38,{scale})) * {'0.' + '0' * (scale - 1) + '1' if scale else '1'}"
    return f"CASE WHEN {d} = 0 THEN NULL ELSE CAST({value} AS DECIMAL({precision},{scale})) END"


def cents(x: str) -> str:
    return f"CAST(({x}) * 100 AS HUGEINT)"


def hours(start: str, end: str) -> str:
    """Whole hours from start to end, truncated toward zero."""
    us = f"(epoch_us({end}) - epoch_us({start}))"
    return f"(sign({us}) * (abs({us}) // 3600000000))"


def key(x: str) -> str:
    return f"lower(trim({x}))"


def money(x: str) -> str:
    return f"CAST({x} AS DECIMAL(18,2))"


def month(x: str) -> str:
    return f"strftime({x}, '%Y-%m')"


def order_amount(lines: str = "lines") -> str:
    return f"coalesce(list_sum(list_transform({lines}, lambda x: coalesce(x.price_charged, 0))), 0)"
