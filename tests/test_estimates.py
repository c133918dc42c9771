"""Approximate aggregates stay within their error bounds; accounts hold the rights they were granted."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from innsight.operators.access import effective_privileges, grant_tables
from innsight.operators.approx import (
    approx_distinct_guests_by_month, approx_nights_quantiles, approx_top_menu_items,
)
from innsight.operators.billing import EXPORT_DAY
from innsight.sources.tables import load_tables


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "sf0.01"))


def test_distinct_guests_are_close(t):
    exact = dict(t.reservation.filter("check_in_date is not null").groupBy(
        F.date_format("check_in_date", "yyyy-MM")).agg(F.count_distinct("customer_id")).collect())
    got = {r.month: r.approx_guests for r in approx_distinct_guests_by_month(t).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[month] - n) <= max(1, 0.05 * n) for month, n in exact.items())


def test_night_quantiles_have_the_right_rank(t):
    stays = {r.reservation_id: (r.check_out_date - r.check_in_date).days for r in t.reservation.collect()
             if r.status and r.status.strip().lower() != "cancelled" and r.check_in_date and r.check_out_date
             and r.check_out_date > r.check_in_date}
    kinds = {r.room_id: r.room_type_id for r in t.room.collect()}
    pairs = {(r.reservation_id, kinds[r.room_id]) for r in t.reservation_room.collect() if r.room_id in kinds}
    got = approx_nights_quantiles(t).collect()
    assert {r.room_type_id for r in got} == {kind for stay, kind in pairs if stay in stays}
    for r in got:
        nights = [stays[stay] for stay, kind in pairs if kind == r.room_type_id and stay in stays]
        assert r.stays == len(nights)
        for value, share in ((r.p50, 0.5), (r.p90, 0.9)):
            below, upto = sum(n < value for n in nights), sum(n <= value for n in nights)
            assert below <= (share + 0.01) * len(nights) and upto >= (share - 0.01) * len(nights)


def test_top_items_are_all_above_the_share(t):
    lines = [line.item_id for r in t.dining_order.select("lines").collect() for line in r.lines or []]
    exact = {item: lines.count(item) for item in set(lines)}
    got = {r.item_id: r.approx_lines for r in approx_top_menu_items(t, share=0.01).collect()}
    assert got == {item: n for item, n in exact.items() if n > 0.01 * len(lines)}


def test_accounts_have_narrow_rights(spark):
    held = {tuple(r) for r in effective_privileges(*grant_tables(spark)).collect()}
    assert ("hotel_app_restaurant", "dining_order", "SELECT") in held
    for refused in (("invoice", "SELECT"), ("invoice", "DELETE"), ("sp_record_payment", "EXECUTE")):
        assert ("hotel_app_restaurant", *refused) not in held
    assert {r[1:] for r in held if r[0] == "hotel_app_login"} == {("app_user", "SELECT"), ("app_user", "UPDATE")}
    assert ("hotel_app_admin", "payment", "DELETE") in held and ("hotel_app_admin", "payment", "EXECUTE") not in held
