"""Checked inserts and updates refuse rule-breaking rows and keep the rest."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from innsight.operators.writes import append_rows, update_rows
from innsight.sources.tables import conform_rows
from tests.conftest import snapshot


def _base(spark):
    return snapshot(
        spark,
        guest=[{"customer_id": 1, "full_name": "Ann", "email": "a@example.com", "phone": "1", "id_number": "A"}],
        staff=[{"staff_id": 1, "full_name": "Sam", "job_title": "Desk", "department": "Front"}],
        reservation=[{"reservation_id": 1, "customer_id": 1, "staff_id": 1, "check_in_date": dt.date(2026, 1, 1),
                      "check_out_date": dt.date(2026, 1, 3), "num_guests": 1, "status": "Confirmed"}],
    )


def test_conform_fills_defaults_only_for_omitted_columns(spark):
    rows = spark.createDataFrame([(5, 1, 1, dt.date(2026, 2, 1), dt.date(2026, 2, 4), None)],
                                 "reservation_id long, customer_id long, staff_id long, check_in_date date, "
                                 "check_out_date date, status string")
    row = conform_rows(rows, "reservation").collect()[0]
    assert row.num_guests == 1 and row.status is None and row.num_nights == 3


def test_append_rows_refuses_duplicates_orphans_and_bad_dates(spark):
    t = _base(spark)
    rows = spark.createDataFrame(
        [(1, 1, 1, dt.date(2026, 2, 1), dt.date(2026, 2, 3)),     # key already used
         (2, 9, 1, dt.date(2026, 2, 1), dt.date(2026, 2, 3)),     # unknown guest
         (3, 1, 1, dt.date(2026, 2, 5), dt.date(2026, 2, 3)),     # check-out before check-in
         (4, 1, 1, dt.date(2026, 2, 1), dt.date(2026, 2, 3))],
        "reservation_id long, customer_id long, staff_id long, check_in_date date, check_out_date date")
    t2, rejected = append_rows(t, "reservation", rows)
    got = {r.row_key: r.rules for r in rejected.collect()}
    assert got == {"1": ["duplicate_key"], "2": ["fk:customer_id"], "3": ["check_out_after_check_in"]}
    stays = {r.reservation_id: (r.num_guests, r.status) for r in t2.reservation.collect()}
    assert stays == {1: (1, "Confirmed"), 4: (1, "Confirmed")}


def test_update_rows_reverts_rule_breaking_changes(spark):
    t = _base(spark)
    t2, rejected = update_rows(t, "reservation", F.col("reservation_id") == 1,
                               {"check_out_date": F.lit(dt.date(2025, 12, 1))})
    assert [r.row_key for r in rejected.collect()] == ["1"]
    assert t2.reservation.collect()[0].check_out_date == dt.date(2026, 1, 3)
    t3, rejected = update_rows(t, "reservation", F.col("reservation_id") == 1, {"num_guests": F.lit(2)})
    assert rejected.count() == 0 and t3.reservation.collect()[0].num_guests == 2
