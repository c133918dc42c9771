"""Streams equal their batch jobs for a split into several micro-batches, and a
restart over the same checkpoint repeats nothing."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from innsight.operators import commands
from innsight.sources.schema import SCHEMAS
from innsight.sources.tables import Snapshot, load_tables
from innsight.streaming import jobs


@pytest.fixture(scope="module")
def split_dir(spark, data_dir):
    """The sf0.001 payment and request tables cut into four files each, in id order."""
    src = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="innsight-split-")
    for name, key in (("payment", "payment_id"), ("desk_request", "request_seq")):
        df = spark.read.schema(SCHEMAS[name]).parquet(f"{src}/{name}.parquet")
        cuts = df.approxQuantile(key, [0.25, 0.5, 0.75], 0.0)
        bounds = [None, *cuts, None]
        for lo, hi in zip(bounds, bounds[1:]):
            part = df
            if lo is not None:
                part = part.filter(F.col(key) > lo)
            if hi is not None:
                part = part.filter(F.col(key) <= hi)
            # one file per chunk, written in id order so arrival order follows the ids
            part.coalesce(1).write.mode("append").parquet(f"{out}/{name}.parquet")
            time.sleep(1.1)
    return src, out


def _bag(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_invoice_settlement_stream_equals_batch(spark, split_dir):
    src, out = split_dir
    t = load_tables(spark, src)
    root = tempfile.mkdtemp(prefix="innsight-st1-")
    got = jobs.stream_invoice_settlement(t, jobs.payment_stream(spark, out, max_files=1), root)
    want = commands.settle_invoices(t, t.payment).filter("touched")
    cols = ["invoice_id", "amount_paid", "status"]
    assert _bag(got, cols) == _bag(want, cols)
    again = jobs.stream_invoice_settlement(t, jobs.payment_stream(spark, out, max_files=1), root)
    assert _bag(again, cols) == _bag(want, cols)


def test_daily_payments_stream_counts_each_payment_once(spark, split_dir):
    src, out = split_dir
    t = load_tables(spark, src)
    got = jobs.stream_daily_payments(jobs.payment_stream(spark, out, max_files=1), tempfile.mkdtemp())
    want = t.payment.dropDuplicates(["payment_id"]).groupBy(F.to_date("payment_date").alias("pay_date")).agg(
        F.count("payment_id").alias("payments"), F.sum("amount").cast("decimal(18,2)").alias("amount_total"))
    cols = ["pay_date", "payments", "amount_total"]
    assert _bag(got, cols) == _bag(want, cols)


def test_payment_request_stream_equals_batch(spark, split_dir):
    src, out = split_dir
    t = load_tables(spark, src)
    got = jobs.stream_payment_requests(t, jobs.request_stream(spark, out, max_files=1), tempfile.mkdtemp())
    _, want = commands.record_payments(t, t.desk_request.filter(F.col("command") == "pay"))
    cols = ["request_seq", "accepted", "new_id", "reason"]
    assert _bag(got, cols) == _bag(want, cols)


def test_booking_stream_equals_batch(spark, split_dir):
    src, out = split_dir
    t = load_tables(spark, src)
    got = jobs.stream_bookings(t, jobs.request_stream(spark, out, max_files=1), tempfile.mkdtemp())
    _, want = commands.create_reservations(t, t.desk_request.filter(F.col("command") == "book"))
    cols = ["request_seq", "accepted", "new_id", "reason"]
    assert _bag(got, cols) == _bag(want, cols)


def test_room_assignment_stream_equals_batch(spark, split_dir):
    src, out = split_dir
    t = load_tables(spark, src)
    got = jobs.stream_room_assignments(t, jobs.request_stream(spark, out, max_files=1), tempfile.mkdtemp())
    _, want = commands.assign_rooms(t, t.desk_request.filter(F.col("command") == "assign_room"))
    cols = ["request_seq", "accepted", "reason"]
    assert _bag(got, cols) == _bag(want, cols)


def test_room_status_stream_equals_batch(spark, split_dir):
    src, out = split_dir
    t = load_tables(spark, src)
    got = jobs.stream_room_status(t, jobs.request_stream(spark, out, max_files=1), tempfile.mkdtemp())
    _, want = commands.apply_status_changes(t, t.desk_request.filter(F.col("command") == "set_status"))
    cols = ["room_id", "status", "changed"]
    assert _bag(got, cols) == _bag(want, cols)


def test_overpayment_alerts_fire_once(spark, split_dir):
    src, out = split_dir
    t = load_tables(spark, src)
    root = tempfile.mkdtemp()
    got = jobs.stream_overpayment_alerts(t, jobs.payment_stream(spark, out, max_files=1), root)
    rows = got.collect()
    assert len({r.invoice_id for r in rows}) == len(rows)
    for r in rows:
        assert r.running_total > r.total_amount
    again = jobs.stream_overpayment_alerts(t, jobs.payment_stream(spark, out, max_files=1), root)
    assert again.count() == len(rows)


def test_overpayment_sums_carry_over_batches(spark):
    folder = tempfile.mkdtemp(prefix="innsight-pays-")
    for rows in ([(1, 1, "60"), (2, 2, "10"), (2, 2, "10")], [(3, 1, "60"), (4, 2, None)], [(5, 1, "-90"), (6, 1, "500"), (7, 2, "95"), (8, 3, "1")]):
        spark.createDataFrame(rows, "payment_id long, invoice_id long, amount string").selectExpr(
            "payment_id", "invoice_id", "timestamp'2026-01-01' AS payment_date", "CAST(amount AS decimal(10,2)) AS amount", "'Cash' AS method",
        ).coalesce(1).write.mode("append").parquet(f"{folder}/payment.parquet")
        time.sleep(1.1)
    invoices = spark.sql("SELECT id AS invoice_id, CAST(100 AS decimal(10,2)) AS total_amount FROM range(1, 3)")
    root = tempfile.mkdtemp()
    for _ in range(2):  # the second run resumes and repeats nothing
        got = jobs.stream_overpayment_alerts(Snapshot({"invoice": invoices}, names=()), jobs.payment_stream(spark, folder, max_files=1), root)
        assert _bag(got, ["invoice_id", "crossing_payment_id", "running_total"]) == [(1, 3, 120), (2, 7, 105)]
