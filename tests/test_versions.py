"""Snapshot versions: later jobs read what earlier ones wrote."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from innsight.operators import commands
from innsight.plans import run
from innsight.sources.schema import TABLES
from innsight.sources.tables import SchemaMismatch, conform_rows, load_tables, read_table, table_folders, write_snapshot


def test_a_checked_out_stay_can_be_paid(spark, data_dir, monkeypatch):
    folders, write = [], run.write_snapshot
    monkeypatch.setattr(run, "write_snapshot", lambda *a, **k: folders.append(write(*a, **k)) or folders[-1])
    base = os.path.join(data_dir, "sf0.001")
    made = run.check_out(spark, base).filter("accepted").select("new_id")
    t = load_tables(spark, folders[0], strict=True)
    bill = t.invoice.join(made, F.col("new_id") == F.col("invoice_id")).filter("total_amount > 0").orderBy("invoice_id").first()
    assert bill.status == "Unpaid"

    request = t.desk_request.limit(1).select(*[
        F.lit(value).cast(t.desk_request.schema[name].dataType).alias(name) if name in (values := {
            "request_seq": 1, "command": "pay", "invoice_id": bill.invoice_id, "amount": bill.total_amount, "method": "Cash",
        }) and (value := values[name]) is not None else F.col(name) for name in t.desk_request.columns])
    outcomes, added, rewritten = commands.paid_invoices(t, request)
    assert outcomes.first().accepted
    paid = write_snapshot(rewritten, tempfile.mkdtemp(), added=added, base=folders[0])
    after = load_tables(spark, paid, strict=True)
    assert after.invoice.filter(F.col("invoice_id") == bill.invoice_id).first().status == "Paid"
    for name in TABLES:
        extra = {"invoice": made.count(), "payment": 1}.get(name, 0)
        assert after[name].count() == load_tables(spark, base)[name].count() + extra
    assert spark.read.parquet(table_folders(spark, paid)["payment"][-1]).count() == 1


def test_a_differing_file_fails_the_strict_read(spark, data_dir):
    rooms = load_tables(spark, os.path.join(data_dir, "sf0.001")).room
    out = tempfile.mkdtemp()
    rooms.write.parquet(f"{out}/room.parquet")
    assert read_table(spark, out, "room", strict=True).count() == rooms.count()
    rooms.withColumn("room_id", F.col("room_id").cast("string")).write.mode("append").parquet(f"{out}/room.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, out, "room", strict=True)


def _files(spark, path, name):
    return {f for f in load_tables(spark, path)[name].inputFiles()}


def test_a_command_rewrites_only_the_files_it_changes(spark, data_dir, monkeypatch):
    base, source = tempfile.mkdtemp(), load_tables(spark, os.path.join(data_dir, "sf0.001"))
    for name in TABLES:
        rows = source[name]
        (rows.repartitionByRange(12, rows.columns[0]) if name != "staff" else rows).write.parquet(f"{base}/{name}.parquet")
    folders, write = [], run.write_snapshot
    monkeypatch.setattr(run, "write_snapshot", lambda *a, **k: folders.append(write(*a, **k)) or folders[-1])
    one = source.desk_request.filter("command = 'pay'").join(source.invoice.select("invoice_id", "total_amount"), "invoice_id").filter("total_amount > 0")
    seq = one.orderBy("request_seq").first().request_seq
    requests = load_tables(spark, base).desk_request.filter(F.col("request_seq") == seq)
    t = load_tables(spark, base)
    outcomes, added, changed = commands.take_payments(t, requests)
    after = write_snapshot({"outcomes": outcomes}, tempfile.mkdtemp(), base=base, added=added, changed=changed)
    before, now = _files(spark, base, "invoice"), _files(spark, after, "invoice")
    if outcomes.first().accepted:
        assert len(before) == 12 and len(before & now) == 11
    assert load_tables(spark, after, strict=True).invoice.count() == source.invoice.count()
    run.check_out(spark, base)
    for name in ("reservation", "room", "dining_order"):
        whole = commands.check_out(t, t.desk_request.filter("command = 'check_out'"))[0][name]
        written = load_tables(spark, folders[0])[name].select(*whole.columns)
        assert written.exceptAll(whole).isEmpty() and whole.exceptAll(written).isEmpty()


def test_a_loaded_snapshot_reads_back_conformed(spark, data_dir, monkeypatch):
    folders, write = [], run.write_snapshot
    monkeypatch.setattr(run, "write_snapshot", lambda *a, **k: folders.append(write(*a, **k)) or folders[-1])
    base = os.path.join(data_dir, "sf0.001")
    run.snapshot_load(spark, base)
    loaded = load_tables(spark, folders[0], strict=True)
    for name in TABLES:
        expected = conform_rows(read_table(spark, base, name), name)
        assert loaded[name].columns == expected.columns
        assert loaded[name].exceptAll(expected).isEmpty() and expected.exceptAll(loaded[name]).isEmpty()
    run.create_reservations(spark, folders[0])
    after = load_tables(spark, folders[1], strict=True).reservation
    assert after.count() > loaded.reservation.count()
    assert after.filter("not num_nights <=> datediff(check_out_date, check_in_date)").isEmpty()
