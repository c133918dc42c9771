"""Paths that only long chains, several id ranges or partial history reach."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from innsight.operators.graph import connected_components
from innsight.operators.writes import update_rows
from innsight.plans import run
from innsight.sources.tables import load_tables
from tests.conftest import snapshot


def test_long_chain_is_one_component(spark):
    step = 379  # visits 0..999 in a scattered order
    order = [k * step % 1000 for k in range(1000)]
    edges = [*zip(order, order[1:]), (2000, 2001), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {**dict.fromkeys(range(1000), 0), 2000: 2000, 2001: 2000}


def test_update_ignores_rules_broken_before(spark):
    t = snapshot(spark, reservation=[{
        "reservation_id": 1, "customer_id": 99, "staff_id": 99, "check_in_date": dt.date(2026, 1, 1),
        "check_out_date": dt.date(2026, 1, 3), "num_guests": 1, "status": "Confirmed"}])
    changed, refused = update_rows(t, "reservation", F.lit(True), {"num_guests": F.lit(2)})
    assert refused.count() == 0 and changed.reservation.first().num_guests == 2


def test_settled_invoices_keep_declared_types(spark, data_dir, monkeypatch):
    folders = []
    write = run.write_snapshot
    monkeypatch.setattr(run, "write_snapshot", lambda *a, **k: folders.append(write(*a, **k)) or folders[-1])
    assert run.settle_invoices(spark, f"{data_dir}/sf0.001").count() > 0
    declared = load_tables(spark, f"{data_dir}/sf0.001").invoice.schema
    written = spark.read.parquet(run.table_path(folders[0], "invoice")).schema
    assert [(f.name, f.dataType) for f in written] == [(f.name, f.dataType) for f in declared]
