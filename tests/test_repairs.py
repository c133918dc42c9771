"""Jobs that repair the tables: their written versions keep the laws they promise."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from innsight.operators.billing import stay_totals
from innsight.operators.guests import duplicate_guest_clusters
from innsight.plans import run
from innsight.sources.tables import load_tables


@pytest.fixture
def versions(monkeypatch):
    """The folders that jobs write in this test."""
    folders, write = [], run.write_snapshot
    monkeypatch.setattr(run, "write_snapshot", lambda *a, **k: folders.append(write(*a, **k)) or folders[-1])
    return folders


def test_missing_invoices_are_raised_once(spark, data_dir, versions):
    base = os.path.join(data_dir, "sf0.001")
    before = load_tables(spark, base)
    first = run.raise_missing_invoices(spark, base)
    made = first.filter("accepted").orderBy(F.desc("source"), "source_id").collect()
    last = before.invoice.agg(F.max("invoice_id")).first()[0]
    assert made and [r.invoice_id for r in made] == list(range(last + 1, last + 1 + len(made)))
    after = load_tables(spark, versions[0], strict=True)
    assert after.invoice.count() == before.invoice.count() + len(made)
    stays = [r for r in made if r.source == "stay"]
    totals = {r.reservation_id: r.total for r in stay_totals(
        before, spark.createDataFrame([(r.source_id,) for r in stays], "reservation_id long")).collect()}
    assert all(r.total_amount == totals[r.source_id] for r in stays)
    key = lambda df: sorted(map(tuple, df.filter("not accepted").collect()))
    again = run.raise_missing_invoices(spark, versions[0])
    assert again.filter("accepted").count() == 0 and key(again) == key(first)


def test_merged_guests_leave_no_duplicates(spark, data_dir, versions):
    base = os.path.join(data_dir, "sf0.001")
    before = load_tables(spark, base)
    clusters = duplicate_guest_clusters(before)
    merged = run.merge_duplicate_guests(spark, base).collect()
    after = load_tables(spark, versions[0], strict=True)
    assert {r.customer_id for r in merged} == {r.cluster_id for r in clusters.collect()} and merged
    assert duplicate_guest_clusters(after).count() == 0
    assert after.guest.count() == before.guest.count() - sum(r.guests_merged - 1 for r in merged)
    gone = clusters.filter("customer_id != cluster_id").select("customer_id")
    moved = 0
    for name in ("reservation", "hall_event", "invoice", "guest_feedback"):
        assert after[name].count() == before[name].count()
        assert after[name].join(gone, "customer_id", "left_semi").count() == 0
        moved += before[name].join(gone, "customer_id", "left_semi").count()
    assert moved == sum(r.rows_moved for r in merged)


def test_changes_lead_from_the_start_to_the_last_version(spark, data_dir, versions):
    base = os.path.join(data_dir, "sf0.001")
    got = {(r.table_name, r.row_key): r.change for r in run.snapshot_changes(spark, base).collect()}
    before, after = load_tables(spark, base), load_tables(spark, versions[-1], strict=True)
    want = {}
    for name, key in (("reservation", 1), ("reservation_room", 2), ("dining_order", 1), ("invoice", 1), ("payment", 1), ("room", 1)):
        old, new = ([tuple(map(str, r)) for r in t[name].select(*before[name].columns).collect()] for t in (before, after))
        assert len(set(old)) <= len(set(new))
        known = {r[:key] for r in old}
        want |= {(name, "|".join(r[:key])): "updated" if r[:key] in known else "inserted" for r in set(new) - set(old)}
    assert got == want
    assert {"inserted", "updated"} == set(got.values()) and len(versions) == 2
