"""Inserts, deletion, the archive and date changes keep their laws. Small rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from innsight.operators import billing, records, rooms, stay_dates
from innsight.plans import run
from innsight.sources.tables import load_tables, patched
from tests.conftest import snapshot

DAY = dt.date(2026, 8, 7)


@pytest.fixture
def versions(monkeypatch):
    folders, write = [], run.write_snapshot
    monkeypatch.setattr(run, "write_snapshot", lambda *a, **k: folders.append(write(*a, **k)) or folders[-1])
    return folders


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_live_and_archived_rows_are_the_input(spark, data_dir, versions):
    path = os.path.join(data_dir, "sf0.001")
    assert not run.archive_old_stays(spark, path).filter("archived").isEmpty()
    before, archive, live = load_tables(spark, path), load_tables(spark, versions[0]), load_tables(spark, versions[1])
    for name in records.STAY_TABLES:
        columns = before[name].columns
        plain = F.struct(*[F.col(c) for c in columns])
        both = live[name].select(*columns).unionByName(archive[name].select(*columns))
        assert _same(both.select(plain.alias("r")), before[name].select(plain.alias("r")))
    assert _same(billing.open_balances(before, DAY), billing.open_balances(live, DAY))
    assert run.archive_old_stays(spark, versions[1]).filter("archived").isEmpty()


def test_inserts_give_the_first_broken_rule(spark):
    stamp = dt.datetime(2026, 7, 2)
    t = snapshot(spark, guest=[{"customer_id": 1}], payment=[])
    new = snapshot(
        spark,
        invoice=[{"invoice_id": k, "customer_id": c, "issue_date": stamp, "total_amount": a and D(a), "amount_paid": D(0), "status": s}
                 for k, c, a, s in [(1, 1, 50, "unpaid "), (2, 9, 50, "Unpaid"), (3, 9, None, "Owed"), (4, 9, 5, "Owed")]],
        payment=[{"payment_id": k, "invoice_id": i, "payment_date": stamp, "amount": a and D(a), "method": m}
                 for k, i, a, m in [(1, 1, 20, "Card"), (1, 1, 20, "Card"), (2, 2, 20, "Card"), (3, 1, None, None), (4, 1, 1, "x" * 51)]],
        guest_feedback=[{"feedback_id": 1, "customer_id": 9, "rating": 6, "date_submitted": stamp}])
    outcomes, accepted, _, _ = records.insert_records(t, {n: new[n] for n in ("invoice", "payment", "guest_feedback")})
    assert {(r.table_name, r.row_key): r.reason for r in outcomes.collect()} == {
        ("invoice", "1"): None, ("invoice", "2"): "fk:customer_id", ("invoice", "3"): "not_null:total_amount", ("invoice", "4"): "enum:status",
        ("payment", "1"): None, ("payment", "2"): "fk:invoice_id", ("payment", "3"): "not_null:amount", ("payment", "4"): "max_length:method",
        ("guest_feedback", "1"): "rating_range"}
    assert [(r.amount_paid, r.status) for r in accepted["invoice"].collect()] == [(20, "Partial")]


def _plain_changes(stays, links, room, changes):
    """The date changes one at a time."""
    dates = {k: [s["check_in_date"], s["check_out_date"]] for k, s in stays.items()}
    blocks = {k for k, s in stays.items() if s["status"] in ("Confirmed", "Completed")}
    out = {}
    for seq, guest, d_in, d_out in changes:
        own = [(s["check_in_date"], k) for k, s in stays.items() if s["customer_id"] == guest and s["status"] == "Confirmed" and s["check_in_date"] >= DAY]
        stay = min(own)[1] if own else None
        reason = None if own else "reservation_not_found"
        for r in {r for s, r in links if s == stay} if own else ():
            others = [dates[s] for s, x in links if x == r and s != stay and s in blocks]
            met = None not in (d_in, d_out) and any(a < d_out and b > d_in for a, b in others if b is not None)
            if room.get(r) not in ("Available", "Occupied") or met:
                reason = "room_unavailable"
        if reason is None and (None in (d_in, d_out) or d_out <= d_in):
            reason = "constraint_violation"
        if reason is None:
            dates[stay] = [d_in, d_out]
        out[seq] = (stay, reason is None, reason)
    return out, dates


@pytest.mark.parametrize("seed", [1, 2])
def test_date_changes_equal_a_plain_replay(spark, seed):
    rng = random.Random(seed)
    day = lambda: DAY + dt.timedelta(days=rng.randrange(-3, 25))
    stays = {k: {"reservation_id": k, "customer_id": rng.randint(1, 12), "check_in_date": (d := day()), "num_guests": 1,
                 "check_out_date": rng.choice([None, *[d + dt.timedelta(days=n) for n in (1, 2, 3, 4)]]),
                 "status": rng.choice(["Confirmed"] * 4 + ["Cancelled", "Completed", None])} for k in range(1, 30)}
    links = {(rng.randint(1, 29), rng.randint(1, 11)) for _ in range(45)}
    room = {k: rng.choice(["Available"] * 7 + ["Occupied", "Maintenance", None]) for k in range(1, 11)}
    changes = [(seq, rng.randint(1, 13), d := day(), rng.choice([None, *[d + dt.timedelta(days=n) for n in (-1, 0, 1, 2, 3)]])) for seq in range(150)]
    t = snapshot(spark, reservation=list(stays.values()), reservation_room=[{"reservation_id": s, "room_id": r} for s, r in links],
                 room=[{"room_id": k, "status": s} for k, s in room.items()])
    asked = spark.createDataFrame(changes, "request_seq long, customer_id long, check_in date, check_out date")
    outcomes, patch = stay_dates.change_stay_dates(t, asked, DAY)
    expected, dates = _plain_changes(stays, links, room, changes)
    assert {r.request_seq: tuple(r)[1:] for r in outcomes.collect()} == expected
    after = patched(t.reservation, patch)
    assert {r.reservation_id: [r.check_in_date, r.check_out_date] for r in after.collect()} == dates
    pairs = lambda s: {(p.booking_a, p.booking_b, p.room_id) for p in rooms.double_bookings(s).collect()}
    assert pairs(t.replace(reservation=after)) <= pairs(t)


def test_archived_rows_are_counted_from_the_archive_alone(spark):
    old = spark.createDataFrame([(1,), (2,)], "reservation_id bigint")
    archive = snapshot(spark, reservation=[{"reservation_id": 1}], reservation_room=[{"reservation_id": 1, "room_id": 5}] * 2,
                       invoice=[{"invoice_id": 8, "reservation_id": 1}], payment=[{"payment_id": 3, "invoice_id": 8}, {"payment_id": 4, "invoice_id": 8}])
    found = records.archive_outcomes(old, archive)
    assert sorted(map(tuple, found.collect())) == [(1, True, 6), (2, False, 0)]
