"""The replay of mixed requests equals a plain one, request by request. All rows here are made up for the tests."""

from __future__ import annotations

import copy
import datetime as dt
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from innsight.operators import commands
from innsight.operators.replay import replay
from innsight.sources.tables import patched
from innsight.testing import row_bag
from tests.conftest import snapshot, table
from tests.desk_replay import Desk

DAY = dt.date(2026, 9, 1)
STATUSES = ["Confirmed", "Checked_In", "checked_in ", "Completed", "Cancelled", None, "No_Show"]


def _tables(rng):
    day = lambda: DAY + dt.timedelta(days=rng.randrange(20))
    stays = [{"reservation_id": k, "customer_id": rng.randint(1, 3), "staff_id": 1, "check_in_date": (d := day()),
              "check_out_date": rng.choice([d + dt.timedelta(days=rng.randint(-1, 6)), None, d + dt.timedelta(days=2)]),
              "num_guests": 1, "status": rng.choice(STATUSES)} for k in range(1, 16)]
    links = {(rng.randint(1, 18), rng.randint(1, 6)) for _ in range(22)}
    return {
        "guest": [{"customer_id": k, "full_name": "Made Up"} for k in (1, 2, 3)], "staff": [{"staff_id": 1, "full_name": "Made Up"}],
        "room_type": [{"room_type_id": 1, "type_name": "Double", "base_rate": D("90.00"), "max_occupancy": 2}],
        "room": [{"room_id": k, "room_number": str(k), "floor_no": "1", "room_type_id": 1 + k // 5,
                  "status": rng.choice(["Available", "Occupied", "Maintenance", "maintenance ", None])} for k in range(1, 6)],
        "reservation": stays,
        "reservation_room": [{"reservation_id": s, "room_id": r, "rate_applied": D(rng.randint(50, 60))} for s, r in links],
        "dining_order": [{"order_id": k, "staff_id": 1, "reservation_id": rng.randint(1, 20), "order_status": rng.choice(["Open", "Paid"]),
                          "lines": [{"item_id": 1, "quantity": 1, "price_charged": D("7.50")}]} for k in range(12)],
        "invoice": [{"invoice_id": 1, "customer_id": 1, "total_amount": D("100.00"), "amount_paid": D("0.00"), "status": None}],
        "payment": [{"payment_id": 4, "invoice_id": 1, "amount": D("10.00"), "method": "Cash"}],
    }


def _log(rng, n):
    out = []
    for seq in range(n):
        d = DAY + dt.timedelta(days=rng.randrange(24))
        out.append({
            "request_seq": seq, "submitted_at": dt.datetime(2026, 8, 8, 9), "customer_id": rng.choice([1, 2, 3, 9]), "staff_id": 1,
            "command": rng.choice(["book", "book", "check_out", "pay", "assign_room", "set_status", "set_status", "greet"]),
            "room_id": rng.choice([1, 2, 3, 4, 5, 6, None]), "reservation_id": rng.choice([None, *range(1, 30), *range(16, 26)]),
            "invoice_id": rng.choice([1, 2, 3, 4, 9, None]), "check_in": d, "check_out": d + dt.timedelta(days=rng.choice([-1, 0, 1, 1, 2, 3])),
            "num_guests": rng.choice([1, 2, 3, None]), "amount": rng.choice([D("40.00"), D("90.00"), D("-1.00"), None]),
            "method": rng.choice(["Card", "Card", None]), "rate_applied": rng.choice([D("70.00"), None]), "new_status": rng.choice(STATUSES)})
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_mixed_requests_equal_a_plain_replay(spark, seed):
    rng = random.Random(seed)
    tables, log = _tables(rng), _log(rng, 260)
    t = snapshot(spark, **copy.deepcopy(tables))
    outcomes, added, changed = replay(t, table(spark, "desk_request", log))
    desk = Desk(tables)
    expected = desk.replay(log)
    assert {r.request_seq: tuple(r)[1:] for r in outcomes.collect()} == expected
    assert any(c == "check_out" and done for c, done, _, _ in expected.values())
    for name in ("reservation", "reservation_room", "room", "invoice", "payment", "dining_order"):
        after = patched(t[name], changed[name]) if name in changed else t[name]
        after = after.unionByName(added[name]) if name in added else after
        columns = [c for c in after.columns if c != "lines"]
        assert row_bag(tuple(r) for r in after.select(*columns).collect()) == row_bag(tuple(r.get(c) for c in columns) for r in tables[name])


def test_one_kind_of_request_gives_the_outcomes_of_its_own_job(spark):
    rng = random.Random(4)
    t, log = snapshot(spark, **_tables(rng)), table(spark, "desk_request", _log(rng, 200))
    for command, job in (("book", commands.create_reservations), ("check_out", commands.check_out),
                         ("pay", commands.record_payments), ("assign_room", commands.assign_rooms)):
        requests = log.filter(F.col("command") == command)
        own = {(r.request_seq, r.accepted, r.reason) for r in job(t, requests)[1].collect()}
        assert {(r.request_seq, r.accepted, r.reason) for r in replay(t, requests)[0].collect()} == own
