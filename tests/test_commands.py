"""Front-desk commands: a batch equals its requests applied one at a time.

The sequential reference is a plain Python loop over the requests in order;
property tests compare it with the batch job on random small request sets.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from innsight.operators import commands
from tests.conftest import snapshot, table

d = dt.date
ts = dt.datetime


def _outcomes(df):
    return {r.request_seq: (r.accepted, r.new_id if "new_id" in df.columns else None, r.reason) for r in df.collect()}


def _base(spark, invoices=(), payments=(), stays=(), links=()):
    return snapshot(
        spark,
        guest=[{"customer_id": 1, "full_name": "Ann", "email": "a@example.com"}],
        staff=[{"staff_id": 1, "full_name": "Sam", "job_title": "Desk", "department": "Front"}],
        room_type=[{"room_type_id": 1, "type_name": "Double", "base_rate": D("140.00"), "max_occupancy": 2}],
        room=[{"room_id": 1, "room_number": "1", "floor_no": "G", "status": "Available", "room_type_id": 1},
              {"room_id": 2, "room_number": "2", "floor_no": "G", "status": "Maintenance", "room_type_id": 1}],
        invoice=list(invoices), payment=list(payments), reservation=list(stays), reservation_room=list(links),
    )


def _pay(spark, rows):
    return table(spark, "desk_request", [
        {"request_seq": s, "submitted_at": ts(2026, 8, 8, 9), "command": "pay", "invoice_id": inv, "amount": amt,
         "method": m} for s, inv, amt, m in rows])


def test_payments_take_the_first_and_third_of_60_50_30_against_100(spark):
    t = _base(spark, invoices=[{"invoice_id": 7, "customer_id": 1, "total_amount": D("100.00"), "amount_paid": D("0")}])
    req = _pay(spark, [(1, 7, D("60.00"), "Card"), (2, 7, D("50.00"), "Card"), (3, 7, D("30.00"), "Cash"),
                       (4, 8, D("5.00"), "Card"), (5, 7, D("-1.00"), "Card"), (6, 7, None, "Card"),
                       (7, 7, D("5.00"), None), (8, 7, D("10.00"), "Card")])
    changed, outcomes = commands.record_payments(t, req)
    got = _outcomes(outcomes)
    assert got == {
        1: (True, 1, None), 2: (False, None, "exceeds_balance"), 3: (True, 2, None),
        4: (False, None, "invoice_not_found"), 5: (False, None, "non_positive_amount"),
        6: (False, None, "constraint_violation"), 7: (False, None, "constraint_violation"),
        8: (True, 3, None),  # paying exactly in full is allowed
    }
    inv = changed["invoice"].collect()[0]
    assert inv.amount_paid == D("100.00") and inv.status == "Paid"


def _book(spark, rows):
    return table(spark, "desk_request", [
        {"request_seq": s, "submitted_at": ts(2026, 8, 8, 9), "command": "book", "customer_id": c, "staff_id": 1,
         "room_id": room, "check_in": ci, "check_out": co, "num_guests": g} for s, c, room, ci, co, g in rows])


def test_bookings_refused_requests_block_nothing(spark):
    t = _base(spark, stays=[{"reservation_id": 40, "customer_id": 1, "staff_id": 1, "check_in_date": d(2026, 9, 1),
                            "check_out_date": d(2026, 9, 2), "num_guests": 1, "status": "Completed"}],
              links=[{"reservation_id": 40, "room_id": 1, "rate_applied": D("1.00")}])
    req = _book(spark, [
        (1, 1, 1, d(2026, 10, 1), d(2026, 10, 4), 2),   # accepted
        (2, 1, 1, d(2026, 10, 3), d(2026, 10, 6), 2),   # overlaps 1
        (3, 1, 1, d(2026, 10, 5), d(2026, 10, 8), 2),   # free once 2 was refused
        (4, 1, 1, d(2026, 10, 20), d(2026, 10, 22), 3), # too many guests
        (5, 1, 2, d(2026, 11, 1), d(2026, 11, 2), 1),   # Maintenance
        (6, 9, 1, d(2026, 11, 1), d(2026, 11, 2), 1),   # unknown guest
        (7, 1, 1, d(2026, 9, 1), d(2026, 9, 3), 1),     # a Completed stay still blocks
        (8, 1, 1, d(2026, 12, 5), d(2026, 12, 5), 1),   # check-out not after check-in
    ])
    changed, outcomes = commands.create_reservations(t, req)
    assert _outcomes(outcomes) == {
        1: (True, 41, None), 2: (False, None, "room_unavailable"), 3: (True, 42, None),
        4: (False, None, "over_capacity"), 5: (False, None, "room_unavailable"),
        6: (False, None, "constraint_violation"), 7: (False, None, "room_unavailable"),
        8: (False, None, "constraint_violation"),
    }
    new_rooms = {(r.reservation_id, r.rate_applied) for r in changed["reservation_room"].collect() if r.reservation_id > 40}
    assert new_rooms == {(41, D("140.00")), (42, D("140.00"))}


def test_check_out_accepts_the_first_request_of_a_checked_in_stay(spark):
    t = _base(
        spark,
        stays=[{"reservation_id": 1, "customer_id": 1, "staff_id": 1, "check_in_date": d(2026, 8, 1),
                "check_out_date": d(2026, 8, 3), "num_guests": 1, "status": "checked_in "},
               {"reservation_id": 2, "customer_id": 1, "staff_id": 1, "check_in_date": d(2026, 8, 1),
                "check_out_date": d(2026, 8, 3), "num_guests": 1, "status": "Confirmed"}],
        links=[{"reservation_id": 1, "room_id": 2, "rate_applied": D("100.00")}],
        invoices=[{"invoice_id": 5, "customer_id": 1, "total_amount": D("1.00"), "amount_paid": D("0")}],
    )
    t = t.replace(dining_order=table(spark, "dining_order", [
        {"order_id": 1, "reservation_id": 1, "order_time": ts(2026, 8, 2), "order_status": "Open",
         "lines": [{"item_id": 1, "quantity": 1, "price_charged": D("7.50")}]}]))
    req = table(spark, "desk_request", [
        {"request_seq": s, "submitted_at": ts(2026, 8, 3, 11), "command": "check_out", "reservation_id": r}
        for s, r in [(1, 1), (2, 1), (3, 2), (4, 99), (5, None)]])
    changed, outcomes = commands.check_out(t, req)
    assert _outcomes(outcomes) == {
        1: (True, 6, None), 2: (False, None, "not_checked_in"), 3: (False, None, "not_checked_in"),
        4: (False, None, "reservation_not_found"), 5: (False, None, "reservation_not_found")}
    inv = [r for r in changed["invoice"].collect() if r.invoice_id == 6][0]
    assert inv.total_amount == D("207.50") and inv.status == "Unpaid" and inv.event_id is None
    assert {r.room_id: r.status for r in changed["room"].collect()}[2] == "Available"  # Maintenance too
    assert changed["dining_order"].collect()[0].order_status == "Billed"


def test_status_changes_update_rooms_by_the_last_effective_change(spark):
    t = _base(spark,
              stays=[{"reservation_id": 1, "customer_id": 1, "staff_id": 1, "check_in_date": d(2026, 8, 1),
                      "check_out_date": d(2026, 8, 3), "num_guests": 1, "status": "Confirmed"},
                     {"reservation_id": 2, "customer_id": 1, "staff_id": 1, "check_in_date": d(2026, 8, 1),
                      "check_out_date": d(2026, 8, 3), "num_guests": 1, "status": None}],
              links=[{"reservation_id": 1, "room_id": 1, "rate_applied": D("1")},
                     {"reservation_id": 1, "room_id": 2, "rate_applied": D("1")},
                     {"reservation_id": 2, "room_id": 1, "rate_applied": D("1")}])
    req = table(spark, "desk_request", [
        {"request_seq": s, "submitted_at": ts(2026, 8, 3), "command": "set_status", "reservation_id": r, "new_status": v}
        for s, r, v in [(1, 1, "checked_in"), (2, 1, "Checked_In"), (3, 2, "Completed"), (4, 1, "No_Show")]])
    changed, out = commands.apply_status_changes(t, req)
    got = {r.room_id: (r.status, r.changed) for r in out.collect()}
    # 1: effective to Checked_In -> Occupied; the repeat is not effective; the
    # change from a NULL status is not effective; No_Show touches no room.
    # Room 2 is under Maintenance and never changes.
    assert got == {1: ("Occupied", True), 2: ("Maintenance", False)}


def test_assign_rooms_ignores_the_stay_itself_and_refuses_repeats(spark):
    t = _base(spark,
              stays=[{"reservation_id": r, "customer_id": 1, "staff_id": 1, "check_in_date": ci, "check_out_date": co,
                      "num_guests": 1, "status": s}
                     for r, ci, co, s in [(1, d(2026, 9, 1), d(2026, 9, 5), "Confirmed"),
                                          (2, d(2026, 9, 3), d(2026, 9, 6), "Cancelled"),
                                          (3, d(2026, 9, 4), d(2026, 9, 7), "Confirmed")]],
              links=[{"reservation_id": 1, "room_id": 3, "rate_applied": D("1")}])
    t = t.replace(room=t.room.unionByName(table(spark, "room", [
        {"room_id": 3, "room_number": "3", "floor_no": "G", "status": "Available", "room_type_id": 1}])))
    req = table(spark, "desk_request", [
        {"request_seq": s, "submitted_at": ts(2026, 8, 3), "command": "assign_room", "reservation_id": r,
         "room_id": room, "rate_applied": rate}
        for s, r, room, rate in [(1, 2, 1, D("5")), (2, 1, 1, D("5")), (3, 3, 1, D("5")), (4, 1, 1, D("5")),
                                 (5, 1, 3, D("5")), (6, 99, 1, D("5")), (7, 3, 1, None)]])
    _, outcomes = commands.assign_rooms(t, req)
    assert {r.request_seq: (r.accepted, r.reason) for r in outcomes.collect()} == {
        1: (True, None),                       # a cancelled stay's row blocks nothing
        2: (True, None),
        3: (False, "room_unavailable"),        # clashes with stay 1 accepted at 2
        4: (False, "constraint_violation"),    # stay 1 already has room 1
        5: (False, "constraint_violation"),    # stay 1 already had room 3
        6: (False, "constraint_violation"),    # unknown stay
        7: (False, "room_unavailable"),
    }


def _sequential_payments(total, received, requests):
    out = {}
    for seq, amount, method in requests:
        if amount is not None and amount <= 0:
            out[seq] = "non_positive_amount"
        elif amount is not None and received + amount > total:
            out[seq] = "exceeds_balance"
        elif amount is None or method is None:
            out[seq] = "constraint_violation"
        else:
            received += amount
            out[seq] = None
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from([None, -5, 0, 10, 25, 40, 60]), st.sampled_from(["Card", None])),
                min_size=1, max_size=12))
def test_payment_batch_equals_one_at_a_time(spark, reqs):
    t = _base(spark, invoices=[{"invoice_id": 1, "customer_id": 1, "total_amount": D("100.00"), "amount_paid": D("0")}],
              payments=[{"payment_id": 1, "invoice_id": 1, "payment_date": ts(2026, 1, 1), "amount": D("15.00"),
                         "method": "Card"}])
    rows = [(i + 1, None if a is None else D(a), m) for i, (a, m) in enumerate(reqs)]
    _, outcomes = commands.record_payments(t, _pay(spark, [(s, 1, a, m) for s, a, m in rows]))
    got = {r.request_seq: r.reason for r in outcomes.collect()}
    assert got == _sequential_payments(D("100.00"), D("15.00"), rows)


def _sequential_bookings(existing, requests):
    taken = list(existing)
    out = {}
    for seq, ci, co in requests:
        if any(a < co and b > ci for a, b in taken):
            out[seq] = "room_unavailable"
        elif co <= ci:
            out[seq] = "constraint_violation"
        else:
            taken.append((ci, co))
            out[seq] = None
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(-2, 6)), min_size=1, max_size=10))
def test_booking_batch_equals_one_at_a_time(spark, reqs):
    base = d(2026, 10, 1)
    t = _base(spark, stays=[{"reservation_id": 1, "customer_id": 1, "staff_id": 1, "check_in_date": base,
                             "check_out_date": base + dt.timedelta(days=3), "num_guests": 1, "status": "Confirmed"}],
              links=[{"reservation_id": 1, "room_id": 1, "rate_applied": D("1")}])
    rows = [(i + 1, base + dt.timedelta(days=s), base + dt.timedelta(days=s + n)) for i, (s, n) in enumerate(reqs)]
    _, outcomes = commands.create_reservations(t, _book(spark, [(q, 1, 1, ci, co, 1) for q, ci, co in rows]))
    got = {r.request_seq: r.reason for r in outcomes.collect()}
    assert got == _sequential_bookings([(base, base + dt.timedelta(days=3))], rows)
