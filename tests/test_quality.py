"""Each integrity rule finds the violation planted for it, and nothing else."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D
from innsight.operators import access
from tests.conftest import snapshot

ts = dt.datetime


def _planted(spark):
    # Names, emails and hashes below are made up for the test.
    login = {"username": "desk1", "password_hash": "$2b$12$abcdefghijk", "role": "receptionist ",
             "is_active": True, "created_at": ts(2025, 1, 1)}
    return snapshot(
        spark,
        guest=[
            {"customer_id": 1, "full_name": "Ann", "email": "Ann@Example.com", "phone": "1", "id_number": "X1"},
            {"customer_id": 2, "full_name": "Bo", "email": "ann@example.com", "phone": "2", "id_number": "X2"},
            {"customer_id": 3, "full_name": "Cy" * 80, "email": None, "phone": "3", "id_number": "X3"},
            {"customer_id": 3, "full_name": "Cy", "email": "cy@example.com", "phone": "3", "id_number": "X3"},
        ],
        staff=[
            {"staff_id": 1, "full_name": "Sam", "job_title": "Desk", "department": "Front", "login": login},
            {"staff_id": 2, "full_name": "Sue", "job_title": "Desk", "department": "Front",
             "login": {**login, "username": "abc", "role": "Janitor"}},
        ],
        room_type=[{"room_type_id": 1, "type_name": "Double", "base_rate": D("140.00"), "max_occupancy": 2}],
        room=[{"room_id": 1, "room_number": "1", "floor_no": "G", "status": "occupied", "room_type_id": 1},
              {"room_id": 2, "room_number": "2", "floor_no": "G", "status": "Broken", "room_type_id": 7}],
        reservation=[{"reservation_id": 1, "customer_id": 1, "staff_id": 1, "check_in_date": dt.date(2026, 1, 5),
                      "check_out_date": dt.date(2026, 1, 5), "num_guests": 1, "status": "Confirmed"}],
        reservation_room=[{"reservation_id": 1, "room_id": 1, "rate_applied": D("1.00")},
                          {"reservation_id": 1, "room_id": 1, "rate_applied": D("1.00")}],
        guest_feedback=[{"feedback_id": 1, "customer_id": 1, "reservation_id": 5, "rating": 9,
                         "date_submitted": ts(2026, 1, 6)}],
    )


def _found(df):
    return {(r.table_name, r.rule, r.row_key) for r in df.collect()}


def test_access_audit_roles(spark):
    t = _planted(spark)
    from tests.conftest import table

    req = table(spark, "desk_request", [
        {"request_seq": s, "submitted_at": ts(2026, 8, 1), "account": a, "command": c}
        for s, a, c in [(1, "desk1", "book"), (2, "desk1", "pay"), (3, "abc", "book"), (4, None, "book"),
                        (5, "DESK1", "book"), (6, "desk1", "set_status")]])
    got = {r.request_seq: (r.role, r.allowed) for r in access.judge_requests(t, req).collect()}
    assert got == {1: ("Receptionist", True), 2: ("Receptionist", False), 3: ("Janitor", False),
                   4: (None, False), 5: (None, False), 6: ("Receptionist", True)}
