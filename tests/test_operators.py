"""Hand-made tables with known answers, including odd rows: repeated rows,
NULL statuses, inverted dates, back-to-back stays and cancelled stays."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pandas as pd
from pyspark.sql import functions as F
from innsight.functions.columns import round_ratio
from innsight.operators import billing, reports, rooms
from innsight.sources.schema import SCHEMAS
from innsight.sources.tables import Snapshot
from tests.conftest import snapshot

d = dt.date
ts = dt.datetime


def test_round_ratio_rounds_half_away_from_zero_once(spark):
    rows = [(1005, 1000), (-1005, 1000), (2, 3), (1, 8), (-1, 8), (5, 0)]
    df = spark.createDataFrame(rows, "n long, c long").select(round_ratio("n", "c", 2).alias("r"))
    got = [r.r for r in df.collect()]
    assert got == [D("1.01"), D("-1.01"), D("0.67"), D("0.13"), D("-0.13"), None]


def _stays(spark):
    return snapshot(
        spark,
        guest=[{"customer_id": 1, "full_name": "Ann"}, {"customer_id": 2, "full_name": "Bo"}],
        reservation=[
            {"reservation_id": 1, "customer_id": 1, "check_in_date": d(2026, 1, 10), "check_out_date": d(2026, 1, 13), "status": "Completed"},
            {"reservation_id": 2, "customer_id": 2, "check_in_date": d(2026, 1, 12), "check_out_date": d(2026, 1, 14), "status": " confirmed"},
            {"reservation_id": 3, "customer_id": 2, "check_in_date": d(2026, 1, 13), "check_out_date": d(2026, 1, 15), "status": "Cancelled"},
            {"reservation_id": 4, "customer_id": 9, "check_in_date": d(2026, 1, 13), "check_out_date": d(2026, 1, 16), "status": None},
            {"reservation_id": 5, "customer_id": 1, "check_in_date": d(2026, 1, 20), "check_out_date": d(2026, 1, 18), "status": "Confirmed"},
            {"reservation_id": 6, "customer_id": 1, "check_in_date": d(2026, 1, 13), "check_out_date": d(2026, 1, 17), "status": "Confirmed"},
        ],
        reservation_room=[
            {"reservation_id": 1, "room_id": 101, "rate_applied": D("120.00")},
            {"reservation_id": 1, "room_id": 101, "rate_applied": D("120.00")},  # exact repeat counts once
            {"reservation_id": 2, "room_id": 101, "rate_applied": D("100.00")},
            {"reservation_id": 2, "room_id": 102, "rate_applied": None},
            {"reservation_id": 3, "room_id": 101, "rate_applied": D("90.00")},
            {"reservation_id": 4, "room_id": 101, "rate_applied": D("90.00")},
            {"reservation_id": 5, "room_id": 102, "rate_applied": D("50.00")},
            {"reservation_id": 6, "room_id": 101, "rate_applied": D("80.00")},
        ],
        dining_order=[
            {"order_id": 1, "reservation_id": 1, "order_time": ts(2026, 1, 11, 20), "order_status": "Paid",
             "lines": [{"item_id": 1, "quantity": 2, "price_charged": D("20.00")},
                       {"item_id": 2, "quantity": 1, "price_charged": D("11.00")}]},
            {"order_id": 2, "reservation_id": 2, "order_time": ts(2026, 1, 12, 20), "order_status": "Open", "lines": []},
        ],
        room=[{"room_id": 101, "room_number": "101", "floor_no": "1", "status": "Occupied", "room_type_id": 1},
              {"room_id": 102, "room_number": "102", "floor_no": "1", "status": "Maintenance", "room_type_id": 1}],
        room_type=[{"room_type_id": 1, "type_name": "Single", "base_rate": D("120.00"), "max_occupancy": 1}],
    )


def test_guest_bill_counts_repeats_once_and_never_multiplies_line_totals(spark):
    t = _stays(spark)
    bills = {r.reservation_id: r for r in billing.guest_bill(t).collect()}
    assert set(bills) == {1, 2, 3, 5, 6}  # stay 4 has an unknown guest
    assert bills[1].room_charge == D("360.00") and bills[1].dining_charge == D("31.00")
    assert bills[1].total_charge == D("391.00")
    assert bills[2].room_charge == D("200.00") and bills[2].dining_charge == D("0.00")
    assert bills[5].num_nights == -2 and bills[5].room_charge == D("-100.00")


def test_double_bookings_pairs_once_and_back_to_back_stays_do_not_overlap(spark):
    t = _stays(spark)
    pairs = {(r.booking_a, r.booking_b, r.room_id) for r in rooms.double_bookings(t).collect()}
    # 1 [10,13) and 2 [12,14) overlap; 1 and 6 [13,17) are back to back; 3 is
    # cancelled and 4 has a NULL status; 2 and 6 overlap on the 13th.
    assert pairs == {(1, 2, 101), (2, 6, 101)}


def test_overlap_join_agrees_with_a_brute_force_pair_scan(spark):
    import random

    rng = random.Random(5)
    rows = []
    for i in range(1, 120):
        start = d(2026, 1, 1) + dt.timedelta(days=rng.randint(0, 120))
        length = rng.choice([-3, 0, 1, 2, 3, 5, 40, 70])
        rows.append({"reservation_id": i, "customer_id": 1, "check_in_date": start,
                     "check_out_date": start + dt.timedelta(days=length), "status": "Confirmed"})
    links = [{"reservation_id": i, "room_id": rng.randint(1, 3), "rate_applied": D("1.00")} for i in range(1, 120)]
    t = snapshot(spark, reservation=rows, reservation_room=links)
    got = {(r.booking_a, r.booking_b) for r in rooms.double_bookings(t).collect()}
    room = {x["reservation_id"]: x["room_id"] for x in links}
    want = set()
    for a in rows:
        for b in rows:
            if a["reservation_id"] < b["reservation_id"] and room[a["reservation_id"]] == room[b["reservation_id"]] \
                    and a["check_in_date"] < b["check_out_date"] and a["check_out_date"] > b["check_in_date"]:
                want.add((a["reservation_id"], b["reservation_id"]))
    assert got == want


def test_room_availability_probe(spark):
    t = _stays(spark)
    probes = spark.createDataFrame(
        [(1, 101, d(2026, 1, 17), d(2026, 1, 19)), (2, 101, d(2026, 1, 16), d(2026, 1, 18)),
         (3, 102, d(2026, 2, 1), d(2026, 2, 2)), (4, 999, d(2026, 2, 1), d(2026, 2, 2)),
         (5, None, d(2026, 2, 1), d(2026, 2, 2)), (6, 101, None, d(2026, 1, 12))],
        "request_seq long, room_id long, check_in date, check_out date")
    got = {r.request_seq: r.is_available for r in rooms.room_is_available(t, probes).collect()}
    # free on the check-out day; Maintenance, unknown and NULL rooms are never free;
    # a NULL date finds no clash
    assert got == {1: True, 2: False, 3: False, 4: False, 5: False, 6: True}


def test_daily_occupancy_counts_every_day_of_the_period(spark):
    t = _stays(spark)
    out = rooms.daily_occupancy(t, d(2026, 1, 12), d(2026, 1, 14)).collect()
    assert [(r.stay_date.day, r.rooms_occupied, r.rooms_available) for r in out] == [
        (12, 3, 2), (13, 3, 2), (14, 1, 2)]
    assert out[0].occupancy_rate == D("150.0")


def test_event_hours_truncate_toward_zero(spark):
    start = ts(2026, 3, 1, 10)
    events = [
        {"event_id": i, "customer_id": 1, "hall_id": 1, "hall_name": "Cedar Hall", "hourly_rate": D("100.00"),
         "start_time": start, "end_time": start + dt.timedelta(minutes=m), "status": "Confirmed", "crew": []}
        for i, m in enumerate([59, 61, 90, -90, 45], start=1)
    ]
    t = snapshot(spark, guest=[{"customer_id": 1, "full_name": "Ann"}], hall_event=events)
    hours = {r.event_id: (r.booked_hours, r.hall_charge) for r in billing.event_bill(t).collect()}
    assert hours == {1: (0, D("0.00")), 2: (1, D("100.00")), 3: (1, D("100.00")),
                     4: (-1, D("-100.00")), 5: (0, D("0.00"))}


def test_hall_names_group_without_case_or_accents(spark):
    start = ts(2026, 3, 1, 10)
    names = ["Harbour Hall", "harbour hall", "Hárbour Hall", " Harbour Hall"]
    events = [{"event_id": i, "customer_id": 1, "hall_id": i, "hall_name": n, "hourly_rate": D("10.00"),
               "start_time": start, "end_time": start + dt.timedelta(hours=2), "crew": []}
              for i, n in enumerate(names, start=1)]
    t = snapshot(spark, guest=[{"customer_id": 1, "full_name": "Ann"}], hall_event=events)
    out = {r.hall_name: (r.events_hosted, r.hall_revenue) for r in reports.hall_revenue_rank(t).collect()}
    assert out == {"Harbour Hall": (3, D("60.00")), " Harbour Hall": (1, D("20.00"))}


def test_outstanding_invoices_count_each_payment_id_once(spark):
    t = snapshot(
        spark,
        guest=[{"customer_id": 1, "full_name": "Ann"}],
        invoice=[{"invoice_id": 1, "customer_id": 1, "issue_date": ts(2026, 8, 1), "total_amount": D("100.00"),
                  "amount_paid": D("0.00"), "status": "Unpaid"},
                 {"invoice_id": 2, "customer_id": 1, "issue_date": ts(2026, 8, 9), "total_amount": D("0.00"),
                  "amount_paid": D("0.00"), "status": "Unpaid"}],
        payment=[{"payment_id": 1, "invoice_id": 1, "payment_date": ts(2026, 8, 2), "amount": D("60.00"), "method": "Card"},
                 {"payment_id": 1, "invoice_id": 1, "payment_date": ts(2026, 8, 2), "amount": D("60.00"), "method": "Card"},
                 {"payment_id": 2, "invoice_id": 1, "payment_date": ts(2026, 8, 3), "amount": None, "method": "Cash"}],
    )
    out = {r.invoice_id: r for r in billing.outstanding_invoices(t, d(2026, 8, 7)).collect()}
    assert out[1].amount_received == D("60.00") and out[1].payments_made == 2
    assert out[1].live_status == "Partial" and out[1].days_since_issue == 6
    # a zero-total invoice with no payments is Paid; age can be negative
    assert out[2].live_status == "Paid" and out[2].payments_made is None and out[2].days_since_issue == -2


def test_monthly_trend_skips_empty_months(spark):
    t = snapshot(spark, invoice=[
        {"invoice_id": i, "customer_id": 1, "issue_date": ts(2026, m, 5), "total_amount": D(v), "amount_paid": D("0")}
        for i, (m, v) in enumerate([(1, "10.00"), (1, "5.00"), (3, "20.00")], start=1)])
    out = [(r.billing_month, r.revenue, r.running_total, r.change_on_month)
           for r in reports.monthly_revenue_trend(t).collect()]
    assert out == [("2026-01", D("15.00"), D("15.00"), None), ("2026-03", D("20.00"), D("35.00"), D("5.00"))]


def test_above_average_compares_against_unrounded_mean(spark):
    t = snapshot(
        spark,
        guest=[{"customer_id": 1, "full_name": "A"}, {"customer_id": 2, "full_name": "B"}],
        invoice=[{"invoice_id": 1, "customer_id": 1, "total_amount": D("10.00"), "amount_paid": D("0")},
                 {"invoice_id": 2, "customer_id": 2, "total_amount": D("10.00"), "amount_paid": D("0")},
                 {"invoice_id": 3, "customer_id": 3, "total_amount": D("10.01"), "amount_paid": D("0")}],
    )
    out = reports.above_average_customers(t).collect()
    # the mean is 10.003..., so 10.00 totals are below it
    assert out == []
    t2 = t.replace(invoice=t.invoice.withColumn("customer_id", F.lit(1).cast("bigint")))
    row = reports.above_average_customers(t2).collect()[0]
    assert row.total_spent == D("30.01") and row.average_invoice == D("10.00") and row.above_average_by == D("20.01")


def test_hours_ignore_the_session_time_zone(spark):
    # an event across a daylight-saving change in New York: 12 wall-clock hours
    start, end = ts(2024, 3, 9, 14, 15), ts(2024, 3, 10, 2, 15)
    t = snapshot(spark, guest=[{"customer_id": 1, "full_name": "Ann"}], hall_event=[
        {"event_id": 1, "customer_id": 1, "hall_id": 1, "hall_name": "Cedar Hall", "hourly_rate": D("10.00"),
         "start_time": start, "end_time": end, "crew": []}])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert billing.event_bill(t).collect()[0].booked_hours == 12
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_stay_totals_meet_in_one_aggregation(spark):
    day = lambda d: dt.date(2026, 1, d)
    t = Snapshot({
        "reservation": spark.createDataFrame([(1, day(1), day(3)), (2, day(1), day(2)), (3, day(1), None)], "reservation_id long, check_in_date date, check_out_date date"),
        "reservation_room": spark.createDataFrame([(1, 7, 10), (1, 7, 10), (1, 8, 10), (1, 9, None), (3, 7, 10)], "reservation_id long, room_id long, rate int").selectExpr(
            "reservation_id", "room_id", "CAST(rate AS decimal(10,2)) AS rate_applied"),
        "dining_order": spark.createDataFrame([], SCHEMAS["dining_order"]),
    })
    ids = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,), (None,)], "reservation_id long")
    totals = billing.stay_totals(t, ids)
    assert {tuple(r) for r in totals.collect()} == {(1, 40), (2, 0), (3, 0), (4, None)} and totals.count() == 4
    assert "Join" not in totals._jdf.queryExecution().executedPlan().toString()
