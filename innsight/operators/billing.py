"""Bills and receivables: stay bills, event bills, the payment ledger and the
reports built on them.

Aggregates are taken before joining (room rows per stay, order lines per stay,
payments per invoice), so every join meets at most one row per key on the
aggregated side and the fact tables are scanned once.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions import sqltext as _s
from innsight.functions.columns import (
    is_status, money, nights, order_amount, wall_clock, whole_hours, zero_money,
)
from innsight.functions.fold import assign_ids, max_id
from innsight.functions.shares import look_up, shares_of
from innsight.session import cut_lineage
from innsight.sources.tables import Snapshot

EXPORT_DAY = dt.date(2026, 8, 7)


def distinct_room_rows(t: Snapshot) -> DataFrame:
    """reservation_room without exact repeats, clustered by reservation_id.

    Hash-partitioning by reservation_id first lets the distinct and any later
    aggregate or join on reservation_id reuse one shuffle.
    """
    rr = t.reservation_room.select("reservation_id", "room_id", "rate_applied")
    return rr.repartition("reservation_id").dropDuplicates(["reservation_id", "room_id", "rate_applied"])


def room_rate_sums(t: Snapshot) -> DataFrame:
    """Per stay: summed nightly rate over its distinct room rows (NULL rates skipped)
    and the number of such rows."""
    return distinct_room_rows(t).groupBy("reservation_id").agg(
        F.sum("rate_applied").alias("rate_sum"), F.count(F.lit(1)).alias("room_rows"),
    )


def dining_per_stay(t: Snapshot) -> DataFrame:
    """Per stay: summed price_charged over all lines of all its orders, any status."""
    orders = t.dining_order.select("reservation_id", order_amount("lines").alias("amount"))
    return orders.groupBy("reservation_id").agg(money(F.sum("amount")).alias("dining_charge"))


def guest_bill(t: Snapshot) -> DataFrame:
    """Bill per stay that has a room and a known guest.

    room_charge = summed nightly rates of the distinct room rows x nights;
    dining_charge = all order lines of the stay (0.00 with none); cancelled
    stays are kept.
    """
    stays = t.reservation.select(
        "reservation_id", "customer_id", "check_in_date", "check_out_date", "status",
    )
    guests = t.guest.select("customer_id", "full_name")
    bill = (
        room_rate_sums(t)
        .join(stays, "reservation_id")
        .join(dining_per_stay(t), "reservation_id", "left")
        .join(guests, "customer_id")
        .withColumn("num_nights", nights())
    )
    room_charge = money(F.col("rate_sum") * F.col("num_nights"))
    dining = F.coalesce(F.col("dining_charge"), zero_money())
    return bill.select(
        "reservation_id", "customer_id", "full_name", "check_in_date", "check_out_date",
        F.col("num_nights").cast("int").alias("num_nights"), "status",
        room_charge.alias("room_charge"), dining.alias("dining_charge"),
        money(room_charge + dining).alias("total_charge"),
    )


def event_bill(t: Snapshot) -> DataFrame:
    """Bill per hall event of a known guest: whole booked hours x hourly rate."""
    guests = t.guest.select("customer_id", "full_name")
    ev = t.hall_event.join(guests, "customer_id").withColumn("booked_hours", whole_hours())
    return ev.select(
        "event_id", "customer_id", "full_name", "event_name", "event_type", "hall_name",
        "capacity", "expected_guests", "start_time", "end_time",
        F.col("booked_hours").cast("bigint").alias("booked_hours"), "hourly_rate",
        money(F.col("booked_hours") * F.col("hourly_rate")).alias("hall_charge"), "status",
    )


def payment_ledger(t: Snapshot) -> DataFrame:
    """Per invoice from the payment rows, each payment_id counted once: amount
    received (NULL amounts skipped), distinct payments and the latest date.

    Copies share their payment_id and invoice, so one shuffle by invoice serves
    both dropping them and the sums. An invoice has few payments.
    """
    pays = t.payment.select("payment_id", "invoice_id", "payment_date", "amount").repartition("invoice_id")
    pays = pays.dropDuplicates(["invoice_id", "payment_id"])
    return pays.groupBy("invoice_id").agg(
        money(F.sum("amount")).alias("received"),
        F.count("payment_id").alias("payments"),
        F.max("payment_date").alias("last_payment_date"),
    )


def live_status(received: F.Column, total: F.Column) -> F.Column:
    """Paid when received covers the total, Partial when something was received."""
    return (
        F.when(received >= total, F.lit("Paid"))
        .when(received > 0, F.lit("Partial"))
        .otherwise(F.lit("Unpaid"))
    )


def outstanding_invoices(t: Snapshot, as_of: dt.date = EXPORT_DAY) -> DataFrame:
    """Every invoice of a known guest with ledger cash, balance, age and live status."""
    guests = t.guest.select("customer_id", "full_name", "email", "phone")
    inv = t.invoice.select("invoice_id", "customer_id", "issue_date", "total_amount")
    joined = inv.join(payment_ledger(t), "invoice_id", "left").join(guests, "customer_id")
    received = F.coalesce(F.col("received"), zero_money())
    return joined.select(
        "invoice_id", "customer_id", "full_name", "email", "phone", "issue_date", "total_amount",
        received.alias("amount_received"),
        money(F.col("total_amount") - received).alias("balance_due"),
        F.when(F.col("payments") > 0, F.col("payments")).cast("bigint").alias("payments_made"),
        "last_payment_date",
        F.datediff(F.lit(as_of), F.to_date("issue_date")).alias("days_since_issue"),
        live_status(received, F.col("total_amount")).alias("live_status"),
    )


def open_balances(t: Snapshot, as_of: dt.date = EXPORT_DAY) -> DataFrame:
    """Invoices still owing on ``as_of``, largest balance first."""
    return (
        outstanding_invoices(t, as_of)
        .filter(F.col("live_status") != "Paid")
        .select("invoice_id", "full_name", "balance_due", "days_since_issue")
        .orderBy(F.desc("balance_due"), "invoice_id")
    )


def invoice_status_drift(t: Snapshot) -> DataFrame:
    """Invoices whose stored status disagrees with the ledger's live status."""
    stored = t.invoice.select("invoice_id", "status", "amount_paid")
    live = outstanding_invoices(t).select("invoice_id", "live_status", "amount_received")
    return (
        live.join(stored, "invoice_id")
        .filter(F.lower(F.trim("status")) != F.lower(F.col("live_status")))
        .select("invoice_id", "status", "live_status", "amount_paid", "amount_received")
    )


def zero_dining_bills(t: Snapshot) -> DataFrame:
    """Stay bills with no dining charge, also stays whose orders have no lines."""
    return guest_bill(t).filter(F.col("dining_charge") == 0).select(
        "reservation_id", "full_name", "dining_charge",
    )


def invoice_reconciliation(t: Snapshot) -> DataFrame:
    """Each invoice's stored total beside its stay bill plus its hall bill."""
    stay = guest_bill(t).select("reservation_id", F.col("total_charge").alias("stay_total"))
    hall = event_bill(t).select("event_id", F.col("hall_charge").alias("hall_total"))
    inv = t.invoice.select("invoice_id", "reservation_id", "event_id", "total_amount")
    joined = inv.join(stay, "reservation_id", "left").join(hall, "event_id", "left")
    calculated = F.coalesce("stay_total", zero_money()) + F.coalesce("hall_total", zero_money())
    return joined.select("invoice_id", "total_amount", money(calculated).alias("calculated"))


def overpaid_invoices(t: Snapshot) -> DataFrame:
    """Invoices whose ledger sum is strictly above their total, with the excess."""
    inv = t.invoice.select("invoice_id", "customer_id", "total_amount")
    return (
        inv.join(payment_ledger(t), "invoice_id")
        .filter(F.col("received") > F.col("total_amount"))
        .select(
            "invoice_id", "customer_id", "total_amount",
            F.col("received").alias("amount_received"),
            money(F.col("received") - F.col("total_amount")).alias("overpaid_by"),
        )
    )


AGE_BUCKETS = (("0-30", None, 30), ("31-60", 31, 60), ("61-90", 61, 90), ("90+", 91, None))


def receivables_aging(t: Snapshot, as_of: dt.date = EXPORT_DAY) -> DataFrame:
    """Open balances on ``as_of`` in four age buckets, empty buckets included."""
    age = F.col("days_since_issue")
    bucket = (
        F.when(age <= 30, "0-30").when(age <= 60, "31-60").when(age <= 90, "61-90").otherwise("90+")
    )
    owing = (
        outstanding_invoices(t, as_of).filter(F.col("live_status") != "Paid")
        .groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("invoices"), money(F.sum("balance_due")).alias("balance"))
    )
    spark = t.spark
    buckets = spark.createDataFrame([(name, i) for i, (name, _, _) in enumerate(AGE_BUCKETS)], "bucket string, pos int")
    return (
        F.broadcast(buckets).join(owing, "bucket", "left")
        .select(
            "bucket", F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"),
            F.coalesce("balance", zero_money()).alias("balance"), "pos",
        )
        .orderBy("pos").drop("pos")
    )


def account_statements(t: Snapshot) -> DataFrame:
    """Every guest's invoices and payments in order of time, with the balance after each.

    Payments count once per payment_id, as negative amounts; those without an amount or
    of an unknown invoice are left out. An account's months are summed up first, so that
    each window holds one month of one account.
    """
    invoices = t.invoice.select("customer_id", F.lit("invoice").alias("entry_type"), F.col("invoice_id").alias("entry_id"),
                                F.col("issue_date").alias("entry_time"), money("total_amount").alias("amount"))
    paid = t.payment.filter(F.col("amount").isNotNull()).dropDuplicates(["payment_id"]).join(t.invoice.select("invoice_id", "customer_id"), "invoice_id")
    payments = paid.select("customer_id", F.lit("payment").alias("entry_type"), F.col("payment_id").alias("entry_id"),
                           F.col("payment_date").alias("entry_time"), money(-F.col("amount")).alias("amount"))
    entries = invoices.unionByName(payments).withColumn("month", F.trunc("entry_time", "month"))
    earlier = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    opening = entries.groupBy("customer_id", "month").agg(F.sum("amount").alias("sum")).select(
        F.col("customer_id").alias("account"), F.col("month").alias("in_month"), F.coalesce(F.sum("sum").over(earlier), zero_money()).alias("opening"))
    upto = Window.partitionBy("customer_id", "month").orderBy("entry_time", "entry_type", "entry_id").rowsBetween(Window.unboundedPreceding, 0)
    both = entries.join(opening, F.col("customer_id").eqNullSafe(F.col("account")) & F.col("month").eqNullSafe(F.col("in_month")))
    return both.select("customer_id", "entry_type", "entry_id", "entry_time", "amount",
                       money(F.col("opening") + F.sum("amount").over(upto)).alias("balance"))


def stay_totals(t: Snapshot, ids: DataFrame) -> DataFrame:
    """Total bill (rooms plus all dining) of each stay id in ``ids``.

    Unlike the stay bill, a stay with no room still gets its dining total; an
    id that is not a stay gives NULL. The ids, stays, room rows and orders meet in one
    shuffle, whose tasks each hold a bounded number of them.
    """
    parts = {
        "id": ids.select("reservation_id"),
        "stay": t.reservation.select("reservation_id", nights().alias("nights")),
        "room": t.reservation_room.select("reservation_id", "room_id", "rate_applied"),
        "order": t.dining_order.select("reservation_id", order_amount("lines").alias("amount")),
    }
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [part.withColumn("kind", F.lit(kind)) for kind, part in parts.items()])
    shares = sum(shares_of({"stay": t.reservation, "room": t.reservation_room, "order": t.dining_order}).values())
    # Repeated ids and room rows count once, repeated stays as often as they are stored.
    once = rows.filter(F.col("reservation_id").isNotNull()).repartition(shares, "reservation_id").groupBy(
        "reservation_id", "kind", "nights", "room_id", "rate_applied").agg(F.sum("amount").alias("amount"), F.count("*").alias("copies"))
    stay, of_stay = F.col("kind") == "stay", Window.partitionBy("reservation_id")
    bills = once.select(
        "reservation_id", "kind", "nights", "copies", F.sum("rate_applied").over(of_stay).alias("rate_sum"),
        money(F.sum("amount").over(of_stay)).alias("dining_charge"),
        F.max(F.col("kind") == "id").over(of_stay).alias("wanted"), F.max(stay).over(of_stay).alias("known"))
    bills = bills.filter(F.col("wanted") & (stay | ((F.col("kind") == "id") & ~F.col("known"))))
    total = money(F.coalesce(money(F.col("rate_sum") * F.col("nights")), zero_money()) + F.coalesce("dining_charge", zero_money()))
    return bills.select("reservation_id", F.when(stay, total).alias("total"),
                        F.explode(F.array_repeat(F.lit(1), F.when(stay, F.col("copies")).otherwise(1).cast("int")))).drop("col")


def reservation_total(t: Snapshot) -> DataFrame:
    """Stay totals of the stays named in check-out requests."""
    ids = t.desk_request.filter(F.col("command") == "check_out").select("reservation_id")
    return stay_totals(t, ids)


def missing_invoices(t: Snapshot, issued: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Invoices for completed stays and events that no invoice names.

    Returns one outcome per such stay or event, and the new invoice rows. A row
    whose guest is unknown is refused. New ids follow the largest existing one,
    stays first.
    """
    done = is_status("status", "Completed")
    shares = shares_of({"invoice": t.invoice, "guest": t.guest})
    stays = look_up(t.reservation.filter(done), t.invoice.select("reservation_id"), "reservation_id", "left_anti", shares["invoice"]).select(
        "customer_id", F.col("reservation_id").alias("source_id")).distinct()
    totals = stay_totals(t, stays.select(F.col("source_id").alias("reservation_id")))
    stays = stays.join(totals.withColumnRenamed("reservation_id", "source_id"), "source_id").withColumnRenamed("total", "total_amount")
    events = look_up(t.hall_event.filter(done), t.invoice.select("event_id"), "event_id", "left_anti", shares["invoice"]).select(
        "customer_id", F.col("event_id").alias("source_id"), money(whole_hours() * F.col("hourly_rate")).alias("total_amount")).distinct()
    guests = t.guest.select("customer_id", F.lit(True).alias("known")).distinct()
    due = stays.withColumn("source", F.lit("stay")).unionByName(events.withColumn("source", F.lit("event")))
    due = cut_lineage(look_up(due, guests, "customer_id", "left", shares["guest"]).withColumn("accepted", F.coalesce("known", F.lit(False))))
    accepted = due.filter("accepted").select("source", "source_id")
    first = max_id(t.invoice, "invoice_id")
    ids = assign_ids(accepted.filter("source = 'stay'"), "source_id", first, "invoice_id").unionByName(
        assign_ids(accepted.filter("source = 'event'"), "source_id", first + accepted.filter("source = 'stay'").count(), "invoice_id"))
    outcomes = cut_lineage(due.join(ids, ["source", "source_id"], "left").select(
        "source", "source_id", "customer_id", "total_amount", "accepted", "invoice_id",
        F.when(~F.col("accepted"), "constraint_violation").alias("reason")))
    new = outcomes.filter("accepted").select(
        "invoice_id", "customer_id", F.when(F.col("source") == "stay", F.col("source_id")).alias("reservation_id"),
        F.when(F.col("source") == "event", F.col("source_id")).alias("event_id"), wall_clock(issued).alias("issue_date"),
        "total_amount", zero_money().alias("amount_paid"), F.lit("Unpaid").alias("status"))
    return outcomes, new


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the tables registered as views under their names; the tests
# compare each query above with its text here.


ACCOUNT_STATEMENTS_SQL = """
WITH paid AS (SELECT DISTINCT ON (payment_id) payment_id, invoice_id, payment_date, amount FROM payment WHERE amount IS NOT NULL),
e AS (SELECT customer_id, 'invoice' AS entry_type, invoice_id AS entry_id, issue_date AS entry_time, total_amount AS amount FROM invoice
      UNION ALL SELECT i.customer_id, 'payment', p.payment_id, p.payment_date, -p.amount FROM paid p JOIN invoice i USING (invoice_id))
SELECT customer_id, entry_type, entry_id, entry_time, CAST(amount AS DECIMAL(18,2)) AS amount,
       CAST(sum(amount) OVER (PARTITION BY customer_id ORDER BY entry_time, entry_type, entry_id
                              ROWS UNBOUNDED PRECEDING) AS DECIMAL(18,2)) AS balance
FROM e
"""

_STAY_ROOMS = """
    SELECT reservation_id, sum(rate_applied) AS rate_sum
    FROM (SELECT DISTINCT reservation_id, room_id, rate_applied FROM reservation_room)
    GROUP BY reservation_id"""
_STAY_DINING = f"""
    SELECT reservation_id, sum({_s.order_amount()}) AS dining
    FROM dining_order GROUP BY reservation_id"""
_LEDGER = """
    SELECT invoice_id, sum(amount) AS received, count(*) AS payments, max(payment_date) AS last_payment_date
    FROM (SELECT DISTINCT ON (payment_id) payment_id, invoice_id, amount, payment_date FROM payment)
    GROUP BY invoice_id"""

GUEST_BILL_SQL = f"""
WITH rooms AS ({_STAY_ROOMS}), dining AS ({_STAY_DINING})
SELECT r.reservation_id, r.customer_id, g.full_name, r.check_in_date, r.check_out_date,
       CAST(date_diff('day', r.check_in_date, r.check_out_date) AS INTEGER) AS num_nights, r.status,
       {_s.money("rooms.rate_sum * date_diff('day', r.check_in_date, r.check_out_date)")} AS room_charge,
       {_s.money("coalesce(dining.dining, 0)")} AS dining_charge,
       {_s.money("rooms.rate_sum * date_diff('day', r.check_in_date, r.check_out_date) + coalesce(dining.dining, 0)")} AS total_charge
FROM rooms JOIN reservation r USING (reservation_id) JOIN guest g ON g.customer_id = r.customer_id
LEFT JOIN dining USING (reservation_id)
"""

EVENT_BILL_SQL = f"""
SELECT e.event_id, e.customer_id, g.full_name, e.event_name, e.event_type, e.hall_name, e.capacity,
       e.expected_guests, e.start_time, e.end_time, {_s.hours('e.start_time', 'e.end_time')} AS booked_hours,
       e.hourly_rate, {_s.money(_s.hours('e.start_time', 'e.end_time') + ' * e.hourly_rate')} AS hall_charge, e.status
FROM hall_event e JOIN guest g ON g.customer_id = e.customer_id
"""

OUTSTANDING_INVOICES_SQL = f"""
WITH ledger AS ({_LEDGER})
SELECT i.invoice_id, i.customer_id, g.full_name, g.email, g.phone, i.issue_date, i.total_amount,
       {_s.money('coalesce(l.received, 0)')} AS amount_received,
       {_s.money('i.total_amount - coalesce(l.received, 0)')} AS balance_due,
       l.payments AS payments_made, l.last_payment_date,
       CAST(date_diff('day', CAST(i.issue_date AS DATE), DATE '2026-08-07') AS INTEGER) AS days_since_issue,
       CASE WHEN coalesce(l.received, 0) >= i.total_amount THEN 'Paid'
            WHEN coalesce(l.received, 0) > 0 THEN 'Partial' ELSE 'Unpaid' END AS live_status
FROM invoice i JOIN guest g ON g.customer_id = i.customer_id LEFT JOIN ledger l USING (invoice_id)
"""

OPEN_BALANCES_SQL = f"""
SELECT invoice_id, full_name, balance_due, days_since_issue
FROM ({OUTSTANDING_INVOICES_SQL}) WHERE live_status <> 'Paid'
"""

INVOICE_STATUS_DRIFT_SQL = f"""
SELECT o.invoice_id, i.status, o.live_status, i.amount_paid, o.amount_received
FROM ({OUTSTANDING_INVOICES_SQL}) o JOIN invoice i USING (invoice_id)
WHERE lower(trim(i.status)) <> lower(o.live_status)
"""

ZERO_DINING_BILLS_SQL = f"""
SELECT reservation_id, full_name, dining_charge FROM ({GUEST_BILL_SQL}) WHERE dining_charge = 0
"""

INVOICE_RECONCILIATION_SQL = f"""
SELECT i.invoice_id, i.total_amount,
       {_s.money('coalesce(b.total_charge, 0) + coalesce(e.hall_charge, 0)')} AS calculated
FROM invoice i LEFT JOIN ({GUEST_BILL_SQL}) b ON b.reservation_id = i.reservation_id
LEFT JOIN ({EVENT_BILL_SQL}) e ON e.event_id = i.event_id
"""

OVERPAID_INVOICES_SQL = f"""
WITH ledger AS ({_LEDGER})
SELECT i.invoice_id, i.customer_id, i.total_amount, {_s.money('l.received')} AS amount_received,
       {_s.money('l.received - i.total_amount')} AS overpaid_by
FROM invoice i JOIN ledger l USING (invoice_id) WHERE l.received > i.total_amount
"""

RECEIVABLES_AGING_SQL = f"""
WITH o AS (SELECT * FROM ({OUTSTANDING_INVOICES_SQL}) WHERE live_status <> 'Paid'),
b AS (SELECT CASE WHEN days_since_issue <= 30 THEN '0-30' WHEN days_since_issue <= 60 THEN '31-60'
                  WHEN days_since_issue <= 90 THEN '61-90' ELSE '90+' END AS bucket, balance_due FROM o),
names AS (SELECT * FROM (VALUES ('0-30'), ('31-60'), ('61-90'), ('90+')) v(bucket))
SELECT names.bucket, count(b.bucket) AS invoices, {_s.money('coalesce(sum(b.balance_due), 0)')} AS balance
FROM names LEFT JOIN b USING (bucket) GROUP BY names.bucket
"""

RESERVATION_TOTAL_SQL = f"""
WITH ids AS (SELECT DISTINCT reservation_id FROM desk_request WHERE command = 'check_out' AND reservation_id IS NOT NULL),
rooms AS ({_STAY_ROOMS}), dining AS ({_STAY_DINING})
SELECT ids.reservation_id,
       CASE WHEN r.reservation_id IS NULL THEN NULL ELSE
       {_s.money("coalesce(rooms.rate_sum * date_diff('day', r.check_in_date, r.check_out_date), 0) + coalesce(dining.dining, 0)")} END AS total
FROM ids LEFT JOIN reservation r USING (reservation_id) LEFT JOIN rooms USING (reservation_id)
LEFT JOIN dining USING (reservation_id)
"""
