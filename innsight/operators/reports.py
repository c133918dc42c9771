"""Analytical reports over stays, invoices, events, dining and feedback.

Most are one partial-then-final aggregate over a fact table followed by a join
to a dimension. Ranks and running totals run over already-aggregated rows
(one per month, hall or guest), never over raw fact rows.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions import sqltext as _s
from innsight.functions.columns import (
    is_not_status, is_status, mean_rounded, money, month_text, nights, order_amount,
    micros_between, round_ratio, unscaled, wall_clock, whole_hours, zero_money,
)
from innsight.operators.billing import event_bill, payment_ledger
from innsight.operators.rooms import room_night_ledger
from innsight.sources.tables import Snapshot


def _guest_invoices(t: Snapshot) -> DataFrame:
    """Per known guest: invoices and summed totals (partial aggregation first, so
    a corporate account with a tenth of the rows does not pile onto one task)."""
    per_guest = t.invoice.groupBy("customer_id").agg(
        F.count("invoice_id").alias("invoices"),
        F.count_distinct("invoice_id").alias("distinct_invoices"),
        money(F.sum("total_amount")).alias("spend"),
    )
    return per_guest.join(t.guest.select("customer_id", "full_name", "nationality"), "customer_id")


def customer_lifetime_value(t: Snapshot, min_value: Decimal = Decimal("2000.00")) -> DataFrame:
    """Guests invoiced strictly more than ``min_value``, with count, total and mean."""
    g = _guest_invoices(t).filter(F.col("spend") > F.lit(min_value))
    return g.select(
        "customer_id", "full_name", "nationality",
        F.col("distinct_invoices").alias("invoices_raised"),
        F.col("spend").alias("lifetime_value"),
        mean_rounded("spend", "invoices", 2).alias("average_invoice"),
    ).orderBy(F.desc("lifetime_value"), "customer_id")


def hall_revenue_rank(t: Snapshot) -> DataFrame:
    """Halls ranked by event revenue; names are grouped without case or accents."""
    # Numbers are summed per exact spelling first; only those few rows meet the collation.
    spelled = event_bill(t).groupBy("hall_name").agg(
        F.count(F.lit(1)).alias("events"), F.sum("booked_hours").alias("hours"), F.sum("hall_charge").alias("charge"))
    halls = spelled.groupBy(F.collate("hall_name", "UNICODE_CI_AI").alias("name_key")).agg(
        F.min(F.collate("hall_name", "UTF8_BINARY")).alias("hall_name"),
        F.sum("events").alias("events_hosted"),
        F.sum("hours").cast("bigint").alias("total_hours"),
        money(F.sum("charge")).alias("hall_revenue"),
    )
    w = Window.orderBy(F.desc("hall_revenue"))
    return halls.select(
        "hall_name", "events_hosted", "total_hours", "hall_revenue",
        F.rank().over(w).cast("int").alias("revenue_rank"),
    ).orderBy("revenue_rank", "hall_name")


def stays_without_dining(t: Snapshot) -> DataFrame:
    """Per guest, the stays with no dining order at all and their nights."""
    orders = t.dining_order.select("reservation_id")
    stays = t.reservation.join(orders, "reservation_id", "left_anti")
    per_guest = stays.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("stays"), F.sum(nights()).cast("bigint").alias("total_nights"))
    return per_guest.join(t.guest.select("customer_id", "full_name"), "customer_id").select(
        "customer_id", "full_name", "stays", "total_nights",
    ).orderBy(F.desc_nulls_last("total_nights"), "customer_id")


def monthly_revenue_trend(t: Snapshot) -> DataFrame:
    """Invoiced revenue per month of issue with running total and month-on-month change."""
    months = t.invoice.groupBy(month_text("issue_date").alias("billing_month")).agg(
        F.count(F.lit(1)).alias("invoices"), money(F.sum("total_amount")).alias("revenue"))
    w = Window.orderBy("billing_month")
    return months.select(
        "billing_month", "invoices", "revenue",
        money(F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))).alias("running_total"),
        money(F.col("revenue") - F.lag("revenue").over(w)).alias("change_on_month"),
    ).orderBy("billing_month")


def revenue_by_stream(t: Snapshot) -> DataFrame:
    """Rooms and events without cancellations, dining unfiltered; NULL when empty."""
    from innsight.operators.rooms import booked_assignments

    rooms = booked_assignments(t).agg(money(F.sum(F.col("rate_applied") * nights())).alias("amount")) \
        .select(F.lit("Rooms").alias("revenue_stream"), "amount")
    events = event_bill(t).filter(is_not_status("status", "Cancelled")).agg(
        money(F.sum("hall_charge")).alias("amount")).select(F.lit("Events").alias("revenue_stream"), "amount")
    lines = t.dining_order.select(F.explode("lines").alias("l"))
    dining = lines.agg(money(F.sum("l.price_charged")).alias("amount")).select(
        F.lit("Dining").alias("revenue_stream"), "amount")
    return rooms.unionByName(events).unionByName(dining).orderBy(F.desc_nulls_last("amount"), "revenue_stream")


def above_average_customers(t: Snapshot) -> DataFrame:
    """Guests whose invoiced total exceeds the mean invoice (over all invoices)."""
    stats = t.invoice.agg(
        unscaled(F.sum("total_amount"), 2).alias("cents"), F.count("total_amount").alias("n"))
    cents = stats.select("cents").scalar()
    n = stats.select("n").scalar()
    per_guest = t.invoice.groupBy("customer_id").agg(money(F.sum("total_amount")).alias("total_spent"))
    g = per_guest.join(t.guest.select("customer_id", "full_name"), "customer_id")
    spent_cents = unscaled("total_spent", 2)
    margin = spent_cents * n - cents  # (total - mean) * n, in cents
    return g.filter(margin > 0).select(
        "customer_id", "full_name", "total_spent",
        round_ratio(cents, n, 2, 2).alias("average_invoice"),
        round_ratio(margin, n, 2, 2).alias("above_average_by"),
    ).orderBy(F.desc("total_spent"), "customer_id")


def top_guests_by_spend(t: Snapshot, top: int = 100) -> DataFrame:
    """The guests with the largest invoiced totals, ties at the boundary kept."""
    g = _guest_invoices(t)
    w = Window.orderBy(F.desc("spend"))
    # The rank needs a global order; only guests whose spend can reach the top
    # are ranked: any guest outside the top ``top`` distinct spend values has
    # rank above ``top``.
    cutoff = g.select("spend").distinct().orderBy(F.desc("spend")).limit(top).agg(F.min("spend")).scalar()
    head = g.filter(F.col("spend") >= cutoff)
    return head.select(
        "customer_id", "full_name", F.col("invoices").cast("bigint").alias("invoices"), "spend",
        F.rank().over(w).cast("int").alias("spend_rank"),
    ).filter(F.col("spend_rank") <= top).orderBy("spend_rank", "customer_id")


def guest_profile(t: Snapshot) -> DataFrame:
    """One row per guest: stays, cancellations, nights, last departure, invoiced,
    paid and ratings."""
    n = nights()
    used = is_not_status("status", "Cancelled") & (n > 0)
    stays = t.reservation.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_if(is_status("status", "Cancelled")).alias("cancelled"),
        F.sum(F.when(used, n)).alias("nights"),
        F.max(F.when(used, F.col("check_out_date"))).alias("last_check_out"),
    )
    inv = t.invoice.select("invoice_id", "customer_id", "total_amount")
    invoiced = inv.groupBy("customer_id").agg(money(F.sum("total_amount")).alias("invoiced"))
    paid = inv.join(payment_ledger(t).select("invoice_id", "received"), "invoice_id").groupBy(
        "customer_id").agg(money(F.sum("received")).alias("paid"))
    fb = t.guest_feedback.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("rating").alias("rating_sum"))
    zero = F.lit(0).cast("bigint")
    return (
        t.guest.select("customer_id", "full_name")
        .join(stays, "customer_id", "left").join(invoiced, "customer_id", "left")
        .join(paid, "customer_id", "left").join(fb, "customer_id", "left")
        .select(
            "customer_id", "full_name",
            F.coalesce("stays", zero).alias("stays"), F.coalesce("cancelled", zero).alias("cancelled"),
            F.coalesce("nights", zero).cast("bigint").alias("nights"), "last_check_out",
            F.coalesce("invoiced", zero_money()).alias("invoiced"),
            F.coalesce("paid", zero_money()).alias("paid"),
            F.coalesce("reviews", zero).alias("reviews"),
            mean_rounded("rating_sum", "reviews", 0, 2, 6).alias("avg_rating"),
        )
    )


def repeat_guest_cohorts(t: Snapshot) -> DataFrame:
    """Per month of a guest's first stay: guests, and those back within a year."""
    used = t.reservation.filter(is_not_status("status", "Cancelled")).filter(
        F.col("check_in_date").isNotNull()).select("customer_id", "check_in_date")
    # A guest has at most one distinct check-in date a day, so the sets stay small.
    days = used.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sort_array(F.collect_set("check_in_date")).alias("days"))
    gap = F.datediff(F.get("days", F.lit(1)), F.get("days", F.lit(0)))
    back = days.select(F.get("days", F.lit(0)).alias("first_in"), F.coalesce(gap <= 365, F.lit(False)).alias("returned"))
    cohorts = back.groupBy(month_text("first_in").alias("cohort")).agg(
        F.count(F.lit(1)).alias("guests"), F.count_if("returned").alias("returned"))
    return cohorts.select(
        "cohort", "guests", "returned",
        round_ratio(F.col("returned") * 100, "guests", 1, 0, 5).alias("return_pct"),
    ).orderBy("cohort")


def event_revenue_by_type_month(t: Snapshot) -> DataFrame:
    """Hall revenue, events and expected guests per event type and month."""
    ev = t.hall_event.filter(is_not_status("status", "Cancelled"))
    return ev.groupBy(month_text("start_time").alias("month"), "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("expected_guests").cast("bigint").alias("guests"),
        money(F.sum(whole_hours() * F.col("hourly_rate"))).alias("revenue"),
    )


def feedback_trend(t: Snapshot) -> DataFrame:
    """Monthly review volume, comment count, mean rating and poor-rating share."""
    fb = t.guest_feedback.filter(F.col("rating").between(1, 5))
    m = fb.groupBy(month_text("date_submitted").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("comments").isNotNull() & (F.trim("comments") != "")).alias("with_comment"),
        F.sum("rating").alias("rating_sum"),
        F.count_if(F.col("rating") <= 3).alias("poor"),
    )
    return m.select(
        "month", "reviews", "with_comment",
        mean_rounded("rating_sum", "reviews", 0, 2, 6).alias("avg_rating"),
        round_ratio(F.col("poor") * 100, "reviews", 1, 0, 5).alias("poor_pct"),
    ).orderBy("month")


def daily_revenue_by_stream(t: Snapshot) -> DataFrame:
    """Revenue per calendar day from room nights, dining orders and hall events."""
    rooms = room_night_ledger(t).groupBy(F.col("stay_date").alias("day")).agg(
        money(F.sum("rate_applied")).alias("rooms"))
    dining = t.dining_order.filter(F.size("lines") > 0).groupBy(F.to_date("order_time").alias("day")).agg(
        money(F.sum(order_amount("lines"))).alias("dining"))
    events = t.hall_event.filter(is_not_status("status", "Cancelled")).groupBy(
        F.to_date("start_time").alias("day")).agg(money(F.sum(whole_hours() * F.col("hourly_rate"))).alias("events"))
    zero = zero_money()
    days = rooms.join(dining, "day", "full").join(events, "day", "full").filter(F.col("day").isNotNull())
    r, d, e = (F.coalesce(c, zero) for c in ("rooms", "dining", "events"))
    return days.select("day", r.alias("rooms"), d.alias("dining"), e.alias("events"),
                       money(r + d + e).alias("total")).orderBy("day")


def payment_method_mix(t: Snapshot) -> DataFrame:
    """Per month of payment and method (trimmed, lower case): count, amount, share."""
    pays = t.payment.dropDuplicates(["payment_id"])
    m = pays.groupBy(month_text("payment_date").alias("month"),
                     F.lower(F.trim("method")).alias("method")).agg(
        F.count(F.lit(1)).alias("payments"),
        money(F.coalesce(F.sum("amount"), F.lit(0))).alias("amount"))
    month_total = F.sum("amount").over(Window.partitionBy("month"))
    return m.select(
        "month", "method", "payments", "amount",
        F.when(month_total != 0, F.col("amount").cast("double") * 100 / month_total.cast("double")).alias("share_pct"),
    )


def menu_item_sales(t: Snapshot) -> DataFrame:
    """Per menu item over all order lines: lines, orders, quantity and revenue."""
    lines = t.dining_order.select("order_id", F.explode("lines").alias("l")).select("order_id", "l.*")
    per_order = lines.groupBy("item_id", "order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"), F.sum("price_charged").alias("r"))
    sales = per_order.groupBy("item_id").agg(
        F.sum("n").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("orders"),
        F.sum("q").cast("bigint").alias("quantity"), money(F.sum("r")).alias("revenue"),
    )
    # Names come from the few distinct (item, name) pairs, so the sums stay hash aggregates.
    names = lines.select(F.col("item_id").alias("_item"), "item_name").distinct().groupBy("_item").agg(
        F.min("item_name").alias("item_name"))
    return sales.join(names, F.col("item_id").eqNullSafe(F.col("_item"))).select(
        "item_id", "item_name", "lines", "orders", "quantity", "revenue")


def dining_revenue_by_category(t: Snapshot) -> DataFrame:
    """Dining revenue, quantity and orders per month and line category."""
    lines = t.dining_order.select("order_id", "order_time", F.explode("lines").alias("l"))
    per_order = lines.groupBy(month_text("order_time").alias("month"), F.col("l.category").alias("category"),
                              "order_id").agg(
        F.sum("l.quantity").alias("q"), F.sum("l.price_charged").alias("r"))
    return per_order.groupBy("month", "category").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("q").cast("bigint").alias("quantity"),
        money(F.sum("r")).alias("revenue"))


def hall_utilization(t: Snapshot) -> DataFrame:
    """Per hall and month: events, booked hours and share of the month's hours."""
    ev = t.hall_event.filter(is_not_status("status", "Cancelled")).withColumn(
        "month_start", F.trunc(F.to_date("start_time"), "month"))
    m = ev.groupBy("hall_id", "month_start").agg(
        F.min("hall_name").alias("hall_name"), F.count(F.lit(1)).alias("events"),
        F.sum(whole_hours()).cast("bigint").alias("booked_hours"))
    hours_in_month = F.dayofmonth(F.last_day("month_start")) * 24
    return m.select(
        "hall_id", F.date_format("month_start", "yyyy-MM").alias("month"), "hall_name", "events", "booked_hours",
        round_ratio(F.col("booked_hours") * 100, hours_in_month, 1, 0, 7).alias("utilization_pct"),
    )


def staff_workload(t: Snapshot) -> DataFrame:
    """Per staff member: stays handled, dining orders served, events staffed."""
    stays = t.reservation.groupBy("staff_id").agg(F.count(F.lit(1)).alias("stays_handled"))
    orders = t.dining_order.groupBy("staff_id").agg(F.count(F.lit(1)).alias("orders_served"))
    crew = t.hall_event.select("event_id", F.explode("crew").alias("c")).select(
        "event_id", F.col("c.staff_id").alias("staff_id"))
    events = crew.groupBy("staff_id").agg(F.count_distinct("event_id").alias("events_staffed"))
    zero = F.lit(0).cast("bigint")
    return (
        t.staff.select("staff_id", "full_name")
        .join(stays, "staff_id", "left").join(orders, "staff_id", "left").join(events, "staff_id", "left")
        .select("staff_id", "full_name",
                F.coalesce("stays_handled", zero).alias("stays_handled"),
                F.coalesce("orders_served", zero).alias("orders_served"),
                F.coalesce("events_staffed", zero).alias("events_staffed"))
    )


def cancellation_rate_by_month(t: Snapshot) -> DataFrame:
    """Share of stays cancelled per month of check-in."""
    m = t.reservation.groupBy(month_text("check_in_date").alias("month")).agg(
        F.count(F.lit(1)).alias("stays"), F.count_if(is_status("status", "Cancelled")).alias("cancelled"))
    return m.filter(F.col("month").isNotNull()).select(
        "month", "stays", "cancelled",
        round_ratio(F.col("cancelled") * 100, "stays", 1, 0, 5).alias("cancel_pct"),
    ).orderBy("month")


def length_of_stay_distribution(t: Snapshot) -> DataFrame:
    """Non-cancelled proper stays per number of nights, with the share of all."""
    n = nights()
    used = t.reservation.filter(is_not_status("status", "Cancelled") & (n > 0)).select(n.alias("nights"))
    per = used.groupBy("nights").agg(F.count(F.lit(1)).alias("stays"))
    total = F.sum("stays").over(Window.partitionBy(F.lit(0)))
    return per.select("nights", "stays", (F.col("stays") * 100.0 / total).alias("share_pct")).orderBy("nights")


def dining_outside_stay(t: Snapshot) -> DataFrame:
    """Dining orders charged to a cancelled stay or outside the stay's dates."""
    stays = t.reservation.select("reservation_id", "status", "check_in_date", "check_out_date")
    orders = t.dining_order.select("order_id", "reservation_id", "order_time", "lines")
    day = F.to_date("order_time")
    j = orders.join(stays, "reservation_id")
    issue = (
        F.when(is_status("status", "Cancelled"), F.lit("cancelled_stay"))
        .when((day < F.col("check_in_date")) | (day > F.col("check_out_date")), F.lit("outside_dates"))
    )
    return j.withColumn("issue", issue).filter(F.col("issue").isNotNull()).select(
        "order_id", "reservation_id", "order_time", "issue", order_amount("lines").alias("order_amount"))


EPOCH = dt.datetime(1970, 1, 1)


def suspected_duplicate_payments(t: Snapshot, window_seconds: int = 600) -> DataFrame:
    """Pairs of distinct payments on one invoice, same amount and method, at most
    ``window_seconds`` apart.

    Payments are matched on (invoice, amount, method, ten-minute slot). Two
    payments at most ten minutes apart lie in the same or adjacent slots, so one
    side is offered to its own slot and both neighbours; each pair meets once.
    """
    p = (
        t.payment.dropDuplicates(["payment_id"])
        .filter(F.col("amount").isNotNull() & F.col("method").isNotNull())
        .select("payment_id", "invoice_id", "amount", F.lower(F.trim("method")).alias("m"),
                micros_between(wall_clock(EPOCH), F.col("payment_date")).alias("us"))
        .withColumn("slot", F.floor(F.col("us") / F.lit(window_seconds * 1_000_000)))
    )
    keys = ["invoice_id", "amount", "m"]
    a = p.select(*keys, "slot", F.col("payment_id").alias("payment_a"), F.col("us").alias("us_a"))
    b = p.select(*keys, F.col("payment_id").alias("payment_b"), F.col("us").alias("us_b"),
                 F.explode(F.array(F.col("slot") - 1, F.col("slot"), F.col("slot") + 1)).alias("slot"))
    pairs = a.join(b, keys + ["slot"]).filter(
        (F.col("payment_a") < F.col("payment_b"))
        & (F.abs(F.col("us_a") - F.col("us_b")) <= window_seconds * 1_000_000))
    return pairs.select(
        "payment_a", "payment_b", "invoice_id", "amount",
        (F.abs(F.col("us_a") - F.col("us_b")) / 1_000_000).cast("bigint").alias("seconds_apart"),
    )



def stale_confirmed_stays(t: Snapshot, as_of=None) -> DataFrame:
    """Stays still recorded as Confirmed whose check-out day has passed: they
    were never checked in, completed or cancelled and block rooms for nothing."""
    from innsight.operators.billing import EXPORT_DAY

    day = F.lit(as_of or EXPORT_DAY)
    stays = t.reservation.filter(is_status("status", "Confirmed") & (F.col("check_out_date") <= day))
    return stays.select(
        "reservation_id", "customer_id", "check_in_date", "check_out_date", "status",
        F.datediff(day, "check_out_date").alias("days_overdue"))


def payments_before_invoice(t: Snapshot) -> DataFrame:
    """Payments (each payment_id once) dated before their invoice was issued."""
    pays = t.payment.dropDuplicates(["payment_id"]).select("payment_id", "invoice_id", "payment_date", "amount")
    inv = t.invoice.select("invoice_id", "issue_date")
    return pays.join(inv, "invoice_id").filter(F.col("payment_date") < F.col("issue_date")).select(
        "payment_id", "invoice_id", "payment_date", "issue_date", "amount",
        F.datediff(F.to_date("issue_date"), F.to_date("payment_date")).alias("days_early"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the tables registered as views under their names; the tests
# compare each query above with its text here.

_NOT_CANCELLED = "lower(trim(status)) <> 'cancelled'"
_LEDGER_BY_INVOICE = """
    SELECT invoice_id, sum(amount) AS received
    FROM (SELECT DISTINCT ON (payment_id) payment_id, invoice_id, amount FROM payment) GROUP BY invoice_id"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
SELECT g.customer_id, g.full_name, g.nationality, count(DISTINCT i.invoice_id) AS invoices_raised,
       {_s.money('sum(i.total_amount)')} AS lifetime_value,
       {_s.round_ratio(_s.cents('sum(i.total_amount)'), 'count(*)', 2, 2)} AS average_invoice
FROM invoice i JOIN guest g USING (customer_id)
GROUP BY g.customer_id, g.full_name, g.nationality HAVING sum(i.total_amount) > 2000
"""

HALL_REVENUE_RANK_SQL = f"""
WITH b AS (SELECT e.hall_name, {_s.hours('e.start_time', 'e.end_time')} AS h, e.hourly_rate
           FROM hall_event e JOIN guest g USING (customer_id)),
h AS (SELECT lower(strip_accents(hall_name)) AS k, min(hall_name COLLATE "binary") AS hall_name, count(*) AS events_hosted,
             CAST(sum(h) AS BIGINT) AS total_hours, {_s.money('sum(h * hourly_rate)')} AS hall_revenue
      FROM b GROUP BY k)
SELECT hall_name, events_hosted, total_hours, hall_revenue,
       CAST(rank() OVER (ORDER BY hall_revenue DESC) AS INTEGER) AS revenue_rank FROM h
"""

STAYS_WITHOUT_DINING_SQL = """
SELECT g.customer_id, g.full_name, count(*) AS stays,
       CAST(sum(date_diff('day', r.check_in_date, r.check_out_date)) AS BIGINT) AS total_nights
FROM reservation r JOIN guest g USING (customer_id)
WHERE NOT EXISTS (SELECT 1 FROM dining_order d WHERE d.reservation_id = r.reservation_id)
GROUP BY g.customer_id, g.full_name
"""

MONTHLY_REVENUE_TREND_SQL = f"""
WITH m AS (SELECT {_s.month('issue_date')} AS billing_month, count(*) AS invoices,
                  {_s.money('sum(total_amount)')} AS revenue FROM invoice GROUP BY 1)
SELECT billing_month, invoices, revenue,
       {_s.money('sum(revenue) OVER (ORDER BY billing_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)')} AS running_total,
       {_s.money('revenue - lag(revenue) OVER (ORDER BY billing_month)')} AS change_on_month
FROM m
"""

REVENUE_BY_STREAM_SQL = f"""
SELECT 'Rooms' AS revenue_stream,
       {_s.money("sum(rr.rate_applied * date_diff('day', r.check_in_date, r.check_out_date))")} AS amount
FROM (SELECT DISTINCT reservation_id, room_id, rate_applied FROM reservation_room) rr
JOIN reservation r USING (reservation_id) WHERE lower(trim(r.status)) <> 'cancelled'
UNION ALL
SELECT 'Events', {_s.money('sum(' + _s.hours('e.start_time', 'e.end_time') + ' * e.hourly_rate)')}
FROM hall_event e JOIN guest g USING (customer_id) WHERE lower(trim(e.status)) <> 'cancelled'
UNION ALL
SELECT 'Dining', {_s.money('sum(l.price_charged)')} FROM (SELECT unnest(lines) AS l FROM dining_order)
"""

ABOVE_AVERAGE_CUSTOMERS_SQL = f"""
WITH s AS (SELECT {_s.cents('sum(total_amount)')} AS c, count(*) AS n FROM invoice),
p AS (SELECT customer_id, sum(total_amount) AS total_spent FROM invoice GROUP BY customer_id)
SELECT g.customer_id, g.full_name, {_s.money('p.total_spent')} AS total_spent,
       {_s.round_ratio('s.c', 's.n', 2, 2)} AS average_invoice,
       {_s.round_ratio(_s.cents('p.total_spent') + ' * s.n - s.c', 's.n', 2, 2)} AS above_average_by
FROM p JOIN guest g USING (customer_id), s
WHERE {_s.cents('p.total_spent')} * s.n > s.c
"""

TOP_GUESTS_BY_SPEND_SQL = f"""
WITH p AS (SELECT g.customer_id, g.full_name, count(*) AS invoices, {_s.money('sum(i.total_amount)')} AS spend
           FROM invoice i JOIN guest g USING (customer_id) GROUP BY g.customer_id, g.full_name),
r AS (SELECT *, CAST(rank() OVER (ORDER BY spend DESC) AS INTEGER) AS spend_rank FROM p)
SELECT customer_id, full_name, invoices, spend, spend_rank FROM r WHERE spend_rank <= 100
"""

GUEST_PROFILE_SQL = f"""
WITH s AS (SELECT customer_id, count(*) AS stays,
                  count(*) FILTER (WHERE lower(trim(status)) = 'cancelled') AS cancelled,
                  sum(date_diff('day', check_in_date, check_out_date)) FILTER (
                      WHERE {_NOT_CANCELLED} AND date_diff('day', check_in_date, check_out_date) > 0) AS nights,
                  max(check_out_date) FILTER (
                      WHERE {_NOT_CANCELLED} AND date_diff('day', check_in_date, check_out_date) > 0) AS last_check_out
           FROM reservation GROUP BY customer_id),
inv AS (SELECT customer_id, sum(total_amount) AS invoiced FROM invoice GROUP BY customer_id),
pay AS (SELECT i.customer_id, sum(l.received) AS paid FROM invoice i JOIN ({_LEDGER_BY_INVOICE}) l USING (invoice_id)
        GROUP BY i.customer_id),
fb AS (SELECT customer_id, count(*) AS reviews, sum(rating) AS rs FROM guest_feedback GROUP BY customer_id)
SELECT g.customer_id, g.full_name, coalesce(s.stays, 0) AS stays, coalesce(s.cancelled, 0) AS cancelled,
       CAST(coalesce(s.nights, 0) AS BIGINT) AS nights, s.last_check_out,
       {_s.money('coalesce(inv.invoiced, 0)')} AS invoiced, {_s.money('coalesce(pay.paid, 0)')} AS paid,
       coalesce(fb.reviews, 0) AS reviews, {_s.round_ratio('fb.rs', 'fb.reviews', 2, 0, 6)} AS avg_rating
FROM guest g LEFT JOIN s USING (customer_id) LEFT JOIN inv USING (customer_id)
LEFT JOIN pay USING (customer_id) LEFT JOIN fb USING (customer_id)
"""

REPEAT_GUEST_COHORTS_SQL = f"""
WITH u AS (SELECT customer_id, check_in_date FROM reservation WHERE {_NOT_CANCELLED} AND check_in_date IS NOT NULL),
f AS (SELECT customer_id, min(check_in_date) AS first_in FROM u GROUP BY customer_id),
b AS (SELECT f.customer_id, f.first_in,
             bool_or(date_diff('day', f.first_in, u.check_in_date) BETWEEN 1 AND 365) AS returned
      FROM f JOIN u USING (customer_id) GROUP BY f.customer_id, f.first_in)
SELECT {_s.month('first_in')} AS cohort, count(*) AS guests, count(*) FILTER (WHERE returned) AS returned,
       {_s.round_ratio('count(*) FILTER (WHERE returned) * 100', 'count(*)', 1, 0, 5)} AS return_pct
FROM b GROUP BY 1
"""

EVENT_REVENUE_BY_TYPE_MONTH_SQL = f"""
SELECT {_s.month('start_time')} AS month, event_type, count(*) AS events,
       CAST(sum(expected_guests) AS BIGINT) AS guests,
       {_s.money('sum(' + _s.hours('start_time', 'end_time') + ' * hourly_rate)')} AS revenue
FROM hall_event WHERE {_NOT_CANCELLED} GROUP BY 1, 2
"""

FEEDBACK_TREND_SQL = f"""
SELECT {_s.month('date_submitted')} AS month, count(*) AS reviews,
       count(*) FILTER (WHERE comments IS NOT NULL AND trim(comments) <> '') AS with_comment,
       {_s.round_ratio('sum(rating)', 'count(*)', 2, 0, 6)} AS avg_rating,
       {_s.round_ratio('count(*) FILTER (WHERE rating <= 3) * 100', 'count(*)', 1, 0, 5)} AS poor_pct
FROM guest_feedback WHERE rating BETWEEN 1 AND 5 GROUP BY 1
"""

PAYMENT_METHOD_MIX_SQL = f"""
WITH p AS (SELECT DISTINCT ON (payment_id) * FROM payment),
m AS (SELECT {_s.month('payment_date')} AS month, lower(trim(method)) AS method, count(*) AS payments,
             {_s.money('coalesce(sum(amount), 0)')} AS amount FROM p GROUP BY 1, 2)
SELECT month, method, payments, amount,
       CASE WHEN sum(amount) OVER (PARTITION BY month) <> 0
            THEN CAST(amount AS DOUBLE) * 100 / CAST(sum(amount) OVER (PARTITION BY month) AS DOUBLE) END AS share_pct
FROM m
"""

MENU_ITEM_SALES_SQL = """
WITH l AS (SELECT order_id, unnest(lines) AS l FROM dining_order)
SELECT l.item_id, min(l.item_name COLLATE "binary") AS item_name, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(sum(l.quantity) AS BIGINT) AS quantity, CAST(sum(l.price_charged) AS DECIMAL(18,2)) AS revenue
FROM l GROUP BY l.item_id
"""

DINING_REVENUE_BY_CATEGORY_SQL = f"""
WITH l AS (SELECT order_id, order_time, unnest(lines) AS l FROM dining_order)
SELECT {_s.month('order_time')} AS month, l.category AS category, count(DISTINCT order_id) AS orders,
       CAST(sum(l.quantity) AS BIGINT) AS quantity, {_s.money('sum(l.price_charged)')} AS revenue
FROM l GROUP BY 1, 2
"""

HALL_UTILIZATION_SQL = f"""
WITH e AS (SELECT hall_id, date_trunc('month', start_time) AS m, hall_name, {_s.hours('start_time', 'end_time')} AS h
           FROM hall_event WHERE {_NOT_CANCELLED})
SELECT hall_id, strftime(m, '%Y-%m') AS month, min(hall_name) AS hall_name, count(*) AS events,
       CAST(sum(h) AS BIGINT) AS booked_hours,
       {_s.round_ratio('sum(h) * 100', '24 * day(last_day(m))', 1, 0, 7)} AS utilization_pct
FROM e GROUP BY hall_id, m
"""

STAFF_WORKLOAD_SQL = """
WITH s AS (SELECT staff_id, count(*) AS n FROM reservation GROUP BY staff_id),
o AS (SELECT staff_id, count(*) AS n FROM dining_order GROUP BY staff_id),
c AS (SELECT c.staff_id, count(DISTINCT event_id) AS n FROM (SELECT event_id, unnest(crew) AS c FROM hall_event) GROUP BY c.staff_id)
SELECT st.staff_id, st.full_name, coalesce(s.n, 0) AS stays_handled, coalesce(o.n, 0) AS orders_served,
       coalesce(c.n, 0) AS events_staffed
FROM staff st LEFT JOIN s USING (staff_id) LEFT JOIN o USING (staff_id) LEFT JOIN c USING (staff_id)
"""

CANCELLATION_RATE_BY_MONTH_SQL = f"""
SELECT {_s.month('check_in_date')} AS month, count(*) AS stays,
       count(*) FILTER (WHERE lower(trim(status)) = 'cancelled') AS cancelled,
       {_s.round_ratio("count(*) FILTER (WHERE lower(trim(status)) = 'cancelled') * 100", 'count(*)', 1, 0, 5)} AS cancel_pct
FROM reservation GROUP BY 1
"""

LENGTH_OF_STAY_DISTRIBUTION_SQL = f"""
WITH u AS (SELECT CAST(date_diff('day', check_in_date, check_out_date) AS INTEGER) AS nights FROM reservation
           WHERE {_NOT_CANCELLED} AND check_out_date > check_in_date)
SELECT nights, count(*) AS stays, count(*) * 100.0 / (SELECT count(*) FROM u) AS share_pct FROM u GROUP BY nights
"""

DINING_OUTSIDE_STAY_SQL = f"""
SELECT d.order_id, d.reservation_id, d.order_time,
       CASE WHEN lower(trim(r.status)) = 'cancelled' THEN 'cancelled_stay' ELSE 'outside_dates' END AS issue,
       {_s.money(_s.order_amount('d.lines'))} AS order_amount
FROM dining_order d JOIN reservation r USING (reservation_id)
WHERE lower(trim(r.status)) = 'cancelled'
   OR CAST(d.order_time AS DATE) < r.check_in_date OR CAST(d.order_time AS DATE) > r.check_out_date
"""

SUSPECTED_DUPLICATE_PAYMENTS_SQL = """
WITH p AS (SELECT DISTINCT ON (payment_id) * FROM payment WHERE amount IS NOT NULL AND method IS NOT NULL)
SELECT a.payment_id AS payment_a, b.payment_id AS payment_b, a.invoice_id, a.amount,
       CAST(abs(epoch_us(a.payment_date) - epoch_us(b.payment_date)) // 1000000 AS BIGINT) AS seconds_apart
FROM p a JOIN p b ON a.invoice_id = b.invoice_id AND a.amount = b.amount
 AND lower(trim(a.method)) = lower(trim(b.method)) AND a.payment_id < b.payment_id
 AND abs(epoch_us(a.payment_date) - epoch_us(b.payment_date)) <= 600000000
"""


STALE_CONFIRMED_STAYS_SQL = """
SELECT reservation_id, customer_id, check_in_date, check_out_date, status,
       CAST(date_diff('day', check_out_date, DATE '2026-08-07') AS INTEGER) AS days_overdue
FROM reservation WHERE lower(trim(status)) = 'confirmed' AND check_out_date <= DATE '2026-08-07'
"""

PAYMENTS_BEFORE_INVOICE_SQL = """
SELECT p.payment_id, p.invoice_id, p.payment_date, i.issue_date, p.amount,
       CAST(date_diff('day', CAST(p.payment_date AS DATE), CAST(i.issue_date AS DATE)) AS INTEGER) AS days_early
FROM (SELECT DISTINCT ON (payment_id) * FROM payment) p JOIN invoice i USING (invoice_id)
WHERE p.payment_date < i.issue_date
"""
