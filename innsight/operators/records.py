"""Records that enter or leave the stored tables: checked inserts, deletion by the
schema's rules, and the archive of old stays.

Only the rows that come or go are checked. Stored rows are looked up by their keys;
they are neither grouped nor checked again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.functions.columns import is_status, status_in
from innsight.operators.billing import payment_ledger
from innsight.operators.commands import new_values, resettled
from innsight.operators.quality import checked_table, row_key
from innsight.session import cut_lineage
from innsight.sources.schema import CASCADES, ENUMS, LINKS, PRIMARY_KEYS, REQUIRED, TEXT_LIMITS
from innsight.sources.tables import Snapshot, patched

STAY_TABLES = ("reservation", "reservation_room", "dining_order", "invoice", "payment", "guest_feedback")


# ---------------------------------------------------------------- inserts

def first_broken_rule(t: Snapshot, table: str, rows: DataFrame) -> DataFrame:
    """Adds ``reason``, the first rule that a new row of ``table`` breaks, or NULL.

    The order is: missing values, enum values, ratings, text widths, links. Links may
    point to any row of ``t``.
    """
    tests: list[tuple[str, Column]] = [(f"not_null:{c}", F.col(c).isNull()) for c in REQUIRED.get(table, ())]
    tests += [(f"enum:{c}", ~status_in(c, allowed)) for name, c, allowed in ENUMS if name == table and "." not in c]
    if table == "guest_feedback":
        tests.append(("rating_range", ~F.col("rating").between(1, 5)))
    tests += [(f"max_length:{c}", F.char_length(c) > limit) for name, c, limit in TEXT_LIMITS if name == table and "." not in c]
    columns = rows.columns
    for child, column, parent, key in LINKS:
        if child == table:
            named = rows.select(F.col(column).alias(key)).distinct()
            known = t[parent].select(key).join(named, key, "left_semi").distinct().select(F.col(key).alias(column), F.lit(True).alias(f"known_{column}"))
            rows = rows.join(known, column, "left")
            tests.append((f"fk:{column}", F.col(column).isNotNull() & F.col(f"known_{column}").isNull()))
    return rows.select(*columns, F.coalesce(*[F.when(broken, F.lit(rule)) for rule, broken in tests]).alias("reason"))


def insert_records(t: Snapshot, delivered: Mapping[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame], dict[str, DataFrame], dict[str, DataFrame]]:
    """Insert new rows, table by table in the order given; later ones may link to accepted earlier ones.

    Returns the outcomes (table_name, row_key, accepted, reason), the accepted rows, the refused
    ones with their reason, and the patch that settles the invoices of new payments. Copies
    of a key are inserted once. Faults of stored rows are neither reported nor mended.
    """
    outcomes, accepted, refused = [], {}, {}
    for table, rows in delivered.items():
        checked = cut_lineage(first_broken_rule(t, table, rows.dropDuplicates(list(PRIMARY_KEYS[table]))))
        outcomes.append(checked.select(F.lit(table).alias("table_name"), row_key(table).alias("row_key"),
                                       F.col("reason").isNull().alias("accepted"), "reason"))
        accepted[table] = checked.filter("reason is null").drop("reason")
        refused[table] = checked.filter("reason is not null")
        if table != "payment":
            t = t.replace(**{table: t[table].unionByName(accepted[table], allowMissingColumns=True)})
    patches = {}
    if "payment" in accepted:
        patches["invoice"] = cut_lineage(resettled(t, accepted["payment"]))
        if "invoice" in accepted:
            accepted["invoice"] = patched(accepted["invoice"], patches["invoice"])
    return reduce(DataFrame.unionByName, outcomes), accepted, refused, patches


def deliveries(t: Snapshot, since: dt.datetime) -> tuple[Snapshot, dict[str, DataFrame]]:
    """Splits off the invoices, payments and reviews dated ``since`` or later, as newly delivered."""
    start = F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz")
    dates = {"invoice": "issue_date", "payment": "payment_date", "guest_feedback": "date_submitted"}
    new = {name: t[name].filter(F.col(date) >= start) for name, date in dates.items()}
    return t.replace(**{name: t[name].filter(F.coalesce(F.col(date) < start, F.lit(True))) for name, date in dates.items()}), new


# ---------------------------------------------------------------- deletion

def deletion_plan(t: Snapshot, table: str, roots: DataFrame) -> DataFrame:
    """Whether each row of ``roots`` (the first key column of ``table``) can be deleted:
    table_name, row_key, blocked, rows_removed.

    The walk follows the links from parent to child and carries the root along. Rows on
    cascading links go with their parent. Any row on another link blocks the root whole,
    even if the deletion of another root would remove it. A blocked root removes nothing.
    """
    key = PRIMARY_KEYS[table][0]
    known = roots.select(F.col(key).alias("root")).distinct()
    links = [(child, column, parent) for child, column, parent, _ in LINKS]
    links += [link for link in CASCADES if link not in links]
    todo, removed, blocking = [(table, known.withColumn("id", F.col("root")))], [], []
    while todo:
        name, gone = todo.pop()
        removed.append(gone.select("root"))
        for child, column, parent in links:
            if parent != name:
                continue
            rows = checked_table(t, child).join(gone.withColumnRenamed("id", "parent_id"), F.col(column) == F.col("parent_id"))
            if (child, column, parent) in CASCADES:
                todo.append((child, rows.select("root", F.col(PRIMARY_KEYS[child][0]).alias("id"))))
            else:
                blocking.append(rows.select("root"))
    counts = reduce(DataFrame.unionByName, removed).groupBy("root").agg(F.count("*").alias("n"))
    if blocking:
        blocked = reduce(DataFrame.unionByName, blocking).distinct().withColumn("blocked", F.lit(True))
        counts = counts.join(blocked, "root", "left").withColumn("blocked", F.coalesce("blocked", F.lit(False)))
    else:
        counts = counts.withColumn("blocked", F.lit(False))
    return counts.select(F.lit(table).alias("table_name"), F.col("root").cast("string").alias("row_key"), "blocked",
                         F.when(F.col("blocked"), 0).otherwise(F.col("n")).cast("bigint").alias("rows_removed"))


def retired_records(t: Snapshot) -> dict[str, DataFrame]:
    """Records no longer in use: staff with a closed account, rooms of unknown types, cancelled
    events and invoices over nothing."""
    return {
        "staff": t.staff.filter(~F.col("login.is_active")).select("staff_id"),
        "room": t.room.join(F.broadcast(t.room_type.select("room_type_id")), "room_type_id", "left_anti").select("room_id"),
        "hall_event": t.hall_event.filter(is_status("status", "Cancelled")).select("event_id"),
        "invoice": t.invoice.filter("total_amount = 0").select("invoice_id"),
    }


def delete_retired(t: Snapshot) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
    """Judge every retired record alone and delete those that nothing blocks.

    Returns the plan of :func:`deletion_plan`, the patches that delete the rows and take
    removed staff out of the crews of other events, and the logins of removed staff, which
    stay as accounts without a staff member.
    """
    plan = cut_lineage(reduce(DataFrame.unionByName, [deletion_plan(t, name, roots) for name, roots in retired_records(t).items()]))

    def gone(table: str) -> DataFrame:
        return plan.filter(~F.col("blocked") & (F.col("table_name") == table)).select(F.col("row_key").cast("bigint").alias(PRIMARY_KEYS[table][0]))

    # Staff is a fixed short list.
    left = [row.staff_id for row in gone("staff").collect()]
    staying = F.filter("crew", lambda c: ~F.coalesce(c["staff_id"].isin(left), F.lit(False)))
    crews = t.hall_event.join(gone("hall_event"), "event_id", "left_anti").withColumn("staying", staying).filter(F.size("staying") < F.size("crew"))
    crews = crews.select("event_id", new_values(crew=F.col("staying")))
    events = gone("hall_event").select("event_id", F.lit(None).cast(crews.schema["new"].dataType).alias("new")).unionByName(crews)
    accounts = t.staff.join(gone("staff"), "staff_id", "left_semi").filter("login is not null").select("login.*")
    return plan, {"staff": gone("staff"), "room": gone("room"), "hall_event": events, "invoice": gone("invoice"),
                  "payment": gone("invoice")}, accounts


# ---------------------------------------------------------------- archive

def archive_stays(t: Snapshot, before: dt.date) -> tuple[DataFrame, dict[str, DataFrame], dict[str, DataFrame]]:
    """Archive the stays that ended before a day, with all rows that belong to them.

    Room rows, dining orders, invoices and reviews belong to their stay, payments to their
    invoice. A stay stays live, with all its rows, while one of its invoices has money owing.
    Returns the old stays (reservation_id), the archived rows and the patches that delete
    them from the live tables. :func:`archive_outcomes` reports on the stored archive.
    """
    old = t.reservation.filter(F.col("check_out_date") < before).select("reservation_id")
    invoices = cut_lineage(t.invoice.join(old, "reservation_id", "left_semi").select("invoice_id", "reservation_id", "total_amount"))
    payments = t.payment.join(invoices.select("invoice_id"), "invoice_id", "left_semi")
    sums = payment_ledger(t.replace(payment=payments)).select("invoice_id", "received")
    owing = invoices.join(sums, "invoice_id", "left").filter(F.col("total_amount") > F.coalesce("received", F.lit(0))).select("reservation_id").distinct()
    moved = cut_lineage(old.join(owing, "reservation_id", "left_anti").distinct())
    bills = cut_lineage(invoices.join(moved, "reservation_id", "left_semi").select("invoice_id").distinct())
    archive = {name: t[name].join(moved, "reservation_id", "left_semi").select(*t[name].columns) for name in STAY_TABLES if name != "payment"}
    archive["payment"] = t.payment.join(bills, "invoice_id", "left_semi")
    return old, archive, {name: bills if name == "payment" else moved for name in archive}


def archive_outcomes(old: DataFrame, archive: Snapshot) -> DataFrame:
    """Whether each old stay is in the archive, and the number of rows that moved with it.

    The stored archive is counted, so that no table is joined with the archived stays again.
    """
    counted = [archive[name].select("reservation_id") for name in STAY_TABLES if name != "payment"]
    counted.append(archive.payment.select("invoice_id").join(archive.invoice.select("invoice_id", "reservation_id"), "invoice_id").select("reservation_id"))
    rows = reduce(DataFrame.unionByName, [df.withColumn("n", F.lit(1)) for df in counted], old.withColumn("n", F.lit(0)))
    return rows.groupBy("reservation_id").agg(F.sum("n").alias("n")).select(
        "reservation_id", (F.col("n") > 0).alias("archived"), F.col("n").cast("bigint").alias("rows_moved"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the tables registered as views under their names; the tests compare
# the outcomes of the jobs above with its text here.

LOAD_NEW_RECORDS_SQL = """
WITH i AS (
    SELECT invoice_id, CASE
        WHEN customer_id IS NULL THEN 'not_null:customer_id' WHEN total_amount IS NULL THEN 'not_null:total_amount'
        WHEN amount_paid IS NULL THEN 'not_null:amount_paid'
        WHEN lower(trim(status)) NOT IN ('unpaid', 'partial', 'paid') THEN 'enum:status'
        WHEN customer_id NOT IN (SELECT customer_id FROM guest WHERE customer_id IS NOT NULL) THEN 'fk:customer_id'
        WHEN reservation_id NOT IN (SELECT reservation_id FROM reservation WHERE reservation_id IS NOT NULL) THEN 'fk:reservation_id'
        WHEN event_id NOT IN (SELECT event_id FROM hall_event WHERE event_id IS NOT NULL) THEN 'fk:event_id' END AS reason
    FROM invoice WHERE issue_date >= TIMESTAMP '2026-07-01'),
known AS (SELECT invoice_id FROM invoice EXCEPT SELECT invoice_id FROM i WHERE reason IS NOT NULL),
p AS (SELECT DISTINCT ON (payment_id) * FROM payment WHERE payment_date >= TIMESTAMP '2026-07-01'),
f AS (SELECT * FROM guest_feedback WHERE date_submitted >= TIMESTAMP '2026-07-01'),
r AS (
    SELECT 'invoice' AS table_name, CAST(invoice_id AS VARCHAR) AS row_key, reason FROM i
    UNION ALL SELECT 'payment', CAST(payment_id AS VARCHAR), CASE
        WHEN invoice_id IS NULL THEN 'not_null:invoice_id' WHEN amount IS NULL THEN 'not_null:amount'
        WHEN method IS NULL THEN 'not_null:method' WHEN length(method) > 50 THEN 'max_length:method'
        WHEN invoice_id NOT IN (SELECT invoice_id FROM known) THEN 'fk:invoice_id' END FROM p
    UNION ALL SELECT 'guest_feedback', CAST(feedback_id AS VARCHAR), CASE
        WHEN customer_id IS NULL THEN 'not_null:customer_id' WHEN rating IS NULL THEN 'not_null:rating'
        WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_range'
        WHEN customer_id NOT IN (SELECT customer_id FROM guest WHERE customer_id IS NOT NULL) THEN 'fk:customer_id'
        WHEN reservation_id NOT IN (SELECT reservation_id FROM reservation WHERE reservation_id IS NOT NULL) THEN 'fk:reservation_id' END FROM f)
SELECT table_name, row_key, reason IS NULL AS accepted, reason FROM r
"""

DELETE_RETIRED_RECORDS_SQL = """
WITH crew AS (SELECT event_id, c.staff_id AS staff_id FROM (SELECT event_id, unnest(crew) AS c FROM hall_event)),
r AS (
    SELECT 'staff' AS table_name, staff_id AS id,
           staff_id IN (SELECT staff_id FROM reservation WHERE staff_id IS NOT NULL)
           OR staff_id IN (SELECT staff_id FROM dining_order WHERE staff_id IS NOT NULL) AS blocked,
           (SELECT count(*) FROM crew WHERE crew.staff_id = staff.staff_id) AS n
    FROM staff WHERE NOT login.is_active
    UNION ALL SELECT 'room', room_id, room_id IN (SELECT room_id FROM reservation_room WHERE room_id IS NOT NULL), 0
    FROM room WHERE room_type_id NOT IN (SELECT room_type_id FROM room_type)
    UNION ALL SELECT 'hall_event', event_id, event_id IN (SELECT event_id FROM invoice WHERE event_id IS NOT NULL), len(crew)
    FROM hall_event WHERE lower(trim(status)) = 'cancelled'
    UNION ALL SELECT 'invoice', invoice_id, false, (SELECT count(*) FROM payment WHERE payment.invoice_id = invoice.invoice_id)
    FROM invoice WHERE total_amount = 0)
SELECT table_name, CAST(id AS VARCHAR) AS row_key, blocked, CASE WHEN blocked THEN 0 ELSE n + 1 END AS rows_removed FROM r
"""

ARCHIVE_OLD_STAYS_SQL = """
WITH old AS (SELECT reservation_id FROM reservation WHERE check_out_date < DATE '2025-08-07'),
paid AS (SELECT invoice_id, sum(amount) AS received FROM (SELECT DISTINCT ON (payment_id) payment_id, invoice_id, amount FROM payment) GROUP BY invoice_id),
owing AS (SELECT DISTINCT reservation_id FROM invoice LEFT JOIN paid USING (invoice_id) WHERE total_amount > coalesce(received, 0) AND reservation_id IS NOT NULL),
parts AS (
    SELECT reservation_id FROM reservation UNION ALL SELECT reservation_id FROM reservation_room UNION ALL SELECT reservation_id FROM dining_order
    UNION ALL SELECT reservation_id FROM invoice UNION ALL SELECT reservation_id FROM guest_feedback
    UNION ALL SELECT i.reservation_id FROM payment JOIN invoice i USING (invoice_id)),
n AS (SELECT reservation_id, count(*) AS n FROM parts GROUP BY reservation_id)
SELECT reservation_id, o.reservation_id IS NULL AS archived, CASE WHEN o.reservation_id IS NULL THEN n ELSE 0 END AS rows_moved
FROM old JOIN n USING (reservation_id) LEFT JOIN owing o USING (reservation_id)
"""
