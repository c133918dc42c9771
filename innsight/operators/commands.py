"""Front-desk commands as set-based batch jobs.

Each command takes a snapshot and a table of requests with a unique
``request_seq`` and returns ``(changed tables, outcomes)``. The outcome of a
batch equals applying its requests one at a time in ``request_seq`` order: a
refused request changes nothing and uses no id, and the first failing check
gives the reason. Checks that do not depend on earlier requests are joins;
checks that do (dates taken in a room, balance left on an invoice) are an
ordered fold per room or invoice (:func:`innsight.functions.fold.fold_by_key`).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions.columns import canonical, is_not_status, is_status, money, status_key, zero_money
from innsight.functions.fold import Intervals, assign_ids, fold_by_key, max_id
from innsight.operators.billing import live_status, payment_ledger, stay_totals
from innsight.operators.rooms import room_clashes
from innsight.session import cut_lineage
from innsight.sources.schema import STAY_STATUSES
from innsight.sources.tables import Snapshot, as_declared, patched

OUTCOME_SCHEMA = "request_seq bigint, accepted boolean, reason string"


def new_values(**columns: Column) -> Column:
    """The struct of changed columns in a patch."""
    return F.struct(*[value.alias(name) for name, value in columns.items()]).alias("new")


def _room_gate(t: Snapshot) -> DataFrame:
    """Per room: whether its recorded status lets it be booked at all."""
    return t.room.select(
        "room_id", "room_type_id",
        (F.col("status").isNull() | is_status("status", "Maintenance")).alias("_room_blocked"))


# ---------------------------------------------------------------- bookings

def booking_facts(t: Snapshot, requests: DataFrame) -> DataFrame:
    """Booking requests with what doesn't depend on other requests: their room's type, and in
    ``_later`` the reason to refuse them if the room is free."""
    req = requests.select("request_seq", "customer_id", "staff_id", "room_id", "check_in", "check_out", "num_guests")
    types = F.broadcast(t.room_type.select("room_type_id", "max_occupancy", "base_rate"))
    rooms = _room_gate(t).join(types, "room_type_id", "left")
    guests = t.guest.select("customer_id", F.lit(True).alias("_guest")).dropDuplicates(["customer_id"])
    staff = F.broadcast(t.staff.select("staff_id", F.lit(True).alias("_staff")).dropDuplicates(["staff_id"]))
    r = (
        req.join(rooms, "room_id", "left")
        .join(guests, "customer_id", "left").join(staff, "staff_id", "left")
    )
    missing = (
        F.col("customer_id").isNull() | F.col("staff_id").isNull() | F.col("room_id").isNull()
        | F.col("check_in").isNull() | F.col("check_out").isNull() | F.col("num_guests").isNull()
    )
    later = (
        F.when(F.coalesce(F.col("num_guests") > F.col("max_occupancy"), F.lit(False)), F.lit("over_capacity"))
        .when(missing | (F.col("check_out") <= F.col("check_in")) | F.col("_guest").isNull() | F.col("_staff").isNull(),
              F.lit("constraint_violation"))
    )
    return r.withColumn("_later", later)


def admit_bookings(t: Snapshot, requests: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Admit booking requests in order: outcomes, and the new stay and room rows.

    Reasons, first failing: room_unavailable (the availability test, counting
    stays accepted earlier as Confirmed), over_capacity (guests above the room
    type's limit), constraint_violation (NULL field, check-out on or before
    check-in, unknown guest or staff member).
    """
    r = booking_facts(t, requests)
    clash = room_clashes(t, requests.withColumn("exclude_id", F.lit(None).cast("bigint"))).withColumn("_clash", F.lit(True))
    r = r.join(clash, "request_seq", "left")
    unavailable = F.coalesce(F.col("_room_blocked"), F.lit(True)) | F.coalesce(F.col("_clash"), F.lit(False))
    r = cut_lineage(r.withColumn("_static_unavailable", unavailable))
    fixed = r.filter("_static_unavailable").select(
        "request_seq", F.lit(False).alias("accepted"), F.lit("room_unavailable").alias("reason"))

    def step(state: Intervals, row: dict):
        if state.clashes(row["check_in"], row["check_out"]):
            return state, {"request_seq": row["request_seq"], "accepted": False, "reason": "room_unavailable"}
        if row["_later"] is not None:
            return state, {"request_seq": row["request_seq"], "accepted": False, "reason": row["_later"]}
        state.add(row["check_in"], row["check_out"])
        return state, {"request_seq": row["request_seq"], "accepted": True, "reason": None}

    folded = fold_by_key(
        r.filter(~F.col("_static_unavailable")).select("request_seq", "room_id", "check_in", "check_out", "_later"),
        "room_id", "request_seq", lambda row: Intervals(), step, OUTCOME_SCHEMA)
    outcomes = cut_lineage(fixed.unionByName(folded))
    accepted = assign_ids(outcomes.filter("accepted").select("request_seq"), "request_seq",
                          max_id(t.reservation, "reservation_id"))
    outcomes = outcomes.join(accepted, "request_seq", "left").select("request_seq", "accepted", "new_id", "reason")
    made = accepted.join(r, "request_seq")
    new_stays = made.select(
        F.col("new_id").alias("reservation_id"), "customer_id", "staff_id",
        F.col("check_in").alias("check_in_date"), F.col("check_out").alias("check_out_date"),
        "num_guests", F.lit("Confirmed").alias("status"))
    new_rooms = made.select(F.col("new_id").alias("reservation_id"), "room_id",
                            F.col("base_rate").cast("decimal(10,2)").alias("rate_applied"))
    return outcomes, {"reservation": new_stays, "reservation_room": new_rooms}


def create_reservations(t: Snapshot, requests: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Admit booking requests in order and write each accepted stay with its room;
    returns the changed tables and the outcomes (see :func:`admit_bookings`)."""
    outcomes, added = admit_bookings(t, requests)
    return {name: t[name].unionByName(rows, allowMissingColumns=True) for name, rows in added.items()}, outcomes


# ---------------------------------------------------------------- check-out

def admit_check_outs(t: Snapshot, requests: DataFrame) -> tuple[DataFrame, dict[str, DataFrame], dict[str, DataFrame]]:
    """Check out stays in request order: outcomes, new rows and patches of stored ones.

    The first request for a Checked_In stay is accepted: it raises an Unpaid
    invoice for the stay total, completes the stay, frees all its rooms
    (Maintenance ones too) and moves its Open dining orders to Billed. Later
    requests for the same stay find it Completed and are refused.
    """
    req = requests.select("request_seq", "reservation_id", "submitted_at")
    stays = t.reservation.select("reservation_id", "customer_id", F.col("status").alias("_status"))
    first = Window.partitionBy("reservation_id").orderBy("request_seq")
    r = req.join(stays, "reservation_id", "left").withColumn("_nth", F.row_number().over(first))
    reason = (
        F.when(F.col("reservation_id").isNull() | F.col("_status").isNull(), F.lit("reservation_not_found"))
        .when(~is_status("_status", "Checked_In") | (F.col("_nth") > 1), F.lit("not_checked_in"))
    )
    r = cut_lineage(r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()))
    accepted = assign_ids(r.filter("accepted").select("request_seq"), "request_seq", max_id(t.invoice, "invoice_id"))
    outcomes = r.join(accepted, "request_seq", "left").select("request_seq", "accepted", "new_id", "reason")
    done = r.filter("accepted").join(accepted, "request_seq")
    totals = stay_totals(t, done.select("reservation_id"))
    invoices = done.join(totals, "reservation_id", "left").select(
        F.col("new_id").alias("invoice_id"), "customer_id", "reservation_id",
        F.lit(None).cast("bigint").alias("event_id"), F.col("submitted_at").alias("issue_date"),
        F.col("total").cast("decimal(10,2)").alias("total_amount"),
        F.lit(Decimal("0.00")).cast("decimal(10,2)").alias("amount_paid"), F.lit("Unpaid").alias("status"))
    gone = r.filter("accepted").select("reservation_id").distinct()
    freed = t.reservation_room.join(gone, "reservation_id").select("room_id").distinct()
    billed = t.dining_order.filter(is_status("order_status", "Open")).join(gone, "reservation_id").select("order_id").distinct()
    changed = {
        "reservation": gone.select("reservation_id", new_values(status=F.lit("Completed"))),
        "room": freed.select("room_id", new_values(status=F.lit("Available"))),
        "dining_order": billed.select("order_id", new_values(order_status=F.lit("Billed"))),
    }
    return outcomes, {"invoice": invoices}, changed


def check_out(t: Snapshot, requests: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Check out stays in request order (see :func:`admit_check_outs`)."""
    outcomes, added, changed = admit_check_outs(t, requests)
    return {**{name: patched(t[name], patch) for name, patch in changed.items()},
            "invoice": t.invoice.unionByName(added["invoice"], allowMissingColumns=True)}, outcomes


# ---------------------------------------------------------------- payments

def settle_invoices(t: Snapshot, new_payments: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """The invoice table with amount_paid and status rewritten, from the whole
    ledger, for every invoice named by ``new_payments``; other invoices keep
    their stored values. Adds ``touched``."""
    touched = new_payments.select("invoice_id").filter(F.col("invoice_id").isNotNull()).distinct() \
        .withColumn("touched", F.lit(True))
    sums = payment_ledger(t if ledger is None else t.replace(payment=ledger)).select("invoice_id", "received")
    sums = sums.join(touched.select("invoice_id"), "invoice_id", "left_semi")
    inv = t.invoice.join(touched, "invoice_id", "left").join(sums, "invoice_id", "left")
    is_touched = F.coalesce("touched", F.lit(False))
    received = F.coalesce("received", zero_money())
    return inv.select(
        *[c for c in t.invoice.columns if c not in ("amount_paid", "status")],
        F.when(is_touched, received).otherwise(money("amount_paid")).alias("amount_paid"),
        F.when(is_touched, live_status(received, F.col("total_amount"))).otherwise(F.col("status")).alias("status"),
        is_touched.alias("touched"),
    )


def admit_payments(t: Snapshot, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Admit payment requests in order while they fit the remaining balance:
    outcomes and the new payment rows.

    Reasons, first failing: invoice_not_found, non_positive_amount,
    exceeds_balance (ledger plus amounts accepted earlier plus this one above
    the total; paying exactly in full is allowed), constraint_violation (NULL
    amount or method). Accepted payments join the ledger and their invoices
    are resettled.
    """
    req = requests.select("request_seq", "invoice_id", "amount", "method", "submitted_at")
    inv = t.invoice.select("invoice_id", "total_amount", F.lit(True).alias("_known")).dropDuplicates(["invoice_id"])
    received = payment_ledger(t).select("invoice_id", "received")
    r = req.join(inv, "invoice_id", "left").join(received, "invoice_id", "left")
    static = (
        F.when(F.col("invoice_id").isNull() | F.col("_known").isNull(), F.lit("invoice_not_found"))
        .when(F.col("amount") <= 0, F.lit("non_positive_amount"))
    )
    r = cut_lineage(r.withColumn("_static", static))
    fixed = r.filter(F.col("_static").isNotNull() | F.col("amount").isNull()).select(
        "request_seq", F.lit(False).alias("accepted"),
        F.coalesce("_static", F.lit("constraint_violation")).alias("reason"))

    def init(row: dict):
        return [row["received"] if row["received"] is not None else Decimal("0.00")]

    def step(state: list, row: dict):
        seq = row["request_seq"]
        if state[0] + row["amount"] > row["total_amount"]:
            return state, {"request_seq": seq, "accepted": False, "reason": "exceeds_balance"}
        if row["method"] is None:
            return state, {"request_seq": seq, "accepted": False, "reason": "constraint_violation"}
        state[0] = state[0] + row["amount"]
        return state, {"request_seq": seq, "accepted": True, "reason": None}

    folded = fold_by_key(
        r.filter(F.col("_static").isNull() & F.col("amount").isNotNull()).select(
            "request_seq", "invoice_id", "amount", "method", "total_amount", "received"),
        "invoice_id", "request_seq", init, step, OUTCOME_SCHEMA)
    outcomes = cut_lineage(fixed.unionByName(folded))
    accepted = assign_ids(outcomes.filter("accepted").select("request_seq"), "request_seq",
                          max_id(t.payment, "payment_id"))
    outcomes = outcomes.join(accepted, "request_seq", "left").select("request_seq", "accepted", "new_id", "reason")
    new_payments = accepted.join(req, "request_seq").select(
        F.col("new_id").alias("payment_id"), "invoice_id", F.col("submitted_at").alias("payment_date"),
        "amount", "method")
    return outcomes, new_payments


def record_payments(t: Snapshot, requests: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Admit payment requests (see :func:`admit_payments`), append them to the
    ledger and resettle the invoices they touch."""
    outcomes, added, rewritten = paid_invoices(t, requests)
    return {**rewritten, "payment": t.payment.unionByName(added["payment"])}, outcomes


def resettled(t: Snapshot, new_payments: DataFrame) -> DataFrame:
    """A patch that settles the invoices named by ``new_payments`` from the ledger and these payments."""
    touched = new_payments.select("invoice_id").distinct()
    ledger = t.payment.join(touched, "invoice_id", "left_semi").unionByName(new_payments)
    sums = payment_ledger(t.replace(payment=ledger)).select("invoice_id", "received")
    received = F.coalesce("received", zero_money())
    return t.invoice.select("invoice_id", "total_amount").join(sums, "invoice_id").select(
        "invoice_id", new_values(amount_paid=received, status=live_status(received, F.col("total_amount")))).dropDuplicates(["invoice_id"])


def take_payments(t: Snapshot, requests: DataFrame) -> tuple[DataFrame, dict[str, DataFrame], dict[str, DataFrame]]:
    """Outcomes of payment requests, the new payment rows and a patch of their invoices."""
    outcomes, new_payments = admit_payments(t, requests)
    new_payments = cut_lineage(new_payments)
    return outcomes, {"payment": new_payments}, {"invoice": resettled(t, new_payments)}


def paid_invoices(t: Snapshot, requests: DataFrame) -> tuple[DataFrame, dict[str, DataFrame], dict[str, DataFrame]]:
    """Outcomes of payment requests, the new payment rows and the resettled invoices."""
    outcomes, new_payments = admit_payments(t, requests)
    invoices = settle_invoices(t, new_payments, t.payment.unionByName(new_payments))
    return outcomes, {"payment": new_payments}, {"invoice": as_declared(invoices, "invoice")}


# ---------------------------------------------------------------- room assignment

def admit_room_rows(t: Snapshot, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add rooms to existing stays in order, refusing rooms that clash; returns
    the outcomes and the accepted reservation_room rows.

    room_unavailable when the room is unknown or blocked, or another
    non-cancelled stay holds it over the parent stay's dates (existing rows, or
    rows accepted earlier; an accepted row of a cancelled stay blocks nothing);
    then constraint_violation for a NULL or unknown stay, a NULL rate or a
    room the stay already has.
    """
    req = requests.select("request_seq", "reservation_id", "room_id", "rate_applied")
    stays = t.reservation.select(
        "reservation_id", F.col("check_in_date").alias("check_in"), F.col("check_out_date").alias("check_out"),
        F.coalesce(is_not_status("status", "Cancelled"), F.lit(False)).alias("_blocks"),
        F.lit(True).alias("_stay_known")).dropDuplicates(["reservation_id"])
    r = req.join(stays, "reservation_id", "left").join(_room_gate(t).drop("room_type_id"), "room_id", "left")
    probes = r.select("request_seq", "room_id", "check_in", "check_out", F.col("reservation_id").alias("exclude_id"))
    clash = room_clashes(t, probes).withColumn("_clash", F.lit(True))
    has = t.reservation_room.select("reservation_id", "room_id").distinct().withColumn("_has", F.lit(True))
    r = r.join(clash, "request_seq", "left").join(has, ["reservation_id", "room_id"], "left")
    unavailable = F.coalesce(F.col("_room_blocked"), F.lit(True)) | F.coalesce(F.col("_clash"), F.lit(False))
    r = cut_lineage(r.withColumn("_static_unavailable", unavailable))
    fixed = r.filter("_static_unavailable").select(
        "request_seq", F.lit(False).alias("accepted"), F.lit("room_unavailable").alias("reason"))
    bad = (F.col("reservation_id").isNull() | F.col("_stay_known").isNull() | F.col("rate_applied").isNull()
           | F.coalesce(F.col("_has"), F.lit(False)))

    def init(row: dict):
        return (Intervals(), set())

    def step(state, row: dict):
        taken, owners = state
        seq, stay = row["request_seq"], row["reservation_id"]
        if taken.clashes(row["check_in"], row["check_out"], ignore=stay):
            return state, {"request_seq": seq, "accepted": False, "reason": "room_unavailable"}
        if row["_bad"] or stay in owners:
            return state, {"request_seq": seq, "accepted": False, "reason": "constraint_violation"}
        owners.add(stay)
        if row["_blocks"]:
            taken.add(row["check_in"], row["check_out"], stay)
        return state, {"request_seq": seq, "accepted": True, "reason": None}

    folded = fold_by_key(
        r.filter(~F.col("_static_unavailable")).select(
            "request_seq", "room_id", "reservation_id", "check_in", "check_out", "_blocks", bad.alias("_bad")),
        "room_id", "request_seq", init, step, OUTCOME_SCHEMA)
    outcomes = cut_lineage(fixed.unionByName(folded))
    added = outcomes.filter("accepted").join(req, "request_seq").select("reservation_id", "room_id", "rate_applied")
    return outcomes, added


def assign_rooms(t: Snapshot, requests: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Add rooms to existing stays in order (see :func:`admit_room_rows`)."""
    outcomes, added = admit_room_rows(t, requests)
    return {"reservation_room": t.reservation_room.unionByName(added)}, outcomes


# ---------------------------------------------------------------- status changes

def status_changes(t: Snapshot, requests: DataFrame) -> DataFrame:
    """Effective stay status changes: per stay in request order, a change that
    differs (trimmed, ignoring case) from the status just before it; a change
    from a NULL status is not effective."""
    req = requests.filter(F.col("reservation_id").isNotNull() & F.col("new_status").isNotNull()).select(
        "request_seq", "reservation_id", "new_status")
    stays = t.reservation.select("reservation_id", F.col("status").alias("_stored"))
    r = req.join(stays, "reservation_id")
    w = Window.partitionBy("reservation_id").orderBy("request_seq")
    before = F.lag("new_status").over(w)
    r = r.withColumn("_first", F.row_number().over(w) == 1).withColumn("_prev", before)
    prev = F.when(F.col("_first"), F.col("_stored")).otherwise(F.col("_prev"))
    return r.withColumn("before", prev).withColumn(
        "effective", F.col("before").isNotNull() & (status_key("before") != status_key("new_status")))


def apply_status_changes(t: Snapshot, requests: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Apply stay status changes in order; returns the changed tables and the final status
    of every room (see :func:`status_patches`)."""
    outcome, patches = status_patches(t, requests)
    return {name: patched(t[name], patch) for name, patch in patches.items()}, outcome


def status_patches(t: Snapshot, requests: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Apply stay status changes in order and update the stays' rooms.

    An effective change to Checked_In sets the stay's rooms Occupied; to
    Completed or Cancelled, Available. Rooms recorded as Maintenance or NULL
    are never changed. Per room the last effective change wins.
    """
    changes = status_changes(t, requests)
    target = (
        F.when(is_status("new_status", "Checked_In"), F.lit("Occupied"))
        .when(is_status("new_status", "Completed") | is_status("new_status", "Cancelled"), F.lit("Available"))
    )
    effects = changes.filter("effective").withColumn("_target", target).filter(F.col("_target").isNotNull())
    links = t.reservation_room.select("reservation_id", "room_id").distinct()
    per_room = effects.join(links, "reservation_id").groupBy("room_id").agg(
        F.max_by("_target", "request_seq").alias("_final"))
    rooms = t.room.join(per_room, "room_id", "left")
    frozen = F.col("status").isNull() | is_status("status", "Maintenance")
    final = F.when(F.col("_final").isNotNull() & ~frozen, F.col("_final")).otherwise(F.col("status"))
    rooms = rooms.withColumn("_new", final)
    outcome = rooms.select(
        "room_id", F.col("_new").alias("status"),
        (~F.col("_new").eqNullSafe(F.col("status"))).alias("changed"))
    last = Window.partitionBy("reservation_id").orderBy(F.desc("request_seq"))
    final_stay = changes.withColumn("_rn", F.row_number().over(last)).filter("_rn = 1").select(
        "reservation_id", F.col("new_status").alias("_latest"))
    return outcome, {
        "reservation": final_stay.select("reservation_id", new_values(status=canonical("_latest", STAY_STATUSES))),
        "room": outcome.filter("changed").select("room_id", new_values(status=F.col("status"))),
    }


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the tables registered as views under their names; the tests
# compare the settlement above with its text here.

SETTLE_INVOICES_SQL = """
WITH touched AS (SELECT DISTINCT invoice_id FROM payment WHERE invoice_id IS NOT NULL),
ledger AS (SELECT invoice_id, sum(amount) AS received
           FROM (SELECT DISTINCT ON (payment_id) payment_id, invoice_id, amount FROM payment) GROUP BY invoice_id)
SELECT i.invoice_id,
       CAST(CASE WHEN t.invoice_id IS NULL THEN i.amount_paid ELSE coalesce(l.received, 0) END AS DECIMAL(18,2)) AS amount_paid,
       CASE WHEN t.invoice_id IS NULL THEN i.status
            WHEN coalesce(l.received, 0) >= i.total_amount THEN 'Paid'
            WHEN coalesce(l.received, 0) > 0 THEN 'Partial' ELSE 'Unpaid' END AS status,
       t.invoice_id IS NOT NULL AS touched
FROM invoice i LEFT JOIN touched t USING (invoice_id) LEFT JOIN ledger l USING (invoice_id)
"""
