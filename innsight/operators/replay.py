"""The whole front-desk log, applied as if one request at a time.

Requests of different kinds meet in three places, and each is decided where it lies:

- A stay's status only depends on the requests that name the stay. Window functions
  follow it from request to request.
- A room's calendar and recorded status depend on the bookings and assignments of this
  room and on the status of its stays. An ordered fold per room follows them.
- A balance depends on the payments of its invoice, once check-outs have made the invoices.

Requests may also name stays that the log itself books. Their ids depend on how many
earlier bookings were accepted, in any room. So the first two steps are repeated with the
stays found so far, until the stays that later requests name stay the same. Every round
settles at least the first request that was still wrong, usually all, and what no longer
changes is what a replay one by one gives.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions.columns import canonical, is_not_status, is_status, money, nights, status_in, status_key, zero_money
from innsight.functions.fold import Calendar, assign_ids, fold_by_key, max_id
from innsight.operators.billing import dining_per_stay
from innsight.operators.commands import booking_facts, new_values, take_payments
from innsight.session import cut_lineage
from innsight.sources.schema import COMMANDS, STAY_STATUSES
from innsight.sources.tables import Snapshot, patched

#: A stay booked by the log, as far as later requests name it.
MADE = "reservation_id bigint, made_seq bigint, made_by bigint, made_in date, made_out date, made_room bigint"
DECISIONS = "request_seq bigint, room_id bigint, accepted boolean, reason string, status string"


def _true(test: Column) -> Column:
    return F.coalesce(test, F.lit(False))


def _stay_timeline(requests: DataFrame, made: DataFrame) -> DataFrame:
    """What each request on a stay finds and leaves.

    Adds ``exists``, the stay's guest and dates, its status ``before`` and ``after``, whether
    the request ``sets`` the status or is an accepted check-out (``leaves``), and the
    ``effect`` on the recorded status of the stay's rooms.
    """
    command = F.col("command")
    exists = F.col("known") | _true(F.col("request_seq") > F.col("made_seq"))
    r = requests.join(made, "reservation_id", "left").withColumn("exists", exists).withColumns({
        "customer_id": F.coalesce("customer_id", "made_by"), "check_in": F.when(F.col("exists"), F.coalesce("check_in", "made_in")),
        "check_out": F.when(F.col("exists"), F.coalesce("check_out", "made_out")),
        "stored": F.when(F.col("known"), F.col("stored")).when(F.col("exists"), F.lit("Confirmed")),
        "sets": F.col("exists") & (command == "set_status") & F.col("new_status").isNotNull()})
    order = Window.partitionBy("reservation_id", "exists").orderBy("request_seq")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    r = r.withColumn("nth_set", F.sum(F.col("sets").cast("int")).over(upto))
    r = r.withColumn("set_to", F.when(F.col("nth_set") == 0, F.col("stored")).otherwise(
        F.last(F.when(F.col("sets"), F.col("new_status")), ignorenulls=True).over(upto)))
    since = Window.partitionBy("reservation_id", "exists", "nth_set").orderBy("request_seq").rowsBetween(Window.unboundedPreceding, 0)
    r = r.withColumn("outs", F.sum((command == "check_out").cast("int")).over(since))
    staying = F.col("exists") & _true(is_status("set_to", "Checked_In"))
    # The first check-out after a change to Checked_In completes the stay.
    r = r.withColumns({"leaves": staying & (command == "check_out") & (F.col("outs") == 1),
                       "after": F.when(staying & (F.col("outs") > 0), F.lit("Completed")).otherwise(F.col("set_to"))})
    r = r.withColumn("before", F.when(F.row_number().over(order) == 1, F.col("stored")).otherwise(F.lag("after").over(order)))
    effective = F.col("sets") & _true(status_key("before") != status_key("new_status"))
    return r.withColumn("effect", F.when(F.col("leaves"), F.lit("Available"))
                        .when(effective & is_status("new_status", "Checked_In"), F.lit("Occupied"))
                        .when(effective & status_in("new_status", ("Completed", "Cancelled")), F.lit("Available")))


def _blocks(status: str) -> Column:
    """Whether a stay with this status keeps its rooms from others."""
    return _true(is_not_status(status, "Cancelled"))


class _Room:
    """One room while the log is read: its stays, those that the log gave it, and its status."""

    def __init__(self, row: dict):
        self.calendar, self.given, self.status = Calendar(), set(), row["room_status"]

    def closed(self) -> bool:
        return self.status is None or self.status.strip(" ").lower() == "maintenance"


def _room_step(room: _Room, row: dict) -> tuple[_Room, dict | None]:
    kind, stay, dates = row["kind"], row["stay"], (row["check_in"], row["check_out"])
    if kind == "stay":
        room.calendar.put(stay, *dates)
        return room, None
    out = {"request_seq": row["request_seq"], "room_id": row["room_id"], "accepted": None, "reason": None, "status": None}
    if kind == "status":
        if not (row["linked"] or stay in room.given):
            return room, None
        room.calendar.put(stay, *dates) if row["blocks"] else room.calendar.remove(stay)
        if row["effect"] and (row["leaves"] or not room.closed()):
            room.status = out["status"] = row["effect"]
            return room, out
        return room, None
    if room.closed() or room.calendar.clashes(*dates, ignore=stay):
        out["reason"] = "room_unavailable"
    elif row["later"] or stay in room.given:
        out["reason"] = row["later"] or "constraint_violation"
    else:
        room.given.add(stay)
        if row["blocks"]:
            room.calendar.put(stay, *dates)
    out["accepted"] = out["reason"] is None
    return room, out


def _decide_rooms(t: Snapshot, links: DataFrame, present: DataFrame, bookings: DataFrame, timeline: DataFrame, made: DataFrame) -> DataFrame:
    """Outcomes of bookings and assignments, and the changes of rooms' recorded status."""
    none, no = F.lit(None).cast("string"), F.lit(False)
    columns = ["room_id", "request_seq", "kind", "stay", "check_in", "check_out", "blocks", "linked", "leaves", "effect", "later"]

    def rows(df: DataFrame, kind: str, **values: Column) -> DataFrame:
        given = {"linked": no, "leaves": no, "effect": none, "later": none, "kind": F.lit(kind)} | values
        return df.select(*[given[c].alias(c) if c in given else F.col(c) for c in columns])

    # A booking whose id no other request names owns its dates under a negative number.
    ids = made.select(F.col("made_seq").alias("request_seq"), F.col("reservation_id").alias("made_id"))
    books = rows(bookings.join(ids, "request_seq", "left"), "book", blocks=F.lit(True), later=F.col("_later"),
                 stay=F.coalesce(F.col("made_id"), -1 - F.col("request_seq")))
    assigned = timeline.filter("command = 'assign_room'").join(links.withColumn("has", F.lit(True)), ["reservation_id", "room_id"], "left")
    bad = ~F.col("exists") | F.col("rate_applied").isNull() | F.col("has").isNotNull()
    assigns = rows(assigned, "assign", stay=F.coalesce("reservation_id", F.lit(-1)), blocks=_blocks("after"),
                   later=F.when(bad, F.lit("constraint_violation")))
    events = timeline.filter((F.col("sets") | F.col("leaves")) & (F.col("effect").isNotNull() | (_blocks("before") != _blocks("after"))))
    places = links.join(events, "reservation_id", "left_semi").withColumn("linked", F.lit(True)).unionByName(
        assigned.filter("reservation_id is not null").select("reservation_id", "room_id", no.alias("linked"))).unionByName(
        made.select("reservation_id", F.col("made_room").alias("room_id"), no.alias("linked")))
    places = places.groupBy("reservation_id", "room_id").agg(F.max("linked").alias("linked"))
    changes = rows(events.drop("room_id").join(places, "reservation_id"), "status", stay=F.col("reservation_id"), blocks=_blocks("after"),
                   linked=F.col("linked"), leaves=F.col("leaves"), effect=F.col("effect"))
    everything = present.unionByName(books).unionByName(assigns).unionByName(changes)
    stored = t.room.select("room_id", F.col("status").alias("room_status"))
    return fold_by_key(everything.join(stored, "room_id").withColumn("turn", (F.col("kind") != "stay").cast("int")),
                       "room_id", ["turn", "request_seq"], _Room, _room_step, DECISIONS)


def _new_invoices(t: Snapshot, outs: DataFrame, rates: DataFrame) -> DataFrame:
    """The invoices of accepted check-outs. ``rates`` are the stays' nightly rates with the request that added them."""
    named = outs.select("reservation_id").distinct()
    earlier = rates.withColumnRenamed("request_seq", "since").join(outs.select("reservation_id", "request_seq"), "reservation_id").filter(
        "since < request_seq").groupBy("request_seq").agg(F.sum("rate_applied").alias("rate_sum"))
    dining = dining_per_stay(Snapshot({"dining_order": t.dining_order.join(named, "reservation_id", "left_semi")}, names=()))
    rooms = money(F.col("rate_sum") * nights("check_in", "check_out"))
    return outs.join(earlier, "request_seq", "left").join(dining, "reservation_id", "left").select(
        F.col("new_id").alias("invoice_id"), "customer_id", "reservation_id", F.lit(None).cast("bigint").alias("event_id"),
        F.col("submitted_at").alias("issue_date"),
        (F.coalesce(rooms, zero_money()) + F.coalesce("dining_charge", zero_money())).cast("decimal(10,2)").alias("total_amount"),
        F.lit(Decimal("0.00")).cast("decimal(10,2)").alias("amount_paid"), F.lit("Unpaid").alias("status"))


def replay(t: Snapshot, requests: DataFrame) -> tuple[DataFrame, dict[str, DataFrame], dict[str, DataFrame]]:
    """Apply bookings, check-outs, payments, room assignments and status changes in order of
    ``request_seq``, each on what all earlier ones left.

    Returns the outcomes (request_seq, command, accepted, new_id, reason), the new rows and
    the patches of stored ones. Each kind of request has the checks and reasons of its own
    job. A status change is refused as reservation_not_found for an unknown stay and as
    constraint_violation without a new status. Room rows left by deleted stays don't pass to
    new stays that get their ids. Other commands are left out.
    """
    log = requests.filter(F.col("command").isin(*COMMANDS))
    last_stay = max_id(t.reservation, "reservation_id")
    rows = t.reservation_room.filter(F.col("reservation_id") <= last_stay)
    links = rows.select("reservation_id", "room_id").distinct()
    stays = t.reservation.select("reservation_id", "customer_id", F.col("check_in_date").alias("check_in"),
                                 F.col("check_out_date").alias("check_out"), F.col("status").alias("stored"),
                                 F.lit(True).alias("known")).dropDuplicates(["reservation_id"])
    on_stays = cut_lineage(log.filter(F.col("command").isin("check_out", "assign_room", "set_status")).select(
        "request_seq", "command", "reservation_id", "room_id", "rate_applied", "new_status", "submitted_at").join(
        stays, "reservation_id", "left").withColumn("known", _true(F.col("known"))))
    bookings = cut_lineage(booking_facts(t, log.filter("command = 'book'")))
    wanted = bookings.select("room_id").unionByName(on_stays.filter("command = 'assign_room'").select("room_id")).distinct()
    present = cut_lineage(links.join(wanted, "room_id", "left_semi").join(stays.filter(_blocks("stored")), "reservation_id").select(
        "room_id", F.lit(0).cast("bigint").alias("request_seq"), F.lit("stay").alias("kind"), F.col("reservation_id").alias("stay"),
        "check_in", "check_out", F.lit(True).alias("blocks"), F.lit(True).alias("linked"), F.lit(False).alias("leaves"),
        F.lit(None).cast("string").alias("effect"), F.lit(None).cast("string").alias("later")))
    # Ids that the log may still give, with the last request that names each.
    named = cut_lineage(on_stays.filter(F.col("reservation_id") > last_stay).groupBy("reservation_id").agg(F.max("request_seq").alias("latest")))
    made = t.spark.createDataFrame([], MADE)
    while True:
        timeline = cut_lineage(_stay_timeline(on_stays, made))
        decisions = cut_lineage(_decide_rooms(t, links, present, bookings, timeline, made))
        accepted = decisions.filter("accepted").join(bookings.select("request_seq"), "request_seq", "left_semi").select("request_seq")
        booked = cut_lineage(assign_ids(accepted, "request_seq", last_stay).join(bookings, "request_seq"))
        found = cut_lineage(booked.join(named, F.col("new_id") == F.col("reservation_id")).filter("request_seq < latest").select(
            "reservation_id", F.col("request_seq").alias("made_seq"), F.col("customer_id").alias("made_by"), F.col("check_in").alias("made_in"),
            F.col("check_out").alias("made_out"), F.col("room_id").alias("made_room")))
        if found.exceptAll(made).isEmpty() and made.exceptAll(found).isEmpty():
            break
        made = found

    assigned = decisions.filter("accepted").select("request_seq").join(timeline.filter("command = 'assign_room'"), "request_seq")
    new_rooms = booked.select("request_seq", F.col("new_id").alias("reservation_id"), "room_id", F.col("base_rate").alias("rate_applied")).unionByName(
        assigned.select("request_seq", "reservation_id", "room_id", "rate_applied"))
    outs = timeline.filter("leaves")
    outs = cut_lineage(outs.join(assign_ids(outs.select("request_seq"), "request_seq", max_id(t.invoice, "invoice_id")), "request_seq"))
    rates = rows.join(outs, "reservation_id", "left_semi").select("reservation_id", "room_id", "rate_applied").distinct().select(
        "reservation_id", "rate_applied", F.lit(-1).cast("bigint").alias("request_seq")).unionByName(new_rooms.drop("room_id"))
    invoices = cut_lineage(_new_invoices(t, outs, rates))

    pays = log.filter("command = 'pay'").join(
        outs.select(F.col("new_id").alias("invoice_id"), F.col("request_seq").alias("since")), "invoice_id", "left")
    # An invoice can't be paid before its check-out.
    pays = pays.withColumn("invoice_id", F.when(_true(F.col("since") > F.col("request_seq")), None).otherwise(F.col("invoice_id")))
    paid, payments, settled = take_payments(t.replace(invoice=t.invoice.unionByName(invoices, allowMissingColumns=True)), pays)

    last = timeline.filter("sets or leaves").groupBy("reservation_id").agg(F.max_by("after", "request_seq").alias("status"))
    last = last.select("reservation_id", new_values(status=canonical("status", STAY_STATUSES)))
    new_stays = patched(booked.select(
        F.col("new_id").alias("reservation_id"), "customer_id", "staff_id", F.col("check_in").alias("check_in_date"),
        F.col("check_out").alias("check_out_date"), "num_guests", F.lit("Confirmed").alias("status")), last)
    rooms = decisions.filter("status is not null").groupBy("room_id").agg(F.max_by("status", "request_seq").alias("final"))
    rooms = rooms.join(t.room.select("room_id", "status"), "room_id").filter("not final <=> status").select("room_id", new_values(status=F.col("final")))
    billed = t.dining_order.filter(is_status("order_status", "Open")).join(outs, "reservation_id", "left_semi").select("order_id").distinct()

    reason = (
        F.when(~F.col("exists") | ((F.col("command") == "check_out") & F.col("set_to").isNull()), F.lit("reservation_not_found"))
        .when((F.col("command") == "check_out") & ~F.col("leaves"), F.lit("not_checked_in"))
        .when((F.col("command") == "set_status") & F.col("new_status").isNull(), F.lit("constraint_violation")))
    on_rooms = log.filter(F.col("command").isin("book", "assign_room")).select("request_seq").join(
        decisions.filter("accepted is not null").select("request_seq", "accepted", "reason"), "request_seq", "left")
    outcomes = timeline.filter("command != 'assign_room'").select("request_seq", reason.alias("reason")).unionByName(
        on_rooms.select("request_seq", F.when(F.col("accepted").isNull(), F.lit("room_unavailable")).otherwise(F.col("reason")).alias("reason"))).unionByName(
        paid.select("request_seq", "reason"))
    ids = booked.select("request_seq", "new_id").unionByName(outs.select("request_seq", "new_id")).unionByName(
        paid.filter("accepted").select("request_seq", "new_id"))
    outcomes = log.select("request_seq", "command").join(outcomes, "request_seq").join(ids, "request_seq", "left").select(
        "request_seq", "command", F.col("reason").isNull().alias("accepted"), "new_id", "reason")
    return outcomes, {
        "reservation": new_stays, "reservation_room": new_rooms.drop("request_seq"), "invoice": patched(invoices, settled["invoice"]), **payments,
    }, {
        "reservation": last, "room": rooms, "invoice": settled["invoice"],
        "dining_order": billed.select("order_id", new_values(order_status=F.lit("Billed"))),
    }
