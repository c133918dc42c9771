"""Moving upcoming stays to new dates, in request order, without double-booking a room.

An ordered fold per room decides the changes of stays with one room. A stay with several
rooms needs all of them, and each room only knows its own calendar. So the folds assume
which of those changes were accepted, and run again until that no longer changes. Every
round settles at least the first change that was still wrong.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions.columns import is_status
from innsight.functions.fold import Calendar, fold_by_key
from innsight.operators.billing import EXPORT_DAY
from innsight.operators.commands import new_values
from innsight.operators.rooms import booked_stays, room_assignments
from innsight.session import cut_lineage
from innsight.sources.tables import Snapshot


def _step(calendar: Calendar, row: dict) -> tuple[Calendar, dict | None]:
    stay, dates = row["reservation_id"], (row["check_in"], row["check_out"])
    if not row["asks"]:
        calendar.put(stay, *dates)
        return calendar, None
    free = not calendar.clashes(*dates, ignore=stay)
    if free and row["sound"] if row["alone"] else row["assumed"]:
        calendar.remove(stay)
        calendar.put(stay, *dates)
    return calendar, {"request_seq": row["request_seq"], "free": free}


def change_stay_dates(t: Snapshot, changes: DataFrame, as_of: dt.date = EXPORT_DAY) -> tuple[DataFrame, DataFrame]:
    """Apply date changes (request_seq, customer_id, check_in, check_out) in order.

    A change moves the guest's next Confirmed stay by stored arrival, from ``as_of`` on.
    It is refused as reservation_not_found without such a stay, as room_unavailable if one of
    the stay's rooms is closed or taken on the new dates, and as constraint_violation if a
    date is missing or the stay would not last a night. Returns the outcomes (request_seq,
    reservation_id, accepted, reason) and the patch of the stays.
    """
    upcoming = t.reservation.filter(is_status("status", "Confirmed") & (F.col("check_in_date") >= as_of))
    nearest = upcoming.groupBy("customer_id").agg(F.min(F.struct("check_in_date", "reservation_id")).alias("s")).select(
        "customer_id", F.col("s.reservation_id").alias("reservation_id"))
    asked = changes.select("request_seq", "customer_id", "check_in", "check_out").join(nearest, "customer_id", "left").withColumn(
        "valid", F.coalesce(F.col("check_out") > F.col("check_in"), F.lit(False)))
    asked = cut_lineage(asked)
    open_rooms = t.room.filter(~is_status("status", "Maintenance")).select("room_id", F.lit(True).alias("open"))
    rooms = room_assignments(t).join(asked, "reservation_id", "left_semi").join(open_rooms, "room_id", "left")
    stays = rooms.groupBy("reservation_id").agg(F.count("*").alias("rooms"), (F.count("open") < F.count("*")).alias("closed"))
    requests = cut_lineage(asked.join(stays, "reservation_id", "left").withColumn("closed", F.coalesce("closed", F.lit(False))))
    probes = cut_lineage(requests.filter("rooms is not null").join(rooms.select("reservation_id", "room_id"), "reservation_id").select(
        "room_id", "request_seq", "reservation_id", "check_in", "check_out", F.lit(True).alias("asks"), (F.col("rooms") == 1).alias("alone"),
        (F.col("valid") & ~F.col("closed")).alias("sound")))
    no = F.lit(False)
    present = cut_lineage(booked_stays(t).join(probes, "room_id", "left_semi").select(
        "room_id", F.lit(0).cast("bigint").alias("request_seq"), "reservation_id", F.col("check_in_date").alias("check_in"),
        F.col("check_out_date").alias("check_out"), no.alias("asks"), no.alias("alone"), no.alias("sound")))
    assumed = requests.filter("false").select("request_seq")
    while True:
        rows = present.unionByName(probes).join(assumed.withColumn("assumed", F.lit(True)), "request_seq", "left")
        rows = rows.withColumn("assumed", F.coalesce("assumed", no))
        found = fold_by_key(rows, "room_id", ["asks", "request_seq"], lambda row: Calendar(), _step, "request_seq bigint, free boolean")
        found = cut_lineage(found.groupBy("request_seq").agg(F.every("free").alias("free")))
        shared = cut_lineage(found.filter("free").join(requests.filter("rooms > 1 and valid and not closed"), "request_seq").select("request_seq"))
        if shared.exceptAll(assumed).isEmpty() and assumed.exceptAll(shared).isEmpty():
            break
        assumed = shared
    reason = (F.when(F.col("reservation_id").isNull(), F.lit("reservation_not_found"))
              .when(F.col("closed") | ~F.coalesce("free", F.lit(True)), F.lit("room_unavailable"))
              .when(~F.col("valid"), F.lit("constraint_violation")))
    decided = cut_lineage(requests.join(found, "request_seq", "left").withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()))
    last = decided.filter("accepted").groupBy("reservation_id").agg(F.max_by(F.struct("check_in", "check_out"), "request_seq").alias("d"))
    patch = last.select("reservation_id", new_values(check_in_date=F.col("d.check_in"), check_out_date=F.col("d.check_out")))
    return decided.select("request_seq", "reservation_id", "accepted", "reason"), patch
