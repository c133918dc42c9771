"""Rooms: live availability, type performance, booking conflicts, occupancy.

room_type is a fixed list of a few room types and is broadcast; every other
input grows with the data and is left to the planner (broadcast when its
measured size is under the threshold, a shuffle join otherwise).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions import sqltext as _s
from innsight.functions.columns import (
    is_not_status, is_status, mean_rounded, money, nights, round_ratio, status_in, zero_money,
)
from innsight.functions.intervals import nights_between, overlap_join, self_overlap_pairs
from innsight.operators.billing import EXPORT_DAY
from innsight.sources.tables import Snapshot

ACTIVE_STATUSES = ("Confirmed", "Checked_In")


def typed_rooms(t: Snapshot) -> DataFrame:
    """Rooms whose type is known, with the type's name, rate and occupancy."""
    types = F.broadcast(t.room_type.select("room_type_id", "type_name", "base_rate", "max_occupancy"))
    return t.room.join(types, "room_type_id")


def room_assignments(t: Snapshot) -> DataFrame:
    """Distinct (reservation_id, room_id) links."""
    return t.reservation_room.select("reservation_id", "room_id").dropDuplicates()


def booked_assignments(t: Snapshot) -> DataFrame:
    """Distinct reservation_room rows of existing stays that are not cancelled
    (a NULL status is not a booking), with the stay's dates and nights."""
    stays = t.reservation.filter(is_not_status("status", "Cancelled")).select(
        "reservation_id", "check_in_date", "check_out_date")
    rows = t.reservation_room.select("reservation_id", "room_id", "rate_applied").dropDuplicates()
    return rows.join(stays, "reservation_id")


def _active_stays(t: Snapshot, as_of: dt.date) -> DataFrame:
    day = F.lit(as_of)
    guests = t.guest.select("customer_id", F.col("full_name").alias("current_guest"))
    return (
        t.reservation
        .filter(status_in("status", ACTIVE_STATUSES)
                & (F.col("check_in_date") <= day) & (F.col("check_out_date") > day))
        .join(guests, "customer_id", "left")
        .select("reservation_id", F.col("reservation_id").alias("current_reservation_id"),
                "current_guest", F.col("check_out_date").alias("occupied_until"))
    )


def _live_status(current: str) -> F.Column:
    return (
        F.when(is_status("recorded_status", "Maintenance"), F.lit("Maintenance"))
        .when(F.col(current).isNotNull(), F.lit("Occupied"))
        .otherwise(F.lit("Available"))
    )


AVAILABILITY_COLUMNS = (
    "room_id", "room_number", "floor_no", "type_name", "base_rate", "max_occupancy",
    "recorded_status", "current_reservation_id", "current_guest", "occupied_until", "live_status",
)


def room_availability(t: Snapshot, as_of: dt.date = EXPORT_DAY, one_row_per_room: bool = False) -> DataFrame:
    """Live room status on ``as_of``.

    By default a room gives one row per distinct assignment row (or one row if
    it has none), so a room with past and current stays shows both Available
    and Occupied rows. With ``one_row_per_room`` the current stay is the active
    stay with the lowest id.
    """
    rooms = typed_rooms(t).withColumnRenamed("status", "recorded_status")
    active = _active_stays(t, as_of)
    if one_row_per_room:
        current = (
            room_assignments(t).join(active, "reservation_id")
            .groupBy("room_id")
            .agg(F.min(F.struct("current_reservation_id", "current_guest", "occupied_until")).alias("c"))
            .select("room_id", "c.*")
        )
        out = rooms.join(current, "room_id", "left")
    else:
        rows = t.reservation_room.select("reservation_id", "room_id", "rate_applied").dropDuplicates()
        per_row = rows.join(active, "reservation_id", "left").drop("reservation_id", "rate_applied")
        out = rooms.join(per_row, "room_id", "left")
    return out.withColumn("live_status", _live_status("current_reservation_id")).select(*AVAILABILITY_COLUMNS)


def room_availability_current(t: Snapshot, as_of: dt.date = EXPORT_DAY) -> DataFrame:
    return room_availability(t, as_of, one_row_per_room=True)


def room_status_drift(t: Snapshot, as_of: dt.date = EXPORT_DAY) -> DataFrame:
    """Availability rows whose recorded status differs from the live one."""
    return room_availability(t, as_of).filter(
        F.lower(F.trim("recorded_status")) != F.lower(F.col("live_status"))
    ).select("room_id", "room_number", "recorded_status", "live_status")


def room_type_performance(t: Snapshot) -> DataFrame:
    """Per room type with rooms: stock, bookings, nights, revenue and ratings."""
    rooms = typed_rooms(t)
    stock = rooms.groupBy("room_type_id").agg(F.count(F.lit(1)).alias("rooms_owned"))
    room_types = rooms.select("room_id", "room_type_id")
    booked = booked_assignments(t).withColumn("n", nights()).join(room_types, "room_id")
    bookings = booked.groupBy("room_type_id").agg(
        F.count(F.lit(1)).alias("times_booked"),
        F.sum("n").alias("nights_sold"),
        money(F.sum(F.col("rate_applied") * F.col("n"))).alias("room_revenue"),
    )
    ratings = _type_ratings(t, room_types).groupBy("room_type_id").agg(
        F.count(F.lit(1)).alias("feedback_count"), F.sum("rating").alias("rating_sum"))
    types = F.broadcast(t.room_type)
    return (
        types.join(stock, "room_type_id")
        .join(bookings, "room_type_id", "left")
        .join(ratings, "room_type_id", "left")
        .select(
            "room_type_id", "type_name", "base_rate", "max_occupancy", "rooms_owned",
            F.coalesce("times_booked", F.lit(0)).cast("bigint").alias("times_booked"),
            F.coalesce("nights_sold", F.lit(0)).cast("bigint").alias("nights_sold"),
            F.coalesce("room_revenue", zero_money()).alias("room_revenue"),
            mean_rounded("rating_sum", "feedback_count", 0, 2, 6).alias("avg_rating"),
            F.coalesce("feedback_count", F.lit(0)).cast("bigint").alias("feedback_count"),
        )
    )


def _type_ratings(t: Snapshot, room_types: DataFrame) -> DataFrame:
    """Feedback joined to every distinct room row of its stay, with the room's type."""
    rows = t.reservation_room.dropDuplicates().select("reservation_id", "room_id").join(room_types, "room_id")
    fb = t.guest_feedback.filter(F.col("reservation_id").isNotNull()).select("reservation_id", "rating")
    return fb.join(rows, "reservation_id")


def rating_breakdown(t: Snapshot) -> DataFrame:
    """Per room type, also types with no rooms or reviews: rating counts and mean."""
    room_types = t.room.select("room_id", "room_type_id")
    per_type = _type_ratings(t, room_types).groupBy("room_type_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("rating") == 5).alias("excellent"),
        F.count_if(F.col("rating") == 4).alias("good"),
        F.count_if(F.col("rating") <= 3).alias("needs_attention"),
        F.sum("rating").alias("rating_sum"),
    )
    out = F.broadcast(t.room_type).join(per_type, "room_type_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "type_name",
        F.coalesce("reviews", zero).alias("reviews"),
        F.coalesce("excellent", zero).alias("excellent"),
        F.coalesce("good", zero).alias("good"),
        F.coalesce("needs_attention", zero).alias("needs_attention"),
        mean_rounded("rating_sum", "reviews", 0, 2, 6).alias("avg_rating"),
    ).orderBy(F.desc_nulls_last("avg_rating"), "type_name")


def never_booked_rooms(t: Snapshot) -> DataFrame:
    """Rooms of a known type with no booking other than cancelled ones."""
    booked = booked_assignments(t).select("room_id")
    return (
        typed_rooms(t).join(booked, "room_id", "left_anti")
        .select("room_id", "room_number", "type_name", "base_rate", "status")
        .orderBy(F.desc("base_rate"), "room_id")
    )


def booked_stays(t: Snapshot) -> DataFrame:
    """Distinct (reservation_id, room_id) of stays that exist and are not cancelled."""
    stays = t.reservation.filter(is_not_status("status", "Cancelled")).select(
        "reservation_id", "check_in_date", "check_out_date")
    return room_assignments(t).join(stays, "reservation_id")


def double_bookings(t: Snapshot) -> DataFrame:
    """Every pair of non-cancelled stays whose dates overlap in one room, lower id first."""
    pairs = self_overlap_pairs(booked_stays(t), ["room_id"], "reservation_id", "check_in_date", "check_out_date")
    return pairs.select(
        F.col("a_reservation_id").alias("booking_a"), F.col("b_reservation_id").alias("booking_b"),
        "room_id",
        F.col("a_check_in_date").alias("a_in"), F.col("a_check_out_date").alias("a_out"),
        F.col("b_check_in_date").alias("b_in"), F.col("b_check_out_date").alias("b_out"),
    )


def double_booking_groups(t: Snapshot) -> DataFrame:
    """Per room, stays chained together by overlapping dates (connected components)."""
    from innsight.operators.graph import connected_components

    pairs = double_bookings(t)
    edges = pairs.select(
        F.struct("room_id", F.col("booking_a").alias("reservation_id")).alias("src"),
        F.struct("room_id", F.col("booking_b").alias("reservation_id")).alias("dst"),
    )
    labels = connected_components(edges)  # node, component (smallest node)
    stays = booked_stays(t).select(
        F.struct("room_id", "reservation_id").alias("node"), "check_in_date", "check_out_date")
    members = labels.join(stays, "node").select(
        F.col("node.room_id").alias("room_id"), F.col("node.reservation_id").alias("reservation_id"),
        F.col("component.reservation_id").alias("group_id"), "check_in_date", "check_out_date",
    )
    group = Window.partitionBy("room_id", "group_id")
    return members.select(
        "room_id", "reservation_id", "group_id",
        F.count(F.lit(1)).over(group).alias("group_size"),
        F.min("check_in_date").over(group).alias("first_night"),
        F.max("check_out_date").over(group).alias("last_day"),
    )


def room_night_ledger(t: Snapshot) -> DataFrame:
    """One row per occupied night of every non-cancelled room row."""
    rows = booked_assignments(t)
    return rows.select(
        "reservation_id", "room_id",
        F.explode(nights_between(F.col("check_in_date"), F.col("check_out_date"))).alias("stay_date"),
        "rate_applied",
    )


def daily_occupancy(t: Snapshot, start: dt.date = dt.date(2026, 8, 1), end: dt.date = dt.date(2026, 8, 31)) -> DataFrame:
    """Per day of ``[start, end]``: occupied assignment rows over the whole room stock."""
    first, last = F.lit(start), F.lit(end)
    rows = booked_assignments(t).filter(
        (F.col("check_in_date") <= last) & (F.col("check_out_date") > first))
    clipped = rows.select(F.explode(nights_between(
        F.greatest("check_in_date", first), F.least("check_out_date", F.date_add(last, 1)))).alias("stay_date"))
    per_day = clipped.groupBy("stay_date").agg(F.count(F.lit(1)).alias("occupied"))
    spark = t.spark
    days = spark.range(1).select(F.explode(F.sequence(first, last)).alias("stay_date"))
    stock = t.room.agg(F.count(F.lit(1))).scalar()
    return (
        days.join(per_day, "stay_date", "left")
        .withColumn("rooms_available", stock)
        .select(
            "stay_date",
            F.coalesce("occupied", F.lit(0)).cast("bigint").alias("rooms_occupied"),
            F.col("rooms_available").cast("bigint").alias("rooms_available"),
        )
        .withColumn("occupancy_rate", round_ratio(F.col("rooms_occupied") * 100, "rooms_available", 1, 0, 5))
        .orderBy("stay_date")
    )


def month_segments(rows: DataFrame) -> DataFrame:
    """Split each proper ``[check_in_date, check_out_date)`` row into the calendar
    months it covers, with the nights that fall in each month."""
    start_m = F.trunc("check_in_date", "month")
    last_m = F.trunc(F.date_sub("check_out_date", 1), "month")
    seg = rows.filter(F.col("check_in_date") < F.col("check_out_date")).withColumn(
        "month_start", F.explode(F.sequence(start_m, last_m, F.expr("interval 1 month"))))
    seg_from = F.greatest("check_in_date", "month_start")
    seg_to = F.least("check_out_date", F.add_months("month_start", 1))
    return seg.withColumn("nights_in_month", F.datediff(seg_to, seg_from))


def monthly_room_kpis(t: Snapshot) -> DataFrame:
    """Per month with sold nights and room type with rooms: available and sold
    room-nights, occupancy, average daily rate and revenue per available room."""
    rooms = typed_rooms(t).select("room_id", "room_type_id")
    stock = rooms.groupBy("room_type_id").agg(F.count(F.lit(1)).alias("rooms"))
    segs = month_segments(booked_assignments(t)).join(rooms, "room_id")
    sold = segs.groupBy("month_start", "room_type_id").agg(
        F.sum("nights_in_month").alias("sold"),
        money(F.sum(F.col("rate_applied") * F.col("nights_in_month"))).alias("revenue"),
    )
    # Every month with sales gets a row for each room type with rooms; the
    # room types are a fixed short list, carried as one array value.
    type_list = stock.agg(F.collect_list(F.struct("room_type_id", "rooms"))).scalar()
    months = sold.select("month_start").distinct()
    grid = months.select("month_start", F.explode(type_list).alias("ty")).select("month_start", "ty.*")
    out = grid.join(sold, ["month_start", "room_type_id"], "left").withColumn(
        "available", (F.col("rooms") * F.dayofmonth(F.last_day("month_start"))).cast("bigint"))
    sold_n = F.coalesce("sold", F.lit(0)).cast("bigint")
    revenue = F.coalesce("revenue", zero_money())
    return out.select(
        F.date_format("month_start", "yyyy-MM").alias("month"), "room_type_id", "available",
        sold_n.alias("sold"), revenue.alias("revenue"),
        round_ratio(sold_n * 100, "available", 1, 0, 7).alias("occupancy_pct"),
        round_ratio((revenue * 100).cast("decimal(38,0)"), sold_n, 2, 2, 18).alias("adr"),
        round_ratio((revenue * 100).cast("decimal(38,0)"), "available", 2, 2, 18).alias("revpar"),
    )


def top_rooms_by_revenue(t: Snapshot, top: int = 5) -> DataFrame:
    """Per room type, the rooms with the most room revenue, ties kept."""
    rooms = typed_rooms(t).select("room_type_id", "room_id", "room_number")
    revenue = booked_assignments(t).groupBy("room_id").agg(
        F.sum(F.col("rate_applied") * nights()).alias("rev"))
    ranked = rooms.join(revenue, "room_id", "left").withColumn(
        "revenue", money(F.coalesce("rev", F.lit(0))))
    w = Window.partitionBy("room_type_id").orderBy(F.desc("revenue"))
    return ranked.withColumn("room_rank", F.rank().over(w)).filter(F.col("room_rank") <= top).select(
        "room_type_id", "room_id", "room_number", "revenue", F.col("room_rank").cast("int"))


def capacity_violations(t: Snapshot) -> DataFrame:
    """Stays (not cancelled; NULL status included) booked for more guests than
    their known rooms hold."""
    rooms = typed_rooms(t).select("room_id", "max_occupancy")
    cap = room_assignments(t).join(rooms, "room_id").groupBy("reservation_id").agg(
        F.count(F.lit(1)).alias("rooms"), F.sum("max_occupancy").cast("bigint").alias("capacity"))
    stays = t.reservation.filter(F.col("status").isNull() | is_not_status("status", "Cancelled")).select(
        "reservation_id", "num_guests")
    return stays.join(cap, "reservation_id").filter(F.col("num_guests") > F.col("capacity")).select(
        "reservation_id", "num_guests", "rooms", "capacity")


def room_clashes(t: Snapshot, probes: DataFrame) -> DataFrame:
    """request_seq of probes whose room has a non-cancelled stay (other than the
    probe's ``exclude_id``) overlapping ``[check_in, check_out)``."""
    stays = booked_stays(t).select(
        "room_id", F.col("reservation_id").alias("stay_id"),
        F.col("check_in_date").alias("s_in"), F.col("check_out_date").alias("s_out"))
    p = probes.select("request_seq", "room_id", F.col("check_in").alias("p_in"),
                      F.col("check_out").alias("p_out"), "exclude_id")
    hits = overlap_join(p, stays, ["room_id"], "p_in", "p_out", "s_in", "s_out")
    hits = hits.filter(F.col("exclude_id").isNull() | (F.col("stay_id") != F.col("exclude_id")))
    return hits.select("request_seq").distinct()


def room_is_available(t: Snapshot, probes: DataFrame) -> DataFrame:
    """Adds ``is_available`` to probes (request_seq, room_id, check_in, check_out,
    optional exclude_id): false for a NULL or unknown room, a NULL or
    Maintenance status, or a clash with another non-cancelled stay."""
    if "exclude_id" not in probes.columns:
        probes = probes.withColumn("exclude_id", F.lit(None).cast("bigint"))
    room_ok = t.room.select("room_id", F.lit(True).alias("_known"),
                            (F.col("status").isNull() | is_status("status", "Maintenance")).alias("_blocked"))
    clashes = room_clashes(t, probes).withColumn("_clash", F.lit(True))
    out = probes.join(room_ok, "room_id", "left").join(clashes, "request_seq", "left")
    available = (
        F.when(F.col("_known").isNull() | F.col("_blocked"), F.lit(False))
        .otherwise(F.col("_clash").isNull())
    )
    return out.withColumn("is_available", available).drop("_known", "_blocked", "_clash")


def booking_probes(t: Snapshot) -> DataFrame:
    return t.desk_request.filter(F.col("command") == "book").select(
        "request_seq", "room_id", "check_in", "check_out")


def room_is_available_for_bookings(t: Snapshot) -> DataFrame:
    """Availability probe of every booking request, independently of the others."""
    return room_is_available(t, booking_probes(t)).select(
        "request_seq", "room_id", "check_in", "check_out", "is_available")


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the tables registered as views under their names; the tests
# compare each query above with its text here.

_BOOKED = """
    SELECT rr.reservation_id, rr.room_id, rr.rate_applied, r.check_in_date, r.check_out_date
    FROM (SELECT DISTINCT reservation_id, room_id, rate_applied FROM reservation_room) rr
    JOIN reservation r USING (reservation_id)
    WHERE lower(trim(r.status)) <> 'cancelled'"""
_BOOKED_STAYS = """
    SELECT rr.reservation_id, rr.room_id, r.check_in_date, r.check_out_date
    FROM (SELECT DISTINCT reservation_id, room_id FROM reservation_room) rr
    JOIN reservation r USING (reservation_id)
    WHERE lower(trim(r.status)) <> 'cancelled'"""
_ACTIVE = """
    SELECT r.reservation_id, g.full_name AS current_guest, r.check_out_date AS occupied_until
    FROM reservation r LEFT JOIN guest g ON g.customer_id = r.customer_id
    WHERE lower(trim(r.status)) IN ('confirmed', 'checked_in')
      AND r.check_in_date <= DATE '2026-08-07' AND r.check_out_date > DATE '2026-08-07'"""

ROOM_AVAILABILITY_SQL = f"""
WITH rows AS (SELECT DISTINCT reservation_id, room_id, rate_applied FROM reservation_room),
act AS ({_ACTIVE})
SELECT m.room_id, m.room_number, m.floor_no, t.type_name, t.base_rate, t.max_occupancy,
       m.status AS recorded_status, act.reservation_id AS current_reservation_id, act.current_guest,
       act.occupied_until,
       CASE WHEN lower(trim(m.status)) = 'maintenance' THEN 'Maintenance'
            WHEN act.reservation_id IS NOT NULL THEN 'Occupied' ELSE 'Available' END AS live_status
FROM room m JOIN room_type t USING (room_type_id)
LEFT JOIN rows ON rows.room_id = m.room_id
LEFT JOIN act ON act.reservation_id = rows.reservation_id
"""

ROOM_AVAILABILITY_CURRENT_SQL = f"""
WITH act AS ({_ACTIVE}),
cur AS (SELECT room_id, min(a.reservation_id) AS rid
        FROM (SELECT DISTINCT reservation_id, room_id FROM reservation_room) l JOIN act a USING (reservation_id)
        GROUP BY room_id)
SELECT m.room_id, m.room_number, m.floor_no, t.type_name, t.base_rate, t.max_occupancy,
       m.status AS recorded_status, cur.rid AS current_reservation_id, act.current_guest, act.occupied_until,
       CASE WHEN lower(trim(m.status)) = 'maintenance' THEN 'Maintenance'
            WHEN cur.rid IS NOT NULL THEN 'Occupied' ELSE 'Available' END AS live_status
FROM room m JOIN room_type t USING (room_type_id)
LEFT JOIN cur ON cur.room_id = m.room_id LEFT JOIN act ON act.reservation_id = cur.rid
"""

ROOM_STATUS_DRIFT_SQL = f"""
SELECT room_id, room_number, recorded_status, live_status FROM ({ROOM_AVAILABILITY_SQL})
WHERE lower(trim(recorded_status)) <> lower(live_status)
"""

ROOM_TYPE_PERFORMANCE_SQL = f"""
WITH rooms AS (SELECT m.room_id, m.room_type_id FROM room m JOIN room_type t USING (room_type_id)),
stock AS (SELECT room_type_id, count(*) AS rooms_owned FROM rooms GROUP BY room_type_id),
b AS (SELECT rooms.room_type_id, count(*) AS times_booked,
             sum(date_diff('day', check_in_date, check_out_date)) AS nights_sold,
             sum(rate_applied * date_diff('day', check_in_date, check_out_date)) AS room_revenue
      FROM ({_BOOKED}) x JOIN rooms USING (room_id) GROUP BY rooms.room_type_id),
f AS (SELECT rooms.room_type_id, count(*) AS n, sum(fb.rating) AS s
      FROM guest_feedback fb
      JOIN (SELECT DISTINCT reservation_id, room_id, rate_applied FROM reservation_room) rr USING (reservation_id)
      JOIN rooms USING (room_id) GROUP BY rooms.room_type_id)
SELECT t.room_type_id, t.type_name, t.base_rate, t.max_occupancy, stock.rooms_owned,
       coalesce(b.times_booked, 0) AS times_booked, CAST(coalesce(b.nights_sold, 0) AS BIGINT) AS nights_sold,
       {_s.money('coalesce(b.room_revenue, 0)')} AS room_revenue,
       {_s.round_ratio('f.s', 'f.n', 2, 0, 6)} AS avg_rating, coalesce(f.n, 0) AS feedback_count
FROM room_type t JOIN stock USING (room_type_id) LEFT JOIN b USING (room_type_id) LEFT JOIN f USING (room_type_id)
"""

RATING_BREAKDOWN_SQL = f"""
WITH f AS (SELECT m.room_type_id, fb.rating
           FROM guest_feedback fb
           JOIN (SELECT DISTINCT reservation_id, room_id, rate_applied FROM reservation_room) rr USING (reservation_id)
           JOIN room m USING (room_id)),
a AS (SELECT room_type_id, count(*) AS reviews, count(*) FILTER (WHERE rating = 5) AS excellent,
             count(*) FILTER (WHERE rating = 4) AS good, count(*) FILTER (WHERE rating <= 3) AS needs_attention,
             sum(rating) AS s FROM f GROUP BY room_type_id)
SELECT t.type_name, coalesce(a.reviews, 0) AS reviews, coalesce(a.excellent, 0) AS excellent,
       coalesce(a.good, 0) AS good, coalesce(a.needs_attention, 0) AS needs_attention,
       {_s.round_ratio('a.s', 'a.reviews', 2, 0, 6)} AS avg_rating
FROM room_type t LEFT JOIN a USING (room_type_id)
"""

NEVER_BOOKED_ROOMS_SQL = f"""
SELECT m.room_id, m.room_number, t.type_name, t.base_rate, m.status
FROM room m JOIN room_type t USING (room_type_id)
WHERE m.room_id NOT IN (SELECT room_id FROM ({_BOOKED}))
"""

DOUBLE_BOOKINGS_SQL = f"""
WITH s AS ({_BOOKED_STAYS})
SELECT a.reservation_id AS booking_a, b.reservation_id AS booking_b, a.room_id,
       a.check_in_date AS a_in, a.check_out_date AS a_out, b.check_in_date AS b_in, b.check_out_date AS b_out
FROM s a JOIN s b ON a.room_id = b.room_id AND a.reservation_id < b.reservation_id
 AND a.check_in_date < b.check_out_date AND a.check_out_date > b.check_in_date
"""

DAILY_OCCUPANCY_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS stay_date FROM range(DATE '2026-08-01', DATE '2026-09-01', INTERVAL 1 DAY) t(d)),
occ AS (SELECT days.stay_date, count(b.room_id) AS n FROM days
        LEFT JOIN ({_BOOKED}) b ON b.check_in_date <= days.stay_date AND b.check_out_date > days.stay_date
        GROUP BY days.stay_date),
stock AS (SELECT count(*) AS rooms FROM room)
SELECT occ.stay_date, occ.n AS rooms_occupied, stock.rooms AS rooms_available,
       {_s.round_ratio('occ.n * 100', 'stock.rooms', 1, 0, 5)} AS occupancy_rate
FROM occ, stock
"""

ROOM_NIGHT_LEDGER_SQL = f"""
SELECT b.reservation_id, b.room_id, CAST(d AS DATE) AS stay_date, b.rate_applied
FROM ({_BOOKED}) b, LATERAL (SELECT unnest(range(b.check_in_date, b.check_out_date, INTERVAL 1 DAY)) AS d)
WHERE b.check_in_date < b.check_out_date
"""

MONTHLY_ROOM_KPIS_SQL = f"""
WITH rooms AS (SELECT m.room_id, m.room_type_id FROM room m JOIN room_type t USING (room_type_id)),
stock AS (SELECT room_type_id, count(*) AS rooms FROM rooms GROUP BY room_type_id),
l AS (SELECT date_trunc('month', x.stay_date) AS m, rooms.room_type_id, x.rate_applied
      FROM ({ROOM_NIGHT_LEDGER_SQL}) x JOIN rooms USING (room_id)),
months AS (SELECT DISTINCT m FROM l),
sold AS (SELECT m, room_type_id, count(*) AS sold, sum(rate_applied) AS revenue FROM l GROUP BY m, room_type_id),
g AS (SELECT months.m, stock.room_type_id, stock.rooms * day(last_day(months.m)) AS available,
             coalesce(sold.sold, 0) AS sold, coalesce(sold.revenue, 0) AS revenue
      FROM months CROSS JOIN stock LEFT JOIN sold ON sold.m = months.m AND sold.room_type_id = stock.room_type_id)
SELECT strftime(m, '%Y-%m') AS month, room_type_id, CAST(available AS BIGINT) AS available, sold,
       {_s.money('revenue')} AS revenue,
       {_s.round_ratio('sold * 100', 'available', 1, 0, 7)} AS occupancy_pct,
       {_s.round_ratio(_s.cents('revenue'), 'sold', 2, 2, 18)} AS adr,
       {_s.round_ratio(_s.cents('revenue'), 'available', 2, 2, 18)} AS revpar
FROM g
"""

TOP_ROOMS_BY_REVENUE_SQL = f"""
WITH rev AS (SELECT room_id, sum(rate_applied * date_diff('day', check_in_date, check_out_date)) AS r
             FROM ({_BOOKED}) GROUP BY room_id),
x AS (SELECT m.room_type_id, m.room_id, m.room_number, {_s.money('coalesce(rev.r, 0)')} AS revenue
      FROM room m JOIN room_type t USING (room_type_id) LEFT JOIN rev USING (room_id)),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY room_type_id ORDER BY revenue DESC) AS INTEGER) AS room_rank FROM x)
SELECT room_type_id, room_id, room_number, revenue, room_rank FROM r WHERE room_rank <= 5
"""

CAPACITY_VIOLATIONS_SQL = """
WITH cap AS (SELECT l.reservation_id, count(*) AS rooms, CAST(sum(t.max_occupancy) AS BIGINT) AS capacity
             FROM (SELECT DISTINCT reservation_id, room_id FROM reservation_room) l
             JOIN room m USING (room_id) JOIN room_type t USING (room_type_id) GROUP BY l.reservation_id)
SELECT r.reservation_id, r.num_guests, cap.rooms, cap.capacity
FROM reservation r JOIN cap USING (reservation_id)
WHERE (r.status IS NULL OR lower(trim(r.status)) <> 'cancelled') AND r.num_guests > cap.capacity
"""

ROOM_IS_AVAILABLE_SQL = f"""
WITH p AS (SELECT request_seq, room_id, check_in, check_out FROM desk_request WHERE command = 'book'),
s AS ({_BOOKED_STAYS}),
clash AS (SELECT DISTINCT p.request_seq FROM p JOIN s ON s.room_id = p.room_id
          AND s.check_in_date < p.check_out AND s.check_out_date > p.check_in)
SELECT p.request_seq, p.room_id, p.check_in, p.check_out,
       CASE WHEN m.room_id IS NULL OR m.status IS NULL OR lower(trim(m.status)) = 'maintenance' THEN false
            ELSE clash.request_seq IS NULL END AS is_available
FROM p LEFT JOIN room m ON m.room_id = p.room_id LEFT JOIN clash USING (request_seq)
"""

DOUBLE_BOOKING_GROUPS_SQL = f"""
WITH RECURSIVE pairs AS ({DOUBLE_BOOKINGS_SQL}),
edges AS (SELECT room_id, booking_a AS a, booking_b AS b FROM pairs
          UNION SELECT room_id, booking_b, booking_a FROM pairs),
walk(room_id, start_node, node) AS (
    SELECT DISTINCT room_id, a, a FROM edges
    UNION SELECT w.room_id, w.start_node, e.b FROM walk w JOIN edges e ON e.room_id = w.room_id AND e.a = w.node),
comp AS (SELECT room_id, start_node AS reservation_id, min(node) AS group_id FROM walk GROUP BY 1, 2),
s AS ({_BOOKED_STAYS}),
m AS (SELECT comp.*, s.check_in_date, s.check_out_date FROM comp JOIN s USING (room_id, reservation_id))
SELECT room_id, reservation_id, group_id, count(*) OVER (PARTITION BY room_id, group_id) AS group_size,
       min(check_in_date) OVER (PARTITION BY room_id, group_id) AS first_night,
       max(check_out_date) OVER (PARTITION BY room_id, group_id) AS last_day
FROM m
"""
