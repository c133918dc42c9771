"""SQL functions for ad-hoc queries: a stay's total and a room availability test.

Both are temporary SQL functions that look one row up by key in a temp view of
the snapshot, so Spark plans each call as a keyed left join. A room's row holds
its booked stays as an array, which the availability test searches.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from innsight.functions.columns import is_not_status, is_status
from innsight.operators.billing import RESERVATION_TOTAL_SQL, stay_totals
from innsight.operators.rooms import ROOM_IS_AVAILABLE_SQL, room_assignments
from innsight.sources.tables import Snapshot

TOTALS_VIEW = "innsight_stay_totals"
ROOMS_VIEW = "innsight_open_rooms"
STAYS_FUNCTION = "innsight_booked_stays"


def register_functions(t: Snapshot, total_name: str = "reservation_total",
                       available_name: str = "room_is_available") -> None:
    """Register ``reservation_total(reservation_id)`` and
    ``room_is_available(room_id, check_in, check_out, exclude_reservation_id)``.

    The total is room rates x nights plus all dining, NULL for an unknown
    stay. Availability is false for an unknown room, a NULL or Maintenance
    status, or a clash with a stay that is not cancelled (NULL status does not
    block), other than the excluded one.
    """
    spark = t.spark
    stay_totals(t, t.reservation.select("reservation_id")).createOrReplaceTempView(TOTALS_VIEW)
    stays = t.reservation.filter(is_not_status("status", "Cancelled")).select(
        "reservation_id", "check_in_date", "check_out_date")
    booked = room_assignments(t).join(stays, "reservation_id").groupBy("room_id").agg(
        F.collect_list(F.struct("reservation_id", "check_in_date", "check_out_date")).alias("stays"))
    blocked = F.max(F.col("status").isNull() | is_status("status", "Maintenance"))
    open_rooms = t.room.groupBy("room_id").agg(blocked.alias("blocked")).filter("not blocked")
    open_rooms.join(booked, "room_id", "left").select(
        "room_id", F.coalesce("stays", F.array().cast(booked.schema["stays"].dataType)).alias("stays"),
    ).createOrReplaceTempView(ROOMS_VIEW)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {total_name}(rid BIGINT)
        RETURNS DECIMAL(18,2)
        RETURN (SELECT max(total) FROM {TOTALS_VIEW} WHERE {TOTALS_VIEW}.reservation_id = rid)
    """)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {STAYS_FUNCTION}(rid BIGINT)
        RETURNS ARRAY<STRUCT<reservation_id: BIGINT, check_in_date: DATE, check_out_date: DATE>>
        RETURN (SELECT first(stays) FROM {ROOMS_VIEW} WHERE {ROOMS_VIEW}.room_id = rid)
    """)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {available_name}(
            probe_room BIGINT, probe_in DATE, probe_out DATE, exclude_id BIGINT)
        RETURNS BOOLEAN
        RETURN coalesce(NOT exists({STAYS_FUNCTION}(probe_room), s -> coalesce(
            s.check_in_date < probe_out AND s.check_out_date > probe_in
            AND s.reservation_id <> coalesce(exclude_id, 0), false)), false)
    """)


def sql_function_values(t: Snapshot):
    """Values of both functions for the desk requests, computed through SQL."""
    spark = t.spark
    register_functions(t)
    t.desk_request.createOrReplaceTempView("innsight_desk_request")
    return spark.sql("""
        SELECT request_seq, command,
               CASE WHEN command = 'check_out' THEN reservation_total(reservation_id) END AS value_total,
               CASE WHEN command = 'book' THEN room_is_available(room_id, check_in, check_out, NULL) END AS is_available
        FROM innsight_desk_request
        WHERE command IN ('book', 'check_out')
    """)


# Reference SQL: stay totals for check-out requests and availability for bookings.
SQL_FUNCTIONS_SQL = f"""
SELECT d.request_seq, d.command, t.total AS value_total, CAST(NULL AS BOOLEAN) AS is_available
FROM desk_request d LEFT JOIN ({RESERVATION_TOTAL_SQL}) t USING (reservation_id)
WHERE d.command = 'check_out'
UNION ALL
SELECT request_seq, 'book', CAST(NULL AS DECIMAL(18,2)), is_available FROM ({ROOM_IS_AVAILABLE_SQL})
"""
