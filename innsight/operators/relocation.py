"""Moving double-booked stays to free rooms of the same type.

The rooms of a type are dealt into blocks, and so are the stays that must move. Each
block places its stays one after the other, in order of arrival, with only its own rooms
in memory. Stays that find no room try again in larger blocks, up to the whole type.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions.columns import is_status
from innsight.functions.fold import Calendar, fold_by_key
from innsight.operators.billing import EXPORT_DAY
from innsight.operators.commands import new_values
from innsight.operators.rooms import booked_stays, double_bookings
from innsight.session import cut_lineage
from innsight.sources.tables import Snapshot

#: Rooms of a block in the first round, and how much larger the blocks of each next round are.
BLOCK_ROOMS, GROWTH = 250, 8
MOVES = "reservation_id bigint, from_room_id bigint, to_room_id bigint"


class _Block:
    """The calendars of a block's rooms. The search goes on where the last stay found its room."""

    def __init__(self, row: dict):
        self.calendars: dict[int, Calendar] = {}
        self.rooms: list[int] = []
        self.at = 0

    def place(self, stay: int, d_in: dt.date, d_out: dt.date) -> int | None:
        for k in range(len(self.rooms)):
            at = (self.at + k) % len(self.rooms)
            calendar = self.calendars[self.rooms[at]]
            if not calendar.clashes(d_in, d_out):
                calendar.put(stay, d_in, d_out)
                self.at = at
                return self.rooms[at]
        return None


def _step(block: _Block, row: dict) -> tuple[_Block, dict | None]:
    room, stay = row["room_id"], row["reservation_id"]
    if row["moves"]:
        to = block.place(stay, row["check_in_date"], row["check_out_date"])
        return block, {"reservation_id": stay, "from_room_id": room, "to_room_id": to}
    if room not in block.calendars:
        block.calendars[room] = Calendar()
        block.rooms.append(room)
    block.calendars[room].put(stay, row["check_in_date"], row["check_out_date"])
    return block, None


def stays_to_move(t: Snapshot, as_of: dt.date) -> DataFrame:
    """Of each double booking, the stay that arrives later (if equal, the higher id), if it
    arrives on or after ``as_of``: reservation_id, room_id and dates."""
    second = F.col("b_in") >= F.col("a_in")
    later = F.when(second, F.struct(F.col("booking_b").alias("reservation_id"), F.col("b_in").alias("check_in_date"), F.col("b_out").alias("check_out_date")))
    later = later.otherwise(F.struct(F.col("booking_a").alias("reservation_id"), F.col("a_in").alias("check_in_date"), F.col("a_out").alias("check_out_date")))
    return double_bookings(t).select("room_id", later.alias("s")).select("room_id", "s.*").filter(F.col("check_in_date") >= as_of).distinct()


def relocations(t: Snapshot, as_of: dt.date = EXPORT_DAY, block_rooms: int = BLOCK_ROOMS) -> DataFrame:
    """A new room for every stay of :func:`stays_to_move`: reservation_id, from_room_id, to_room_id, dates.

    A room is open if it has the old room's type, isn't under maintenance or without a status,
    and is free of all present stays and of those moved there. to_room_id is NULL if no room
    is open beside the other moves, or if the old room is unknown.
    """
    moves = cut_lineage(stays_to_move(t, as_of).join(t.room.select("room_id", "room_type_id"), "room_id", "left"))
    rooms = t.room.filter(~is_status("status", "Maintenance")).select("room_id", "room_type_id")
    sizes = rooms.groupBy("room_type_id").agg(F.count("*").alias("n"))
    largest = sizes.agg(F.max("n")).first()[0] or 0
    # Only stays that can meet a moving one count.
    span = moves.groupBy("room_type_id").agg(F.min("check_in_date").alias("from"), F.max("check_out_date").alias("to"))
    stays = booked_stays(t).join(rooms, "room_id").join(span, "room_type_id").filter("check_in_date < to and check_out_date > from")
    taken = rooms.withColumns({"reservation_id": F.lit(0).cast("bigint"), "check_in_date": F.lit(None).cast("date"),
                               "check_out_date": F.lit(None).cast("date")})
    taken = cut_lineage(taken.unionByName(stays.drop("from", "to")).withColumn("moves", F.lit(False)))
    waiting, placed = moves.filter("room_type_id is not null"), None
    while largest:
        blocks = F.ceil(F.col("n") / block_rooms)
        rows = taken.unionByName(waiting.withColumn("moves", F.lit(True))).join(sizes, "room_type_id")
        dealt = F.when(F.col("moves"), F.xxhash64("reservation_id", "room_id")).otherwise(F.xxhash64("room_id"))
        rows = rows.withColumn("block", F.concat_ws("/", "room_type_id", F.pmod(dealt, blocks))).drop("room_type_id", "n")
        tried = cut_lineage(fold_by_key(rows, "block", ["moves", "check_in_date", "reservation_id", "room_id"], _Block, _step, MOVES))
        found = tried.filter("to_room_id is not null")
        placed = found if placed is None else placed.unionByName(found)
        lost = tried.filter("to_room_id is null").select("reservation_id", F.col("from_room_id").alias("room_id"))
        if block_rooms >= largest or lost.isEmpty():
            break
        arrived = found.join(waiting, (found.reservation_id == waiting.reservation_id) & (found.from_room_id == waiting.room_id)).select(
            F.col("to_room_id").alias("room_id"), "room_type_id", waiting.reservation_id, "check_in_date", "check_out_date", F.lit(False).alias("moves"))
        taken = cut_lineage(taken.unionByName(arrived))
        waiting = cut_lineage(waiting.join(lost, ["reservation_id", "room_id"], "left_semi"))
        block_rooms *= GROWTH
    moves = moves.withColumnRenamed("room_id", "from_room_id")
    moves = moves.withColumn("to_room_id", F.lit(None).cast("bigint")) if placed is None else moves.join(placed, ["reservation_id", "from_room_id"], "left")
    return moves.select("reservation_id", "from_room_id", "to_room_id", "check_in_date", "check_out_date")


def moved_rooms(moves: DataFrame) -> DataFrame:
    """A patch of reservation_room that puts the stays into their new rooms."""
    return moves.filter("to_room_id is not null").select(
        "reservation_id", F.col("from_room_id").alias("room_id"), new_values(room_id=F.col("to_room_id")))
