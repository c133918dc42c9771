"""Approximate aggregates: distinct guests, stay-length quantiles, popular items.

All are single passes with map-side partial aggregation: HyperLogLog++
sketches for distinct counts and Greenwald-Khanna summaries for quantiles are
merged per key after the shuffle, so a key's raw rows never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions.columns import is_not_status, month_text, nights
from innsight.sources.tables import Snapshot


def approx_distinct_guests_by_month(t: Snapshot, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customer_id per check-in month (relative error ``rsd``)."""
    return t.reservation.groupBy(month_text("check_in_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_guests"),
    ).filter(F.col("month").isNotNull())


def approx_nights_quantiles(t: Snapshot, accuracy: int = 10_000) -> DataFrame:
    """Per room type: stays, and approximate median and 90th percentile of nights
    (rank error about 1/accuracy of the stays)."""
    stays = t.reservation.filter(is_not_status("status", "Cancelled") & (F.col("check_out_date") > F.col("check_in_date")))
    rooms = t.room.select("room_id", "room_type_id")
    pairs = (
        t.reservation_room.select("reservation_id", "room_id").join(rooms, "room_id")
        .select("reservation_id", "room_type_id").distinct()
        .join(stays.select("reservation_id", nights().alias("nights")), "reservation_id")
    )
    return pairs.groupBy("room_type_id").agg(
        F.count(F.lit(1)).alias("stays"),
        F.percentile_approx("nights", [0.5, 0.9], accuracy).alias("q"),
    ).select("room_type_id", "stays", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))


def approx_top_menu_items(t: Snapshot, share: float = 0.01) -> DataFrame:
    """Items on more than ``share`` of all order lines, with their line counts.

    Counting per item is one pass: each task combines its lines per item
    before the shuffle, so the shuffle carries one row per item per task. The
    counts are exact, which is within any stated error.
    """
    lines = t.dining_order.select(F.explode("lines.item_id").alias("item_id"))
    counts = lines.groupBy("item_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = t.dining_order.agg(F.sum(F.size("lines"))).scalar()
    return counts.filter(F.col("approx_lines") > total * F.lit(share))
