"""Patterns across reviews, orders and events: words of poor reviews, items
ordered together, and events that need the same hall or crew at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions import sqltext as _s
from innsight.functions.columns import is_not_status
from innsight.functions.intervals import month_index
from innsight.sources.tables import Snapshot


def complaint_terms(t: Snapshot) -> DataFrame:
    """Per word of the reviews: reviews and poor reviews (rating 3 or less) that
    contain it, and how much commoner it is in poor ones (``lift``, 1 is equal)."""
    reviews = t.guest_feedback.filter(F.col("comments").isNotNull() & F.col("rating").between(1, 5)).select(
        (F.col("rating") <= 3).cast("bigint").alias("poor"),
        F.array_distinct(F.regexp_extract_all(F.lower("comments"), F.lit(r"[\p{L}\p{M}]+"), F.lit(0))).alias("words"))
    total, poor = (reviews.agg(x).scalar() for x in (F.count("*"), F.sum("poor")))
    words = reviews.select("poor", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("reviews"), F.sum("poor").alias("poor_reviews"))
    return words.select("word", "reviews", "poor_reviews", F.when(
        poor > 0, (F.col("poor_reviews").cast("double") * total) / (F.col("reviews").cast("double") * poor)).alias("lift"))


def menu_item_affinity(t: Snapshot) -> DataFrame:
    """Pairs of menu items found in one order, with the number of such orders and
    how much more often than by chance they meet (``lift``).

    An order's items are a set, so its pairs are bounded by the menu, not by its lines.
    """
    orders = t.dining_order.select("order_id", F.explode("lines.item_id").alias("item")).filter("item is not null").groupBy(
        "order_id").agg(F.collect_set("item").alias("items"))
    n = orders.agg(F.count("*")).scalar()
    items = orders.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("orders"))
    first = orders.select("items", F.explode("items").alias("item_a"))
    pairs = first.select("item_a", F.explode(F.filter("items", lambda x: x > F.col("item_a"))).alias("item_b")).groupBy(
        "item_a", "item_b").agg(F.count("*").alias("orders_together"))
    return (
        pairs.join(items.select(F.col("item").alias("item_a"), F.col("orders").alias("orders_a")), "item_a")
        .join(items.select(F.col("item").alias("item_b"), F.col("orders").alias("orders_b")), "item_b")
        .select("item_a", "item_b", "orders_together", (
            (F.col("orders_together").cast("double") * n) / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))
    )


def event_clashes(t: Snapshot) -> DataFrame:
    """Events that overlap others in the same hall or with the same crew member,
    with the number of those others.

    No pairs are built. An event overlaps all events that start before its end,
    except those that end by its start, and itself. Both numbers are running counts
    over starts and ends in order of time, taken per month and shifted by the
    counts of earlier months, so a busy hall is spread over its months.
    """
    events = t.hall_event.filter(is_not_status("status", "Cancelled") & (F.col("end_time") > F.col("start_time")))
    halls = events.select("event_id", "start_time", "end_time", F.lit("hall").alias("resource"), F.col("hall_id").alias("resource_id"))
    crew = events.select("event_id", "start_time", "end_time", F.lit("staff").alias("resource"), F.explode("crew.staff_id").alias("resource_id"))
    used = halls.unionByName(crew).filter("resource_id is not null").distinct()
    key = ["resource", "resource_id"]
    # At equal times, ends come before starts: touching events do not overlap.
    points = used.select("event_id", *key, F.inline(F.array(
        F.struct(F.col("start_time").alias("at"), F.lit(1).alias("opens")),
        F.struct(F.col("end_time").alias("at"), F.lit(0).alias("opens"))))).withColumn("month", month_index(F.col("at")))
    earlier = Window.partitionBy(*key).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = points.groupBy(*key, "month").agg(F.sum("opens").alias("s"), F.sum(1 - F.col("opens")).alias("e")).select(
        *key, "month", F.coalesce(F.sum("s").over(earlier), F.lit(0)).alias("started"),
        F.coalesce(F.sum("e").over(earlier), F.lit(0)).alias("ended"))
    so_far = Window.partitionBy(*key, "month").orderBy("at", "opens").rowsBetween(Window.unboundedPreceding, 0)
    counted = points.withColumn("s", F.sum("opens").over(so_far)).withColumn("e", F.sum(1 - F.col("opens")).over(so_far))
    return counted.join(months, [*key, "month"]).groupBy("event_id", *key).agg((
        F.sum(F.when(F.col("opens") == 0, F.col("started") + F.col("s")).otherwise(-F.col("ended") - F.col("e"))) - 1
    ).cast("bigint").alias("clashes")).filter("clashes > 0")


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the tables registered as views under their names.

COMPLAINT_TERMS_SQL = r"""
WITH reviews AS (SELECT row_number() OVER () AS id, rating <= 3 AS poor, lower(comments) AS c
                 FROM guest_feedback WHERE comments IS NOT NULL AND rating BETWEEN 1 AND 5),
total AS (SELECT count(*) AS n, count(*) FILTER (poor) AS p FROM reviews),
words AS (SELECT DISTINCT id, poor, unnest(regexp_extract_all(c, '[\p{L}\p{M}]+')) AS word FROM reviews)
SELECT word, count(*) AS reviews, count(*) FILTER (poor) AS poor_reviews,
       CASE WHEN any_value(p) > 0 THEN (CAST(count(*) FILTER (poor) AS DOUBLE) * any_value(n))
            / (CAST(count(*) AS DOUBLE) * any_value(p)) END AS lift
FROM words, total GROUP BY word
"""

MENU_ITEM_AFFINITY_SQL = """
WITH has AS (SELECT DISTINCT order_id, item FROM (SELECT order_id, unnest(lines).item_id AS item FROM dining_order) WHERE item IS NOT NULL),
items AS (SELECT item, count(*) AS n FROM has GROUP BY item),
pairs AS (SELECT a.item AS item_a, b.item AS item_b, count(*) AS orders_together
          FROM has a JOIN has b ON a.order_id = b.order_id AND a.item < b.item GROUP BY 1, 2)
SELECT item_a, item_b, orders_together,
       (CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM has)) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs JOIN items x ON x.item = item_a JOIN items y ON y.item = item_b
"""

EVENT_CLASHES_SQL = f"""
WITH events AS (SELECT * FROM hall_event WHERE {_s.key('status')} <> 'cancelled' AND end_time > start_time),
used AS (SELECT event_id, start_time, end_time, 'hall' AS resource, hall_id AS resource_id FROM events
         UNION SELECT event_id, start_time, end_time, 'staff', unnest(crew).staff_id FROM events)
SELECT a.event_id, a.resource, a.resource_id, count(*) AS clashes
FROM used a JOIN used b ON a.resource = b.resource AND a.resource_id = b.resource_id AND a.event_id <> b.event_id
     AND a.start_time < b.end_time AND b.start_time < a.end_time
GROUP BY ALL
"""
