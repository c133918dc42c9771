"""The five business views as temp views for ad-hoc SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.operators import billing, rooms
from innsight.operators.billing import EXPORT_DAY
from innsight.sources.tables import Snapshot

VIEW_NAMES = ("guest_bill", "event_bill", "room_availability", "room_type_performance", "outstanding_invoices")


def register_views(t: Snapshot, as_of: dt.date = EXPORT_DAY) -> None:
    """Create or replace the business views under their names."""
    views = {
        "guest_bill": billing.guest_bill(t),
        "event_bill": billing.event_bill(t),
        "room_availability": rooms.room_availability(t, as_of),
        "room_type_performance": rooms.room_type_performance(t),
        "outstanding_invoices": billing.outstanding_invoices(t, as_of),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def view_row_counts(t: Snapshot, as_of: dt.date = EXPORT_DAY) -> DataFrame:
    """Register the views and count each one's rows through SQL."""
    register_views(t, as_of)
    spark = t.spark
    parts = [spark.sql(f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}") for name in VIEW_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("view_name", F.col("row_count").cast("bigint"))


# Reference SQL: the row count of each view, from the views' own reference SQL.
SQL_VIEWS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS view_name, count(*) AS row_count FROM ({text})"
    for name, text in (
        ("guest_bill", billing.GUEST_BILL_SQL), ("event_bill", billing.EVENT_BILL_SQL),
        ("room_availability", rooms.ROOM_AVAILABILITY_SQL),
        ("room_type_performance", rooms.ROOM_TYPE_PERFORMANCE_SQL),
        ("outstanding_invoices", billing.OUTSTANDING_INVOICES_SQL),
    )
)
