"""A stored stay-bill table kept current by merging newly arrived dining orders.

The store holds the bill rows and the ids of the orders already merged, as
one snapshot version per merge. A merge adds only orders not merged before,
so merging the same increment twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions.columns import money, order_amount, zero_money
from innsight.operators.billing import GUEST_BILL_SQL, guest_bill
from innsight.sources.tables import Snapshot, latest_version, table_path, write_snapshot

BILL_COLUMNS = (
    "reservation_id", "customer_id", "full_name", "check_in_date", "check_out_date", "num_nights",
    "status", "room_charge", "dining_charge", "total_charge",
)


class BillStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @classmethod
    def build(cls, t: Snapshot, root: str) -> "BillStore":
        """Compute the bills from ``t`` and store them with the orders they include."""
        bills = guest_bill(t)
        merged = t.dining_order.select("order_id").distinct()
        write_snapshot({"bill": bills, "merged_orders": merged}, root, version="v00000000")
        return cls(t.spark, root)

    def _version(self) -> str:
        folder = latest_version(self.spark, self.root)
        if folder is None:
            raise FileNotFoundError(f"no bill store under {self.root}")
        return folder

    def read(self) -> DataFrame:
        return self.spark.read.parquet(table_path(self._version(), "bill"))

    def merge_orders(self, orders: DataFrame) -> int:
        """Merge dining orders by reservation_id; returns the number of orders merged."""
        folder = self._version()
        bills = self.spark.read.parquet(table_path(folder, "bill"))
        merged = self.spark.read.parquet(table_path(folder, "merged_orders"))
        fresh = orders.join(merged, "order_id", "left_anti").dropDuplicates(["order_id"])
        count = fresh.count()
        if count == 0:
            return 0
        delta = fresh.groupBy("reservation_id").agg(money(F.sum(order_amount("lines"))).alias("_delta"))
        dining = money(F.col("dining_charge") + F.coalesce("_delta", zero_money()))
        updated = bills.join(delta, "reservation_id", "left").select(
            *[c for c in BILL_COLUMNS if c not in ("dining_charge", "total_charge")],
            dining.alias("dining_charge"),
        ).withColumn("total_charge", money(F.col("room_charge") + F.col("dining_charge"))).select(*BILL_COLUMNS)
        number = int(folder.rstrip("/").rsplit("/v", 1)[1]) + 1
        write_snapshot(
            {"bill": updated, "merged_orders": merged.unionByName(fresh.select("order_id"))},
            self.root, version=f"v{number:08d}")
        return count


# After merging, the stored table equals the stay bill over all the data.
INCREMENTAL_GUEST_BILL_SQL = GUEST_BILL_SQL
