"""Structured Streaming jobs over the payment table and the front-desk log.

Each job reads its table as a file stream and resumes from its checkpoint
after a stop. Jobs whose logic is a plain streaming aggregate use Spark's state
store; alerts add to the sums that earlier batches logged; the front-desk commands, whose checks
join against whole tables, run the batch command on each micro-batch against
the tables as left by earlier batches (:class:`~innsight.streaming.log.BatchLog`).
Arrival order is the order: no watermark is set and no late row is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.functions.columns import money, zero_money
from innsight.operators import access, commands
from innsight.operators.billing import live_status
from innsight.session import cut_lineage
from innsight.sources.schema import SCHEMAS
from innsight.sources.tables import Snapshot
from innsight.streaming.log import BatchLog, table_stream


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# ---------------------------------------------------------------- invoices

SETTLED_SCHEMA = "invoice_id bigint, amount_paid decimal(18,2), status string"


def stream_invoice_settlement(t: Snapshot, payments: DataFrame, root: str) -> DataFrame:
    """Keep invoice paid amounts and statuses current as payment rows arrive.

    Payment ids are deduplicated and invoices summed in the state store; each
    batch upserts the invoices it changed.
    """
    spark = t.spark
    log = BatchLog(spark, f"{root}/log")
    inv = t.invoice.select("invoice_id", "total_amount")
    sums = payments.dropDuplicates(["payment_id"]).groupBy("invoice_id").agg(
        money(F.coalesce(F.sum("amount"), F.lit(0))).alias("amount_paid"))

    def batch(df: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        settled = df.join(inv, "invoice_id").select(
            "invoice_id", "amount_paid", live_status(F.col("amount_paid"), F.col("total_amount")).alias("status"))
        log.write(batch_id, {"invoice": settled})

    _run(sums.writeStream.outputMode("update").foreachBatch(batch), f"{root}/checkpoint")
    return log.latest("invoice", spark.createDataFrame([], SETTLED_SCHEMA).schema, ["invoice_id"])


def stream_daily_payments(payments: DataFrame, root: str) -> DataFrame:
    """Daily payment totals by payment date, kept current in the state store.

    Payment ids are deduplicated in state, days are aggregated in state, and
    each batch upserts the days it changed.
    """
    spark = payments.sparkSession
    log = BatchLog(spark, f"{root}/log")
    days = payments.dropDuplicates(["payment_id"]).groupBy(F.to_date("payment_date").alias("pay_date")).agg(
        F.count("payment_id").alias("payments"), money(F.sum("amount")).alias("amount_total"))

    def batch(df: DataFrame, batch_id: int) -> None:
        if not log.is_committed(batch_id):
            log.write(batch_id, {"daily": df})

    _run(days.writeStream.outputMode("update").foreachBatch(batch), f"{root}/checkpoint")
    schema = spark.createDataFrame([], "pay_date date, payments bigint, amount_total decimal(18,2)").schema
    return log.latest("daily", schema, ["pay_date"])


ALERT_SCHEMA = "invoice_id bigint, crossing_payment_id bigint, running_total decimal(18,2), total_amount decimal(10,2)"
PAID_SCHEMA = ALERT_SCHEMA + ", running decimal(18,2), alerted boolean"


def stream_overpayment_alerts(t: Snapshot, payments: DataFrame, root: str) -> DataFrame:
    """One alert per invoice the first time its arriving payments take the
    running sum above the invoice total.

    Payment ids are deduplicated in the state store. Each batch adds its payments to
    the running sums that earlier batches logged and logs those it changed, with the
    alerts it raised, so an alert is raised once, also across restarts.
    """
    spark = t.spark
    log = BatchLog(spark, f"{root}/log")
    schema = spark.createDataFrame([], PAID_SCHEMA).schema
    inv = t.invoice.select("invoice_id", "total_amount").dropDuplicates(["invoice_id"])
    new = payments.select("payment_id", "invoice_id", "amount").dropDuplicates(["payment_id"])
    upto = Window.partitionBy("invoice_id").orderBy("payment_id").rowsBetween(Window.unboundedPreceding, 0)

    def batch(df: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        rows = df.withColumn("sum", F.sum(F.coalesce("amount", F.lit(0))).over(upto)).join(inv, "invoice_id")
        if log.committed():
            before = log.latest("paid", schema, ["invoice_id"]).select("invoice_id", F.col("running").alias("_before"), F.col("alerted").alias("_alerted"))
            rows = rows.join(before, "invoice_id", "left")
        else:
            rows = rows.withColumns({"_before": F.lit(None).cast("decimal(18,2)"), "_alerted": F.lit(False)})
        running = money(F.coalesce("_before", zero_money()) + F.col("sum"))
        first = F.min(F.when((running > F.col("total_amount")) & ~F.coalesce("_alerted", F.lit(False)),
                             F.struct("payment_id", running.alias("running"), "total_amount")))
        paid = rows.groupBy("invoice_id").agg(
            first.alias("_first"), F.max_by(running, "payment_id").alias("running"), F.max(F.coalesce("_alerted", F.lit(False))).alias("_alerted"))
        log.write(batch_id, {"paid": paid.select(
            "invoice_id", F.col("_first.payment_id").alias("crossing_payment_id"), F.col("_first.running").alias("running_total"),
            F.col("_first.total_amount").alias("total_amount"), "running", (F.col("_alerted") | F.col("_first").isNotNull()).alias("alerted"))})

    _run(new.writeStream.foreachBatch(batch), f"{root}/checkpoint")
    return log.rows("paid", schema).filter("crossing_payment_id IS NOT NULL").drop("batch", "running", "alerted")


# ---------------------------------------------------------------- front desk

def stream_access_audit(t: Snapshot, requests: DataFrame, root: str) -> DataFrame:
    """Judge each request as the log streams in; the file sink's own log makes
    each judged row land once."""
    spark = t.spark
    judged = access.judge_requests(t, requests)
    out = f"{root}/judged"
    _run(judged.writeStream.format("parquet").option("path", out).outputMode("append"), f"{root}/checkpoint")
    return spark.read.parquet(out)


def _state(t: Snapshot, log: BatchLog, appended: tuple[str, ...]) -> Snapshot:
    """The tables as left by committed batches: base rows plus appended rows."""
    changed = {name: t[name].unionByName(log.rows(name, SCHEMAS[name]).drop("batch")) for name in appended}
    return t.replace(**changed)


def _command_stream(t: Snapshot, requests: DataFrame, root: str, command: str, admit, appended: tuple[str, ...]):
    spark = t.spark
    log = BatchLog(spark, f"{root}/log")

    def batch(df: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        current = _state(t, log, appended)
        outcomes, added = admit(current, df.filter(F.col("command") == command))
        tables = {"outcomes": outcomes}
        if isinstance(added, dict):
            tables.update(added)
        else:
            tables[appended[0]] = added
        log.write(batch_id, tables)

    _run(requests.writeStream.foreachBatch(batch), f"{root}/checkpoint")
    return log


def stream_bookings(t: Snapshot, requests: DataFrame, root: str) -> DataFrame:
    """Admit booking requests batch by batch against the stays accepted so far."""
    log = _command_stream(t, requests, root, "book", commands.admit_bookings, ("reservation", "reservation_room"))
    schema = t.spark.createDataFrame([], "request_seq bigint, accepted boolean, new_id bigint, reason string").schema
    return log.rows("outcomes", schema).drop("batch")


def stream_payment_requests(t: Snapshot, requests: DataFrame, root: str) -> DataFrame:
    """Admit payment requests batch by batch; balances carry over through the ledger.
    Each batch also writes the invoices it paid into, resettled."""
    def admit(now: Snapshot, requests: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
        outcomes, added = commands.admit_payments(now, requests)
        added = cut_lineage(added)
        settled = commands.settle_invoices(now, added, now.payment.unionByName(added)).filter("touched")
        return outcomes, {"payment": added, "invoice": settled.select("invoice_id", "amount_paid", "status")}

    log = _command_stream(t, requests, root, "pay", admit, ("payment",))
    schema = t.spark.createDataFrame([], "request_seq bigint, accepted boolean, new_id bigint, reason string").schema
    return log.rows("outcomes", schema).drop("batch")


def settled_invoices(spark: SparkSession, root: str) -> DataFrame:
    """The invoices that a payment-request stream under ``root`` paid into, as last settled."""
    return BatchLog(spark, f"{root}/log").latest(
        "invoice", spark.createDataFrame([], SETTLED_SCHEMA).schema, ["invoice_id"])


def stream_room_assignments(t: Snapshot, requests: DataFrame, root: str) -> DataFrame:
    """Admit room assignments batch by batch, remembering accepted rows."""
    log = _command_stream(t, requests, root, "assign_room", commands.admit_room_rows, ("reservation_room",))
    schema = t.spark.createDataFrame([], "request_seq bigint, accepted boolean, reason string").schema
    return log.rows("outcomes", schema).drop("batch")


def stream_room_status(t: Snapshot, requests: DataFrame, root: str) -> DataFrame:
    """Apply stay status changes batch by batch; each batch sees the stay and
    room statuses left by earlier batches."""
    spark = t.spark
    log = BatchLog(spark, f"{root}/log")
    stay_schema = t.reservation.select("reservation_id", "status").schema
    room_schema = t.room.select("room_id", "status").schema

    def current() -> Snapshot:
        stays = log.latest("stay_status", stay_schema, ["reservation_id"]).withColumnRenamed("status", "_s")
        rooms = log.latest("room_status", room_schema, ["room_id"]).withColumnRenamed("status", "_s")
        res = t.reservation.join(stays, "reservation_id", "left").withColumn(
            "status", F.when(F.col("_s").isNotNull(), F.col("_s")).otherwise(F.col("status"))).select(*t.reservation.columns)
        room = t.room.join(rooms.withColumn("_set", F.lit(True)), "room_id", "left").withColumn(
            "status", F.when(F.col("_set"), F.col("_s")).otherwise(F.col("status"))).select(*t.room.columns)
        return t.replace(reservation=res, room=room)

    def batch(df: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        now = current()
        changes = df.filter(F.col("command") == "set_status")
        changed, _ = commands.apply_status_changes(now, changes)
        touched = commands.status_changes(now, changes).select("reservation_id").distinct()
        stays = changed["reservation"].join(touched, "reservation_id", "left_semi").select("reservation_id", "status")
        before = now.room.select("room_id", F.col("status").alias("_before"))
        rooms = changed["room"].join(before, "room_id").filter(~F.col("status").eqNullSafe(F.col("_before"))).select(
            "room_id", "status")
        log.write(batch_id, {"stay_status": stays, "room_status": rooms})

    _run(requests.writeStream.foreachBatch(batch), f"{root}/checkpoint")
    final = current().room.select("room_id", F.col("status"))
    stored = t.room.select("room_id", F.col("status").alias("_stored"))
    return final.join(stored, "room_id").select(
        "room_id", "status", (~F.col("status").eqNullSafe(F.col("_stored"))).alias("changed"))


def request_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    return table_stream(spark, path, "desk_request", SCHEMAS["desk_request"], max_files)


def payment_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    return table_stream(spark, path, "payment", SCHEMAS["payment"], max_files)


__all__ = [
    "stream_invoice_settlement", "stream_daily_payments", "stream_overpayment_alerts", "stream_access_audit",
    "stream_bookings", "stream_payment_requests", "stream_room_assignments", "stream_room_status",
    "settled_invoices", "request_stream", "payment_stream",
]


# ---------------------------------------------------------------- reference SQL
# What each stream holds after the whole table has arrived, as DuckDB SQL over
# the tables registered as views under their names.

STREAM_DAILY_PAYMENTS_SQL = """
SELECT CAST(payment_date AS DATE) AS pay_date, count(*) AS payments, CAST(sum(amount) AS DECIMAL(18,2)) AS amount_total
FROM (SELECT DISTINCT ON (payment_id) * FROM payment) GROUP BY 1
"""

STREAM_INVOICE_SETTLEMENT_SQL = """
WITH ledger AS (SELECT invoice_id, sum(amount) AS received
                FROM (SELECT DISTINCT ON (payment_id) payment_id, invoice_id, amount FROM payment) GROUP BY invoice_id)
SELECT i.invoice_id, CAST(coalesce(l.received, 0) AS DECIMAL(18,2)) AS amount_paid,
       CASE WHEN coalesce(l.received, 0) >= i.total_amount THEN 'Paid'
            WHEN coalesce(l.received, 0) > 0 THEN 'Partial' ELSE 'Unpaid' END AS status
FROM invoice i JOIN ledger l USING (invoice_id)
"""

STREAM_OVERPAYMENT_ALERTS_SQL = """
WITH p AS (SELECT DISTINCT ON (payment_id) payment_id, invoice_id, amount FROM payment),
i AS (SELECT DISTINCT ON (invoice_id) invoice_id, total_amount FROM invoice),
r AS (SELECT p.invoice_id, p.payment_id, i.total_amount,
             sum(coalesce(p.amount, 0)) OVER (PARTITION BY p.invoice_id ORDER BY p.payment_id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
      FROM p JOIN i USING (invoice_id)),
c AS (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY payment_id) AS rn FROM r WHERE running > total_amount)
SELECT invoice_id, payment_id AS crossing_payment_id, CAST(running AS DECIMAL(18,2)) AS running_total, total_amount
FROM c WHERE rn = 1
"""

STREAM_ACCESS_AUDIT_SQL = access.ACCESS_AUDIT_SQL
