"""Jobs of ``(spark, path)``: read the hotel tables under ``path`` and run one
report, check or command. Jobs that change tables write a new snapshot
version under the session's checkpoint folder and return their outcomes read
back from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions import sql_functions as sql_function_jobs
from innsight.functions.columns import is_status, wall_clock
from innsight.operators import (
    access, billing, commands, guests, patterns, quality, records, relocation, replay, reports, rooms, stay_dates, writes,
)
from innsight.plans import sql as sql_views_plan
from innsight.session import cut_lineage, new_job_dir, released_after
from innsight.sources.schema import TABLES
from innsight.sources.tables import (
    Snapshot, as_declared, conform_rows, load_tables, patched, read_table, table_path, write_snapshot,
)

EXPORT_DAY = billing.EXPORT_DAY


def _t(spark: SparkSession, path: str) -> Snapshot:
    return load_tables(spark, path)


# ------------------------------------------------------------- business views

def guest_bill(spark: SparkSession, path: str) -> DataFrame:
    return billing.guest_bill(_t(spark, path))


def event_bill(spark: SparkSession, path: str) -> DataFrame:
    return billing.event_bill(_t(spark, path))


def room_availability(spark: SparkSession, path: str) -> DataFrame:
    return rooms.room_availability(_t(spark, path), EXPORT_DAY)


def room_availability_current(spark: SparkSession, path: str) -> DataFrame:
    return rooms.room_availability_current(_t(spark, path), EXPORT_DAY)


def room_type_performance(spark: SparkSession, path: str) -> DataFrame:
    return rooms.room_type_performance(_t(spark, path))


def outstanding_invoices(spark: SparkSession, path: str) -> DataFrame:
    return billing.outstanding_invoices(_t(spark, path), EXPORT_DAY)


def reservation_total(spark: SparkSession, path: str) -> DataFrame:
    return billing.reservation_total(_t(spark, path))


def room_is_available(spark: SparkSession, path: str) -> DataFrame:
    return rooms.room_is_available_for_bookings(_t(spark, path))


def sql_views(spark: SparkSession, path: str) -> DataFrame:
    return sql_views_plan.view_row_counts(_t(spark, path), EXPORT_DAY)


def sql_functions(spark: SparkSession, path: str) -> DataFrame:
    return sql_function_jobs.sql_function_values(_t(spark, path))


# ------------------------------------------------------------- reports

def customer_lifetime_value(spark: SparkSession, path: str) -> DataFrame:
    return reports.customer_lifetime_value(_t(spark, path))


def hall_revenue_rank(spark: SparkSession, path: str) -> DataFrame:
    return reports.hall_revenue_rank(_t(spark, path))


def stays_without_dining(spark: SparkSession, path: str) -> DataFrame:
    return reports.stays_without_dining(_t(spark, path))


def monthly_revenue_trend(spark: SparkSession, path: str) -> DataFrame:
    return reports.monthly_revenue_trend(_t(spark, path))


def never_booked_rooms(spark: SparkSession, path: str) -> DataFrame:
    return rooms.never_booked_rooms(_t(spark, path))


def double_bookings(spark: SparkSession, path: str) -> DataFrame:
    return rooms.double_bookings(_t(spark, path))


def rating_breakdown(spark: SparkSession, path: str) -> DataFrame:
    return rooms.rating_breakdown(_t(spark, path))


def revenue_by_stream(spark: SparkSession, path: str) -> DataFrame:
    return reports.revenue_by_stream(_t(spark, path))


def above_average_customers(spark: SparkSession, path: str) -> DataFrame:
    return reports.above_average_customers(_t(spark, path))


def daily_occupancy(spark: SparkSession, path: str) -> DataFrame:
    return rooms.daily_occupancy(_t(spark, path), dt.date(2026, 8, 1), dt.date(2026, 8, 31))


def invoice_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    return billing.invoice_reconciliation(_t(spark, path))


def room_status_drift(spark: SparkSession, path: str) -> DataFrame:
    return rooms.room_status_drift(_t(spark, path), EXPORT_DAY)


def open_balances(spark: SparkSession, path: str) -> DataFrame:
    return billing.open_balances(_t(spark, path), EXPORT_DAY)


def invoice_status_drift(spark: SparkSession, path: str) -> DataFrame:
    return billing.invoice_status_drift(_t(spark, path))


def zero_dining_bills(spark: SparkSession, path: str) -> DataFrame:
    return billing.zero_dining_bills(_t(spark, path))


def table_row_counts(spark: SparkSession, path: str) -> DataFrame:
    return quality.table_row_counts(_t(spark, path))


def account_hash_audit(spark: SparkSession, path: str) -> DataFrame:
    return access.account_hash_audit(_t(spark, path))


def effective_privileges(spark: SparkSession, path: str) -> DataFrame:
    return access.staff_effective_privileges(_t(spark, path))


def access_audit(spark: SparkSession, path: str) -> DataFrame:
    return access.access_audit(_t(spark, path))


def overpaid_invoices(spark: SparkSession, path: str) -> DataFrame:
    return billing.overpaid_invoices(_t(spark, path))


def guest_profile(spark: SparkSession, path: str) -> DataFrame:
    return reports.guest_profile(_t(spark, path))


def repeat_guest_cohorts(spark: SparkSession, path: str) -> DataFrame:
    return reports.repeat_guest_cohorts(_t(spark, path))


def top_guests_by_spend(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_guests_by_spend(_t(spark, path))


def double_booking_groups(spark: SparkSession, path: str) -> DataFrame:
    return rooms.double_booking_groups(_t(spark, path))


def top_rooms_by_revenue(spark: SparkSession, path: str) -> DataFrame:
    return rooms.top_rooms_by_revenue(_t(spark, path))


def event_revenue_by_type_month(spark: SparkSession, path: str) -> DataFrame:
    return reports.event_revenue_by_type_month(_t(spark, path))


def feedback_trend(spark: SparkSession, path: str) -> DataFrame:
    return reports.feedback_trend(_t(spark, path))


def monthly_room_kpis(spark: SparkSession, path: str) -> DataFrame:
    return rooms.monthly_room_kpis(_t(spark, path))


def daily_revenue_by_stream(spark: SparkSession, path: str) -> DataFrame:
    return reports.daily_revenue_by_stream(_t(spark, path))


def account_statements(spark: SparkSession, path: str) -> DataFrame:
    return billing.account_statements(_t(spark, path))


def receivables_aging(spark: SparkSession, path: str) -> DataFrame:
    return billing.receivables_aging(_t(spark, path), EXPORT_DAY)


def payment_method_mix(spark: SparkSession, path: str) -> DataFrame:
    return reports.payment_method_mix(_t(spark, path))


def menu_item_sales(spark: SparkSession, path: str) -> DataFrame:
    return reports.menu_item_sales(_t(spark, path))


def dining_revenue_by_category(spark: SparkSession, path: str) -> DataFrame:
    return reports.dining_revenue_by_category(_t(spark, path))


def hall_utilization(spark: SparkSession, path: str) -> DataFrame:
    return reports.hall_utilization(_t(spark, path))


def staff_workload(spark: SparkSession, path: str) -> DataFrame:
    return reports.staff_workload(_t(spark, path))


def cancellation_rate_by_month(spark: SparkSession, path: str) -> DataFrame:
    return reports.cancellation_rate_by_month(_t(spark, path))


def length_of_stay_distribution(spark: SparkSession, path: str) -> DataFrame:
    return reports.length_of_stay_distribution(_t(spark, path))


def capacity_violations(spark: SparkSession, path: str) -> DataFrame:
    return rooms.capacity_violations(_t(spark, path))


def dining_outside_stay(spark: SparkSession, path: str) -> DataFrame:
    return reports.dining_outside_stay(_t(spark, path))


def suspected_duplicate_payments(spark: SparkSession, path: str) -> DataFrame:
    return reports.suspected_duplicate_payments(_t(spark, path))


# ------------------------------------------------------------- data quality

def check_primary_keys(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_primary_keys(_t(spark, path))


def check_unique(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_unique(_t(spark, path))


def check_not_null(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_not_null(_t(spark, path))


def check_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_foreign_keys(_t(spark, path))


def check_row_rules(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_row_rules(_t(spark, path))


def check_enums(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_enums(_t(spark, path))


def check_type_limits(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_type_limits(_t(spark, path))


def validate_and_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Run every rule over the conformed tables; write clean and quarantined rows."""
    t = quality.conformed(_t(spark, path))
    violations = quality.all_violations(t)
    out = new_job_dir(spark, "validate_and_quarantine")
    violations.write.mode("overwrite").parquet(f"{out}/violations")
    found = spark.read.parquet(f"{out}/violations")
    tables = {}
    for name, (clean, bad) in quality.split_clean(t, found).items():
        tables[f"clean_{name}"] = clean
        tables[f"quarantine_{name}"] = bad
    write_snapshot(tables, f"{out}/tables")
    return found


# ------------------------------------------------------------- snapshots

def snapshot_load(spark: SparkSession, path: str) -> DataFrame:
    """Read all tables with their declared schemas, conform and save them as one
    new complete snapshot version; report each table's written row count."""
    tables = {name: conform_rows(read_table(spark, path, name, strict=True), name) for name in TABLES}
    folder = write_snapshot(tables, new_job_dir(spark, "snapshot"))
    counts = [spark.read.parquet(table_path(folder, name)).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _command_version(spark: SparkSession, path: str, job: str, command: str, admit) -> str:
    """Apply one command's requests; the new version holds only new rows and the files with changed ones."""
    t = _t(spark, path)
    with released_after():
        outcomes, added, *changed = admit(t, t.desk_request.filter(F.col("command") == command))
        return write_snapshot({"outcomes": outcomes}, new_job_dir(spark, job), base=path, changed=changed[0] if changed else {},
                              added={name: as_declared(df, name) for name, df in added.items()})


def _run_command(spark: SparkSession, path: str, job: str, command: str, admit) -> DataFrame:
    return spark.read.parquet(table_path(_command_version(spark, path, job, command, admit), "outcomes"))


def create_reservations(spark: SparkSession, path: str) -> DataFrame:
    return _run_command(spark, path, "create_reservations", "book", commands.admit_bookings)


def check_out(spark: SparkSession, path: str) -> DataFrame:
    return _run_command(spark, path, "check_out", "check_out", commands.admit_check_outs)


def record_payments(spark: SparkSession, path: str) -> DataFrame:
    return _run_command(spark, path, "record_payments", "pay", commands.take_payments)


def assign_rooms(spark: SparkSession, path: str) -> DataFrame:
    def admit(t: Snapshot, requests: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
        outcomes, added = commands.admit_room_rows(t, requests)
        return outcomes, {"reservation_room": added}

    return _run_command(spark, path, "assign_rooms", "assign_room", admit)


def apply_status_changes(spark: SparkSession, path: str) -> DataFrame:
    def admit(t: Snapshot, requests: DataFrame) -> tuple[DataFrame, dict, dict[str, DataFrame]]:
        outcome, patches = commands.status_patches(t, requests)
        return outcome, {}, patches

    return _run_command(spark, path, "apply_status_changes", "set_status", admit)


def replay_desk_requests(spark: SparkSession, path: str) -> DataFrame:
    """Apply the whole command log in order and report what became of each request."""
    t = _t(spark, path)
    with released_after():
        outcomes, added, changed = replay.replay(t, t.desk_request)
        folder = write_snapshot({"outcomes": outcomes}, new_job_dir(spark, "replay_desk_requests"), base=path, changed=changed,
                                added={name: as_declared(df, name) for name, df in added.items()})
    return spark.read.parquet(table_path(folder, "outcomes"))


def settle_invoices(spark: SparkSession, path: str) -> DataFrame:
    """Resettle every invoice named by the payment table from the full ledger."""
    t = _t(spark, path)
    settled = commands.settle_invoices(t, t.payment)
    outcomes = settled.select("invoice_id", "amount_paid", "status", "touched")
    folder = write_snapshot({"invoice": as_declared(settled, "invoice"), "outcomes": outcomes},
                            new_job_dir(spark, "settle_invoices"), base=path)
    return spark.read.parquet(table_path(folder, "outcomes"))


def relocate_double_bookings(spark: SparkSession, path: str) -> DataFrame:
    """Move upcoming double-booked stays to free rooms of the same type."""
    with released_after():
        moves = cut_lineage(relocation.relocations(_t(spark, path), EXPORT_DAY))
        folder = write_snapshot({"outcomes": moves}, new_job_dir(spark, "relocate_double_bookings"), base=path,
                                changed={"reservation_room": relocation.moved_rooms(moves)})
    return spark.read.parquet(table_path(folder, "outcomes"))


def load_new_records(spark: SparkSession, path: str) -> DataFrame:
    """Insert the invoices, payments and reviews delivered since July 2026, refusing unsound rows."""
    stored, delivered = records.deliveries(_t(spark, path), dt.datetime(2026, 7, 1))
    with released_after():
        outcomes, accepted, refused, patches = records.insert_records(stored, delivered)
        tables = {name: patched(stored[name], patches[name]) if name in patches else stored[name] for name in delivered}
        tables = {name: df.unionByName(accepted[name], allowMissingColumns=True) for name, df in tables.items()}
        folder = write_snapshot({**tables, **{f"refused_{name}": df for name, df in refused.items()}, "outcomes": outcomes},
                                new_job_dir(spark, "load_new_records"), base=path)
    return spark.read.parquet(table_path(folder, "outcomes"))


def delete_retired_records(spark: SparkSession, path: str) -> DataFrame:
    """Delete staff, rooms, events and invoices that are no longer in use, with their dependants."""
    with released_after():
        plan, patches, accounts = records.delete_retired(_t(spark, path))
        folder = write_snapshot({"outcomes": plan, "account": accounts}, new_job_dir(spark, "delete_retired_records"), base=path, changed=patches)
    return spark.read.parquet(table_path(folder, "outcomes"))


def archive_old_stays(spark: SparkSession, path: str) -> DataFrame:
    """Move stays that ended over a year ago, with all that belongs to them, into an archive."""
    with released_after():
        old, archive, patches = records.archive_stays(_t(spark, path), EXPORT_DAY.replace(year=EXPORT_DAY.year - 1))
        folder = new_job_dir(spark, "archive_old_stays")
        outcomes = records.archive_outcomes(old, load_tables(spark, write_snapshot(archive, f"{folder}/archive")))
        live = write_snapshot({"outcomes": outcomes}, f"{folder}/tables", base=path, changed=patches)
    return spark.read.parquet(table_path(live, "outcomes"))


def move_stay_dates(spark: SparkSession, path: str, changes: DataFrame) -> DataFrame:
    """Apply date changes (see :func:`innsight.operators.stay_dates.change_stay_dates`) as a new snapshot version."""
    with released_after():
        outcomes, patch = stay_dates.change_stay_dates(_t(spark, path), changes, EXPORT_DAY)
        folder = write_snapshot({"outcomes": outcomes}, new_job_dir(spark, "change_stay_dates"), base=path, changed={"reservation": patch})
    return spark.read.parquet(table_path(folder, "outcomes"))


def release_stale_stays(spark: SparkSession, path: str) -> DataFrame:
    """Cancel the stays that are still Confirmed after their check-out day, so that they block no room.
    Stays whose change would break a rule keep their status and are reported with the rules."""
    t = _t(spark, path)
    stale = is_status("status", "Confirmed") & (F.col("check_out_date") <= EXPORT_DAY)
    with released_after():
        taken, refused = writes.checked_update(t, "reservation", stale, {"status": F.lit("Cancelled")})
        taken = cut_lineage(taken)
        none = F.lit(None).cast("array<string>").alias("rules")
        outcomes = taken.select("reservation_id", F.lit(True).alias("accepted"), none).unionByName(
            refused.select("reservation_id", F.lit(False).alias("accepted"), "rules"))
        folder = write_snapshot({"outcomes": outcomes}, new_job_dir(spark, "release_stale_stays"), base=path,
                                changed={"reservation": writes.update_patch(taken, "reservation", ["status"])})
    return spark.read.parquet(table_path(folder, "outcomes"))


def cascade_delete(spark: SparkSession, path: str) -> DataFrame:
    """Delete guests without an email with their dependants, unless blocked."""
    t = _t(spark, path)
    plan = quality.cascade_delete_plan(t, quality.guests_without_email(t))
    out = new_job_dir(spark, "cascade_delete")
    plan.write.mode("overwrite").parquet(f"{out}/plan")
    plan = spark.read.parquet(f"{out}/plan")
    write_snapshot(quality.apply_cascade_delete(t, plan), f"{out}/tables", base=path)
    return plan


def snapshot_changes(spark: SparkSession, path: str) -> DataFrame:
    """Check out departing stays, take payments on the version that this wrote, and
    list the rows that the two jobs inserted or updated."""
    left = _command_version(spark, path, "snapshot_changes", "check_out", commands.admit_check_outs)
    paid = _command_version(spark, left, "snapshot_changes", "pay", commands.take_payments)
    return quality.changed_rows(_t(spark, path), _t(spark, paid),
                                ("reservation", "reservation_room", "dining_order", "invoice", "payment", "room"))


def raise_missing_invoices(spark: SparkSession, path: str) -> DataFrame:
    """Invoice completed stays and events that were never invoiced."""
    with released_after():
        outcomes, new = billing.missing_invoices(_t(spark, path), dt.datetime.combine(EXPORT_DAY, dt.time()))
        folder = write_snapshot({"outcomes": outcomes}, new_job_dir(spark, "raise_missing_invoices"), base=path,
                                added={"invoice": as_declared(new, "invoice")})
    return spark.read.parquet(table_path(folder, "outcomes"))


def merge_duplicate_guests(spark: SparkSession, path: str) -> DataFrame:
    """Merge guest records that are one person and move their rows to the remaining record."""
    with released_after():
        merged, tables = guests.merge_duplicate_guests(_t(spark, path))
        folder = write_snapshot({name: as_declared(df, name) for name, df in tables.items()} | {"outcomes": merged},
                                new_job_dir(spark, "merge_duplicate_guests"), base=path)
    return spark.read.parquet(table_path(folder, "outcomes"))


def room_night_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Write the room-night ledger partitioned by month and read it back."""
    ledger = rooms.room_night_ledger(_t(spark, path)).withColumn("stay_month", F.date_format("stay_date", "yyyy-MM"))
    out = f"{new_job_dir(spark, 'room_night_ledger')}/ledger"
    ledger.hint("rebalance", "stay_month").write.mode("overwrite").partitionBy("stay_month").parquet(out)
    return spark.read.parquet(out).select("reservation_id", "room_id", "stay_date", "rate_applied")


def incremental_guest_bill(spark: SparkSession, path: str) -> DataFrame:
    """Build the stay-bill table without the orders of August 2026 on, then merge
    those orders in as one increment, twice; the second merge is a no-op."""
    from innsight.operators.incremental import BillStore

    t = _t(spark, path)
    cut = wall_clock(dt.datetime(2026, 8, 1))
    store = BillStore.build(t.replace(dining_order=t.dining_order.filter(F.col("order_time") < cut)),
                            new_job_dir(spark, "guest_bill_store"))
    increment = t.dining_order.filter(F.col("order_time") >= cut)
    store.merge_orders(increment)
    store.merge_orders(increment)
    return store.read()


# ------------------------------------------------------------- streams

def _stream_root(spark: SparkSession, job: str) -> str:
    return new_job_dir(spark, job)


def stream_invoice_settlement(spark: SparkSession, path: str) -> DataFrame:
    from innsight.streaming import jobs

    return jobs.stream_invoice_settlement(_t(spark, path), jobs.payment_stream(spark, path),
                                          _stream_root(spark, "stream_invoice_settlement"))


def stream_daily_payments(spark: SparkSession, path: str) -> DataFrame:
    from innsight.streaming import jobs

    return jobs.stream_daily_payments(jobs.payment_stream(spark, path), _stream_root(spark, "stream_daily_payments"))


def stream_overpayment_alerts(spark: SparkSession, path: str) -> DataFrame:
    from innsight.streaming import jobs

    return jobs.stream_overpayment_alerts(_t(spark, path), jobs.payment_stream(spark, path),
                                          _stream_root(spark, "stream_overpayment_alerts"))


def stream_access_audit(spark: SparkSession, path: str) -> DataFrame:
    from innsight.streaming import jobs

    return jobs.stream_access_audit(_t(spark, path), jobs.request_stream(spark, path),
                                    _stream_root(spark, "stream_access_audit"))


def stream_bookings(spark: SparkSession, path: str) -> DataFrame:
    from innsight.streaming import jobs

    return jobs.stream_bookings(_t(spark, path), jobs.request_stream(spark, path), _stream_root(spark, "stream_bookings"))


def stream_payment_requests(spark: SparkSession, path: str) -> DataFrame:
    from innsight.streaming import jobs

    return jobs.stream_payment_requests(_t(spark, path), jobs.request_stream(spark, path),
                                        _stream_root(spark, "stream_payment_requests"))


def stream_room_assignments(spark: SparkSession, path: str) -> DataFrame:
    from innsight.streaming import jobs

    return jobs.stream_room_assignments(_t(spark, path), jobs.request_stream(spark, path),
                                        _stream_root(spark, "stream_room_assignments"))


def stream_room_status(spark: SparkSession, path: str) -> DataFrame:
    from innsight.streaming import jobs

    return jobs.stream_room_status(_t(spark, path), jobs.request_stream(spark, path),
                                   _stream_root(spark, "stream_room_status"))


# ------------------------------------------------------------- estimates and models

def approx_distinct_guests_by_month(spark: SparkSession, path: str) -> DataFrame:
    from innsight.operators import approx

    return approx.approx_distinct_guests_by_month(_t(spark, path))


def approx_nights_quantiles(spark: SparkSession, path: str) -> DataFrame:
    from innsight.operators import approx

    return approx.approx_nights_quantiles(_t(spark, path))


def approx_top_menu_items(spark: SparkSession, path: str) -> DataFrame:
    from innsight.operators import approx

    return approx.approx_top_menu_items(_t(spark, path))


def cancellation_risk(spark: SparkSession, path: str) -> DataFrame:
    from innsight.operators import models

    return models.cancellation_risk(_t(spark, path), EXPORT_DAY)


def guest_value_segments(spark: SparkSession, path: str) -> DataFrame:
    from innsight.operators import models

    return models.guest_value_segments(_t(spark, path), as_of=EXPORT_DAY)


def occupancy_forecast(spark: SparkSession, path: str) -> DataFrame:
    from innsight.operators import models

    return models.occupancy_forecast(_t(spark, path), EXPORT_DAY)


def duplicate_guest_clusters(spark: SparkSession, path: str) -> DataFrame:
    return guests.duplicate_guest_clusters(_t(spark, path))


def stale_confirmed_stays(spark: SparkSession, path: str) -> DataFrame:
    return reports.stale_confirmed_stays(_t(spark, path), EXPORT_DAY)


def payments_before_invoice(spark: SparkSession, path: str) -> DataFrame:
    return reports.payments_before_invoice(_t(spark, path))


def complaint_terms(spark: SparkSession, path: str) -> DataFrame:
    return patterns.complaint_terms(_t(spark, path))


def menu_item_affinity(spark: SparkSession, path: str) -> DataFrame:
    return patterns.menu_item_affinity(_t(spark, path))


def event_clashes(spark: SparkSession, path: str) -> DataFrame:
    return patterns.event_clashes(_t(spark, path))
