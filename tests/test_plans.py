"""Physical plans of the reports: no Cartesian product or nested-loop join,
filters reach the Parquet scan, and only the needed columns are read."""

from __future__ import annotations

import os

import pytest

from innsight.plans import run

REPORTS = (
    "guest_bill", "event_bill", "room_availability", "room_availability_current", "room_type_performance",
    "outstanding_invoices", "reservation_total", "room_is_available", "customer_lifetime_value",
    "hall_revenue_rank", "stays_without_dining", "monthly_revenue_trend", "never_booked_rooms",
    "double_bookings", "rating_breakdown", "revenue_by_stream", "above_average_customers", "daily_occupancy",
    "invoice_reconciliation", "room_status_drift", "open_balances", "invoice_status_drift",
    "zero_dining_bills", "table_row_counts", "account_hash_audit", "access_audit", "overpaid_invoices",
    "guest_profile", "repeat_guest_cohorts", "top_guests_by_spend", "top_rooms_by_revenue",
    "event_revenue_by_type_month", "feedback_trend", "monthly_room_kpis", "daily_revenue_by_stream",
    "receivables_aging", "payment_method_mix", "menu_item_sales", "dining_revenue_by_category",
    "hall_utilization", "staff_workload", "cancellation_rate_by_month", "length_of_stay_distribution",
    "capacity_violations", "dining_outside_stay", "suspected_duplicate_payments", "check_primary_keys",
    "check_unique", "check_not_null", "check_foreign_keys", "check_row_rules", "check_enums",
    "check_type_limits", "approx_distinct_guests_by_month", "approx_nights_quantiles",
    "stale_confirmed_stays", "payments_before_invoice", "sql_functions",
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_cartesian_or_nested_loop_join(spark, data_dir, name):
    plan = _plan(getattr(run, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_occupancy_pushes_the_period_into_the_scan(spark, data_dir):
    plan = _plan(run.daily_occupancy(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(check_in_date), IsNotNull(check_out_date), LessThanOrEqual(check_in_date" in plan


def test_stay_bill_reads_only_needed_columns(spark, data_dir):
    plan = _plan(run.guest_bill(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<customer_id:bigint,full_name:string>" in plan
    assert "email" not in plan


@pytest.fixture
def no_broadcast(spark):
    """Plans as large tables get them."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


# The stay totals shuffle three tables and the requested ids, whose one shuffle the plan shows four times.
@pytest.mark.parametrize("name, most", [
    ("guest_bill", 5), ("outstanding_invoices", 4), ("reservation_total", 7), ("repeat_guest_cohorts", 3)])
def test_shuffles_of_large_tables(spark, data_dir, no_broadcast, name, most):
    plan = _plan(getattr(run, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("Exchange hashpartitioning") + plan.count("Exchange rangepartitioning") <= most, plan


def test_sql_functions_join_by_key_without_broadcast(spark, data_dir, no_broadcast):
    plan = _plan(run.sql_functions(spark, os.path.join(data_dir, "sf0.001")))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
