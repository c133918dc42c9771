"""Reference SQL of the queries whose result plain SQL can state, keyed by query
name. Each text is the constant defined beside the query's code."""

from innsight.functions import sql_functions as functions_sql
from innsight.operators import access, billing, commands, guests, incremental, patterns, records, reports, rooms
from innsight.plans import sql as views
from innsight.streaming import jobs as streams

ORACLE_SQL: dict[str, str] = {
    "guest_bill": billing.GUEST_BILL_SQL,
    "event_bill": billing.EVENT_BILL_SQL,
    "outstanding_invoices": billing.OUTSTANDING_INVOICES_SQL,
    "open_balances": billing.OPEN_BALANCES_SQL,
    "invoice_status_drift": billing.INVOICE_STATUS_DRIFT_SQL,
    "zero_dining_bills": billing.ZERO_DINING_BILLS_SQL,
    "invoice_reconciliation": billing.INVOICE_RECONCILIATION_SQL,
    "archive_old_stays": records.ARCHIVE_OLD_STAYS_SQL,
    "delete_retired_records": records.DELETE_RETIRED_RECORDS_SQL,
    "load_new_records": records.LOAD_NEW_RECORDS_SQL,
    "account_statements": billing.ACCOUNT_STATEMENTS_SQL,
    "overpaid_invoices": billing.OVERPAID_INVOICES_SQL,
    "receivables_aging": billing.RECEIVABLES_AGING_SQL,
    "reservation_total": billing.RESERVATION_TOTAL_SQL,
    "room_availability": rooms.ROOM_AVAILABILITY_SQL,
    "room_availability_current": rooms.ROOM_AVAILABILITY_CURRENT_SQL,
    "room_status_drift": rooms.ROOM_STATUS_DRIFT_SQL,
    "room_type_performance": rooms.ROOM_TYPE_PERFORMANCE_SQL,
    "rating_breakdown": rooms.RATING_BREAKDOWN_SQL,
    "never_booked_rooms": rooms.NEVER_BOOKED_ROOMS_SQL,
    "double_bookings": rooms.DOUBLE_BOOKINGS_SQL,
    "daily_occupancy": rooms.DAILY_OCCUPANCY_SQL,
    "room_night_ledger": rooms.ROOM_NIGHT_LEDGER_SQL,
    "monthly_room_kpis": rooms.MONTHLY_ROOM_KPIS_SQL,
    "top_rooms_by_revenue": rooms.TOP_ROOMS_BY_REVENUE_SQL,
    "capacity_violations": rooms.CAPACITY_VIOLATIONS_SQL,
    "double_booking_groups": rooms.DOUBLE_BOOKING_GROUPS_SQL,
    "duplicate_guest_clusters": guests.DUPLICATE_GUEST_CLUSTERS_SQL,
    "room_is_available": rooms.ROOM_IS_AVAILABLE_SQL,
    "customer_lifetime_value": reports.CUSTOMER_LIFETIME_VALUE_SQL,
    "hall_revenue_rank": reports.HALL_REVENUE_RANK_SQL,
    "stays_without_dining": reports.STAYS_WITHOUT_DINING_SQL,
    "monthly_revenue_trend": reports.MONTHLY_REVENUE_TREND_SQL,
    "revenue_by_stream": reports.REVENUE_BY_STREAM_SQL,
    "above_average_customers": reports.ABOVE_AVERAGE_CUSTOMERS_SQL,
    "top_guests_by_spend": reports.TOP_GUESTS_BY_SPEND_SQL,
    "guest_profile": reports.GUEST_PROFILE_SQL,
    "repeat_guest_cohorts": reports.REPEAT_GUEST_COHORTS_SQL,
    "event_revenue_by_type_month": reports.EVENT_REVENUE_BY_TYPE_MONTH_SQL,
    "feedback_trend": reports.FEEDBACK_TREND_SQL,
    "payment_method_mix": reports.PAYMENT_METHOD_MIX_SQL,
    "menu_item_sales": reports.MENU_ITEM_SALES_SQL,
    "dining_revenue_by_category": reports.DINING_REVENUE_BY_CATEGORY_SQL,
    "hall_utilization": reports.HALL_UTILIZATION_SQL,
    "staff_workload": reports.STAFF_WORKLOAD_SQL,
    "cancellation_rate_by_month": reports.CANCELLATION_RATE_BY_MONTH_SQL,
    "length_of_stay_distribution": reports.LENGTH_OF_STAY_DISTRIBUTION_SQL,
    "dining_outside_stay": reports.DINING_OUTSIDE_STAY_SQL,
    "suspected_duplicate_payments": reports.SUSPECTED_DUPLICATE_PAYMENTS_SQL,
    "stale_confirmed_stays": reports.STALE_CONFIRMED_STAYS_SQL,
    "payments_before_invoice": reports.PAYMENTS_BEFORE_INVOICE_SQL,
    "account_hash_audit": access.ACCOUNT_HASH_AUDIT_SQL,
    "access_audit": access.ACCESS_AUDIT_SQL,
    "settle_invoices": commands.SETTLE_INVOICES_SQL,
    "incremental_guest_bill": incremental.INCREMENTAL_GUEST_BILL_SQL,
    "sql_views": views.SQL_VIEWS_SQL,
    "sql_functions": functions_sql.SQL_FUNCTIONS_SQL,
    "stream_daily_payments": streams.STREAM_DAILY_PAYMENTS_SQL,
    "stream_invoice_settlement": streams.STREAM_INVOICE_SETTLEMENT_SQL,
    "stream_overpayment_alerts": streams.STREAM_OVERPAYMENT_ALERTS_SQL,
    "stream_access_audit": streams.STREAM_ACCESS_AUDIT_SQL,
    "complaint_terms": patterns.COMPLAINT_TERMS_SQL,
    "menu_item_affinity": patterns.MENU_ITEM_AFFINITY_SQL,
    "event_clashes": patterns.EVENT_CLASHES_SQL,
}
