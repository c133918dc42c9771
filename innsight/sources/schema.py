"""Declared schemas and integrity rules of the hotel tables, as data.

Every table is read with the schema declared here, never an inferred one. The
rule tables (keys, required columns, links, enums, text widths) drive the
data-quality jobs in :mod:`innsight.operators.quality`.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DataType, DateType, DecimalType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
MONEY = DecimalType(10, 2)
TOTAL = DecimalType(18, 2)
DATE = DateType()
TS = TimestampNTZType()
BOOL = BooleanType()


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LOGIN = _struct(
    ("username", TEXT), ("password_hash", TEXT), ("role", TEXT), ("is_active", BOOL),
    ("created_at", TS), ("last_login", TS),
)
CREW_ENTRY = _struct(("staff_id", ID), ("role_on_event", TEXT))
ORDER_LINE = _struct(
    ("item_id", ID), ("item_name", TEXT), ("category", TEXT), ("quantity", INT),
    ("price_charged", MONEY),
)

SCHEMAS: dict[str, StructType] = {
    "guest": _struct(
        ("customer_id", ID), ("full_name", TEXT), ("email", TEXT), ("phone", TEXT),
        ("id_number", TEXT), ("nationality", TEXT),
    ),
    "staff": _struct(
        ("staff_id", ID), ("full_name", TEXT), ("job_title", TEXT), ("department", TEXT),
        ("phone", TEXT), ("login", LOGIN),
    ),
    "room_type": _struct(
        ("room_type_id", ID), ("type_name", TEXT), ("base_rate", MONEY), ("max_occupancy", INT),
    ),
    "room": _struct(
        ("room_id", ID), ("room_number", TEXT), ("floor_no", TEXT), ("status", TEXT),
        ("room_type_id", ID),
    ),
    "reservation": _struct(
        ("reservation_id", ID), ("customer_id", ID), ("staff_id", ID), ("check_in_date", DATE),
        ("check_out_date", DATE), ("num_guests", INT), ("status", TEXT),
    ),
    "reservation_room": _struct(("reservation_id", ID), ("room_id", ID), ("rate_applied", MONEY)),
    "hall_event": _struct(
        ("event_id", ID), ("customer_id", ID), ("hall_id", ID), ("hall_name", TEXT),
        ("capacity", INT), ("hourly_rate", MONEY), ("event_name", TEXT), ("event_type", TEXT),
        ("start_time", TS), ("end_time", TS), ("expected_guests", INT), ("status", TEXT),
        ("crew", ArrayType(CREW_ENTRY, True)),
    ),
    "dining_order": _struct(
        ("order_id", ID), ("staff_id", ID), ("reservation_id", ID), ("order_time", TS),
        ("order_status", TEXT), ("lines", ArrayType(ORDER_LINE, True)),
    ),
    "invoice": _struct(
        ("invoice_id", ID), ("customer_id", ID), ("reservation_id", ID), ("event_id", ID),
        ("issue_date", TS), ("total_amount", MONEY), ("amount_paid", MONEY), ("status", TEXT),
    ),
    "payment": _struct(
        ("payment_id", ID), ("invoice_id", ID), ("payment_date", TS), ("amount", MONEY),
        ("method", TEXT),
    ),
    "guest_feedback": _struct(
        ("feedback_id", ID), ("customer_id", ID), ("reservation_id", ID), ("rating", INT),
        ("comments", TEXT), ("date_submitted", TS),
    ),
    "desk_request": _struct(
        ("request_seq", ID), ("submitted_at", TS), ("account", TEXT), ("command", TEXT),
        ("customer_id", ID), ("staff_id", ID), ("room_id", ID), ("reservation_id", ID),
        ("invoice_id", ID), ("check_in", DATE), ("check_out", DATE), ("num_guests", INT),
        ("amount", MONEY), ("method", TEXT), ("rate_applied", MONEY), ("new_status", TEXT),
    ),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Allowed values of the enum columns, in their canonical spelling.
ROOM_STATUSES = ("Available", "Occupied", "Maintenance")
STAY_STATUSES = ("Confirmed", "Checked_In", "Completed", "Cancelled")
EVENT_STATUSES = ("Pending_Deposit", "Confirmed", "Completed", "Cancelled")
ORDER_STATUSES = ("Open", "Billed", "Paid")
INVOICE_STATUSES = ("Unpaid", "Partial", "Paid")
ACCOUNT_ROLES = ("Admin", "Manager", "Receptionist", "Restaurant", "Accountant")
PAYMENT_METHODS = ("Card", "Cash", "Bank_Transfer", "Voucher", "Mobile_Wallet")
COMMANDS = ("book", "check_out", "pay", "assign_room", "set_status")

# (table, column path, allowed values); the column path may reach into the login struct.
ENUMS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("room", "status", ROOM_STATUSES),
    ("reservation", "status", STAY_STATUSES),
    ("hall_event", "status", EVENT_STATUSES),
    ("dining_order", "order_status", ORDER_STATUSES),
    ("invoice", "status", INVOICE_STATUSES),
    ("staff", "login.role", ACCOUNT_ROLES),
)

# Primary keys. staff_event and order_item are the nested crew and order-line rows.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "guest": ("customer_id",),
    "staff": ("staff_id",),
    "room_type": ("room_type_id",),
    "room": ("room_id",),
    "reservation": ("reservation_id",),
    "reservation_room": ("reservation_id", "room_id"),
    "hall_event": ("event_id",),
    "staff_event": ("event_id", "staff_id"),
    "dining_order": ("order_id",),
    "order_item": ("order_id", "item_id"),
    "invoice": ("invoice_id",),
    "payment": ("payment_id",),
    "guest_feedback": ("feedback_id",),
}

# Required (NOT NULL) columns beyond the keys.
REQUIRED: dict[str, tuple[str, ...]] = {
    "guest": ("full_name", "email", "phone", "id_number"),
    "staff": ("full_name", "job_title", "department"),
    "staff_login": ("username", "password_hash", "role", "is_active", "created_at"),
    "room": ("room_number", "floor_no", "room_type_id"),
    "reservation": ("customer_id", "staff_id", "check_in_date", "check_out_date", "num_guests"),
    "reservation_room": ("rate_applied",),
    "hall_event": ("customer_id", "hall_id", "event_name", "start_time", "end_time", "expected_guests"),
    "staff_event": ("role_on_event",),
    "order_item": ("quantity", "price_charged"),
    "dining_order": ("staff_id", "reservation_id", "order_time"),
    "invoice": ("customer_id", "issue_date", "total_amount", "amount_paid"),
    "payment": ("invoice_id", "payment_date", "amount", "method"),
    "guest_feedback": ("customer_id", "rating", "date_submitted"),
}

# Foreign keys: (child table, child column, parent table, parent key column).
LINKS: tuple[tuple[str, str, str, str], ...] = (
    ("room", "room_type_id", "room_type", "room_type_id"),
    ("reservation", "customer_id", "guest", "customer_id"),
    ("reservation", "staff_id", "staff", "staff_id"),
    ("reservation_room", "reservation_id", "reservation", "reservation_id"),
    ("reservation_room", "room_id", "room", "room_id"),
    ("hall_event", "customer_id", "guest", "customer_id"),
    ("staff_event", "staff_id", "staff", "staff_id"),
    ("dining_order", "staff_id", "staff", "staff_id"),
    ("dining_order", "reservation_id", "reservation", "reservation_id"),
    ("invoice", "customer_id", "guest", "customer_id"),
    ("invoice", "reservation_id", "reservation", "reservation_id"),
    ("invoice", "event_id", "hall_event", "event_id"),
    ("payment", "invoice_id", "invoice", "invoice_id"),
    ("guest_feedback", "customer_id", "guest", "customer_id"),
    ("guest_feedback", "reservation_id", "reservation", "reservation_id"),
)

# Links whose child rows are deleted with their parent. The other links of LINKS refuse
# the deletion of a parent that still has children.
CASCADES: tuple[tuple[str, str, str], ...] = (
    ("room", "room_type_id", "room_type"), ("reservation", "customer_id", "guest"), ("hall_event", "customer_id", "guest"),
    ("staff_event", "staff_id", "staff"), ("staff_event", "event_id", "hall_event"), ("order_item", "order_id", "dining_order"),
    ("invoice", "customer_id", "guest"), ("payment", "invoice_id", "invoice"), ("guest_feedback", "customer_id", "guest"),
)

# Declared text widths in characters: (table, column path, limit).
TEXT_LIMITS: tuple[tuple[str, str, int], ...] = (
    ("guest", "full_name", 150), ("guest", "email", 150), ("guest", "phone", 20),
    ("guest", "id_number", 50), ("guest", "nationality", 50),
    ("staff", "full_name", 50), ("staff", "job_title", 150), ("staff", "department", 50),
    ("staff", "phone", 20), ("staff", "login.username", 50), ("staff", "login.password_hash", 255),
    ("room_type", "type_name", 50),
    ("room", "room_number", 10), ("room", "floor_no", 10),
    ("hall_event", "event_name", 150), ("hall_event", "event_type", 50), ("hall_event", "hall_name", 100),
    ("staff_event", "role_on_event", 50),
    ("order_item", "item_name", 100), ("order_item", "category", 50),
    ("payment", "method", 50),
)

# Declared defaults, used when an inserted row omits the column (an explicit NULL
# stays NULL). "now" is the job's clock.
DEFAULTS: dict[str, dict[str, object]] = {
    "room_type": {"base_rate": "0.00"},
    "room": {"status": "Available"},
    "reservation": {"num_guests": 1, "status": "Confirmed"},
    "reservation_room": {"rate_applied": "0.00"},
    "hall_event": {"expected_guests": 1, "status": "Pending_Deposit"},
    "dining_order": {"order_status": "Open"},
    "invoice": {"issue_date": "now", "total_amount": "0.00", "amount_paid": "0.00", "status": "Unpaid"},
    "payment": {"payment_date": "now"},
    "guest_feedback": {"date_submitted": "now"},
}
