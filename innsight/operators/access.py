"""Access rules as entitlement analytics.

The database's roles, grants and accounts are kept as small tables. The
jobs expand them into one list of (account, object, privilege), judge each
front-desk request by the role of the staff login that issued it, and audit
the stored password hashes. They report on access; they do not enforce it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions.columns import canonical
from innsight.sources.schema import ACCOUNT_ROLES
from innsight.sources.tables import Snapshot

# Objects of the hotel database and their kind.
OBJECTS = (
    ("customer", "table"), ("staff", "table"), ("room_type", "table"), ("room", "table"),
    ("hall", "table"), ("reservation", "table"), ("reservation_room", "table"), ("event", "table"),
    ("staff_event", "table"), ("menu_item", "table"), ("dining_order", "table"), ("order_item", "table"),
    ("invoice", "table"), ("payment", "table"), ("customer_feedback", "table"), ("app_user", "table"),
    ("vw_guest_bill", "view"), ("vw_event_bill", "view"), ("vw_room_availability", "view"),
    ("vw_room_type_performance", "view"), ("vw_outstanding_invoices", "view"),
    ("fn_reservation_total", "function"), ("fn_room_is_available", "function"),
    ("sp_create_reservation", "procedure"), ("sp_check_out", "procedure"), ("sp_record_payment", "procedure"),
)

# Privileges a grant on every object ("*") or ALL PRIVILEGES expands to, by object kind.
KIND_PRIVILEGES = {
    "table": ("SELECT", "INSERT", "UPDATE", "DELETE"),
    "view": ("SELECT", "INSERT", "UPDATE", "DELETE"),
    "function": ("EXECUTE",),
    "procedure": ("EXECUTE",),
}

# Grants to the five roles, as written: (grantee, object or "*", privileges).
ROLE_GRANTS = (
    ("hotel_admin", "*", "ALL"),
    ("hotel_manager", "*", "SELECT"),
    ("hotel_manager", "*", "EXECUTE"),
    ("hotel_manager", "room", "INSERT,UPDATE,DELETE"),
    ("hotel_manager", "room_type", "INSERT,UPDATE,DELETE"),
    ("hotel_manager", "hall", "INSERT,UPDATE,DELETE"),
    ("hotel_manager", "menu_item", "INSERT,UPDATE,DELETE"),
    ("hotel_receptionist", "customer", "SELECT,INSERT,UPDATE"),
    ("hotel_receptionist", "reservation", "SELECT,INSERT,UPDATE"),
    ("hotel_receptionist", "reservation_room", "SELECT,INSERT,DELETE"),
    ("hotel_receptionist", "event", "SELECT,INSERT,UPDATE"),
    ("hotel_receptionist", "staff_event", "SELECT,INSERT,DELETE"),
    ("hotel_receptionist", "room", "SELECT"),
    ("hotel_receptionist", "room_type", "SELECT"),
    ("hotel_receptionist", "hall", "SELECT"),
    ("hotel_receptionist", "staff", "SELECT"),
    ("hotel_receptionist", "vw_room_availability", "SELECT"),
    ("hotel_receptionist", "vw_guest_bill", "SELECT"),
    ("hotel_receptionist", "sp_create_reservation", "EXECUTE"),
    ("hotel_receptionist", "sp_check_out", "EXECUTE"),
    ("hotel_receptionist", "fn_room_is_available", "EXECUTE"),
    ("hotel_restaurant", "dining_order", "SELECT,INSERT,UPDATE"),
    ("hotel_restaurant", "order_item", "SELECT,INSERT,UPDATE,DELETE"),
    ("hotel_restaurant", "menu_item", "SELECT"),
    ("hotel_restaurant", "reservation", "SELECT"),
    ("hotel_restaurant", "customer", "SELECT"),
    ("hotel_accountant", "invoice", "SELECT"),
    ("hotel_accountant", "payment", "SELECT"),
    ("hotel_accountant", "customer", "SELECT"),
    ("hotel_accountant", "vw_outstanding_invoices", "SELECT"),
    ("hotel_accountant", "vw_guest_bill", "SELECT"),
    ("hotel_accountant", "vw_event_bill", "SELECT"),
    ("hotel_accountant", "sp_record_payment", "EXECUTE"),
    ("hotel_app_reception", "app_user", "SELECT,UPDATE"),
    ("hotel_app_restaurant", "app_user", "SELECT,UPDATE"),
    ("hotel_app_accounts", "app_user", "SELECT,UPDATE"),
    ("hotel_app_manager", "app_user", "SELECT,UPDATE"),
    ("hotel_app_login", "app_user", "SELECT,UPDATE"),
)

# Database accounts and the role each gets by default (None: direct grants only).
ACCOUNT_ROLES_DEFAULT = (
    ("hotel_app_admin", "hotel_admin"),
    ("hotel_app_manager", "hotel_manager"),
    ("hotel_app_reception", "hotel_receptionist"),
    ("hotel_app_restaurant", "hotel_restaurant"),
    ("hotel_app_accounts", "hotel_accountant"),
    ("hotel_app_login", None),
)

# The database role behind each application login role.
LOGIN_ROLE_TO_DB_ROLE = (
    ("Admin", "hotel_admin"), ("Manager", "hotel_manager"), ("Receptionist", "hotel_receptionist"),
    ("Restaurant", "hotel_restaurant"), ("Accountant", "hotel_accountant"),
)

# What each front-desk command needs: (command, object, privilege).
COMMAND_NEEDS = (
    ("book", "sp_create_reservation", "EXECUTE"),
    ("check_out", "sp_check_out", "EXECUTE"),
    ("pay", "sp_record_payment", "EXECUTE"),
    ("assign_room", "reservation_room", "INSERT"),
    ("set_status", "reservation", "UPDATE"),
)


def grant_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(grants, memberships, objects) of the hotel database."""
    grants = spark.createDataFrame(ROLE_GRANTS, "grantee string, object string, privileges string")
    memberships = spark.createDataFrame(ACCOUNT_ROLES_DEFAULT, "account string, role string")
    objects = spark.createDataFrame(OBJECTS, "object string, kind string")
    return grants, memberships, objects


def expand_grants(grants: DataFrame, objects: DataFrame) -> DataFrame:
    """Grants as (grantee, object, privilege). A grant on '*' covers every object
    and ALL covers every privilege, each only where it applies to the object's kind."""
    names = F.array(*[F.lit(name) for name, _ in OBJECTS])
    by_kind = F.create_map(*[x for kind, privs in KIND_PRIVILEGES.items()
                             for x in (F.lit(kind), F.array(*[F.lit(p) for p in privs]))])
    listed = grants.select(
        "grantee", "privileges",
        F.explode(F.when(F.col("object") == "*", names).otherwise(F.array("object"))).alias("object"),
    ).select("grantee", "object", F.explode(F.split("privileges", ",")).alias("privilege"))
    typed = listed.join(F.broadcast(objects), "object")
    applicable = F.element_at(by_kind, F.col("kind"))
    expanded = typed.select(
        "grantee", "object",
        F.explode(F.when(F.col("privilege") == "ALL", applicable).otherwise(F.array("privilege"))).alias("privilege"),
        applicable.alias("_applicable"))
    return expanded.filter(F.array_contains("_applicable", F.col("privilege"))).select(
        "grantee", "object", "privilege").distinct()


def effective_privileges(grants: DataFrame, memberships: DataFrame, objects: DataFrame,
                         logins: DataFrame | None = None) -> DataFrame:
    """One list of (account, object, privilege): each account's default role's
    grants plus its direct grants. ``logins(account, role)`` adds application
    logins, which act with the database role of their login role."""
    expanded = expand_grants(grants, objects)
    accounts = memberships.select("account", "role")
    if logins is not None:
        mapping = memberships.sparkSession.createDataFrame(LOGIN_ROLE_TO_DB_ROLE, "login_role string, role string")
        accounts = accounts.unionByName(
            logins.join(F.broadcast(mapping), logins["role"] == mapping["login_role"]).select("account", mapping["role"]))
    via_role = accounts.join(expanded.withColumnRenamed("grantee", "role"), "role").select("account", "object", "privilege")
    direct = memberships.select("account").distinct().join(
        expanded.withColumnRenamed("grantee", "account"), "account").select("account", "object", "privilege")
    return via_role.unionByName(direct).distinct()


def staff_logins(t: Snapshot) -> DataFrame:
    """(account, role) of staff logins whose role, trimmed and ignoring case, is
    one of the five; the username is taken exactly as stored."""
    return t.staff.filter(F.col("login").isNotNull() & F.col("login.username").isNotNull()).select(
        F.col("login.username").alias("account"), canonical("login.role", ACCOUNT_ROLES).alias("role"),
    ).filter(F.col("role").isin(list(ACCOUNT_ROLES)))


def role_privileges(spark: SparkSession) -> DataFrame:
    """(login role, object, privilege) for the five login roles."""
    grants, _, objects = grant_tables(spark)
    expanded = expand_grants(grants, objects)
    mapping = spark.createDataFrame(LOGIN_ROLE_TO_DB_ROLE, "login_role string, grantee string")
    return expanded.join(mapping, "grantee").select(F.col("login_role").alias("role"), "object", "privilege")


def request_roles(t: Snapshot) -> DataFrame:
    """Per issuing account: its login's canonical role, NULL unless exactly one
    login has that username."""
    logins = t.staff.filter(F.col("login").isNotNull() & F.col("login.username").isNotNull()).select(
        F.col("login.username").alias("account"), canonical("login.role", ACCOUNT_ROLES).alias("role"))
    return logins.groupBy("account").agg(
        F.when(F.count(F.lit(1)) == 1, F.first("role")).alias("role"))


def judge_requests(t: Snapshot, requests: DataFrame) -> DataFrame:
    """Mark each request allowed when its account's single login role holds the
    privilege the command needs."""
    spark = t.spark
    needs = spark.createDataFrame(COMMAND_NEEDS, "command string, object string, privilege string")
    holders = F.broadcast(role_privileges(spark).join(needs, ["object", "privilege"]).select(
        "command", "role", F.lit(True).alias("_ok")))
    roles = F.broadcast(request_roles(t))
    r = requests.select("request_seq", "account", "command").join(roles, "account", "left")
    return r.join(holders, ["command", "role"], "left").select(
        "request_seq", "account", "role", "command", F.coalesce("_ok", F.lit(False)).alias("allowed"))


def access_audit(t: Snapshot) -> DataFrame:
    return judge_requests(t, t.desk_request)


def account_hash_audit(t: Snapshot) -> DataFrame:
    """The first seven characters of each staff login's password hash."""
    return t.staff.filter(F.col("login").isNotNull()).select(
        "staff_id", F.col("login.username").alias("username"), F.col("login.role").alias("role"),
        F.col("login.is_active").alias("is_active"), F.left("login.password_hash", F.lit(7)).alias("hash_prefix"))


def staff_effective_privileges(t: Snapshot) -> DataFrame:
    """Effective privileges of the database accounts and of every staff login."""
    grants, memberships, objects = grant_tables(t.spark)
    return effective_privileges(grants, memberships, objects, staff_logins(t))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the tables registered as views under their names; the tests
# compare each query above with its text here.

ACCOUNT_HASH_AUDIT_SQL = """
SELECT staff_id, login.username AS username, login.role AS role, login.is_active AS is_active,
       left(login.password_hash, 7) AS hash_prefix
FROM staff WHERE login IS NOT NULL
"""

ACCESS_AUDIT_SQL = f"""
WITH logins AS (
    SELECT login.username AS account,
           CASE lower(trim(login.role)) {' '.join(f"WHEN '{r.lower()}' THEN '{r}'" for r in ACCOUNT_ROLES)}
                ELSE login.role END AS role
    FROM staff WHERE login IS NOT NULL AND login.username IS NOT NULL),
single AS (SELECT account, CASE WHEN count(*) = 1 THEN min(role) END AS role FROM logins GROUP BY account),
allowed(command, role) AS (VALUES ('book', 'Receptionist'), ('book', 'Manager'), ('book', 'Admin'),
    ('check_out', 'Receptionist'), ('check_out', 'Manager'), ('check_out', 'Admin'),
    ('pay', 'Accountant'), ('pay', 'Manager'), ('pay', 'Admin'),
    ('assign_room', 'Receptionist'), ('assign_room', 'Admin'),
    ('set_status', 'Receptionist'), ('set_status', 'Admin'))
SELECT d.request_seq, d.account, s.role, d.command,
       EXISTS (SELECT 1 FROM allowed a WHERE a.command = d.command AND a.role = s.role) AS allowed
FROM desk_request d LEFT JOIN single s USING (account)
"""
