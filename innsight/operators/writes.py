"""Checked inserts and updates: rows that would break an integrity rule are
refused and reported, the rest are applied to a new snapshot.

Only the rows that come or change are checked, together with the stored rows that share
a key or a unique value with them, and only by the rules that the change can affect.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.operators import quality
from innsight.operators.commands import new_values
from innsight.session import cut_lineage
from innsight.sources.schema import ENUMS, LINKS, PRIMARY_KEYS, REQUIRED, TEXT_LIMITS
from innsight.sources.tables import Snapshot, fill_defaults

#: Values that no two rows of a table may share, beside the key.
UNIQUE: dict[str, str] = {"guest": "email", "staff": "login.username"}
#: Columns that row checks read.
CHECKED: dict[str, tuple[str, ...]] = {
    "reservation": ("check_in_date", "check_out_date"), "hall_event": ("start_time", "end_time"),
    "guest_feedback": ("rating",), "staff": ("login",),
}


def affected_rules(table: str, columns: Iterable[str]) -> list[Callable[[Snapshot], DataFrame]]:
    """The rule sets that new values in ``columns`` of ``table`` can break."""
    reads = {
        quality.check_primary_keys: PRIMARY_KEYS.get(table, ()),
        quality.check_unique: [UNIQUE[table]] if table in UNIQUE else [],
        quality.check_not_null: [*REQUIRED.get(table, ()), *(["login"] if table == "staff" else [])],
        quality.check_foreign_keys: [column for child, column, _, _ in LINKS if child == table],
        quality.check_row_rules: CHECKED.get(table, ()),
        quality.check_enums: [column for name, column, _ in ENUMS if name == table],
        quality.check_type_limits: [column for name, column, _ in TEXT_LIMITS if name == table],
    }
    changed = set(columns)
    return [rules for rules, read in reads.items() if changed & {column.split(".")[0] for column in read}]


def _with_rivals(stored: DataFrame, rows: DataFrame, table: str) -> DataFrame:
    """``rows`` and the stored rows that have the key or the unique value of one of them."""
    keys = list(PRIMARY_KEYS.get(table, ()))
    rivals = stored.join(rows.select(*keys), keys, "left_semi") if keys else stored.limit(0)
    if table in UNIQUE:
        value = F.collate(UNIQUE[table], "UNICODE_CI_AI")
        shared = stored.withColumn("shared", value).join(rows.select(value.alias("shared")), "shared", "left_semi")
        others = rows.select(*keys).unionByName(rivals.select(*keys))
        rivals = rivals.unionByName(shared.drop("shared").join(others, keys, "left_anti"))
    return rows.unionByName(rivals.select(*rows.columns))


def _violations_of(t: Snapshot, table: str, rows: DataFrame, rule_sets: list[Callable[[Snapshot], DataFrame]]) -> DataFrame:
    """``row_key, rules``: the rules that ``rows`` of ``table`` break, the table being these rows."""
    if not rule_sets:
        return quality_key(rows, table).filter("false").select("row_key", F.array().cast("array<string>").alias("rules"))
    trial = t.replace(**{table: cut_lineage(rows)})
    # The other tables' rules fold away, since their table name is a constant.
    found = reduce(DataFrame.unionByName, [rules(trial) for rules in rule_sets]).filter(F.col("table_name") == table)
    return cut_lineage(found.groupBy("row_key").agg(F.sort_array(F.collect_set("rule")).alias("rules")))


def append_rows(t: Snapshot, table: str, rows: DataFrame, now=None) -> tuple[Snapshot, DataFrame]:
    """Insert ``rows`` into ``table``: omitted columns take their defaults, then
    every row whose key would break a rule (duplicate key, missing value, orphan
    reference, row check, enum, width, uniqueness) is refused.

    Returns the new snapshot and the refused rows with their rules.
    """
    new = fill_defaults(rows, table, now)
    bad = _violations_of(t, table, _with_rivals(t[table], new, table), affected_rules(table, new.columns))
    new = quality_key(new, table)
    accepted = new.join(bad, "row_key", "left_anti").drop("row_key")
    return t.replace(**{table: t[table].unionByName(accepted, allowMissingColumns=True)}), new.join(bad, "row_key")


def checked_update(t: Snapshot, table: str, where: Column, assignments: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """The rows of ``table`` matching ``where`` with ``assignments`` set: those that break no
    rule that they kept before, and the others with the new ``rules`` that they would break.
    Both have ``row_key``."""
    hit = F.coalesce(where, F.lit(False))
    old = t[table].filter(hit)
    new = old.withColumns(assignments)
    rule_sets = affected_rules(table, assignments)
    rivals = quality.check_primary_keys in rule_sets or quality.check_unique in rule_sets
    others = t[table].filter(~hit)
    before = _violations_of(t, table, _with_rivals(others, old, table) if rivals else old, rule_sets).withColumnRenamed("rules", "old_rules")
    after = _violations_of(t, table, _with_rivals(others, new, table) if rivals else new, rule_sets)
    bad = after.join(before, "row_key", "left").select(
        "row_key", F.array_except("rules", F.coalesce("old_rules", F.array().cast("array<string>"))).alias("rules")).filter(F.size("rules") > 0)
    new = quality_key(new, table)
    return new.join(bad, "row_key", "left_anti"), new.join(bad, "row_key")


def update_rows(t: Snapshot, table: str, where: Column, assignments: dict[str, Column]) -> tuple[Snapshot, DataFrame]:
    """Set ``assignments`` on the rows of ``table`` matching ``where``; a changed
    row that would break a rule it kept before keeps its old values and is reported."""
    taken, refused = checked_update(t, table, where, assignments)
    hit, cols = F.coalesce(where, F.lit(False)), t[table].columns
    if set(assignments) & set(PRIMARY_KEYS.get(table, ())):
        raise ValueError("a key can't be assigned: delete the row and insert another")
    kept = quality_key(t[table].filter(hit), table).join(refused.select("row_key"), "row_key", "left_semi")
    rows = [t[table].filter(~hit), taken.select(*cols), kept.select(*cols)]
    return t.replace(**{table: reduce(DataFrame.unionByName, rows)}), refused


def update_patch(taken: DataFrame, table: str, columns: Iterable[str]) -> DataFrame:
    """The accepted rows of :func:`checked_update` as a patch of ``columns``."""
    keys = list(PRIMARY_KEYS[table])
    return taken.dropDuplicates(keys).select(*keys, new_values(**{c: F.col(c) for c in columns}))


def quality_key(df: DataFrame, table: str) -> DataFrame:
    """Adds the row_key used by the integrity rules."""
    if table in PRIMARY_KEYS:
        return df.withColumn("row_key", quality.row_key(table))
    return df.withColumn("row_key", F.col(df.columns[0]).cast("string"))
