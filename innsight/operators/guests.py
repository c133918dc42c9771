"""Guest identity: records that are probably one person."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.operators.graph import connected_components
from innsight.session import cut_lineage
from innsight.sources.tables import Snapshot


def guest_link_keys(t: Snapshot) -> DataFrame:
    """(customer_id, key) for every identity key a guest has: the trimmed
    lower-case email, the trimmed non-empty id number, and phone digits when
    at least seven long."""
    g = t.guest
    email = F.lower(F.trim("email"))
    id_number = F.trim("id_number")
    digits = F.regexp_replace("phone", r"[^0-9]", "")
    keys = [
        g.select("customer_id", F.concat(F.lit("e:"), email).alias("key")).filter(email.isNotNull() & (email != "")),
        g.select("customer_id", F.concat(F.lit("i:"), id_number).alias("key")).filter(id_number.isNotNull() & (id_number != "")),
        g.select("customer_id", F.concat(F.lit("p:"), digits).alias("key")).filter(F.length(digits) >= 7),
    ]
    return reduce(DataFrame.unionByName, keys).distinct()


def duplicate_guest_clusters(t: Snapshot) -> DataFrame:
    """Guests linked through shared keys, transitively; one row per guest in a
    cluster of two or more, with the cluster's smallest id and size.

    Each key links its guests to the key's smallest guest id (a star, never
    all pairs), so a key shared by many guests adds one edge per guest.
    """
    keys = guest_link_keys(t)
    hub = keys.groupBy("key").agg(F.min("customer_id").alias("hub"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    edges = keys.join(hub, "key").filter(F.col("customer_id") != F.col("hub")).select(
        F.col("customer_id").alias("src"), F.col("hub").alias("dst"))
    labels = connected_components(edges)
    w = Window.partitionBy("component")
    return labels.select(
        F.col("node").alias("customer_id"), F.col("component").alias("cluster_id"),
        F.count(F.lit(1)).over(w).alias("cluster_size"))


def merge_duplicate_guests(t: Snapshot) -> tuple[DataFrame, dict[str, DataFrame]]:
    """One guest record per cluster of duplicates, and the five tables after the merge.

    The smallest id stays, with its own name; each other detail is the one stored
    under the lowest id that has any. Stays, events, invoices and reviews of the
    removed guests move to the remaining one.
    """
    clusters = cut_lineage(duplicate_guest_clusters(t))
    details = ("email", "phone", "id_number", "nationality")
    members = t.guest.join(clusters, "customer_id")
    merged = members.groupBy("cluster_id").agg(
        F.min_by("full_name", "customer_id").alias("full_name"),
        *[F.coalesce(F.min_by(c, F.when(F.trim(c) != "", F.col("customer_id"))), F.min_by(c, "customer_id")).alias(c) for c in details],
        F.first("cluster_size").alias("guests_merged")).withColumnRenamed("cluster_id", "customer_id")
    moves = clusters.filter("customer_id != cluster_id").select("customer_id", "cluster_id")
    tables, moved = {}, []
    for name in ("reservation", "hall_event", "invoice", "guest_feedback"):
        rows = t[name].join(moves, "customer_id", "left")
        tables[name] = rows.withColumn("customer_id", F.coalesce("cluster_id", "customer_id")).select(*t[name].columns)
        moved.append(t[name].join(moves, "customer_id").groupBy("cluster_id").agg(F.count("*").alias("n")))
    counts = reduce(DataFrame.unionByName, moved).groupBy(F.col("cluster_id").alias("customer_id")).agg(F.sum("n").alias("rows_moved"))
    merged = cut_lineage(merged.join(counts, "customer_id", "left").select(
        "customer_id", "full_name", *details, "guests_merged", F.coalesce("rows_moved", F.lit(0)).cast("bigint").alias("rows_moved")))
    others = t.guest.join(clusters, "customer_id", "left_anti")
    tables["guest"] = others.unionByName(merged.select(*t.guest.columns))
    return merged, tables


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the tables registered as views under their names: the same
# links, with components found by a recursive walk.

DUPLICATE_GUEST_CLUSTERS_SQL = r"""
WITH RECURSIVE keys AS (
    SELECT DISTINCT customer_id, 'e:' || lower(trim(email)) AS k FROM guest
    WHERE email IS NOT NULL AND lower(trim(email)) <> ''
    UNION SELECT DISTINCT customer_id, 'i:' || trim(id_number) FROM guest
    WHERE id_number IS NOT NULL AND trim(id_number) <> ''
    UNION SELECT DISTINCT customer_id, 'p:' || regexp_replace(phone, '[^0-9]', '', 'g') FROM guest
    WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 7),
edges AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM keys a JOIN keys b USING (k)
          WHERE a.customer_id <> b.customer_id),
walk(start_node, node) AS (
    SELECT DISTINCT a, a FROM edges
    UNION SELECT w.start_node, e.b FROM walk w JOIN edges e ON e.a = w.node),
comp AS (SELECT start_node AS customer_id, min(node) AS cluster_id FROM walk GROUP BY 1)
SELECT customer_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp
"""
