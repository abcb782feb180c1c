"""Lock contention from captured lock tables joined with session activity.

Each capture (``snapshot_id``) lists the locks held (granted) and awaited.
Reports pair each awaited lock with the granted locks on the same relation in
the same capture. They only report: no session is ever terminated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwkeeper.operators.graphs import strong_components, transitive_closure


def capture_lock_samples(locks: DataFrame, activity: DataFrame, user_tables: DataFrame) -> DataFrame:
    """Lock samples from captured lock, session-activity and table lists.

    ``locks``: snapshot_id, pid, relation, lock_mode, granted. ``activity``:
    snapshot_id, captured_at, procpid, usename, current_query. ``user_tables``:
    relid, schemaname, relname. Locks on non-relations keep NULL table names.
    """
    act = activity.select("snapshot_id", F.col("procpid").alias("pid"), "captured_at", "usename", "current_query")
    rel = user_tables.select(F.col("relid").alias("relation"), F.col("schemaname").alias("rel_schema"),
                             F.col("relname").alias("rel_name"))
    return locks.join(act, ["snapshot_id", "pid"]).join(rel, "relation", "left").select(
        "snapshot_id", "captured_at", "pid", "usename", "current_query", "relation", "rel_schema", "rel_name",
        "lock_mode", "granted")


def lock_blocker_report(lock_samples: DataFrame) -> DataFrame:
    """Waiter/holder pairs on the same relation within a capture, both sessions named.

    Pairs where a session waits on a lock it holds itself are kept and marked
    ``is_self``. Each side is de-duplicated on exactly the columns it
    contributes, so the joined pairs are already distinct and the wide query
    texts are shuffled once per side. The join key is (capture, relation);
    the pairs are the report itself.
    """
    table_ref = F.when(F.col("rel_schema").isNotNull() & F.col("rel_name").isNotNull(),
                       F.concat(F.col("rel_schema"), F.lit("."), F.col("rel_name")))
    waiting = lock_samples.where(~F.col("granted") & F.col("relation").isNotNull()).select(
        "snapshot_id", "relation", table_ref.alias("table_ref"), F.col("pid").alias("waiting_pid"),
        F.col("usename").alias("waiting_user"), F.col("current_query").alias("waiting_query")).distinct()
    holding = lock_samples.where(F.col("granted") & F.col("relation").isNotNull()).select(
        "snapshot_id", "relation", F.col("pid").alias("blocking_pid"), F.col("usename").alias("blocking_user"),
        F.col("current_query").alias("blocking_query")).distinct()
    return waiting.join(holding, ["snapshot_id", "relation"]).select(
        "snapshot_id", "relation", "table_ref", "waiting_pid", "waiting_user", "waiting_query",
        "blocking_pid", "blocking_user", "blocking_query",
        (F.col("waiting_pid") == F.col("blocking_pid")).alias("is_self"))


def blocking_pairs(lock_samples: DataFrame) -> DataFrame:
    """Distinct (capture, relation, waiting_pid, blocking_pid) of different sessions, without their queries."""
    on_relation = lock_samples.where(F.col("relation").isNotNull())
    waiting = on_relation.where(~F.col("granted")).select(
        "snapshot_id", "relation", F.col("pid").alias("waiting_pid")).distinct()
    holding = on_relation.where("granted").select(
        "snapshot_id", "relation", F.col("pid").alias("blocking_pid")).distinct()
    return waiting.join(holding, ["snapshot_id", "relation"]).where("waiting_pid <> blocking_pid")


def blocking_pids(lock_samples: DataFrame) -> DataFrame:
    """Distinct sessions holding a lock that another session awaits, per capture."""
    return blocking_pairs(lock_samples).select("snapshot_id", "blocking_pid").distinct()


def snapshot_times(lock_samples: DataFrame) -> DataFrame:
    """First and last capture time of each capture; ``captured_at`` is the first."""
    return lock_samples.groupBy("snapshot_id").agg(
        F.min("captured_at").alias("captured_at"), F.max("captured_at").alias("last_captured_at"))


def lock_wait_by_table(lock_samples: DataFrame) -> DataFrame:
    """Contention per relation over all captures: waits, sessions, pairs, first and last seen."""
    waits = blocking_pairs(lock_samples).join(snapshot_times(lock_samples), "snapshot_id").groupBy("relation").agg(
        F.count_distinct("snapshot_id").alias("snapshots"),
        F.count_distinct("snapshot_id", "waiting_pid").alias("waiting_sessions"),
        F.count_distinct("snapshot_id", "waiting_pid", "blocking_pid").alias("pairs"),
        F.min("captured_at").alias("first_seen"), F.max("last_captured_at").alias("last_seen"))
    names = lock_samples.where(~F.col("granted") & F.col("relation").isNotNull()).groupBy("relation").agg(
        F.max(F.concat("rel_schema", F.lit("."), "rel_name")).alias("table_ref"))
    return waits.join(names, "relation").select(
        "relation", "table_ref", "snapshots", "waiting_sessions", "pairs", "first_seen", "last_seen")


def wait_edges(lock_samples: DataFrame) -> DataFrame:
    """Waits-for edges (snapshot_id, a waits on b) between distinct sessions."""
    return blocking_pairs(lock_samples).select(
        "snapshot_id", F.col("waiting_pid").alias("a"), F.col("blocking_pid").alias("b")).distinct()


def lock_wait_chains(lock_samples: DataFrame) -> DataFrame:
    """Per waiting session: sessions waited on directly, all reachable, and deadlock membership."""
    edges = wait_edges(lock_samples)
    reach = transitive_closure(edges, ["snapshot_id"])
    direct = edges.groupBy("snapshot_id", F.col("a").alias("pid")).agg(F.count_distinct("b").alias("direct"))
    closed = reach.groupBy("snapshot_id", F.col("a").alias("pid")).agg(
        F.count_distinct(F.when(F.col("a") != F.col("b"), F.col("b"))).alias("reach"),
        F.max(F.col("a") == F.col("b")).alias("in_cycle"))
    return direct.join(closed, ["snapshot_id", "pid"]).select("snapshot_id", "pid", "direct", "reach", "in_cycle")


def deadlock_groups(lock_samples: DataFrame) -> DataFrame:
    """``snapshot_id, group_id, pids, relations`` for each ring of sessions that block each other in a capture.

    A group is as large as possible: each of its sessions waits for every other, directly or over
    further ones. ``group_id`` is its lowest pid and ``relations`` are those on which one member
    waits directly for another. Sessions that only wait for a group aren't in it.

    A session points to the relations it waits for and a relation to the sessions that hold it, so
    the graph has an edge for each lock, not one for each pair of sessions on a busy relation.
    """
    held = lock_samples.where(F.col("relation").isNotNull()).select("snapshot_id", "pid", "relation", "granted").distinct()
    session, relation = F.col("pid") * 2, F.col("relation") * 2 + 1
    edges = held.select("snapshot_id", F.when(F.col("granted"), relation).otherwise(session).alias("a"),
                        F.when(F.col("granted"), session).otherwise(relation).alias("b"))
    members = strong_components(edges, ["snapshot_id"]).where("node % 2 = 0").select(
        "snapshot_id", (F.col("node") / 2).cast("long").alias("pid"), "component")
    rings = members.groupBy("snapshot_id", "component").agg(
        F.min("pid").alias("group_id"), F.array_sort(F.collect_list("pid")).alias("pids")).where(F.size("pids") > 1)

    def of(side: str, pick) -> Column:
        return pick(F.when(F.col("granted") == (side == "holds"), F.col("pid")))

    # Two different members are on the two sides unless one session alone is on both.
    locks = held.join(members, ["snapshot_id", "pid"]).groupBy("snapshot_id", "component", "relation").agg(
        *[of(side, pick).alias(f"{name}_{side}") for side in ("waits", "holds") for name, pick in (("low", F.min), ("high", F.max))])
    fought = locks.where("low_waits is not null and low_holds is not null").where(
        "low_waits <> high_waits or low_holds <> high_holds or low_waits <> low_holds")
    relations = fought.groupBy("snapshot_id", "component").agg(F.array_sort(F.collect_list("relation")).alias("relations"))
    return rings.join(relations, ["snapshot_id", "component"]).select("snapshot_id", "group_id", "pids", "relations")


# ---------------------------------------------------------------------------
# DuckDB SQL of the same reports, used to test them.

LOCK_PAIRS_CTE = """rows AS (SELECT DISTINCT snapshot_id, relation, rel_schema, rel_name, pid, usename, current_query, granted
          FROM lock_samples),
pairs AS (
  SELECT DISTINCT w.snapshot_id, w.relation,
    CASE WHEN w.rel_schema IS NOT NULL AND w.rel_name IS NOT NULL THEN w.rel_schema || '.' || w.rel_name END AS table_ref,
    w.pid AS waiting_pid, w.usename AS waiting_user, w.current_query AS waiting_query,
    h.pid AS blocking_pid, h.usename AS blocking_user, h.current_query AS blocking_query, w.pid = h.pid AS is_self
  FROM rows w JOIN rows h ON h.snapshot_id = w.snapshot_id AND h.relation = w.relation
  WHERE NOT w.granted AND w.relation IS NOT NULL AND h.granted)"""

LOCK_BLOCKER_REPORT_SQL = f"WITH {LOCK_PAIRS_CTE} SELECT * FROM pairs"

LOCK_BLOCKING_PIDS_SQL = f"WITH {LOCK_PAIRS_CTE} SELECT DISTINCT snapshot_id, blocking_pid FROM pairs WHERE NOT is_self"

LOCK_WAIT_BY_TABLE_SQL = f"""WITH {LOCK_PAIRS_CTE},
snap AS (SELECT snapshot_id, min(captured_at) AS first_at, max(captured_at) AS last_at
         FROM lock_samples GROUP BY snapshot_id)
SELECT relation, max(table_ref) AS table_ref, count(DISTINCT p.snapshot_id) AS snapshots,
  count(DISTINCT (p.snapshot_id, waiting_pid)) AS waiting_sessions,
  count(DISTINCT (p.snapshot_id, waiting_pid, blocking_pid)) AS pairs,
  min(first_at) AS first_seen, max(last_at) AS last_seen
FROM pairs p JOIN snap s USING (snapshot_id) WHERE NOT is_self GROUP BY relation"""

LOCK_WAIT_CHAINS_SQL = f"""WITH RECURSIVE {LOCK_PAIRS_CTE},
edges AS (SELECT DISTINCT snapshot_id AS s, waiting_pid AS a, blocking_pid AS b FROM pairs WHERE NOT is_self),
r(s, a, b) AS (SELECT s, a, b FROM edges UNION SELECT r.s, r.a, e.b FROM r JOIN edges e ON e.s = r.s AND e.a = r.b),
d AS (SELECT s, a, count(DISTINCT b) AS direct FROM edges GROUP BY s, a),
c AS (SELECT s, a, count(DISTINCT b) FILTER (WHERE a <> b) AS reach, bool_or(a = b) AS in_cycle FROM r GROUP BY s, a)
SELECT d.s AS snapshot_id, d.a AS pid, d.direct, c.reach, c.in_cycle FROM d JOIN c USING (s, a)"""
