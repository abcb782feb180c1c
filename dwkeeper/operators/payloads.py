"""Stored JSON responses of the scheduler API, flattened to rows.

``scheduler_payloads`` keeps each response body as text with its kind, request
key and fetch time. Bodies are parsed with ``from_json`` against a fixed
schema per kind (no schema inference, no Python), so parsing runs inside the
JVM on every executor. Truncated or otherwise invalid bodies yield no rows
and are listed by :func:`payload_quarantine`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwkeeper.operators.runs import latest_by

# Fixed schemas of the fields read from each kind of response.
SCHEMAS = {
    "projects": "projects array<struct<projectId: bigint, projectName: string, createdBy: string, "
                "createdTime: bigint>>",
    "flows": "project string, projectId bigint, flows array<struct<flowId: string>>",
    "schedule": "schedule struct<scheduleId: string, cronExpression: string, nextExecTime: bigint>",
    "executions": "project string, projectId bigint, flow string, executions array<struct<execId: bigint, "
                  "submitTime: bigint, submitUser: string, startTime: bigint, endTime: bigint, flowId: string, "
                  "projectId: bigint, status: string>>",
    "flow_nodes": "project string, projectId bigint, flow string, nodes array<struct<id: string, type: string, "
                  "in: array<string>>>",
}


def is_json_object(body: Column) -> Column:
    """True when the body parses as a JSON object."""
    return F.json_object_keys(body).isNotNull()


def _is_array(body: Column, field: str) -> Column:
    return F.coalesce(F.get_json_object(body, f"$.{field}").startswith("["), F.lit(False))


def _is_object(body: Column, field: str) -> Column:
    return F.coalesce(F.get_json_object(body, f"$.{field}").startswith("{"), F.lit(False))


def payload_problem(kind: Column, body: Column) -> Column:
    """Why a payload cannot be used for its kind, or NULL when it can."""
    empty = F.size(F.json_object_keys(body)) == 0
    need = (F.when(kind == "projects", _is_array(body, "projects"))
            .when(kind == "executions", _is_array(body, "executions"))
            .when(kind == "flow_nodes", _is_array(body, "nodes"))
            .when(kind == "flows", empty | _is_array(body, "flows"))
            .when(kind == "schedule", empty | _is_object(body, "schedule"))
            .otherwise(F.lit(False)))
    return (F.when(~is_json_object(body), F.lit("body is not a valid JSON object"))
            .when(~need, F.concat(F.lit("body lacks what kind '"), kind, F.lit("' needs")))
            )


def payload_quarantine(payloads: DataFrame) -> DataFrame:
    """Distinct bad payloads (kind, request_key, fetched_at) with the reason."""
    reason = payload_problem(F.col("kind"), F.col("body"))
    return payloads.select("kind", "request_key", "fetched_at", reason.alias("reason")) \
        .where(F.col("reason").isNotNull()) \
        .groupBy("kind", "request_key", "fetched_at").agg(F.min("reason").alias("reason"))


def valid_payloads(payloads: DataFrame, kind: str) -> DataFrame:
    """Payloads of one kind whose body is usable, parsed into column ``j``.

    Repeated payload rows are not removed here: every parser keeps one
    version per key (execution, project, flow or request) afterwards, which
    collapses repeats without shuffling whole response bodies.
    """
    rows = payloads.where(F.col("kind") == kind).select("request_key", "fetched_at", "body")
    return rows.where(payload_problem(F.lit(kind), F.col("body")).isNull()) \
        .withColumn("j", F.from_json("body", SCHEMAS[kind]))


def parse_project_payloads(payloads: DataFrame) -> DataFrame:
    """One row per project; a project in several payloads takes the latest fetch."""
    rows = valid_payloads(payloads, "projects").select("fetched_at", F.explode("j.projects").alias("p"))
    flat = rows.select(F.col("p.projectId").alias("project_id"), "fetched_at",
                       F.col("p.projectName").alias("project_name"), F.col("p.createdBy").alias("created_by"),
                       F.col("p.createdTime").alias("created_time")).where(F.col("project_id").isNotNull())
    return latest_by(flat, ["project_id"], ["fetched_at"]).select(
        "project_id", "project_name", "created_by", "created_time")


def parse_flow_payloads(payloads: DataFrame) -> DataFrame:
    """One row per project flow with its 0-based list position, from the latest payload per project."""
    rows = valid_payloads(payloads, "flows").where(F.col("j.project").isNotNull())
    latest = latest_by(rows.select(F.col("j.project").alias("project_name"), "fetched_at", "request_key", "j"),
                       ["project_name"], ["fetched_at", "request_key"])
    return latest.select("project_name", F.col("j.projectId").alias("project_id"),
                         F.posexplode("j.flows").alias("position", "f")) \
        .select("project_name", "project_id", F.col("f.flowId").alias("flow_id"), "position")


#: ``fetchSchedule:<projectId>:<flowId>``; the flow id is everything after the second colon.
SCHEDULE_KEY = r"^[^:]*:([^:]*):(.*)$"


def parse_schedule_payloads(payloads: DataFrame) -> DataFrame:
    """One row per scheduled flow; ids come from ``fetchSchedule:<projectId>:<flowId>`` keys."""
    rows = valid_payloads(payloads, "schedule")
    latest = latest_by(rows.select("request_key", "fetched_at", "j"), ["request_key"], ["fetched_at"])
    return latest.where(F.col("j.schedule").isNotNull()).select(
        F.regexp_extract("request_key", SCHEDULE_KEY, 1).try_cast("bigint").alias("project_id"),
        F.regexp_extract("request_key", SCHEDULE_KEY, 2).alias("flow_id"),
        F.col("j.schedule.scheduleId").alias("schedule_id"),
        F.col("j.schedule.cronExpression").alias("cron_expression"),
        F.col("j.schedule.nextExecTime").alias("next_exec_time"))


def execution_records(payloads: DataFrame) -> DataFrame:
    """Every execution with an id in the responses, once per response that lists it, with the response's fetch time."""
    rows = valid_payloads(payloads, "executions").select(
        "fetched_at", F.col("j.projectId").alias("payload_project"), F.explode("j.executions").alias("e"))
    return rows.select(
        F.col("e.execId").alias("exec_id"), "fetched_at",
        F.coalesce(F.col("e.projectId"), F.col("payload_project")).alias("project_id"),
        F.col("e.flowId").alias("flow_id"), F.col("e.submitTime").alias("submit_time"),
        F.col("e.startTime").alias("start_time"), F.col("e.endTime").alias("end_time"),
        F.col("e.submitUser").alias("submit_user"), F.col("e.status").alias("status")) \
        .where(F.col("exec_id").isNotNull())


def parse_execution_payloads(payloads: DataFrame) -> DataFrame:
    """One row per execution; an execution in several payloads takes the latest fetch."""
    return latest_by(execution_records(payloads), ["exec_id"], ["fetched_at"]).select(
        "exec_id", "project_id", "flow_id", "submit_time", "start_time", "end_time", "submit_user", "status")


def parse_flow_node_payloads(payloads: DataFrame) -> DataFrame:
    """One row per job node with the jobs it waits for, from the latest payload per flow."""
    rows = valid_payloads(payloads, "flow_nodes").where(F.col("j.project").isNotNull() & F.col("j.flow").isNotNull())
    latest = latest_by(rows.select(F.col("j.project").alias("project_name"), F.col("j.flow").alias("flow_id"),
                                   "fetched_at", "request_key", "j"),
                       ["project_name", "flow_id"], ["fetched_at", "request_key"])
    return latest.select("project_name", "flow_id", F.explode("j.nodes").alias("n")).select(
        "project_name", "flow_id", F.col("n.id").alias("job_id"), F.col("n.type").alias("job_type"),
        F.coalesce(F.col("n.in"), F.array().cast("array<string>")).alias("upstream"))


# ---------------------------------------------------------------------------
# DuckDB SQL of the same parsers, used to test them.

def _valid_sql(kind: str, need: str) -> str:
    return f"""(SELECT DISTINCT request_key, fetched_at, body FROM scheduler_payloads
   WHERE kind = '{kind}' AND json_valid(body) AND json_type(body) = 'OBJECT' AND ({need}))"""


_NEED = {
    "projects": "json_type(body, '$.projects') = 'ARRAY'",
    "executions": "json_type(body, '$.executions') = 'ARRAY'",
    "flow_nodes": "json_type(body, '$.nodes') = 'ARRAY'",
    "flows": "len(json_keys(body)) = 0 OR coalesce(json_type(body, '$.flows') = 'ARRAY', false)",
    "schedule": "len(json_keys(body)) = 0 OR coalesce(json_type(body, '$.schedule') = 'OBJECT', false)",
}

PAYLOAD_QUARANTINE_SQL = """SELECT kind, request_key, fetched_at, min(reason) AS reason FROM (
  SELECT kind, request_key, fetched_at,
    CASE WHEN NOT coalesce(json_valid(body), false) THEN 'body is not a valid JSON object'
         WHEN json_type(body) <> 'OBJECT' THEN 'body is not a valid JSON object'
         WHEN NOT coalesce(CASE kind
           WHEN 'projects' THEN json_type(body, '$.projects') = 'ARRAY'
           WHEN 'executions' THEN json_type(body, '$.executions') = 'ARRAY'
           WHEN 'flow_nodes' THEN json_type(body, '$.nodes') = 'ARRAY'
           WHEN 'flows' THEN len(json_keys(body)) = 0 OR coalesce(json_type(body, '$.flows') = 'ARRAY', false)
           WHEN 'schedule' THEN len(json_keys(body)) = 0 OR coalesce(json_type(body, '$.schedule') = 'OBJECT', false)
           ELSE false END, false)
         THEN 'body lacks what kind ' || chr(39) || kind || chr(39) || ' needs' END AS reason
  FROM scheduler_payloads)
WHERE reason IS NOT NULL GROUP BY kind, request_key, fetched_at"""

PARSE_PROJECT_PAYLOADS_SQL = f"""WITH e AS (
  SELECT fetched_at, unnest(from_json(json_extract(body, '$.projects'),
    '[{{"projectId": "BIGINT", "projectName": "VARCHAR", "createdBy": "VARCHAR", "createdTime": "BIGINT"}}]')) AS p
  FROM {_valid_sql('projects', _NEED['projects'])})
SELECT project_id, project_name, created_by, created_time FROM (
  SELECT p.projectId AS project_id, p.projectName AS project_name, p.createdBy AS created_by,
         p.createdTime AS created_time,
         row_number() OVER (PARTITION BY p.projectId ORDER BY fetched_at DESC) AS rn FROM e)
WHERE rn = 1 AND project_id IS NOT NULL"""

PARSE_FLOW_PAYLOADS_SQL = f"""WITH v AS (
  SELECT json_extract_string(body, '$.project') AS project_name, CAST(json_extract(body, '$.projectId') AS BIGINT) AS project_id,
         fetched_at, request_key, body FROM {_valid_sql('flows', _NEED['flows'])}),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY project_name ORDER BY fetched_at DESC, request_key DESC) AS rn
                     FROM v WHERE project_name IS NOT NULL) WHERE rn = 1),
f AS (SELECT project_name, project_id,
             unnest(from_json(json_extract(body, '$.flows'), '[{{"flowId": "VARCHAR"}}]')) AS fl,
             generate_subscripts(from_json(json_extract(body, '$.flows'), '[{{"flowId": "VARCHAR"}}]'), 1) - 1 AS position
      FROM l WHERE json_type(body, '$.flows') = 'ARRAY')
SELECT project_name, project_id, fl.flowId AS flow_id, CAST(position AS INTEGER) AS position FROM f"""

PARSE_SCHEDULE_PAYLOADS_SQL = f"""WITH v AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC) AS rn
    FROM {_valid_sql('schedule', _NEED['schedule'])}) WHERE rn = 1)
SELECT TRY_CAST(regexp_extract(request_key, '^[^:]*:([^:]*):(.*)$', 1) AS BIGINT) AS project_id,
  regexp_extract(request_key, '^[^:]*:([^:]*):(.*)$', 2) AS flow_id,
  json_extract_string(body, '$.schedule.scheduleId') AS schedule_id,
  json_extract_string(body, '$.schedule.cronExpression') AS cron_expression,
  CAST(json_extract(body, '$.schedule.nextExecTime') AS BIGINT) AS next_exec_time
FROM v WHERE json_type(body, '$.schedule') = 'OBJECT'"""

EXECUTION_RECORDS_CTE = f"""records AS (
    SELECT e.execId AS exec_id, coalesce(e.projectId, pid) AS project_id, e.flowId AS flow_id,
           e.submitTime AS submit_time, e.startTime AS start_time, e.endTime AS end_time,
           e.submitUser AS submit_user, e.status AS status, fetched_at
    FROM (SELECT fetched_at, CAST(json_extract(body, '$.projectId') AS BIGINT) AS pid,
                 unnest(from_json(json_extract(body, '$.executions'),
                   '[{{"execId": "BIGINT", "submitTime": "BIGINT", "submitUser": "VARCHAR", "startTime": "BIGINT",
                      "endTime": "BIGINT", "flowId": "VARCHAR", "projectId": "BIGINT", "status": "VARCHAR"}}]')) AS e
          FROM {_valid_sql('executions', _NEED['executions'])})
    WHERE e.execId IS NOT NULL)"""

EXECUTIONS_PARSED_CTE = f"""{EXECUTION_RECORDS_CTE}, execs AS (
  SELECT exec_id, project_id, flow_id, submit_time, start_time, end_time, submit_user, status FROM records
  QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY fetched_at DESC) = 1)"""

PARSE_EXECUTION_PAYLOADS_SQL = f"WITH {EXECUTIONS_PARSED_CTE} SELECT * FROM execs"

FLOW_NODES_PARSED_CTE = f"""nodes AS (
  SELECT project_name, flow_id, n.id AS job_id, n.type AS job_type, coalesce(n."in", []) AS upstream FROM (
    SELECT project_name, flow_id,
           unnest(from_json(json_extract(body, '$.nodes'), '[{{"id": "VARCHAR", "type": "VARCHAR", "in": ["VARCHAR"]}}]')) AS n
    FROM (SELECT *, row_number() OVER (PARTITION BY project_name, flow_id ORDER BY fetched_at DESC, request_key DESC) AS rn
          FROM (SELECT json_extract_string(body, '$.project') AS project_name,
                       json_extract_string(body, '$.flow') AS flow_id, fetched_at, request_key, body
                FROM {_valid_sql('flow_nodes', _NEED['flow_nodes'])})
          WHERE project_name IS NOT NULL AND flow_id IS NOT NULL)
    WHERE rn = 1))"""

PARSE_FLOW_NODE_PAYLOADS_SQL = f"WITH {FLOW_NODES_PARSED_CTE} SELECT * FROM nodes"
