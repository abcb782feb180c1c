"""Job log text: error lines of failed runs and per-job error summaries.

Log text is split into lines inside the JVM (``split`` + ``posexplode`` or
array higher-order functions); no log is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwkeeper.functions.status import FAILED
from dwkeeper.operators.graphs import transitive_closure
from dwkeeper.operators.runs import CURRENT_RUNS_CTE

ERROR_MARK = "ERROR"
WARN_MARK = "WARN"


def log_lines(logs: DataFrame) -> DataFrame:
    """One row per log line, numbered from 1 (split on '\\n', trailing empty lines kept)."""
    return logs.select("*", F.posexplode(F.split(F.col("log_text"), "\n", -1)).alias("pos", "line")) \
        .withColumn("line_no", F.col("pos") + 1).drop("pos")


def failed_run_error_lines(runs: DataFrame, job_logs: DataFrame) -> DataFrame:
    """Lines containing 'ERROR' in the job logs of every failed run."""
    failed = runs.where(F.col("status") == FAILED).select("exec_id", "flow_id")
    # Join first so only failed runs' logs are de-duplicated and split.
    logs = job_logs.join(failed, "exec_id").distinct()
    lines = log_lines(logs).where(F.col("line").contains(ERROR_MARK))
    return lines.select("exec_id", "flow_id", "job_id", "attempt", "line_no", "line")


def job_log_error_summary(job_logs: DataFrame) -> DataFrame:
    """Per job: logged attempts, error and warning line totals, attempts with errors, empty logs.

    Lines are counted where the logs are read; repeated log rows are then
    collapsed on (run, job, attempt, SHA-256 of the text), so the shuffle
    carries a digest and three counts per log instead of the log text.
    """
    lines = F.split(F.col("log_text"), "\n", -1)
    per_log = job_logs.select(
        "job_id", "exec_id", "attempt", F.sha2(F.col("log_text"), 256).alias("digest"),
        F.size(F.filter(lines, lambda l: l.contains(ERROR_MARK))).alias("errors"),
        F.size(F.filter(lines, lambda l: l.contains(WARN_MARK))).alias("warns"),
        (F.col("log_text") == "").alias("empty")).dropDuplicates(["job_id", "exec_id", "attempt", "digest"])
    return per_log.groupBy("job_id").agg(
        F.count_distinct("exec_id", "attempt").alias("attempts"),
        F.sum("errors").cast("bigint").alias("error_lines"),
        F.sum("warns").cast("bigint").alias("warn_lines"),
        F.count_if(F.col("errors") > 0).alias("attempts_with_errors"),
        F.count_if(F.col("empty")).alias("empty_logs"))


def error_signatures(job_logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Error lines grouped by their text from 'ERROR' on, each number in it replaced by '#'.

    Per signature: its lines, the jobs and runs that logged it, and the first and last submit time
    of those runs that ``runs`` knows. Signatures are cut out where the logs are read, so repeated
    rows are told apart by a digest and no log text is shuffled.
    """
    errors = F.filter(F.split("log_text", "\n", -1), lambda line: line.contains(ERROR_MARK))
    signatures = F.transform(errors, lambda line: F.regexp_replace(
        F.regexp_extract(line, f"(?s){ERROR_MARK}.*", 0), "[0-9]+", "#"))
    per_log = job_logs.where(F.col("log_text").contains(ERROR_MARK)).select(
        "exec_id", "job_id", "attempt", F.sha2("log_text", 256).alias("digest"), signatures.alias("signatures"))
    lines = per_log.dropDuplicates(["exec_id", "job_id", "attempt", "digest"]).select(
        "exec_id", "job_id", F.explode("signatures").alias("signature"))
    per_job = lines.groupBy("signature", "exec_id", "job_id").agg(F.count("*").alias("lines"))
    return per_job.join(runs.select("exec_id", "submit_time"), "exec_id", "left").groupBy("signature").agg(
        F.sum("lines").alias("error_lines"), F.count_distinct("job_id").alias("jobs"), F.count_distinct("exec_id").alias("runs"),
        F.min("submit_time").alias("first_submit"), F.max("submit_time").alias("last_submit"))


def failed_run_root_jobs(runs: DataFrame, job_logs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The jobs at which each failed run's failure began, and how many failed jobs waited for each.

    A job failed if a log of its last attempt has an error. It is a root unless it waits, directly or
    through other jobs, for a failed job that doesn't wait for it in turn. ``nodes``: project_name,
    flow_id, job_id and the jobs it waits for in ``upstream``.
    """
    flow = ["project_name", "flow_id"]
    failed_runs = runs.where(F.col("status") == FAILED).select("exec_id", "project_id", *flow)
    last = job_logs.select("exec_id", "job_id", F.struct(
        "attempt", F.col("log_text").contains(ERROR_MARK).alias("error")).alias("try")).groupBy("exec_id", "job_id").agg(
        F.max("try").alias("try")).where("try.error").select("exec_id", "job_id")
    failed = last.join(failed_runs, "exec_id")
    edges = nodes.select(*flow, F.col("job_id").alias("a"), F.explode("upstream").alias("b"))
    waits = transitive_closure(edges.join(failed_runs.select(*flow).distinct(), flow, "left_semi"), flow).where("a <> b")
    back = waits.select(*flow, F.col("a").alias("b"), F.col("b").alias("a"), F.lit(True).alias("mutual"))
    pairs = failed.withColumnRenamed("job_id", "a").join(waits.join(back, [*flow, "a", "b"], "left"), [*flow, "a"]).join(
        last.withColumnRenamed("job_id", "b"), ["exec_id", "b"]).select("exec_id", "a", "b", "mutual")
    followers = pairs.where("mutual is null").select("exec_id", F.col("a").alias("job_id")).distinct()
    affected = pairs.groupBy("exec_id", F.col("b").alias("job_id")).agg(F.count("*").alias("affected"))
    return failed.join(followers, ["exec_id", "job_id"], "left_anti").join(affected, ["exec_id", "job_id"], "left").select(
        "exec_id", "job_id", "project_id", "flow_id", F.coalesce("affected", F.lit(0)).cast("long").alias("affected"))


ERROR_SIGNATURES_SQL = f"""WITH {CURRENT_RUNS_CTE},
lines AS (SELECT exec_id, job_id, unnest(string_split(log_text, chr(10))) AS line FROM (SELECT DISTINCT * FROM job_logs))
SELECT regexp_replace(substr(line, instr(line, 'ERROR')), '[0-9]+', '#', 'g') AS signature, count(*) AS error_lines,
  count(DISTINCT job_id) AS jobs, count(DISTINCT l.exec_id) AS runs, min(submit_time) AS first_submit, max(submit_time) AS last_submit
FROM lines l LEFT JOIN current_runs r ON r.exec_id = l.exec_id WHERE contains(line, 'ERROR') GROUP BY 1"""

FAILED_RUN_ERROR_LINES_SQL = f"""WITH {CURRENT_RUNS_CTE}
SELECT exec_id, flow_id, job_id, attempt, CAST(line_no AS INTEGER) AS line_no, line FROM (
  SELECT l.exec_id, r.flow_id, l.job_id, l.attempt, unnest(string_split(l.log_text, chr(10))) AS line,
         generate_subscripts(string_split(l.log_text, chr(10)), 1) AS line_no
  FROM (SELECT DISTINCT * FROM job_logs) l JOIN current_runs r ON r.exec_id = l.exec_id WHERE r.status = 70)
WHERE contains(line, 'ERROR')"""

JOB_LOG_ERROR_SUMMARY_SQL = """WITH l AS (
  SELECT job_id, exec_id, attempt,
         len(list_filter(string_split(log_text, chr(10)), lambda x: contains(x, 'ERROR'))) AS errors,
         len(list_filter(string_split(log_text, chr(10)), lambda x: contains(x, 'WARN'))) AS warns,
         log_text = '' AS empty
  FROM (SELECT DISTINCT * FROM job_logs))
SELECT job_id, count(DISTINCT (exec_id, attempt)) AS attempts, CAST(sum(errors) AS BIGINT) AS error_lines,
  CAST(sum(warns) AS BIGINT) AS warn_lines, count(*) FILTER (WHERE errors > 0) AS attempts_with_errors,
  count(*) FILTER (WHERE empty) AS empty_logs
FROM l GROUP BY job_id"""
