"""Read-only report jobs over a folder of warehouse-operations tables.

Each job takes a session and the folder holding the tables (one
``<name>.parquet`` per table), reads what it needs and returns the report as
a lazy DataFrame; nothing is collected. Run parameters (the monitored day,
capture times, limits) come from a :class:`~dwkeeper.config.RunConfig`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwkeeper.config import DEFAULT_RUN, RunConfig
from dwkeeper.functions.times import MS_PER_DAY, epoch_millis
from dwkeeper.operators import (catalog, counts, dictionary, ingest, locks, logs, pages, partitions, paths, payloads,
                                runs, scheduler, service, statistics)
from dwkeeper.sources.merge import read_merged
from dwkeeper.sources.tables import footer_counts, load_table


def _runs_started_on_day(spark: SparkSession, tables_dir: str, run: RunConfig, *keep: str) -> DataFrame:
    """Current runs started on the monitored day (only executions touching the day are reduced)."""
    if run.current_runs_path:
        return runs.started_on(_runs(spark, tables_dir, run, *keep), run.day)
    return runs.current_runs_started_on(load_table(spark, tables_dir, "flow_runs"), run.day, keep or None)


def _runs(spark: SparkSession, tables_dir: str, run: RunConfig, *keep: str) -> DataFrame:
    """Current runs with only the columns ``keep`` (plus id and fetch order) read from storage.

    When ``run.current_runs_path`` names a run fact table maintained by the
    merge job (one row per execution already), it is read directly instead of
    reducing every fetched row of ``flow_runs`` again.
    """
    if run.current_runs_path:
        facts = read_merged(spark, run.current_runs_path)
        cols = ["exec_id", *runs.CURRENT_ORDER, *[c for c in keep if c not in runs.CURRENT_ORDER]]
        return facts.select(*cols) if keep else facts
    return runs.current_runs(load_table(spark, tables_dir, "flow_runs"), keep or None)


# --- run history -----------------------------------------------------------

def decode_runs(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Each run's times as UTC text, status name and outcome bucket."""
    return runs.decode_runs(_runs(spark, tables_dir, run, "flow_id", "submit_time", "start_time"))


def latest_run_per_flow(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Latest run of each flow among runs started on the monitored day."""
    return runs.latest_run_per_flow(_runs_started_on_day(spark, tables_dir, run, "flow_id", "project_id",
                                                         "start_time"), run.day)


def recent_flow_runs(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """The newest runs of every flow, as the scheduler's run list shows them."""
    return runs.recent_flow_runs(_runs(spark, tables_dir, run, "project_id", "flow_id", "submit_time", "start_time"),
                                 run.recent_runs)


def run_duration_by_flow(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Duration statistics of successful runs per flow."""
    return runs.run_duration_by_flow(_runs(spark, tables_dir, run, "project_id", "flow_id", "start_time"))


def queue_delay_by_flow(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Wait between submission and start per flow."""
    return runs.queue_delay_by_flow(_runs(spark, tables_dir, run, "project_id", "flow_id", "start_time", "submit_time"))


def daily_flow_outcomes(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Runs per project and submit day by outcome bucket."""
    return runs.daily_flow_outcomes(_runs(spark, tables_dir, run, "project_id", "submit_time"))


def submit_user_activity(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Runs and failures per submitting user and day."""
    return runs.submit_user_activity(_runs(spark, tables_dir, run, "submit_user", "submit_time", "project_id",
                                                 "flow_id"))


def running_run_ages(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Runs still shown as running and how long they have run."""
    return runs.running_run_ages(_runs(spark, tables_dir, run, "project_id", "flow_id", "start_time"), run.as_of)


def flow_failure_streaks(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Current and longest failure streak of each flow."""
    return runs.flow_failure_streaks(_runs(spark, tables_dir, run, "project_id", "flow_id", "submit_time"))


# --- row counts ------------------------------------------------------------

def latest_count(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Latest recorded count per table and day."""
    return counts.latest_count(load_table(spark, tables_dir, "table_counts"))


def count_ratio(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Day-over-day count ratio of every table on every day."""
    return counts.count_ratio(load_table(spark, tables_dir, "table_counts")).drop("table_desc")


def row_count_monitor(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """The monitored day's counts against the previous day's."""
    return counts.day_counts(load_table(spark, tables_dir, "table_counts"), run.day)


def count_digest(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """The daily count message of every day."""
    return counts.count_digest(load_table(spark, tables_dir, "table_counts"))


def count_gaps(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Days a monitored table has no count between its first and last counted day."""
    return counts.count_gaps(load_table(spark, tables_dir, "table_counts"))


def stats_vs_counts(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Stored metastore row counts against exact monitor counts."""
    return counts.stats_vs_counts(load_table(spark, tables_dir, "table_params"),
                                  load_table(spark, tables_dir, "table_counts"))


#: Tables whose rows the count monitor counts.
COUNTED_TABLES = ("flow_runs", "job_logs", "lock_samples", "source_orders")


def table_row_counts(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN,
                     tables: tuple = COUNTED_TABLES) -> DataFrame:
    """Exact row count of each listed table with its catalog description ('' when none)."""
    counted = [tuple(r) for r in footer_counts(spark, tables_dir, tables).collect()]
    per_table = spark.createDataFrame(counted, "table_name string, table_cnt bigint")
    desc = load_table(spark, tables_dir, "catalog_columns").where(F.col("table_name").isin(list(tables))) \
        .groupBy("table_name").agg(F.max("table_comment").alias("table_desc"))
    return per_table.join(desc, "table_name", "left").select(
        "table_name", F.coalesce("table_desc", F.lit("")).alias("table_desc"), "table_cnt")


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, coalesce((SELECT max(table_comment) FROM catalog_columns
  WHERE table_name = '{t}'), '') AS table_desc, (SELECT count(*) FROM {t}) AS table_cnt""" for t in COUNTED_TABLES)


# --- catalogs and statistics -----------------------------------------------

def _catalog(spark, tables_dir):
    return load_table(spark, tables_dir, "catalog_columns")


def catalog_mysql(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Common column catalog of the MySQL sources."""
    return catalog.catalog_mysql(_catalog(spark, tables_dir))


def catalog_hive(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Common column catalog of the warehouse, with layers."""
    return catalog.catalog_hive(_catalog(spark, tables_dir))


def catalog_postgres(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Common column catalog of the analytic database's public schema."""
    return catalog.catalog_postgres(_catalog(spark, tables_dir))


def classify_layer(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Layer and rank of every warehouse table."""
    return catalog.classify_layer(_catalog(spark, tables_dir))


def column_spec(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Design-manual column rows of the analytic database."""
    return catalog.column_spec(_catalog(spark, tables_dir))


def design_manual(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """The design manual: numbered headings with column rows, plus tables lacking metadata."""
    return catalog.design_manual(_catalog(spark, tables_dir))


def select_tables(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Tables with columns in each captured database, less the deny list."""
    return catalog.select_tables(_catalog(spark, tables_dir), run.deny_tables)


def ods_target_schema(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Planned ODS snapshot table columns of each MySQL source table."""
    return catalog.ods_target_schema(_catalog(spark, tables_dir))


def ods_ddl(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """One drop-and-create ORC statement per MySQL source table's ODS snapshot table."""
    return catalog.ods_ddl_statements(catalog.ods_target_schema(_catalog(spark, tables_dir)), _catalog(spark, tables_dir))


def table_statistics(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Stored row count and raw size of each warehouse table's latest capture."""
    return statistics.table_statistics(load_table(spark, tables_dir, "table_params"))


def growth_lookup(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Row and byte totals of each warehouse table at the configured capture time."""
    return statistics.growth_lookup(statistics.hive_tables(_catalog(spark, tables_dir)),
                                    load_table(spark, tables_dir, "table_params"), run.growth_at)


# --- dictionary ---------------------------------------------------------------

def _entries(spark, tables_dir):
    return dictionary.normalize_book(load_table(spark, tables_dir, "data_dictionary"))


def normalize_dictionary(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Cleaned maintained dictionary entries."""
    return dictionary.normalize_dictionary(load_table(spark, tables_dir, "data_dictionary"))


def missing_tables(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Live tables the maintained dictionary lacks."""
    return dictionary.missing_tables(_catalog(spark, tables_dir), _entries(spark, tables_dir),
                                     run.deny_prefixes, run.allow_prefixes).drop("catalog_db")


def dictionary_add(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """The dictionary with missing tables added and all rows renumbered."""
    entries = _entries(spark, tables_dir)
    missing = dictionary.missing_tables(_catalog(spark, tables_dir), entries, run.deny_prefixes, run.allow_prefixes)
    return dictionary.dictionary_add(entries, missing).drop("db_name")


def dictionary_refresh(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Each entry's comment and column count refreshed from its live catalog."""
    return dictionary.dictionary_refresh(_entries(spark, tables_dir), _catalog(spark, tables_dir))


def dictionary_manual_merge(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Hand-kept fields copied from the manual book onto maintained entries."""
    return dictionary.dictionary_manual_merge(load_table(spark, tables_dir, "data_dictionary"))


def layer_spans(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """First and last row and entry count of each dictionary layer."""
    return dictionary.layer_spans(_entries(spark, tables_dir))


def dictionary_orphans(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Dictionary entries whose table exists in neither live catalog."""
    return dictionary.dictionary_orphans(_entries(spark, tables_dir), _catalog(spark, tables_dir))


# --- locks ----------------------------------------------------------------------

def lock_blocker_report(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Waiter/holder pairs per capture and relation."""
    return locks.lock_blocker_report(load_table(spark, tables_dir, "lock_samples"))


def lock_wait_by_table(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Lock contention per relation over all captures."""
    return locks.lock_wait_by_table(load_table(spark, tables_dir, "lock_samples"))


def lock_blocking_pids(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Distinct sessions blocking another session, per lock capture (report only)."""
    return locks.blocking_pids(load_table(spark, tables_dir, "lock_samples"))


def lock_wait_chains(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Transitive waits and deadlocks per capture."""
    return locks.lock_wait_chains(load_table(spark, tables_dir, "lock_samples"))


# --- stored responses, pages and logs ------------------------------------------

def _payloads(spark, tables_dir):
    return load_table(spark, tables_dir, "scheduler_payloads")


def _pages(spark, tables_dir):
    return load_table(spark, tables_dir, "scheduler_pages")


def parse_project_payloads(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Projects from stored project-list responses."""
    return payloads.parse_project_payloads(_payloads(spark, tables_dir))


def parse_flow_payloads(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Project flows from stored flow-list responses."""
    return payloads.parse_flow_payloads(_payloads(spark, tables_dir))


def parse_schedule_payloads(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Scheduled flows from stored schedule responses."""
    return payloads.parse_schedule_payloads(_payloads(spark, tables_dir))


def parse_execution_payloads(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Executions from stored execution-list responses."""
    return payloads.parse_execution_payloads(_payloads(spark, tables_dir))


def parse_flow_node_payloads(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Job nodes from stored flow-graph responses."""
    return payloads.parse_flow_node_payloads(_payloads(spark, tables_dir))


def payload_quarantine(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Stored responses that cannot be parsed for their kind."""
    return payloads.payload_quarantine(_payloads(spark, tables_dir))


def extract_schedule_rows(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Flow and next execution time of each schedule-page row."""
    return pages.extract_schedule_rows(_pages(spark, tables_dir)).drop("fetched_at")


def extract_project_descriptions(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Each project's description from its stored page."""
    return pages.extract_project_descriptions(_pages(spark, tables_dir))


def flows_due_tomorrow(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Flows due the day after each schedule-page capture day."""
    return pages.flows_due_next_day(_pages(spark, tables_dir))


def missed_schedules(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Due flows with no run submitted on their due day.

    Only runs submitted within the span of due days can match, so only
    executions with a fetched row in that span are reduced to their current
    row (the span's two bounds are the only values brought to the driver).
    """
    due = pages.flows_due_next_day(_pages(spark, tables_dir))
    if run.current_runs_path:
        return scheduler.missed_schedules(due, _runs(spark, tables_dir, run, "flow_id", "submit_time"))
    span = due.agg(F.min("due_day").alias("lo"), F.max("due_day").alias("hi")).first()
    if span["lo"] is None:
        return due.select("due_day", "flow_id", "next_execution_time")
    lo = epoch_millis(str(span["lo"]))
    hi = epoch_millis(str(span["hi"])) + MS_PER_DAY
    submitted = runs.current_runs_within(load_table(spark, tables_dir, "flow_runs"), "submit_time", lo, hi,
                                        ["flow_id", "submit_time"])
    return scheduler.missed_schedules(due, submitted)


def run_health_monitor(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """The monitored day's run health against the flows expected that day."""
    pg = _pages(spark, tables_dir)
    return scheduler.run_health(_runs_started_on_day(spark, tables_dir, run, "flow_id", "project_id", "start_time"),
                                pages.flows_due_next_day(pg), pg, run.day)


def run_health_digest(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """The run-health message of the monitored day (running count left out when 0)."""
    return scheduler.health_digest(run_health_monitor(spark, tables_dir, run))


def execution_payload_reconcile(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Stored execution responses against the run history."""
    return scheduler.execution_payload_reconcile(payloads.parse_execution_payloads(_payloads(spark, tables_dir)),
                                                 _runs(spark, tables_dir, run, "submit_time", "start_time"))


def project_flow_inventory(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Flows, schedules, job nodes and runs per project."""
    p = _payloads(spark, tables_dir)
    return scheduler.project_flow_inventory(
        payloads.parse_project_payloads(p), payloads.parse_flow_payloads(p), payloads.parse_schedule_payloads(p),
        payloads.parse_flow_node_payloads(p), _runs(spark, tables_dir, run, "project_id", "submit_time"))


def project_dimension(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """The project dimension rows (id, name, description, first flow, cron)."""
    p = _payloads(spark, tables_dir)
    return scheduler.project_dimension(
        payloads.parse_project_payloads(p), pages.extract_project_descriptions(_pages(spark, tables_dir)),
        payloads.parse_flow_payloads(p), payloads.parse_schedule_payloads(p))


def job_dependency_levels(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Depth and downstream count of each job in its flow graph."""
    return scheduler.job_dependency_levels(payloads.parse_flow_node_payloads(_payloads(spark, tables_dir)))


def last_job_log(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Each logged job's log in the newest run of its flow."""
    return scheduler.last_job_log(_runs(spark, tables_dir, run, "project_name", "flow_id", "submit_time"),
                                  load_table(spark, tables_dir, "job_logs"),
                                  payloads.parse_flow_node_payloads(_payloads(spark, tables_dir)))


def failed_run_error_lines(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Error lines of the job logs of failed runs."""
    return logs.failed_run_error_lines(_runs(spark, tables_dir, run, "flow_id"), load_table(spark, tables_dir, "job_logs"))


def job_log_error_summary(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Error and warning totals of each job's logs."""
    return logs.job_log_error_summary(load_table(spark, tables_dir, "job_logs"))


# --- retention and ingest checks --------------------------------------------------

def expired_partitions(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Dated folders beyond the newest ``keep_partitions`` per table."""
    return partitions.expired_partitions(load_table(spark, tables_dir, "partition_dirs"), run.keep_partitions)


def ods_conform(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """``source_orders`` in ODS form with audit columns."""
    return ingest.ods_conform(load_table(spark, tables_dir, "source_orders"), run.loaded_at)


def error_limit_gate(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Whether ``source_orders`` may be copied under the error limits."""
    return ingest.error_limit_verdict(load_table(spark, tables_dir, "source_orders"), ingest.SOURCE_ORDERS_RULES,
                                      run.max_bad_records, run.max_bad_fraction)


# --- service levels and trends --------------------------------------------------------

def schedule_drift(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Delay between each announced execution and the run that answered it."""
    return service.schedule_drift(pages.announced_runs(_pages(spark, tables_dir)),
                                  _runs(spark, tables_dir, run, "project_name", "flow_id", "submit_time"))


def flow_sla_breaches(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Runs that broke their flow's agreed duration or due time."""
    current = _runs(spark, tables_dir, run, "project_id", "flow_id", "submit_time", "start_time")
    return service.sla_breaches(current, load_table(spark, tables_dir, "flow_sla"), run.as_of)


def table_growth_trend(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Growth of each table per day and the days until it reaches the size limit."""
    return statistics.table_growth_trend(load_table(spark, tables_dir, "table_params"), run.size_limit)


def cron_coverage(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Starts that each flow's cron expression asks for in a week against the runs submitted."""
    first = epoch_millis(str(run.week_start))
    submitted = runs.current_runs_within(load_table(spark, tables_dir, "flow_runs"), "submit_time", first,
                                         first + 7 * MS_PER_DAY, ["project_id", "flow_id", "submit_time"])
    return service.cron_coverage(payloads.parse_schedule_payloads(_payloads(spark, tables_dir)), submitted, run.week_start)


def run_concurrency_by_hour(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Runs going per hour, the most at once, and the run time that fell into it."""
    return service.run_concurrency_by_hour(_runs(spark, tables_dir, run, "start_time"), run.as_of)


def error_signatures(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Recurring error messages of all job logs."""
    return logs.error_signatures(load_table(spark, tables_dir, "job_logs"), _runs(spark, tables_dir, run, "submit_time"))


def failed_run_root_jobs(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """The jobs at which each failed run's failure began."""
    return logs.failed_run_root_jobs(_runs(spark, tables_dir, run, "project_id", "project_name", "flow_id"),
                                     load_table(spark, tables_dir, "job_logs"),
                                     payloads.parse_flow_node_payloads(_payloads(spark, tables_dir)))


def source_table_impact(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """The jobs that read each source table, and all that wait for them."""
    return paths.source_table_impact(load_table(spark, tables_dir, "job_logs"),
                                     _runs(spark, tables_dir, run, "project_name", "flow_id", "submit_time"),
                                     payloads.parse_flow_node_payloads(_payloads(spark, tables_dir)))


def run_critical_path(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """How long each job of a run took and how much longer it could take without delaying the run."""
    return paths.run_critical_path(load_table(spark, tables_dir, "job_logs"), _runs(spark, tables_dir, run, "project_name", "flow_id"),
                                   payloads.parse_flow_node_payloads(_payloads(spark, tables_dir)))


def metadata_gaps(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Live tables that lack comments, with the person responsible."""
    return dictionary.metadata_gaps(_catalog(spark, tables_dir), dictionary_manual_merge(spark, tables_dir, run))
