"""Scheduler status codes: names and outcome buckets."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status code -> display name, as the scheduler's run list shows it.
STATUS_NAMES = {
    10: "Ready", 20: "Preparing", 30: "Running", 40: "Paused", 50: "Succeed", 55: "Killing",
    60: "Killed", 70: "Failed", 80: "Failed Finishing", 90: "Skipped", 100: "Disabled",
    110: "Queued", 120: "Failed, treated as success", 125: "Cancelled",
}

# Status name as the scheduler API returns it -> status code.
STATUS_CODES_BY_API_NAME = {
    "READY": 10, "PREPARING": 20, "RUNNING": 30, "PAUSED": 40, "SUCCEEDED": 50, "KILLING": 55,
    "KILLED": 60, "FAILED": 70, "FAILED_FINISHING": 80, "SKIPPED": 90, "DISABLED": 100,
    "QUEUED": 110, "FAILED_SUCCEEDED": 120, "CANCELLED": 125,
}

SUCCEEDED = 50
RUNNING = 30
FAILED = 70

#: Statuses of runs that have not reached a final state.
UNFINISHED = (10, 20, 30, 40, 55, 100, 110)


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def status_name(status: Column) -> Column:
    """Display name of a status code; unknown codes give NULL."""
    return F.try_element_at(_literal_map(STATUS_NAMES), status)


def status_code_from_api_name(name: Column) -> Column:
    """Status code for an API status name such as ``SUCCEEDED``."""
    return F.try_element_at(_literal_map(STATUS_CODES_BY_API_NAME), name)


def run_bucket(status: Column) -> Column:
    """Outcome bucket: 'succeeded' (50), 'running' (30), else 'not_succeeded'."""
    return (F.when(status == SUCCEEDED, F.lit("succeeded"))
            .when(status == RUNNING, F.lit("running"))
            .otherwise(F.lit("not_succeeded")))


def status_name_sql(col: str) -> str:
    arms = " ".join(f"WHEN {k} THEN '{v}'" for k, v in STATUS_NAMES.items())
    return f"(CASE {col} {arms} END)"


def status_code_sql(col: str) -> str:
    arms = " ".join(f"WHEN '{k}' THEN {v}" for k, v in STATUS_CODES_BY_API_NAME.items())
    return f"(CASE {col} {arms} END)"
