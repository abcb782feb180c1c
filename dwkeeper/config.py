"""Run parameters of the bundled jobs.

Jobs never read the clock: the monitored day, load time and other moments are
parameters. ``DEFAULT_RUN`` is the run the bundled entry points use; pass a
different :class:`RunConfig` to run a job for another day.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class RunConfig:
    #: Day a daily monitor reports on (row counts, run health, latest runs).
    day: dt.date = dt.date(2026, 10, 25)
    #: Moment the monitors run; recorded as ``create_time`` in the count history.
    run_time: str = "2026-10-26 02:00:00"
    #: Moment used to age runs still shown as running.
    as_of: str = "2026-10-26 00:00:00"
    #: Snapshot partition loaded by the daily ingest, and the load time stamped on its rows.
    partition_day: str = "20261025"
    loaded_at: str = "2026-10-26 01:00:00"
    #: Capture time of the table-growth lookup.
    growth_at: str = "2026-10-20 06:00:00"
    #: Dated partitions kept per table by the retention rule.
    keep_partitions: int = 30
    #: Runs listed per flow in the recent-runs report.
    recent_runs: int = 5
    #: Exact table names left out of the table listing.
    deny_tables: tuple = ("t_trade_order_500000", "T_MEMBER_BALANCE_500001")
    #: Dictionary upkeep: primary-catalog names denied by prefix, secondary names allowed by prefix.
    deny_prefixes: tuple = ("tmp",)
    allow_prefixes: tuple = ("dws", "app")
    #: Runs submitted before this moment train the failure classifier; later ones are scored.
    train_cutoff: str = "2026-10-12 00:00:00"
    #: Rows exported for bulk load and the separator between them.
    export_columns: tuple = ("OrderId", "OrderNo", "Amount", "PayTime", "Remark")
    export_separator: str = "|"
    #: Error limits of a copy: bad records allowed and bad fraction allowed.
    max_bad_records: int | None = 0
    max_bad_fraction: float | None = 0.02
    #: Run fact table kept by the merge job (one row per execution); when set,
    #: run reports read it instead of reducing every fetched row again.
    current_runs_path: str | None = None
    #: Folder of the lasting warehouse that jobs add to; without it each job opens an empty one.
    warehouse: str | None = None
    #: First day of the week whose scheduled starts are compared with the submitted runs.
    week_start: dt.date = dt.date(2026, 10, 19)
    #: Bytes a warehouse table may reach before the growth report counts it as full.
    size_limit: int = 1_000_000_000
    extra: dict = field(default_factory=dict)

    def for_day(self, day: dt.date) -> RunConfig:
        """The same run for another monitored day: every date and time moves by as many days."""
        by = day - self.day

        def moved(text: str, form: str) -> str:
            return (dt.datetime.strptime(text, form) + by).strftime(form)

        times = {name: moved(getattr(self, name), "%Y-%m-%d %H:%M:%S")
                 for name in ("run_time", "as_of", "loaded_at", "growth_at", "train_cutoff")}
        return replace(self, day=day, week_start=self.week_start + by, partition_day=moved(self.partition_day, "%Y%m%d"), **times)


DEFAULT_RUN = RunConfig()
