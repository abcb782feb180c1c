"""How runs keep to what was announced and agreed, and how many go at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwkeeper.functions.times import epoch_millis
from dwkeeper.operators.cron import starts_within

HOUR_MS = 3_600_000


def schedule_drift(announced: DataFrame, runs: DataFrame) -> DataFrame:
    """For each announced execution the run that answered it and its delay in seconds.

    ``announced``: project_name, flow_id, announced_at. ``runs``: current runs. The answer is the
    flow's first run submitted from that time on and before the flow's next announcement; without
    one, ``exec_id`` and ``delay_s`` are NULL. One pass over each flow's times in order gives every
    run the announcement before it, so no run meets all announcements.
    """
    flow = ["project_name", "flow_id"]
    marks = announced.select(*flow, F.unix_millis("announced_at").alias("at"), F.lit(None).cast("long").alias("exec_id"))
    times = marks.unionByName(runs.select(*flow, F.col("submit_time").alias("at"), "exec_id"))
    order = Window.partitionBy(*flow).orderBy("at", F.col("exec_id").isNotNull(), "exec_id")
    latest = F.last(F.when(F.col("exec_id").isNull(), F.col("at")), ignorenulls=True).over(order)
    answers = times.withColumn("announced", latest).where("exec_id is not null and announced is not null").groupBy(
        *flow, "announced").agg(F.min(F.struct("at", "exec_id")).alias("run"))
    joined = announced.withColumn("announced", F.unix_millis("announced_at")).join(answers, [*flow, "announced"], "left")
    return joined.select(*flow, "announced_at", "run.exec_id",
                         ((F.col("run.at") - F.col("announced")) / 1000).cast("double").alias("delay_s"))


def sla_breaches(runs: DataFrame, levels: DataFrame, as_of: str) -> DataFrame:
    """Runs that took longer than agreed or ended after the agreed time of their submit day.

    ``levels``: project_id, flow_id, max_duration_s, due_by (``HH:mm`` UTC; other text counts as none).
    A run that hasn't ended is measured up to ``as_of``. Meeting a limit exactly is no breach.
    """
    finish = F.when(F.col("end_time") > 0, F.col("end_time")).otherwise(epoch_millis(as_of))
    duration = F.when(F.col("start_time") > 0, (finish - F.col("start_time")) / 1000).cast("double")
    minutes = F.when(F.col("due_by").rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"),
                     F.substring("due_by", 1, 2).try_cast("int") * 60 + F.substring("due_by", 4, 2).try_cast("int"))
    day = F.floor(F.col("submit_time") / 86_400_000) * 86_400_000
    deadline = day + minutes * 60_000
    return runs.join(levels, ["project_id", "flow_id"]).select(
        "exec_id", "project_id", "flow_id", duration.alias("duration_s"), F.timestamp_millis(deadline).alias("deadline"),
        F.coalesce(duration > F.col("max_duration_s"), F.lit(False)).alias("too_long"),
        F.coalesce(finish > deadline, F.lit(False)).alias("too_late")).where("too_long or too_late")


def cron_coverage(schedules: DataFrame, runs: DataFrame, first_day: dt.date, days: int = 7) -> DataFrame:
    """Each scheduled flow's expected starts in a span of days, its submitted runs and how many are missing.

    ``schedules``: project_id, flow_id, cron_expression. ``runs``: current runs submitted in the span.
    ``expected`` and ``missing`` are NULL where the expression can't be read.
    """
    span = [first_day + dt.timedelta(days=n) for n in range(days)]
    actual = runs.groupBy("project_id", "flow_id").agg(F.count("*").alias("runs"))
    return schedules.join(actual, ["project_id", "flow_id"], "left").select(
        "project_id", "flow_id", "cron_expression", starts_within(F.col("cron_expression"), span).alias("expected"),
        F.coalesce("runs", F.lit(0)).cast("long").alias("actual")).withColumn(
        "missing", F.when(F.col("expected").isNotNull(), F.greatest(F.col("expected") - F.col("actual"), F.lit(0))))


def run_concurrency_by_hour(runs: DataFrame, as_of: str) -> DataFrame:
    """Per UTC hour with a run going: how many went in it, how many at once at most, and their seconds in it.

    A run goes from its start up to, not including, its end, or ``as_of`` without one. Runs are never
    spread over the hours they span: starts and ends are summed per millisecond and then per hour, and
    what is still going is carried from hour to hour. The last window holds one row per hour of history.
    """
    finish = F.when(F.col("end_time") > 0, F.col("end_time")).otherwise(epoch_millis(as_of))
    going = runs.where(F.col("start_time") > 0).select("start_time", finish.alias("finish")).where("finish > start_time")
    # An end on the hour belongs to the hour before, so each hour opens with the runs that go on in it.
    events = going.select(F.explode(F.array(
        F.struct(F.col("start_time").alias("at"), F.floor(F.col("start_time") / HOUR_MS).alias("hour"), F.lit(1).alias("step")),
        F.struct(F.col("finish").alias("at"), F.floor((F.col("finish") - 1) / HOUR_MS).alias("hour"), F.lit(-1).alias("step")),
    )).alias("e")).select("e.*")
    moments = events.groupBy("hour", "at").agg(F.sum("step").alias("net"), F.count_if(F.col("step") > 0).alias("started"))
    rising = moments.withColumn("level", F.sum("net").over(Window.partitionBy("hour").orderBy("at")))
    hours = rising.groupBy("hour").agg(
        F.sum("net").alias("net"), F.sum("started").alias("started"), F.greatest(F.max("level"), F.lit(0)).alias("rise"),
        F.sum(F.col("net") * ((F.col("hour") + 1) * HOUR_MS - F.col("at"))).alias("busy"))
    order = Window.orderBy("hour")
    carried = hours.withColumn("after", F.sum("net").over(order)).withColumn(
        "next", F.lead("hour").over(order)).withColumn("before", F.col("after") - F.col("net"))
    busy = carried.select("hour", (F.col("before") + F.col("started")).alias("runs"), (F.col("before") + F.col("rise")).alias("peak"),
                          (F.col("before") * HOUR_MS + F.col("busy")).alias("ms"))
    quiet = carried.where("after > 0 and next > hour + 1").select(
        F.explode(F.sequence(F.col("hour") + 1, F.col("next") - 1)).alias("hour"), F.col("after").alias("runs"),
        F.col("after").alias("peak"), (F.col("after") * HOUR_MS).alias("ms"))
    return busy.unionByName(quiet).where("runs > 0").select(
        F.timestamp_millis(F.col("hour") * HOUR_MS).alias("hour"), "runs", "peak", (F.col("ms") / 1000).cast("double").alias("busy_s"))
