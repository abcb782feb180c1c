"""Impact of source tables and critical paths against searches over all chains."""

from __future__ import annotations

import random

from dwkeeper.operators import paths

NODES = "project_name string, flow_id string, job_id string, upstream array<string>"
RUNS = "exec_id long, project_name string, flow_id string, submit_time long"
LOGS = "exec_id long, job_id string, attempt int, log_text string"


def log(seconds: int | None) -> str:
    """A log made up for the test, whose times span the given seconds."""
    if seconds is None:
        return "no time here\n  01-01-2026 00:00:00 UTC\n99-99-2026 00:00:00 UTC broken"
    return f"01-01-2026 10:00:00 UTC INFO start\nline\n01-01-2026 10:{seconds // 60:02d}:{seconds % 60:02d} UTC INFO end"


def chains(jobs: set[str], waits: dict[str, set[str]]) -> list[list[str]]:
    found, open_ends = [], [[j] for j in jobs]
    while open_ends:
        found += open_ends
        open_ends = [[*c, j] for c in open_ends for j in jobs if c[-1] in waits.get(j, ())]
    return found


def test_slack_equals_a_search_over_all_chains(spark):
    draw, nodes, runs, logs, expected = random.Random(7), [], [], [], set()
    for f in range(8):
        names = [f"j{i}" for i in range(draw.randint(1, 7))]
        waits = {b: {a for a in names[:i] if draw.random() < 0.4} for i, b in enumerate(names)}
        waits["j0"] = {"only upstream"}
        nodes += [("p", f"f{f}", j, sorted(ups)) for j, ups in waits.items()]
        for run in (10 * f, 10 * f + 1):
            runs.append((run, "p", f"f{f}", 0))
            took = {j: draw.choice([None, 0, 5, 70, 200]) for j in [*names, "not in the flow"] if draw.random() < 0.8}
            logs += [(run, j, 1, log(s)) for j, s in took.items()] * 2
            lengths = [(sum(took.get(j) or 0 for j in c), c) for c in chains({*names, *took, "only upstream"}, waits)]
            longest = max(n for n, _ in lengths)
            expected |= {(run, j, s or 0, longest - max(n for n, c in lengths if j in c)) for j, s in took.items()}
    nodes += [("p", "ring", "a", ["b"]), ("p", "ring", "b", ["a"]), ("p", "self", "a", ["a"])]
    runs += [(900, "p", "ring", 0), (901, "p", "self", 0), (902, "p", "unknown", 0)]
    logs += [(900, "c", 1, log(5)), (901, "a", 1, log(6)), (902, "a", 1, log(7)), (902, "b", 1, log(3)), (999, "a", 1, log(1))]
    expected |= {(900, "c", 5, None), (901, "a", 6, None), (902, "a", 7, 0), (902, "b", 3, 4)}
    found = paths.run_critical_path(spark.createDataFrame(logs, LOGS), spark.createDataFrame(runs, RUNS),
                                    spark.createDataFrame(nodes, NODES)).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_attempts_of_a_job_are_timed_together(spark):
    logs = [(1, "a", 1, "01-01-2026 23:59:50 UTC x"), (1, "a", 2, "02-01-2026 00:00:20 UTC y\n31-02-2026 00:00:00 UTC"), (1, "b", 1, "")]
    assert {tuple(r) for r in paths.job_durations(spark.createDataFrame(logs, LOGS)).collect()} == {(1, "a", 30), (1, "b", 0)}


def test_impact_reaches_the_jobs_that_wait(spark):
    nodes = [("p", "f", "load", []), ("p", "f", "clean", ["load"]), ("p", "f", "report", ["clean", "load"]), ("p", "f", "mail", ["report"]),
             ("p", "f", "load2", ["mail"]), ("p", "f", "load", ["load2"]), ("q", "f", "clean", ["load"])]
    text = "INFO read 12 records from source table orders\nread x records from source table no\nRead 1 records from source table no"
    logs = [(1, "load", 1, text), (2, "load", 1, text), (2, "load2", 1, "read 0 records from source table orders now"), (7, "load", 1, text)]
    found = paths.source_table_impact(spark.createDataFrame(logs, LOGS), spark.createDataFrame([(1, "p", "f", 50), (2, "p", "f", 40)], RUNS),
                                      spark.createDataFrame(nodes, NODES)).collect()
    assert {tuple(r) for r in found} == {("orders", "p", "f", j, h, t) for j, h, t in (
        ("load", 0, 50), ("load2", 0, 40), ("clean", 1, None), ("report", 1, None), ("mail", 2, None))}
