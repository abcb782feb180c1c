"""Column functions and single operators on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from dwkeeper.functions.numbers import ratio_e4, ratio_text, ratio_value
from dwkeeper.functions.status import run_bucket, status_name
from dwkeeper.functions.text import html_text, strip_spaces
from dwkeeper.functions.times import utc_date_from_millis, utc_text_from_millis
from dwkeeper.operators import  partitions
from dwkeeper.operators.numbering import number_rows


def test_ratio_rounds_half_up_on_integers(spark):
    rows = [(1, 32), (150, 100), (5, 0), (7, None), (2, 3), (10**15, 3), (1, 160), (0, 9)]
    df = spark.createDataFrame(rows, "n bigint, p bigint")
    e4 = ratio_e4(F.col("n"), F.col("p"))
    got = [(r.v, r.t) for r in df.select(ratio_value(e4).alias("v"), ratio_text(e4).alias("t")).collect()]
    assert got[0] == (0.0313, "0.0313")
    assert got[1] == (1.5, "1.5000")
    assert got[2] == (0.0, "0.0000")
    assert got[3] == (0.0, "0.0000")
    assert got[4] == (0.6667, "0.6667")
    assert got[5][1] == "333333333333333.3333"
    assert got[6] == (0.0063, "0.0063")
    assert got[7] == (0.0, "0.0000")


def test_epoch_text_drops_millis_and_keeps_minus_one(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        df = spark.createDataFrame([(1704067200999,), (-1,), (1704153599000,)], "ms bigint")
        got = df.select(utc_text_from_millis(F.col("ms")).alias("t"), utc_date_from_millis(F.col("ms")).alias("d")) \
            .collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[0].t == "2024-01-01 00:00:00" and got[0].d == dt.date(2024, 1, 1)
    assert got[1].t == "-1"
    assert got[2].t == "2024-01-01 23:59:59"


def test_status_names_and_buckets(spark):
    df = spark.createDataFrame([(110,), (50,), (30,), (120,), (999,)], "s int")
    got = df.select(status_name(F.col("s")).alias("n"), run_bucket(F.col("s")).alias("b")).collect()
    assert [(r.n, r.b) for r in got] == [("Queued", "not_succeeded"), ("Succeed", "succeeded"),
                                         ("Running", "running"), ("Failed, treated as success", "not_succeeded"),
                                         (None, "not_succeeded")]


def test_strip_spaces_handles_unicode_spaces(spark):
    df = spark.createDataFrame([("　 name\t ",), ("\xa0x y ",), ("",), (None,)], "v string")
    got = [r.v for r in df.select(strip_spaces(F.col("v")).alias("v")).collect()]
    assert got == ["name", "x y", "", None]


def test_html_text(spark):
    df = spark.createDataFrame([("  <a href='x'>a &amp;lt; b</a> ",), ("<b></b>",)], "h string")
    assert [r.t for r in df.select(html_text(F.col("h")).alias("t")).collect()] == ["a &lt; b", ""]


def test_expired_partitions_go_by_count(spark):
    names = ["20240101", "20240105", "20240301", "20230229", "latest", "2024011", "20240301_bak", "2024-03-01"]
    df = spark.createDataFrame([("t", n) for n in names] + [("t", "20240101")], "table_name string, name string")
    got = partitions.expired_partitions(df, keep=2).collect()
    assert [(r.name, r.rank) for r in got] == [("20240101", 3)]


def test_number_rows_matches_a_sort(spark):
    keys = [f"k{i:04d}" for i in range(0, 500, 3)] + ["", "Z", "a", "é"]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(7)
    got = sorted((r.row_no, r.k) for r in number_rows(df, ["k"], "row_no", partitions=5).collect())
    expected = list(enumerate(sorted(keys, key=lambda s: s.encode()), start=1))
    assert got == expected


def test_failure_streaks_cross_time_buckets(spark):
    from dwkeeper.operators.runs import flow_failure_streaks
    import random
    rnd = random.Random(7)
    rows, expected = [], {}
    for flow in ("hot", "cold", "allfail", "none"):
        statuses = []
        for i in range(400 if flow == "hot" else 30):
            st = 70 if flow == "allfail" else 50 if flow == "none" else rnd.choice([70, 70, 70, 50, 30])
            statuses.append(st)
            # Runs every few minutes, so streaks cross hour buckets; two runs share a submit time.
            rows.append((i, 1, flow, st, 1_700_000_000_000 + (i // 2) * 7 * 60_000))
        best = cur = 0
        for st in statuses:
            cur = cur + 1 if st == 70 else 0
            best = max(best, cur)
        if best:
            expected[flow] = (cur, best)
    df = spark.createDataFrame(rows, "exec_id bigint, project_id bigint, flow_id string, status int, submit_time bigint")
    got = {r.flow_id: (r.current_streak, r.longest_streak) for r in flow_failure_streaks(df).collect()}
    assert got == expected


def test_entities_are_decoded_once(spark):
    cases = {"caf&eacute; &#20013;&#x6587; &#x1F600;": "café 中文 😀", "&amp;lt; &amp;#65;": "&lt; &#65;", "a & b &nosuch; &#0; &#xD800;": "a & b &nosuch; &#0; &#xD800;",
             "&apos;&quot;&#39;": "'\"'", "": "", "plain": "plain"}
    df = spark.createDataFrame([(h,) for h in [*cases, None]], "h string")
    assert [r.t for r in df.select(html_text(F.col("h")).alias("t")).collect()] == [*cases.values(), None]
