"""Property tests: column functions against plain-Python definitions on generated values."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dwkeeper.functions.numbers import ratio_e4
from dwkeeper.functions.times import utc_text_from_millis
from dwkeeper.session import new_work_dir
from dwkeeper.sources import text_export

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def half_up_e4(n: int, p: int | None) -> int:
    if not p:
        return 0
    q = Fraction(n, p) * 10000
    return int(q + Fraction(1, 2)) if q >= 0 else -int(-q + Fraction(1, 2))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10**13), st.one_of(st.none(), st.integers(0, 10**13))),
                min_size=1, max_size=60))
def test_ratio_matches_exact_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "n bigint, p bigint")
    got = [r.e for r in df.select(ratio_e4(F.col("n"), F.col("p")).alias("e")).collect()]
    assert got == [half_up_e4(n, p) for n, p in pairs]


@SETTINGS
@given(st.lists(st.integers(0, 4_102_444_800_000), min_size=1, max_size=60))
def test_epoch_text_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ms bigint")
    got = [r.t for r in df.select(utc_text_from_millis(F.col("ms")).alias("t")).collect()]
    expected = [(dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=v)).strftime("%Y-%m-%d %H:%M:%S")
                for v in values]
    assert got == expected


# Generated text: any characters, including separators, backslashes and line breaks.
TEXT = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12),
                 st.sampled_from(["\\N", "|", "\\", "\\x7C", "\n", "\r\n", "", " "]))


@SETTINGS
@given(st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=30))
def test_text_export_round_trip(spark, rows):
    data = [(str(i), a, b) for i, (a, b) in enumerate(rows)]
    df = spark.createDataFrame(data, "id string, a string, b string")
    path = new_work_dir(spark, "prop-export") + "/out"
    text_export.export_text(df, path, ["id", "a", "b"], "|")
    back = text_export.read_text(spark, path, ["id", "a", "b"], "|").collect()
    assert sorted(map(tuple, back)) == sorted(data)
