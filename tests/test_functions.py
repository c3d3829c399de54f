"""Column expressions against plain-Python versions, including random inputs."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airshed.functions.months import is_valid_month, month_series, month_start

MONTH = re.compile(r"[0-9]{4}-(0?[1-9]|1[0-2])")

month_like = st.one_of(
    st.from_regex(r"\A[0-9]{4}[-/ ][0-9]{1,3}\Z"),
    st.sampled_from(["2024-3", "2024-03", "2024-13", "2024-00", "2024/02", "Feb 2024", "", " 2024-01", "2024-01\n"]),
    st.text(max_size=9),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(month_like, min_size=1, max_size=40))
def test_month_validation_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.ok for r in df.select(is_valid_month("s").alias("ok")).collect()]
    assert got == [MONTH.fullmatch(v) is not None for v in values]


def test_month_series_inclusive(spark):
    df = spark.createDataFrame([("2023-11", "2024-02"), ("2024-1", "2024-01"), ("2024-03", "2024-01"),
                                ("2024-13", "2024-01"), (None, "2024-01")], "a string, b string")
    got = [[str(d) for d in r.m] for r in df.select(month_series(month_start("a"), month_start("b")).alias("m")).collect()]
    assert got == [["2023-11-01", "2023-12-01", "2024-01-01", "2024-02-01"], ["2024-01-01"], [], [], []]
    assert df.select(F.count(month_start("a"))).first()[0] == 3
