"""Column functions agree with plain-Python statements of their rules on generated input."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from appgrove.functions.dates import epoch_seconds_to_ntz, epoch_text_to_ntz, months_since
from appgrove.functions.verticals import split_tags

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
EPOCH = dt.datetime(1970, 1, 1)


def _expected_split(text):
    if text is None or text == "":
        return []
    return text.split("|")


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab|é \\t", max_size=8)), min_size=1, max_size=20))
def test_split_tags_matches_python_split(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r.s for r in df.select(split_tags(F.col("v")).alias("s")).collect()]
    assert got == [_expected_split(t) for t in texts]


@SETTINGS
@given(st.lists(st.integers(min_value=-2_000_000_000, max_value=4_000_000_000), min_size=1, max_size=20))
def test_epoch_seconds_match_python(spark, seconds):
    df = spark.createDataFrame([(s, str(s)) for s in seconds], "s long, t string")
    got = df.select(epoch_seconds_to_ntz(F.col("s")).alias("a"), epoch_text_to_ntz(F.col("t")).alias("b")).collect()
    want = [EPOCH + dt.timedelta(seconds=s) for s in seconds]
    assert [r.a for r in got] == want
    assert [r.b for r in got] == want


@SETTINGS
@given(
    st.lists(st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 1, 1)), min_size=1, max_size=20),
    st.dates(min_value=dt.date(1950, 1, 1), max_value=dt.date(2050, 1, 1)),
)
def test_month_age_ignores_days(spark, stamps, as_of):
    df = spark.createDataFrame([(s,) for s in stamps], "d timestamp_ntz")
    got = [r.m for r in df.select(months_since(F.col("d"), as_of).alias("m")).collect()]
    assert got == [12 * (as_of.year - s.year) + as_of.month - s.month for s in stamps]
