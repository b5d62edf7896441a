"""The Spark reading rules agree with a plain-Python statement of them on generated text."""

import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerflow.functions import plain_decimal, sale_time, whole_number

NUMBER_CHARS = st.sampled_from(list("0123456789") + ["-", "+", ".", ",", " ", "a", "\t", "0"])
numbers = st.one_of(
    st.text(NUMBER_CHARS, max_size=8),
    st.builds(lambda a, b, pad: f"{pad}{a}.{b}{pad}", st.integers(-999, 999),
              st.sampled_from(["0", "00", "5", "25", "999"]), st.sampled_from(["", " ", "  "])),
    st.none())
dates = st.one_of(
    st.builds(lambda y, m, d, t: f"{y:04d}-{m:02d}-{d:02d}{t}", st.integers(2019, 2023),
              st.integers(0, 13), st.integers(0, 32),
              st.sampled_from(["", " 00:00:00", " 23:59:59", " 24:00:00", " 12:61:00", "T10:00:00",
                               " 7:00:00"])),
    st.text(st.sampled_from(list("0123456789- :")), max_size=20),
    st.none())


def python_whole(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.0+)?", t):
        return None
    return int(t.split(".")[0])


def python_decimal(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return None
    return Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def python_time(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?",
                                        text):
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S" if " " in text else "%Y-%m-%d")
    except ValueError:
        return None


SETTINGS = settings(max_examples=25, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(numbers, min_size=1, max_size=40))
def test_numbers_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(whole_number("t").alias("w"), plain_decimal("t").alias("d")).collect()
    assert [r.w for r in got] == [python_whole(t) for t in texts]
    assert [r.d for r in got] == [python_decimal(t) for t in texts]


@SETTINGS
@given(st.lists(dates, min_size=1, max_size=40))
def test_sale_times_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(sale_time("t")).collect()]
    assert got == [python_time(t) for t in texts]
