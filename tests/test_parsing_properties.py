"""Price, date and time parsing against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import math
import re
from decimal import Decimal

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickframe.functions.ticks import cast_price, event_time, parse_trading_date

SETTINGS = settings(max_examples=6, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))

DECIMAL = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
TIME = re.compile(r"([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])(?:\.([0-9]{1,3}))?")
SPACE = " \t\n\r\f\v"


def nearest_float32(text: str) -> float:
    """The float32 nearest to the exact decimal value (ties to even), or +/- inf."""
    exact = Decimal(text)
    guess = np.float32(float(text))
    if math.isinf(guess):
        return float(guess)
    best = None
    for cand in (np.nextafter(guess, np.float32(-np.inf)), guess, np.nextafter(guess, np.float32(np.inf))):
        if math.isinf(cand):
            continue
        dist = abs(Decimal(float(cand)) - exact)
        key = (dist, int(np.array(cand).view(np.uint32)) & 1)
        if best is None or key < best[0]:
            best = (key, float(cand))
    return best[1]


def price_rule(text):
    if text is None:
        return None
    core = text.strip(SPACE)
    if DECIMAL.fullmatch(core):
        return nearest_float32(core)
    if core == "NaN":
        return "nan"
    return None


def date_rule(text):
    if text is None or not re.fullmatch(r"[0-9]{2}-[0-9]{2}-[0-9]{4}", text):
        return None
    try:
        return dt.date(int(text[6:]), int(text[3:5]), int(text[:2]))
    except ValueError:
        return None


def time_rule(day, text):
    if day is None or text is None:
        return None
    m = TIME.fullmatch(text.strip(SPACE))
    if not m:
        return None
    ms = int((m.group(4) or "").ljust(3, "0"))
    return dt.datetime(day.year, day.month, day.day, int(m.group(1)), int(m.group(2)), int(m.group(3)), ms * 1000)


pad = st.sampled_from(["", " ", "  ", "\t"])
price_text = st.one_of(
    st.builds(lambda a, n, b: a + n + b, pad, st.from_regex(DECIMAL, fullmatch=True), pad),
    st.sampled_from(["NaN", " NaN ", "nan", "Infinity", "1f", "0x10", "", "abc", "1e50", "-1e50", "1e-50", "5.", ".5"]),
    st.text(alphabet="0123456789.eE+- ab", max_size=8),
    st.none(),
)
date_text = st.one_of(
    st.builds(lambda d, m, y: f"{d:02d}-{m:02d}-{y:04d}", st.integers(0, 35), st.integers(0, 14), st.integers(1, 9999)),
    st.sampled_from(["3-3-2031", "2031-03-04", "29-02-2032", "29-02-2031", " 01-01-2031", ""]),
    st.none(),
)
time_text = st.one_of(
    st.builds(
        lambda a, h, m, s, f, b: f"{a}{h:02d}:{m:02d}:{s:02d}{f}{b}",
        pad, st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
        st.sampled_from(["", ".5", ".25", ".125", ".1234", "."]), pad,
    ),
    st.sampled_from(["9:5:3", "  ", "", "09:05", "24:00:00"]),
    st.none(),
)


@SETTINGS
@given(rows=st.lists(st.tuples(price_text, date_text, time_text), min_size=1, max_size=40))
def test_parsers_follow_the_rules(spark, rows):
    df = spark.createDataFrame(rows, "p string, d string, t string")
    out = df.select(
        "p", "d", "t",
        cast_price("p").alias("price"),
        parse_trading_date("d").alias("day"),
    ).withColumn("ts", event_time("day", "t")).collect()
    for r in out:
        want = price_rule(r.p)
        got = "nan" if r.price is not None and math.isnan(r.price) else r.price
        assert got == want, (r.p, got, want)
        assert r.day == date_rule(r.d), (r.d, r.day)
        assert r.ts == time_rule(r.day, r.t), (r.d, r.t, r.ts)
