"""Column functions against plain Python definitions on generated text."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickframe.functions.columns import normalize_symbol, parse_number

DECIMAL = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def expected_number(s):
    if s is None or not DECIMAL.match(s):
        return None
    v = float(s.strip())
    return v if math.isfinite(v) else None


numbers = st.one_of(
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.integers(-10**12, 10**12).map(str),
    st.from_regex(r"\s?[+-]?\d{1,6}(\.\d{0,4})?([eE][+-]?\d{1,3})?\s?", fullmatch=True),
    st.sampled_from(["n/a", "Infinity", "NaN", "", ".", "1e", "--1", "1.2.3", "0x10", " 7 "]),
    st.none(),
)
symbols = st.one_of(st.text(alphabet="abcXYZ.- 09", max_size=8), st.none())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(numbers, symbols), min_size=1, max_size=40))
def test_parse_number_and_normalize_symbol(spark, rows):
    df = spark.createDataFrame(rows, "s string, t string")
    got = df.select(parse_number("s").alias("v"), normalize_symbol("t").alias("u")).collect()
    for (s, t), r in zip(rows, got):
        assert r.v == expected_number(s) or (r.v is None and expected_number(s) is None), s
        assert r.u == (None if t is None else t.strip().upper().replace(".", "-")), t
