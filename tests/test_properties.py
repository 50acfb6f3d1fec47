"""Property checks of the expression helpers against plain-Python statements of the rules.

Strings and numbers here are generated for the tests.
"""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.functions.expr import like, pct

ALPHABET = "ab%_\\. X"


def python_like(value: str, pattern: str) -> bool:
    """SQL LIKE without escape: % any run, _ one character, everything else literal."""
    rx = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in pattern)
    return re.fullmatch(rx, value, flags=re.DOTALL) is not None


@settings(max_examples=15, deadline=None)
@given(pattern=st.text(alphabet=ALPHABET, min_size=1, max_size=5),
       values=st.lists(st.text(alphabet=ALPHABET, max_size=6), min_size=1, max_size=30))
def test_like_matches_plain_python(spark, pattern, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.m for r in df.select(like(F.col("v"), pattern).alias("m")).collect()]
    assert got == [python_like(v, pattern) for v in values]


@settings(max_examples=10, deadline=None)
@given(pairs=st.lists(st.tuples(st.integers(-5000, 5000), st.integers(-5000, 5000)), min_size=1, max_size=50))
def test_pct_matches_python_round(spark, pairs):
    df = spark.createDataFrame(pairs, "p bigint, w bigint")
    got = [r.s for r in df.select(pct("p", "w").alias("s")).collect()]
    assert got == [0.0 if w == 0 else round(p / w * 100, 1) for p, w in pairs]
