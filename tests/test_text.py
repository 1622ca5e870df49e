"""LIKE patterns with escapes."""

from __future__ import annotations

import pytest

from skillscope.functions.text import like_ci


@pytest.mark.parametrize(
    ("pattern", "matches"),
    [
        (r"\Java%", ["Java dev"]),
        (r"100\%", ["100%"]),
        (r"a\_b", ["A_b"]),
        ("a_b", ["A_b", "axb"]),
        (r"c:\\%", ["C:\\temp"]),
        ("end\\", ["end\\"]),
    ],
)
def test_like_escapes(spark, pattern, matches):
    titles = ["Java dev", "100%", "1000", "A_b", "axb", "C:\\temp", "end\\", None]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    assert [r.title for r in df.where(like_ci("title", pattern)).collect()] == matches
