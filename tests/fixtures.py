"""Small postings tables built by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from skillscope.schema import POSTINGS_SCHEMA

CRAWLED = dt.datetime(2022, 11, 30, 8, 0, 0)

# The golden fixture: eleven made-up postings that exercise repeats, blanks,
# slashes, null elements, empty and null stacks and every closing-date form.
GOLDEN_ROWS = [
    (1, "A", "Java Backend", ["Java", "SQL", "AWS"], "2022.12.10"),
    (2, "A", "JAVA Platform", ["Java", "SQL", "AWS"], "2022.12.10"),
    (3, "B", "Data Engineer", ["SQL", "Python", "CI/CD"], "상시"),
    (4, "C", "Analyst", ["Python", "SQL"], "2022.10.03"),
    (5, "C", "Analyst", ["SQL", "Python"], "2022.10.02"),
    (6, None, "DBA", ["SQL", "SQL", ""], "2022.12.31"),
    (7, "D", "JavaScript Dev", ["MySQL", "/bin/sh", None], "상시"),
    (8, "D", "DevOps", ["SQL", "CI/CD"], ""),
    (9, "E", "PM", [], "2022.11.15"),
    (10, "E", None, None, None),
    (11, "B", "BI", ["SQL"], "2023.01.01"),
]
GOLDEN_AS_OF = "2022-12-01 12:00:00"


def postings_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Postings from (posting_id, company, title, stack, closing text[,
    location, posted_on, crawled_at]) tuples."""
    full = []
    for r in rows:
        r = tuple(r)
        if len(r) == 5:
            r = r + (None, None, CRAWLED)
        full.append(r)
    return spark.createDataFrame(full, POSTINGS_SCHEMA)


def golden(spark: SparkSession) -> DataFrame:
    return postings_frame(spark, GOLDEN_ROWS)
