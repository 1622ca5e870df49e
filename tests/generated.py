"""Random postings for brute-force comparisons. Made up for the tests: one
hot company holds a third of the rows, and stacks carry nulls, blanks,
repeats and case / width / padding variants of one name."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import DataFrame, SparkSession

from skillscope.schema import POSTINGS_SCHEMA

SKILLS = [
    "SQL", "sql", "SQL ", "ＳＱＬ", "Python", "Java", "Go", "AWS", "CI/CD", "/bin/sh",
    "Docker", "React", "Spark", "Kafka", "스프링", "R",
]
DATES = ["2024.06.20", "2024.6.1", "2024. 5. 5", "2024.04.30.", "상시", "", None, "2024.02.30", "ASAP"]


def random_rows(seed: int = 3, n: int = 400, repeat_share: float = 0.1) -> list[tuple]:
    rnd = random.Random(seed)
    rows = []
    for pid in range(1, n + 1):
        company = rnd.choice(["Hot"] * 6 + ["A", "B", "C", "D", "", None, "Hot "])
        size = rnd.choice([0, 1, 2, 2, 3, 3, 4, 5, 6])
        stack = [rnd.choice(SKILLS[:10]) if rnd.random() < 0.7 else rnd.choice(SKILLS) for _ in range(size)]
        if rnd.random() < 0.1:
            stack.append(None)
        if rnd.random() < 0.1:
            stack.append("")
        if rnd.random() < 0.05:
            stack = None
        posted = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randrange(200)) if rnd.random() > 0.1 else None
        crawled = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rnd.randrange(5000))
        title = rnd.choice(["Java Dev", "data engineer", None, "SQL Analyst", "Backend (Go)"])
        location = rnd.choice(["Seoul", "Busan", None, "Seoul "])
        rows.append((pid, company, title, stack, rnd.choice(DATES), location, posted, crawled))
        if rnd.random() < repeat_share:
            rows.append(rows[-1])
        if rnd.random() < repeat_share and stack:
            later = crawled + dt.timedelta(days=rnd.randrange(1, 30))
            rows.append((pid, company, title, stack + [rnd.choice(SKILLS)], "상시", location, posted, later))
    rnd.shuffle(rows)
    return rows


def random_postings(spark: SparkSession, seed: int = 3, n: int = 400) -> DataFrame:
    return spark.createDataFrame(random_rows(seed, n), POSTINGS_SCHEMA)


def current_rows(rows: list[tuple]) -> list[tuple]:
    """Newest row per posting id, computed in Python."""
    best: dict[int, tuple] = {}
    for r in rows:
        if r[0] is None:
            continue
        if r[0] not in best or r[7] > best[r[0]][7]:
            best[r[0]] = r
    return list(best.values())


def skill_sets(rows: list[tuple]) -> dict[int, set]:
    return {r[0]: {x for x in (r[3] or []) if x} for r in rows}
