"""Lasting shifts in the demand for skills."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscope.operators.mentions import skill_set

ERROR_RATE = 0.01
TRIALS = 999


def split_scores(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """How much better two levels explain a series than one (likelihood ratio), for
    a change before each position but the first. ``counts`` holds a series in each
    row, all with the same sum, and ``expected`` the share of that sum due in
    each position when nothing changes."""
    before = np.cumsum(counts, axis=-1)[..., :-1].astype(float)
    total = counts.sum(axis=-1, keepdims=True)
    due = np.cumsum(expected)[:-1]

    def term(seen: np.ndarray, share: np.ndarray) -> np.ndarray:
        share = np.clip(share, 1e-300, None)
        return seen * np.log(np.where(seen > 0, seen, 1.0) / np.where(seen > 0, total * share, 1.0))

    return term(before, due) + term(total - before, 1.0 - due)


def change_points(counts: np.ndarray, totals: np.ndarray) -> list[int]:
    """Positions at which the share ``counts / totals`` moves to a new level.

    The best split of a series counts if at most ``ERROR_RATE`` of random series
    with the same sum and no change have one as good; then both parts are searched
    in the same way. Months without any posting say nothing and never start a level.
    """
    used = np.flatnonzero(totals > 0)
    counts, totals = counts[used], totals[used]
    random = np.random.default_rng(0)
    found, parts = [], [(0, len(used))]
    while parts:
        start, end = parts.pop()
        seen = counts[start:end]
        if end - start < 2 or seen.sum() == 0:
            continue
        expected = totals[start:end] / totals[start:end].sum()
        scores = split_scores(seen, expected)
        best = int(np.argmax(scores))
        chance = split_scores(random.multinomial(seen.sum(), expected, size=TRIALS), expected).max(axis=-1)
        if (1 + np.count_nonzero(chance >= scores[best])) / (1 + TRIALS) <= ERROR_RATE:
            middle = start + best + 1
            found.append(int(used[middle]))
            parts += [(start, middle), (middle, end)]
    return sorted(found)


def demand_change_points(current: DataFrame) -> DataFrame:
    """Months from which the share of postings that list a skill stays at a new
    level: ``skill, month, level_before, level_after``. The levels are the shares
    from the previous change (or the first month) to the month before, and from
    this month until the next change (or the last month).

    Shares are taken of all postings of a month, so the market's own ups and downs
    are no change. Postings are counted per skill and month first; a skill's
    series then has one number for each month, however many postings there are.
    """
    posted = current.where(F.col("posted_on").isNotNull()).select(
        (F.year("posted_on") * 12 + F.month("posted_on") - 1).alias("month"), skill_set("skill_stacks").alias("skills")
    )
    # The null skill of every posting carries the totals, so that one pass counts both.
    listed = F.explode(F.concat(F.array(F.lit(None).cast("string")), F.coalesce("skills", F.array().cast("array<string>"))))
    counts = posted.select("month", listed.alias("skill")).groupBy("skill", "month").agg(F.count("*").alias("n"))
    series = counts.groupBy("skill").agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("by_month"))
    series = series.checkpoint()
    market = series.where("skill is null").select("by_month").first()
    months = range(min(market.by_month), max(market.by_month) + 1) if market else range(0)
    totals = np.array([market.by_month.get(m, 0) for m in months], dtype=np.int64) if market else np.zeros(0, np.int64)
    first_month = months.start

    def levels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for skill, by_month in zip(batch["skill"], batch["by_month"]):
                listed_in = dict(by_month)
                counts = np.array([listed_in.get(first_month + i, 0) for i in range(len(totals))], dtype=np.int64)
                edges = [0, *change_points(counts, totals), len(totals)]
                shares = [counts[a:b].sum() / totals[a:b].sum() for a, b in zip(edges, edges[1:])] if len(edges) > 2 else []
                for i in range(1, len(shares)):
                    rows.append((skill, first_month + edges[i], shares[i - 1], shares[i]))
            yield pd.DataFrame(rows, columns=["skill", "number", "level_before", "level_after"])

    found = series.where("skill is not null").mapInPandas(levels, "skill string, number int, level_before double, level_after double")
    month = F.make_date(F.floor(F.col("number") / 12).cast("int"), F.col("number") % 12 + 1, F.lit(1))
    return found.select("skill", month.alias("month"), "level_before", "level_after")
