"""Ranking labels and shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def medal(rank: Column | str) -> Column:
    """``gold``, ``silver`` and ``bronze`` for ranks 1 to 3, else null."""
    r = _col(rank)
    return (
        F.when(r == 1, F.lit("gold"))
        .when(r == 2, F.lit("silver"))
        .when(r == 3, F.lit("bronze"))
    )


def percent(part: Column | str, total: Column | str, digits: int = 2) -> Column:
    """``part / total * 100`` in double precision, in that order, rounded half
    away from zero; null when ``total`` is 0 or null."""
    share = F.try_divide(_col(part).cast("double"), _col(total).cast("double"))
    return F.round(share * F.lit(100.0), digits)
