"""Text predicates and display rules for skills, titles and accounts."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_ci(col: Column | str, term: str) -> Column:
    """Case-insensitive literal substring test. ``%``, ``_``, ``.`` and ``+``
    are ordinary characters; an empty term matches every non-null value."""
    return F.lower(_col(col)).contains(F.lower(F.lit(term)))


def like_ci(col: Column | str, pattern: str) -> Column:
    """SQL ``LIKE`` after upper-casing both sides: ``%`` is any run, ``_`` one
    character and ``\\`` escapes the next character, whichever it is; one at
    the end of the pattern stands for itself. The whole value must match."""
    special = ("%", "_", "\\")
    escaped = re.sub(r"\\(.?)", lambda m: m[0] if m[1] in special else m[1] or r"\\", pattern, flags=re.DOTALL)
    return F.like(F.upper(_col(col)), F.upper(F.lit(escaped)))


def display_name(skill: Column | str) -> Column:
    """The name shown for a skill: every ``/`` becomes ``and`` unless the name
    starts with ``/`` (``CI/CD`` shows as ``CIandCD``, ``/bin/sh`` is kept).
    The raw name stays the key everywhere."""
    s = _col(skill)
    return F.when(s.startswith("/"), s).otherwise(F.replace(s, F.lit("/"), F.lit("and")))


def _fold_series(values: pd.Series) -> pd.Series:
    return values.map(
        lambda v: None if v is None else unicodedata.normalize("NFKC", v).lower().strip()
    )


@F.pandas_udf(T.StringType())
def fold_name(values: pd.Series) -> pd.Series:
    """Folded form of a name for variant audits: Unicode compatibility
    normalisation (full-width letters become ASCII), lower case, and blanks
    removed at both ends. Spark has no NFKC built-in, so this one step runs as
    an Arrow-batched pandas UDF."""
    return _fold_series(values)
