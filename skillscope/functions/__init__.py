"""Column expressions shared by the operators: text matching, closing-date
parsing, ranking labels and percentages. All are Spark built-ins, so they stay
inside whole-stage code generation; the one exception is the Unicode folding in
:mod:`skillscope.functions.text`, which Spark has no built-in for."""

from skillscope.functions.deadlines import (
    DEADLINE_KINDS,
    deadline_date,
    deadline_kind,
    is_open_on,
    midnight_within,
)
from skillscope.functions.ranking import medal, percent
from skillscope.functions.text import contains_ci, display_name, like_ci

__all__ = [
    "DEADLINE_KINDS",
    "contains_ci",
    "deadline_date",
    "deadline_kind",
    "display_name",
    "is_open_on",
    "like_ci",
    "medal",
    "midnight_within",
    "percent",
]
