"""Standard spellings of companies and skills, on made-up postings."""

from __future__ import annotations

from skillscope.operators.spellings import posting_names, standard_spellings, with_standard_names
from tests.fixtures import postings_frame


def standardized(current):
    return with_standard_names(current, standard_spellings(posting_names(current)))


def test_most_used_spelling_wins_and_a_second_run_changes_nothing(spark):
    rows = [
        (1, "Acme", None, ["java", "SQL", "JAVA ", None, ""], None),
        (2, "ACME ", None, ["java", "ＳＱＬ", "sql"], None),
        (3, "Acme", None, None, None),
        (4, " ", None, ["  ", "Go"], None),
        (5, None, None, ["go", "Rust", "Rust"], None),
        (6, "acme", None, [], "x"),
    ]
    once = standardized(postings_frame(spark, rows))
    got = {r.posting_id: (r.company_name, r.skill_stacks) for r in once.collect()}
    assert got == {
        1: ("Acme", ["java", "SQL"]),
        2: ("Acme", ["java", "SQL"]),
        3: ("Acme", []),
        4: (None, ["Go"]),
        5: (None, ["Go", "Rust"]),
        6: ("Acme", []),
    }
    assert once.columns == postings_frame(spark, rows).columns
    assert sorted(map(str, standardized(once).collect())) == sorted(map(str, once.collect()))
