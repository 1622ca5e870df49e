"""Words that differ by one character, and the usual spelling of each.

Every word gets an end mark, and all its rotations are written out. Two words that
differ in one character have rotations that are equal up to that character: ``cat``
and ``cut`` both give ``t$c``, followed by ``a`` and ``u``. A word that lacks the
character altogether has the same rotation with nothing after it, ``t$c`` for
``ct``. So in sorted order, all words that differ at one place stand together in a
range of equal prefixes. No word is compared with any outside its ranges, and a range
holds one word per letter of the alphabet at most.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillscope.llm.tables import stored

#: Letters that words are made of: ASCII and Latin-1.
LETTERS = r"A-Za-zÀ-ÿ"
#: Marks the end of a word in its rotations. No word holds it.
END = "$"


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word, n`` for every word of at least ``min_length`` letters that comes at
    least ``min_count`` times. Words are runs of :data:`LETTERS`; the letters A to Z
    count as a to z. Null and empty texts have none."""
    words = F.regexp_extract_all(text_col, F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return counts.groupBy(lower.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def near_words(words: DataFrame) -> DataFrame:
    """Add to a table of distinct ``word`` and ``n``: ``n_near``, the number of
    words that differ by one inserted, deleted or replaced character, and ``best``,
    the one with the largest ``n`` (ties: the first in code-point order) with its
    ``n``, or null."""
    length = F.length("word")
    before = lambda i: F.substring("word", F.lit(1), i)
    after = lambda i: F.substring("word", i + 1, length)
    # A rotation as a whole, and one without its last character, which is the edited one.
    whole = F.transform(F.sequence(F.lit(0), length), lambda i: F.struct(F.concat(after(i), F.lit(END), before(i)).alias("prefix"), F.lit("").alias("last")))
    cut = F.transform(
        F.sequence(F.lit(1), length),
        lambda i: F.struct(F.concat(after(i), F.lit(END), before(i - 1)).alias("prefix"), F.substring("word", i, F.lit(1)).alias("last")),
    )
    rotations = words.select("word", "n", F.explode(F.concat(whole, cut)).alias("r")).select("word", "n", "r.*")
    # Dropping any of several equal letters in a row gives the same word; only the last of them counts.
    single = (F.col("last") != "") & ~F.startswith("prefix", "last")
    group = Window.partitionBy("prefix").orderBy(F.desc("n"), "word")
    everyone = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    letters, singles = F.count_if(F.col("last") != "").over(everyone), F.count_if(single).over(everyone)
    shorter = F.count_if(F.col("last") == "").over(everyone)
    entry = F.struct((-F.col("n")).alias("minus_n"), "word")
    first, place = F.first(entry).over(everyone), F.row_number().over(group)
    met = rotations.select(
        "word", "n", "prefix",
        F.when(F.col("last") == "", singles).otherwise(letters - 1 + F.when(single, shorter).otherwise(0)).alias("near"),
        F.when(place == 1, F.lead(entry).over(group)).otherwise(first).alias("best"),
    )
    # Every word keeps one rotation at least.
    met = met.where(F.col("best").isNotNull() | (F.col("prefix") == F.concat("word", F.lit(END))))
    found = met.groupBy("word", "n").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
    return found.select("word", "n", "n_near", F.struct(F.col("best.word").alias("word"), (-F.col("best.minus_n")).alias("n")).alias("best"))


def spelling_groups(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Group the spelling variants in a table of distinct ``word`` and ``n``.

    Returns ``word, form, root, n, n_near, form_n``. ``form`` is the most frequent
    of the word's near words, if it comes at least ``ratio`` times as often as the
    word, else null. ``root`` is where the forms lead: the form's form and so on, or
    the word itself. Words must not hold :data:`END`. An empty table gives an empty
    result; other columns are ignored.
    """
    near = near_words(words.select("word", "n"))
    follows = F.coalesce(F.col("best.n") >= ratio * F.col("n"), F.lit(False))
    found = stored(
        near.select("word", "n", "n_near", F.when(follows, F.col("best.word")).alias("form"), F.when(follows, F.col("best.n")).alias("form_n")), "forms"
    )
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    # Counts grow by the ratio with every step, which bounds the way to the root. Each pass doubles the steps taken.
    most = found.agg(F.max("n")).first()[0] or 1
    steps = max(math.ceil(math.log(most, ratio)), 1)
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        roots = stored(roots, "roots")
        next_root = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(next_root, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
