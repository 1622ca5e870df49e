"""Skills that a posting's title names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _folded(names: Column) -> Column:
    """Names in lower case, without spaces at both ends."""
    return F.transform(names, lambda x: F.trim(F.lower(x)))


def names_in_titles(titles: DataFrame, names: DataFrame) -> DataFrame:
    """Find the names of a table ``name`` in the texts of a table ``title``, both in
    lower case: ``title, names`` for every title that holds one.

    A name counts where no ASCII letter or digit stands directly before or after it
    and where it is not part of a longer name. Every name is looked up by its first
    1, 2, 4, 8... characters, as many as it has, so titles and names meet in an
    equality join on the places where a name can begin."""
    log = lambda n: F.floor(F.log2(n)).cast("int")
    first = lambda step: F.pow(F.lit(2), step).cast("int")
    letter = lambda place: F.substring("title", place, F.lit(1)).rlike("^[a-z0-9]")
    length = F.length("title")
    places = titles.where(length > 0).select("title", F.explode(F.sequence(F.lit(1), length)).alias("start"))
    places = places.where(((F.col("start") == 1) | ~letter(F.col("start") - 1)) & (F.substring("title", F.col("start"), F.lit(1)) != " "))
    step = F.explode(F.sequence(F.lit(0), log(length - F.col("start") + 1)))
    heads = places.select("title", "start", step.alias("step")).withColumn("head", F.substring("title", F.col("start"), first("step")))
    known = names.select("name", log(F.length("name")).alias("step")).withColumn("head", F.substring("name", F.lit(1), first("step")))
    end = F.col("start") + F.length("name")
    # Places are many times as large as the titles that Spark estimates them by, so
    # neither side is sent to every task whole.
    met = heads.join(known.hint("merge"), ["step", "head"]).where((F.substring("title", F.col("start"), F.length("name")) == F.col("name")) & ~letter(end))
    found = met.groupBy("title").agg(F.collect_list(F.struct("start", end.alias("end"), "name")).alias("found"))
    inside = lambda x, y: (y["start"] <= x["start"]) & (y["end"] >= x["end"]) & (F.length(y["name"]) > F.length(x["name"]))
    outermost = F.filter("found", lambda x: ~F.exists("found", lambda y: inside(x, y)))
    return found.select("title", F.array_distinct(F.transform(outermost, lambda x: x["name"])).alias("names"))


def missing_title_skills(current: DataFrame) -> DataFrame:
    """Skills that a posting's title names but its stack lacks: ``posting_id,
    skill``, with the skill in lower case. The names come from the stacks of all
    postings. Each distinct title is searched once."""
    names = current.select(F.explode(F.array_distinct(_folded(F.col("skill_stacks")))).alias("name")).where("name <> ''").distinct()
    titled = current.select("posting_id", F.lower("job_title").alias("title"), "skill_stacks").where("title is not null")
    found = names_in_titles(titled.select("title").distinct(), names)
    own = F.coalesce(_folded(F.col("skill_stacks")), F.array().cast("array<string>"))
    return titled.join(found.hint("merge"), "title").select("posting_id", F.explode(F.array_except("names", own)).alias("skill"))
