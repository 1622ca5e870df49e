"""One spelling for every company and skill."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillscope.functions.text import fold_name


def standard_spellings(names: DataFrame) -> DataFrame:
    """Map every stored spelling in ``names`` (``kind, stored``, a row for each
    use) to the one used most among those that are equal after folding:
    ``kind, stored, standard, uses``. Ties go to the lowest code points. A name
    of blanks has no standard spelling (null).

    Names are counted first, so each is folded once, however often it is used."""
    counted = names.where("stored is not null").groupBy("kind", "stored").agg(F.count("*").alias("uses"))
    folded = counted.withColumn("folded", fold_name("stored"))
    best = F.min(F.struct(-F.col("uses"), F.col("stored"))).over(Window.partitionBy("kind", "folded"))["stored"]
    return folded.select("kind", "stored", F.when(F.col("folded") != "", best).alias("standard"), "uses")


def posting_names(current: DataFrame) -> DataFrame:
    """The companies and skills that postings name, a row for each use."""
    companies = current.select(F.lit("company").alias("kind"), F.col("company_name").alias("stored"))
    return companies.unionByName(current.select(F.lit("skill").alias("kind"), F.explode("skill_stacks").alias("stored")))


def with_standard_names(current: DataFrame, spellings: DataFrame) -> DataFrame:
    """Postings with every company and skill in its standard spelling. A skill
    stays where it first appears in a stack; nulls and blanks go, and a null stack
    becomes empty.

    Only spellings that change are joined. Stacks without any stay as they are."""
    changed = spellings.where(~F.col("stored").eqNullSafe(F.col("standard")))
    companies = changed.where("kind = 'company'").select(F.col("stored").alias("company_name"), "standard", F.lit(True).alias("changes"))
    skills = changed.where("kind = 'skill'").select(F.col("stored").alias("skill"), "standard", F.lit(True).alias("changes"))
    name = F.when(F.col("changes"), F.col("standard")).otherwise(F.col("skill"))
    listed = current.select("posting_id", F.posexplode("skill_stacks").alias("position", "skill")).join(skills, "skill", "left")
    stacks = listed.groupBy("posting_id").agg(
        F.array_sort(F.collect_list(F.struct("position", name.alias("name")))).alias("listed"), F.max("changes").alias("restack")
    ).where("restack").select("posting_id", F.transform("listed", lambda x: x["name"]).alias("renamed"))
    stack = F.coalesce("renamed", "skill_stacks", F.array().cast("array<string>"))
    own = {
        "company_name": F.when(F.col("changes"), F.col("standard")).otherwise(F.col("company_name")).alias("company_name"),
        "skill_stacks": F.array_distinct(F.array_compact(stack)).alias("skill_stacks"),
    }
    return current.join(companies, "company_name", "left").join(stacks, "posting_id", "left").select(*[own.get(c, F.col(c)) for c in current.columns])
