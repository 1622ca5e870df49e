"""A training mix that gives every source its share of the words.

Sources get shares of the corpus by weight, as far as repeating their documents
allows. A document's expected number of copies is then its source's target over
its source's size. The whole part of that number is certain. The rest is drawn by
Pareto order sampling: every document gets a random number, documents are ranked
by its odds divided by the odds of their inclusion, and the first ones are taken
until the source's words are complete. The size of the sample is thus fixed and
only its members are random.

No source is sorted as a whole. Words are summed over cells of the ranking, and
only the cell in which the target is reached is looked into. All steps are
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillscope.llm.tables import stored

#: Cells that a stretch of the ranking is divided into.
CELLS = 4096
#: Documents of each size class that may fill the last gap of a source.
FILLERS = 8


def word_count(text: Column | str) -> Column:
    """Words of a text, separated by ASCII white space; 0 for null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(rows: DataFrame, total: Column, weight: str, limit: str, name: str, group: str | None = None) -> DataFrame:
    """Add ``name``: what each row gets when ``total`` is shared by ``weight``, no
    row gets more than ``limit``, and the others share the excess alike.

    A row gets its weight times one common level, or its limit. With the rows in
    the order of limit over weight, each row tells the level that would do if the
    rows before it were full; the highest of these does."""
    everyone = Window.partitionBy(*[group] if group else [])
    order = everyone.orderBy(F.try_divide(limit, weight), limit)
    full = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum(weight).over(order.rowsBetween(0, Window.unboundedFollowing))
    level = F.max("_level").over(everyone)
    return rows.withColumn("_level", F.try_divide(total - full, rest)).withColumn(name, F.least(limit, F.col(weight) * level)).drop("_level")


def source_targets(sources: DataFrame, weights: tuple[float, ...], max_copies: float) -> DataFrame:
    """Add ``target`` to a table of ``source, source_size``: the words each source
    adds to a mix as large as all sources together. Sources in the order of their
    names, null last, have the given weights in turn. The table has a row for each
    source, which one task orders."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    rows = sources.withColumns({"_weight": weight, "_limit": F.col("source_size") * float(max_copies)})
    everything = F.sum("source_size").over(Window.partitionBy())
    return share_out(rows, everything, "_weight", "_limit", "target").drop("_weight", "_limit")


def _reached(drawn: DataFrame, cell: Column) -> DataFrame:
    """For each source, the first cell that its open words (``room``) don't cover
    and the words still open there."""
    words = drawn.groupBy("place", "room", cell.alias("cell")).agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("place").orderBy("cell"))
    sums = words.withColumn("upto", upto)
    fits = F.col("upto") <= F.col("room")
    return sums.groupBy("place", "room").agg(
        F.coalesce(F.min(F.when(~fits, F.col("cell"))), F.lit(CELLS)).alias("cell"),
        (F.col("room") - F.coalesce(F.max(F.when(fits, F.col("upto"))), F.lit(0))).alias("left"),
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    max_copies: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    grade_col: str | None = None,
    seed: int = 13,
) -> DataFrame:
    """Choose how often a mix repeats each document: ``id_col, source, size,
    source_size, target, copies, taken``, one row per document row.

    Sizes are in words. ``target`` is what the document's source should add to the
    mix, ``taken`` is ``copies * size``, and ``copies`` is at most ``max_copies``.
    Documents of a source are equally likely to be repeated, or in proportion to
    ``grade_col``, a positive number with few distinct values such as a quality
    grade (null: 1). The words taken from a source miss its target by less than
    one of its shorter documents, where it has such.

    Null and empty texts have size 0 and are not taken. A null source is a source.
    Rows of equal id, source and size are drawn together. Other columns are
    ignored, and an empty table gives an empty mix. The result depends on the rows
    and ``seed`` alone.
    """
    grade = F.coalesce(F.col(grade_col).cast("double"), F.lit(1.0)) if grade_col else F.lit(1.0)
    sized = stored(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"), grade.alias("grade")), "sized"
    )
    groups = sized.groupBy("source", "grade").agg(F.sum("size").alias("words"))
    sources = source_targets(groups.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_copies)
    sources = sources.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    # Copies that each document of a source and grade can expect.
    graded = groups.join(sources, groups["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    graded = graded.withColumns({"_weight": F.col("grade") * F.col("words"), "_limit": F.col("words") * float(max_copies)})
    graded = share_out(graded, F.col("target"), "_weight", "_limit", "share", "place")
    expected = F.coalesce(F.try_divide("share", "words"), F.lit(0.0))
    graded = graded.withColumn("whole", F.floor(expected + 1e-9)).withColumn("chance", F.greatest(expected - F.col("whole"), F.lit(0.0)))
    room = F.round(F.col("target") - F.sum(F.col("whole") * F.col("words")).over(Window.partitionBy("place"))).cast("long")
    graded = stored(graded.withColumn("room", room).select("source", "grade", "source_size", "target", "place", "whole", "chance", "room"), "grades")

    # Random odds over inclusion odds, brought from 0..infinity to 0..1 and then to whole numbers.
    luck = (F.shiftrightunsigned(F.xxhash64("id", "source", "size", F.lit(seed)), 11) + 0.5) / 2.0**53
    odds = luck / (1 - luck) * (1 - F.col("chance")) / F.col("chance")
    rank = F.when((F.col("chance") > 0) & (F.col("size") > 0), F.floor(odds / (1 + odds) * CELLS * CELLS * CELLS))
    same = sized["source"].eqNullSafe(graded["source"]) & (sized["grade"] == graded["grade"])
    ranked = sized.join(graded, same).drop(graded["source"], graded["grade"]).withColumn("rank", rank)
    drawn = ranked.where("rank is not null and room > 0").select("place", "room", "size", "rank")

    # The cell in which the target is reached, then the same within that cell.
    outer = _reached(drawn, F.floor(F.col("rank") / CELLS**2)).withColumnRenamed("cell", "outer")
    inside = drawn.drop("room").join(outer.select("place", "outer", F.col("left").alias("room")), "place").where(F.floor(F.col("rank") / CELLS**2) == F.col("outer"))
    inner = _reached(inside, F.floor(F.col("rank") / CELLS) % CELLS).withColumnsRenamed({"cell": "inner", "left": "gap"}).drop("room")
    cut = stored(
        outer.join(inner, "place", "left").select(
            "place", (F.col("outer") * CELLS**2 + F.coalesce("inner", F.lit(0)) * CELLS).alias("cut"), F.coalesce("gap", "left").alias("gap")
        ),
        "cuts",
    )
    # The gap that is left is filled by later documents that fit, the longest first.
    later = drawn.join(cut, "place").where("rank >= cut and size <= gap")
    later = later.groupBy("place", "gap", "rank").agg(F.sum("size").alias("words"))
    by_class = Window.partitionBy("place", F.floor(F.log2("words"))).orderBy("rank")
    later = later.withColumn("n", F.row_number().over(by_class)).where(F.col("n") <= FILLERS)
    start = F.struct(F.first("gap").alias("left"), F.array().cast("array<long>").alias("ranks"))
    take = lambda have, doc: F.when(
        doc["words"] <= have["left"], F.struct((have["left"] - doc["words"]).alias("left"), F.array_append(have["ranks"], doc["rank"]).alias("ranks"))
    ).otherwise(have)
    fillers = later.groupBy("place").agg(F.aggregate(F.sort_array(F.collect_list(F.struct("words", "rank")), asc=False), start, take)["ranks"].alias("fillers"))
    chosen = stored(cut.join(fillers, "place", "left").select("place", "cut", "fillers"), "chosen")

    extra = (F.col("rank") < F.col("cut")) | F.array_contains("fillers", F.col("rank"))
    copies = F.col("whole") + F.coalesce(extra, F.lit(False)).cast("long")
    copies = F.when(F.col("size") > 0, copies).otherwise(F.lit(0)).cast("int")
    return ranked.join(chosen, "place", "left").select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )
