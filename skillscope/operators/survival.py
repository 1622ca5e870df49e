"""How long postings stay open."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillscope.functions.deadlines import deadline_date
from skillscope.operators.mentions import skill_set
from skillscope.schema import ALWAYS_OPEN_TEXT


def posting_survival(current: DataFrame, as_of: str) -> DataFrame:
    """Kaplan-Meier estimate, per skill, of the share of postings still open after
    each number of days: ``skill, days, at_risk_count, closed_count, open_share``.

    Postings that have not closed by ``as_of`` count as watched until then.
    Those posted later, without a usable closing date, or closing before they went
    up are left out. There is a row for each number of days after which a posting
    of the skill closed. Postings are reduced to counts per skill and day first."""
    day = F.lit(as_of).cast("date")
    closing = deadline_date("job_posting_date")
    rows = current.where(F.col("posted_on") <= day).select("posted_on", "skill_stacks", closing.alias("closing"), (F.col("job_posting_date") == ALWAYS_OPEN_TEXT).alias("endless"))
    rows = rows.where("endless or closing >= posted_on").withColumn("closed", F.coalesce(F.col("closing") < day, F.lit(False)))
    days = F.date_diff(F.when(F.col("closed"), F.col("closing")).otherwise(day), "posted_on").cast("long")
    counts = rows.select(F.explode(skill_set("skill_stacks")).alias("skill"), days.alias("days"), "closed").groupBy("skill", "days").agg(
        F.count("*").alias("seen"), F.count_if("closed").alias("closed_count")
    )
    longer = Window.partitionBy("skill").orderBy(F.desc("days"))
    counts = counts.withColumn("at_risk_count", F.sum("seen").over(longer)).where("closed_count > 0")
    upto = Window.partitionBy("skill").orderBy("days")
    # A product of shares is the exponential of a sum of logarithms, except once nothing is left.
    left = 1 - F.col("closed_count") / F.col("at_risk_count")
    share = F.when(F.min(left).over(upto) == 0, 0.0).otherwise(F.exp(F.sum(F.when(left > 0, F.log(left))).over(upto)))
    return counts.select("skill", "days", "at_risk_count", "closed_count", share.alias("open_share"))
