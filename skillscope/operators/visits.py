"""Profile views: visits of people who browse profiles, and profiles as they
were when somebody looked at them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def profile_view_sessions(views: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """Every visitor's views, split into visits where more than ``pause`` lies
    between two views: ``viewer_id, started_at, ended_at, view_count,
    profile_count``.

    ``views`` may be a table or a stream. Views without a viewer are left out, and
    one that was delivered more than once (same ``view_id``) counts once. A
    stream needs output mode ``complete``, as a late view may join two visits.
    """
    return (
        views.where(F.col("viewer_id").isNotNull())
        .select("view_id", "viewer_id", "account_id", "viewed_at")
        .dropDuplicates(["view_id"])
        .groupBy("viewer_id", F.session_window("viewed_at", pause))
        .agg(
            F.min("viewed_at").alias("started_at"),
            F.max("viewed_at").alias("ended_at"),
            F.count("*").alias("view_count"),
            F.size(F.collect_set("account_id")).cast("long").alias("profile_count"),
        )
        .drop("session_window")
    )


def profiles_as_viewed(views: DataFrame, accounts: DataFrame, edits: DataFrame, period: str = "day") -> DataFrame:
    """The username and email that a profile had at the moment of each view, and
    whether the visitor could see the email.

    ``edits`` are valid edits (``id, request_id, requested_at, new_email,
    new_username, hide_email``). They hold from ``requested_at`` on; nulls
    change nothing. Before the first one, the values in ``accounts`` hold. Views
    of unknown accounts are left out.

    Views are sorted per account and ``period`` (a unit of ``date_trunc``), so
    a profile that many people look at is spread over many tasks. The values that
    hold when a period opens come from a first pass over the edits and one row
    for each period with views.
    """
    values = ["username", "email", "hide_email"]
    no_values = [F.lit(None).cast(accounts.schema[c].dataType).alias(c) for c in values]
    no_request = F.lit(None).cast("long").alias("request_id")

    def opening(at):
        return F.date_trunc(period, at).cast("timestamp_ntz")

    changes = edits.select(
        F.col("id").alias("account_id"),
        F.col("requested_at").alias("at"),
        "request_id",
        F.col("new_username").alias("username"),
        F.col("new_email").alias("email"),
        "hide_email",
        F.lit(1).alias("step"),
    )
    initial = accounts.select(
        F.col("id").alias("account_id"), F.lit(None).cast("timestamp_ntz").alias("at"), no_request, *values, F.lit(1).alias("step")
    )
    openings = views.select("account_id", opening("viewed_at").alias("at")).distinct().select("*", no_request, *no_values, F.lit(0).alias("step"))
    # An edit at the very moment of a view comes before it.
    order = [F.asc_nulls_first("at"), F.asc("step"), F.asc_nulls_first("request_id")]

    def filled(rows: DataFrame, *keys: str) -> DataFrame:
        so_far = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return rows.withColumns({c: F.last(c, ignorenulls=True).over(so_far) for c in values})

    opened = filled(initial.unionByName(changes).unionByName(openings), "account_id").where("step = 0")
    seen = views.select(
        "account_id", F.col("viewed_at").alias("at"), no_request, *no_values, F.lit(2).alias("step"), "view_id", "viewer_id"
    )
    rows = opened.unionByName(changes).unionByName(seen, allowMissingColumns=True).withColumn("opening", opening("at"))
    own = F.coalesce(F.col("viewer_id") == F.col("account_id"), F.lit(False))
    return (
        filled(rows, "account_id", "opening")
        .where("step = 2 and username is not null")
        .select(
            "view_id",
            "account_id",
            F.col("at").alias("viewed_at"),
            "username",
            "email",
            (own | ~F.col("hide_email")).alias("email_visible"),
        )
    )
