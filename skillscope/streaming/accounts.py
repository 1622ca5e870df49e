"""Streaming sign-ups: registration requests processed as they arrive.

Whether a request is accepted depends on requests with lower ids, which may
arrive later. It depends only on those that ask for the same email or username,
though. Each micro-batch therefore screens its own requests and the earlier
ones that share a value with them, against the accounts as they were before the
stream started, and appends the decisions to a log. The newest decision about a
request holds. Ids are derived from the request id, so an account keeps its id
and is never created twice, whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscope.operators import accounts as acc
from skillscope.schema import REGISTRATIONS_SCHEMA
from skillscope.sources.versioned import VersionedTable, work_dir


def competing_requests(requests: DataFrame, chosen: DataFrame) -> DataFrame:
    """The ``chosen`` requests and all that ask for the same email or username
    as one of them. Blank values are never granted and compete with none."""
    found = chosen
    for column, normal in (("email", acc.normal_email), ("username", acc.normal_username)):
        values = chosen.select(normal(F.col(column)).alias("_value")).where("_value <> ''").distinct()
        found = found.unionByName(requests.join(values, normal(requests[column]) == values["_value"], "left_semi"))
    return acc.distinct_requests(found)


class RegistrationStreamState:
    """Tables maintained by the sign-up stream under one folder. Every
    ``compact_every`` micro-batches the logs are rewritten as a whole, so that
    they stay short."""

    def __init__(self, spark: SparkSession, location: str, accounts: DataFrame, compact_every: int = 20):
        work_dir(spark)
        self.spark = spark
        self.accounts = accounts
        self.compact_every = compact_every
        self.requests = VersionedTable(spark, f"{location}/requests")
        self.decisions = VersionedTable(spark, f"{location}/decisions")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        compact = version % self.compact_every == 0
        before = self.requests.read_union(before=version, schema=REGISTRATIONS_SCHEMA)
        if before is None:
            before = self.spark.createDataFrame([], REGISTRATIONS_SCHEMA)
        known = before.select("request_id")
        new = acc.distinct_requests(batch.select(*REGISTRATIONS_SCHEMA.names)).join(known, "request_id", "left_anti")
        self.requests.commit(before.unionByName(new) if compact else new, version, base=compact)

        new = self.requests.read_version(version, REGISTRATIONS_SCHEMA)
        if compact:
            new = new.join(known, "request_id", "left_anti")
        received = before.unionByName(new)
        # Both steps name their input several times, so each is computed once and kept.
        touched = competing_requests(received, new).checkpoint()
        # Their competitors decide about them, but keep their own decisions.
        screened = acc.screen_registrations(competing_requests(received, touched).checkpoint(), self.accounts)
        decided = screened.join(touched.select("request_id"), "request_id", "left_semi").withColumn("version", F.lit(version))
        earlier = self.decisions.read_union(before=version) if compact else None
        self.decisions.commit(decided if earlier is None else newest_decisions(earlier.unionByName(decided)), version, base=compact)

    def created_accounts(self) -> DataFrame:
        """The accounts created so far, one per accepted request."""
        accepted = newest_decisions(self.decisions.read_union()).where("accepted")
        return acc.new_account_rows(accepted, self._id_base(), F.col("requested_at"))

    def rejected_requests(self) -> DataFrame:
        """The requests rejected so far, with every reason."""
        return newest_decisions(self.decisions.read_union()).where("not accepted").select("request_id", "email", "username", "reasons")

    def _id_base(self) -> Column:
        """What is added to a request id to make an account id. It depends on
        the accounts before the stream alone: positive request ids lead above
        all their ids, others below."""
        highest = self.accounts.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
        lowest = self.accounts.select(F.least(F.min("id"), F.lit(0))).scalar()
        return F.when(F.col("request_id") > 0, highest).otherwise(lowest - 1)


def newest_decisions(decisions: DataFrame) -> DataFrame:
    """The last decision about every request."""
    values = F.struct(*[c for c in decisions.columns if c != "request_id"])
    return decisions.groupBy("request_id").agg(F.max_by(values, "version").alias("_last")).select("request_id", "_last.*")


def run_registration_stream(
    spark: SparkSession,
    source: str,
    accounts: DataFrame,
    location: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    compact_every: int = 20,
) -> RegistrationStreamState:
    """Process every registration file available under ``source``."""
    state = RegistrationStreamState(spark, location, accounts, compact_every)
    reader = spark.readStream.schema(REGISTRATIONS_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(state.apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state
