"""Account jobs: bulk sign-up and bulk profile maintenance, each writing the
accounts table and a record of rejected requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscope.operators import accounts as acc
from skillscope.schema import ACCOUNT_COLUMNS, ACCOUNTS_SCHEMA
from skillscope.sources.versioned import VersionedTable, read_or_empty, work_dir


def register_accounts(
    spark: SparkSession,
    registrations: DataFrame,
    accounts_location: str,
    rejections_location: str,
    as_of: dt.datetime | str,
    version: int,
) -> DataFrame:
    """Screen a sign-up batch against the stored accounts, commit the accounts
    with the accepted requests appended and the rejected requests with their
    reasons, both as ``version``. A re-run of a committed version creates no
    account: the stored tables are returned as they are. Returns the new
    account rows of this batch."""
    accounts = VersionedTable(spark, accounts_location)
    rejections = VersionedTable(spark, rejections_location)
    created = VersionedTable(spark, accounts_location + "_created")
    if not accounts.has_version(version):
        before = read_or_empty(accounts, ACCOUNTS_SCHEMA)
        created.commit(acc.register_accounts(registrations, before, as_of), version)
        rejections.commit(acc.rejected_registrations(registrations, before), version)
        stored_new = created.read_version(version)
        accounts.commit(before.unionByName(stored_new.select(*ACCOUNT_COLUMNS)), version)
    return created.read_version(version)


def valid_updates(updates: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Requests that pass every check, including the rule that a value set for
    one account by a valid request may not be set for another account by a
    later request.

    That rule refers to validity itself, so it is settled in rounds. A round
    accepts the open requests that no earlier open request competes with,
    rejects those that compete with an accepted one, and leaves the others
    open. It ends when none are open, after at most half as many rounds as the
    longest chain of conflicts has requests. Returns ``(valid, prepared)``.
    """
    work_dir(updates.sparkSession)
    prepared = acc._prepared_updates(updates, accounts).checkpoint()
    still_open = prepared.where(F.size("reasons") == 0)
    accepted = None
    while accepted is None or not still_open.isEmpty():
        first = acc.value_conflicts(still_open, still_open).where(~F.col("conflict")).select("request_id")
        new = still_open.join(first, "request_id", "left_semi").checkpoint()
        accepted = new if accepted is None else accepted.unionByName(new)
        rest = still_open.join(new.select("request_id"), "request_id", "left_anti")
        possible = acc.value_conflicts(rest, new).where(~F.col("conflict")).select("request_id")
        still_open = rest.join(possible, "request_id", "left_semi").checkpoint()
    return accepted, prepared


def updated_accounts(updates: DataFrame, accounts: DataFrame, as_of: dt.datetime | str) -> tuple[DataFrame, DataFrame]:
    """Accounts after applying the valid requests, and the rejected requests
    with their reasons (``value_conflict`` for the later of two requests that
    set one value for different accounts)."""
    valid, prepared = valid_updates(updates, accounts)
    result = acc.apply_updates(accounts, valid, as_of)
    rejected = prepared.join(valid.select("request_id"), "request_id", "left_anti").select(
        "request_id",
        "id",
        F.when(F.size("reasons") == 0, F.array(F.lit("value_conflict"))).otherwise(F.col("reasons")).alias("reasons"),
    )
    return result, rejected


def update_accounts(
    spark: SparkSession,
    updates: DataFrame,
    accounts_location: str,
    rejections_location: str,
    as_of: dt.datetime | str,
    version: int,
) -> DataFrame:
    """Apply a batch of profile requests to the stored accounts and commit the
    rewritten accounts and the rejections as ``version``; a committed version
    is never applied twice."""
    accounts = VersionedTable(spark, accounts_location)
    rejections = VersionedTable(spark, rejections_location)
    if not accounts.has_version(version):
        before = read_or_empty(accounts, ACCOUNTS_SCHEMA)
        result, rejected = updated_accounts(updates, before, as_of)
        rejections.commit(rejected, version)
        accounts.commit(result, version)
    return accounts.read(ACCOUNTS_SCHEMA)


def merge_duplicate_accounts(
    spark: SparkSession, accounts_location: str, views_location: str, updates_location: str, version: int
) -> DataFrame:
    """Merge stored accounts whose emails differ only by case and point the
    stored profile views and profile requests to the accounts that were kept.
    Each table is committed as ``version``, made from the version before it, so
    a run that was stopped can be repeated. Returns the accounts with the ids
    merged into each."""
    accounts = VersionedTable(spark, accounts_location)
    merges = VersionedTable(spark, accounts_location + "_merged")
    merges.commit(acc.merged_accounts(accounts.read_before(version, ACCOUNTS_SCHEMA)), version)
    merged = merges.read_version(version)
    for location, columns in ((views_location, ["viewer_id", "account_id"]), (updates_location, ["actor_id", "id"])):
        table = VersionedTable(spark, location)
        table.commit(acc.with_kept_ids(table.read_before(version), merged, columns), version)
    accounts.commit(merged.select(*ACCOUNT_COLUMNS), version)
    return merged
