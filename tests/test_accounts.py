"""Account jobs on small made-up batches, checked against sequential Python
references of the same rules."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from skillscope.plans import accounts as account_jobs
from skillscope.schema import ACCOUNTS_SCHEMA, ACCOUNT_UPDATES_SCHEMA, REGISTRATIONS_SCHEMA
from skillscope.sources.versioned import VersionedTable
from tests.test_plans import plan_text

T0 = dt.datetime(2024, 1, 1)
AS_OF = "2024-06-15 12:00:00"

# Made-up accounts for the tests.
ACCOUNTS = [
    (1, "ann@x.io", "ann", T0, None, False, True, False, False, None, True),
    (2, "Bob@X.io", "bob", T0, T0, False, True, False, False, None, False),
    (3, "cat@x.io", "cat", T0, None, False, False, False, False, None, True),
    (4, "bob@x.io", "bob2", T0, None, False, True, False, False, None, True),
]


@pytest.fixture(scope="module")
def accounts(spark):
    return spark.createDataFrame(ACCOUNTS, ACCOUNTS_SCHEMA)


def _updates(spark, rows):
    full = [r + (T0 + dt.timedelta(minutes=i),) if len(r) == 8 else r for i, r in enumerate(rows)]
    return spark.createDataFrame(full, ACCOUNT_UPDATES_SCHEMA)


def sequential_update(accounts, updates, as_of):
    """Reference: screen then apply requests one by one in request order."""
    state = {a[0]: list(a) for a in accounts}
    emails0 = {a[0]: a[1].lower() for a in accounts}
    users0 = {a[0]: a[2] for a in accounts}
    claimed_email, claimed_user = {}, {}
    valid = []
    for r in sorted(updates, key=lambda r: r[0]):
        rid, actor, target, action, email, username = r[:6]
        email = email.strip().lower() if email is not None else None
        username = username.strip() if username is not None else None
        ok = action in ("edit", "activate") and target in state and actor == target
        if ok and action == "edit":
            if email is not None:
                ok &= 0 < len(email) <= 60
                ok &= not any(e == email and i != target for i, e in emails0.items())
                ok &= claimed_email.get(email, target) == target
            if username is not None:
                ok &= 0 < len(username) <= 30
                ok &= not any(u == username and i != target for i, u in users0.items())
                ok &= claimed_user.get(username, target) == target
        if ok:
            valid.append(r)
            if action == "edit":
                if email is not None:
                    claimed_email.setdefault(email, target)
                if username is not None:
                    claimed_user.setdefault(username, target)
    for r in sorted(valid, key=lambda r: (r[8], r[0])):
        rid, actor, target, action, email, username, image, hide = r[:8]
        row = state[target]
        if action == "edit":
            if email is not None:
                row[1] = email.strip().lower()
            if username is not None:
                row[2] = username.strip()
            if image is not None:
                row[9] = image
            if hide is not None:
                row[10] = hide
        else:
            row[6] = True
        row[4] = as_of
    return {k: tuple(v) for k, v in state.items()}


UPDATE_ROWS = [
    (1, 1, 1, "edit", " NEW@x.io ", None, None, None),
    (2, 2, 2, "edit", "new@x.io", None, None, None),
    (3, 1, 1, "edit", None, "ann_new", "img.png", False),
    (4, 3, 3, "activate", None, None, None, None),
    (5, 9, 2, "edit", "z@x.io", None, None, None),
    (6, 2, 2, "Edit", "y@x.io", None, None, None),
    (7, 2, 2, "edit", None, "cat", None, None),
    (8, 4, 4, "edit", "BOB@x.io", None, None, None),
    (9, 3, 3, "edit", "x" * 61, None, None, None),
    (10, None, 3, "activate", None, None, None, None),
    (11, 2, 2, "edit", "chain@x.io", None, None, None),
    (12, 3, 3, "edit", "chain@x.io", None, None, None),
    (13, 2, 2, "edit", None, "b_new", None, None),
    (14, 99, 99, "edit", "ghost@x.io", None, None, None),
    (15, 1, 1, "delete", None, None, None, None),
]


def test_update_accounts_matches_sequential_rules(spark, accounts):
    updates = _updates(spark, UPDATE_ROWS)
    result, rejected = account_jobs.updated_accounts(updates, accounts, AS_OF)
    got = {r.id: tuple(r) for r in result.collect()}
    full_rows = [tuple(r) for r in updates.collect()]
    want = sequential_update(ACCOUNTS, full_rows, dt.datetime(2024, 6, 15, 12))
    assert got == want
    reasons = {r.request_id: r.reasons for r in rejected.collect()}
    assert reasons[5] == ["not_owner"]
    assert reasons[6] == ["bad_action"]
    assert reasons[7] == ["username_taken"]
    assert reasons[12] == ["value_conflict"]
    assert 1 not in reasons and 2 in reasons


def test_update_accounts_random_chains(spark, accounts):
    rnd = random.Random(5)
    rows = []
    for rid in range(1, 60):
        target = rnd.choice([1, 2, 3, 4])
        rows.append(
            (rid, target if rnd.random() < 0.9 else None, target, rnd.choice(["edit", "edit", "activate"]),
             rnd.choice([None, "p@x.io", "q@x.io", " P@X.io"]), rnd.choice([None, "u1", "u2"]), None, None)
        )
    updates = _updates(spark, rows)
    result, _ = account_jobs.updated_accounts(updates, accounts, AS_OF)
    got = {r.id: tuple(r) for r in result.collect()}
    want = sequential_update(ACCOUNTS, [tuple(r) for r in updates.collect()], dt.datetime(2024, 6, 15, 12))
    assert got == want


def test_register_job_reruns_create_nothing_twice(spark, accounts, tmp_path):
    from skillscope.sources.versioned import VersionedTable

    location = str(tmp_path / "accounts")
    VersionedTable(spark, location).commit(accounts, 0)
    regs = spark.createDataFrame([(7, "new@x.io", "newbie", False, T0)], REGISTRATIONS_SCHEMA)
    first = account_jobs.register_accounts(spark, regs, location, str(tmp_path / "rejected"), AS_OF, 1).collect()
    again = account_jobs.register_accounts(spark, regs, location, str(tmp_path / "rejected"), AS_OF, 1).collect()
    assert first == again and len(first) == 1
    assert VersionedTable(spark, location).read().count() == 5


def test_registration_stream_reads_requests_once(spark, accounts, tmp_path, monkeypatch):
    """Decisions come from steps that were computed and kept, not from the logs again."""
    from skillscope.streaming.accounts import RegistrationStreamState

    plans, commit = [], VersionedTable.commit

    def noted(self, df, *args, **options):
        if self.location.endswith("decisions"):
            plans.append(plan_text(df))
        return commit(self, df, *args, **options)

    monkeypatch.setattr(VersionedTable, "commit", noted)
    state = RegistrationStreamState(spark, str(tmp_path / "tables"), accounts)
    for n in range(2):  # made-up requests
        state.apply(spark.createDataFrame([(n, f"new{n}@x.io", "new", False, T0)], REGISTRATIONS_SCHEMA), n)
    assert len(plans) == 2 and not any("FileScan" in plan for plan in plans)


def test_register_job_on_a_new_accounts_table(spark, tmp_path):
    regs = spark.createDataFrame([(1, "a@x.io", "a", False, T0), (2, "b@x.io", "b", True, T0)], REGISTRATIONS_SCHEMA)
    created = account_jobs.register_accounts(
        spark, regs, str(tmp_path / "accounts"), str(tmp_path / "rejected"), AS_OF, 1
    ).collect()
    assert sorted((r.request_id, r.id) for r in created) == [(1, 1), (2, 2)]


def test_update_accounts_long_conflict_chain(spark):
    """90 requests, each sharing an email or a username with the next: exactly
    every other one is valid."""
    rows = [(i, f"a{i}@x.io", f"user{i}", T0, None, False, True, False, False, None, True) for i in range(1, 91)]
    chain = [(i, i, i, "edit", f"e{(i + 1) // 2}@x.io", f"n{i // 2}", None, None) for i in range(1, 91)]
    valid, _ = account_jobs.valid_updates(_updates(spark, chain), spark.createDataFrame(rows, ACCOUNTS_SCHEMA))
    assert sorted(r.request_id for r in valid.select("request_id").collect()) == list(range(1, 91, 2))


def test_merging_duplicates_moves_references_and_can_be_repeated(spark, tmp_path):
    """Made-up accounts: three share an email but for its case."""
    day = dt.datetime(2024, 1, 1)
    people = [(5, "A@x.org", day, None), (2, "a@x.org", day, day), (9, "a@X.org", day + dt.timedelta(1), day + dt.timedelta(3)), (7, "b@x.org", day, None)]
    rows = [(i, email, f"u{i}", joined, seen, False, True, False, False, "p.png", True) for i, email, joined, seen in people]
    views = spark.createDataFrame([(1, 9, 5), (2, None, 7), (3, 404, 2)], "view_id long, viewer_id long, account_id long")
    requests = spark.createDataFrame([(1, 5, 9), (2, None, 7)], "request_id long, actor_id long, id long")
    places = [str(tmp_path / name) for name in ("accounts", "views", "requests")]
    for place, df in zip(places, (spark.createDataFrame(rows, ACCOUNTS_SCHEMA), views, requests)):
        VersionedTable(spark, place).commit(df, 0)
    for _ in range(2):
        merged = {r.id: r for r in account_jobs.merge_duplicate_accounts(spark, *places, 1).collect()}
        assert {i: r.merged_ids for i, r in merged.items()} == {2: [5, 9], 7: []}
        assert merged[2].email == "a@x.org" and merged[2].last_login == day + dt.timedelta(3)
        stored = [sorted(map(tuple, VersionedTable(spark, place).read().collect())) for place in places]
        assert [r[0] for r in stored[0]] == [2, 7]
        assert stored[1] == [(1, 2, 2), (2, None, 7), (3, 404, 2)] and stored[2] == [(1, 2, 2), (2, None, 7)]
