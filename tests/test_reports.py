"""Reports on hackathons, deployers, lost credit and changed profiles, from made-up rows."""

from __future__ import annotations

import datetime as dt

from builders import event, project, table, ts, user, write_tables
from devpulse.operators import contracts as ops
from devpulse.operators.activity import changed_profiles, uncredited_activity
from devpulse.operators.contracts import MAINNET, TESTNET
from devpulse.plans.contributions import hackathon_retention

DAY = 86_400_000


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_periods_after_a_hackathon(spark, scratch):
    start = int(ts("2025-02-01T00:00:00").timestamp()) * 1000
    at = lambda days, less=0: str(start + days * DAY - less)
    root = write_tables(
        spark,
        scratch + "/in",
        {
            "hackathons": [{"id": "h1", "starts_at": ts("2025-02-01T00:00:00")}, {"id": "h2"}],
            "projects": [project("p1", "o/a", "h1"), project("p2", "o/a,o/b", "h1"), project("p3", "o/a", "h2")],
            "github_events": [
                event("1", "ann", "o/a", at(0, 1)),  # just before the start
                event("2", "ann", "o/a", at(0)),
                event("3", "ann", "o/b", at(30, 1)),
                event("4", "ann", "o/b", at(30)),
                event("5", "bob", "o/b", at(30)),
                event("6", None, "o/b", at(95)),
            ],
        },
    )
    assert rows_of(hackathon_retention(spark, root)) == [("h1", 0, 2, 2, 1, 1), ("h1", 1, 2, 1, 2, 1), ("h1", 3, 1, 1, 0, 0)]


def test_deployers_that_reach_mainnet(spark):
    january = int(ts("2025-01-31T00:00:00").timestamp())
    rows = [
        (TESTNET, "a", january), (TESTNET, "a", january + 9), (MAINNET, "a", (january + 86_400) * 1000),  # a day later, in milliseconds
        (TESTNET, "b", january), (MAINNET, "b", january), (TESTNET, "c", january), (MAINNET, "c", january - 1),
        (MAINNET, "d", january), (TESTNET, None, january), (TESTNET, "e", None), (TESTNET, "f", january + 86_400),
    ]
    contracts = table(spark, "contracts", [{"chain_id": c, "deployer_address": d, "timestamp": t} for c, d, t in rows])
    assert rows_of(ops.testnet_to_mainnet(contracts)) == [(dt.date(2025, 1, 1), 3, 2, 1, 0.5), (dt.date(2025, 2, 1), 1, 0, 0, None)]


def test_credit_lost_to_case_and_spaces(spark):
    people = [user("u1", "Ann", address="0xAB"), user("u2", "ann\u00a0"), user("u3", "bob"), user("u4", " ")]
    events = [event(i, login, "o/a", "1") for i, login in (("1", "ann"), ("1", "ann"), ("2", "ann"), ("3", "Ann"), ("4", "BOB"), ("5", None), ("6", ""))]
    store = [{"chain_id": c, "address": "0x1", "deployer_address": d} for c, d in ((1, "0xab"), (None, "0xab"), (1, "0xab"), (1, "0xAB"))]
    lost = uncredited_activity(table(spark, "users", people), table(spark, "github_events", events), table(spark, "contracts", store))
    assert rows_of(lost) == [("login", "u1", "Ann", "ann", 2), ("login", "u2", "ann\u00a0", "ann", 2), ("login", "u3", "bob", "BOB", 1), ("wallet", "u1", "0xAB", "0xab", 2)]


def test_only_changed_profiles_are_given(spark):
    schema = "login string, user_id string, contributions array<struct<repo_name:string,commits:int>>, contracts array<string>, badges array<string>"
    before = [("a", "1", [("x", 1), ("y", 2)], [], ["b", "b"]), ("b", "2", [], [], ["b", "b"]), ("c", "3", [("x", None)], None, [])]
    after = [("a", "1", [("y", 2), ("x", 1)], [], ["b", "b"]), ("b", "2", [], [], ["b"]), ("c", "3", [("x", None)], None, []), ("d", "4", [], [], [])]
    changed = changed_profiles(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema))
    assert sorted(r.user_id for r in changed.collect()) == ["2", "4"]
