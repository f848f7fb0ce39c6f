"""Worked cases for contract discovery and the contract store."""

from __future__ import annotations

import json

import pytest

from builders import table, ts, write_tables
from devpulse.operators import contracts as ops
from devpulse.plans.contracts import compute_contracts, run_contracts
from devpulse.sources import chain
from devpulse.sources.tables import Catalog

MAIN, TEST = 43114, 43113


def listing(rid, wallet, addresses, chain_id=MAIN, fetched="2025-06-01T00:00:00"):
    body = json.dumps({"contracts": [{"address": a} for a in addresses]})
    return {"response_id": rid, "kind": "deployments", "key": wallet, "chain_id": chain_id, "ok": True,
            "body": body, "error": None, "fetched_at": ts(fetched)}


def lookup(rid, contract, deployer, when, chain_id=MAIN, fetched="2025-06-01T00:00:00"):
    body = json.dumps({"nativeTransaction": {"from": {"address": deployer}, "blockTimestamp": when}})
    return {"response_id": rid, "kind": "transaction", "key": contract, "chain_id": chain_id, "ok": True,
            "body": body, "error": None, "fetched_at": ts(fetched)}


def failed(rid, kind, key, chain_id=MAIN):
    return {"response_id": rid, "kind": kind, "key": key, "chain_id": chain_id, "ok": False,
            "body": None, "error": "HTTP 502 Bad Gateway", "fetched_at": ts("2025-06-01T00:00:00")}


def test_each_wallet_gets_only_its_own_contracts(spark):
    # Made-up wallets and contract addresses.
    responses = table(
        spark,
        "chain_responses",
        [
            listing(1, "0xA", ["0xc1"]),
            listing(2, "0xB", ["0xc2"]),
            lookup(3, "0xc1", "0xA", 100),
            lookup(4, "0xc2", "0xB", 200),
        ],
    )
    state = compute_contracts(responses, table(spark, "contracts", []))
    got = sorted((r["account"], r["address"], r["is_new"]) for r in state.rows.collect())
    assert got == [("0xA", "0xc1", True), ("0xB", "0xc2", True)]


def test_failed_lookup_goes_to_rejects(spark):
    responses = table(
        spark,
        "chain_responses",
        [
            listing(1, "0xA", ["0xc1", "0xc2"]),
            lookup(2, "0xc1", "0xA", 100),
            failed(3, "transaction", "0xc2"),
            {**lookup(4, "0xc3", "0xA", 1), "body": '{"nativeTransaction":{"from":{"addr'},
            {**lookup(5, "0xc4", "0xA", 1), "body": '{"nativeTransaction":null}'},
            listing(6, "0xE", []),
        ],
    )
    state = compute_contracts(responses, table(spark, "contracts", []))
    assert [r["address"] for r in state.unseen.collect()] == ["0xc1"]
    reasons = sorted((r["response_id"], r["reason"]) for r in state.rejects.collect())
    assert reasons == [(3, "fetch_failed"), (4, "bad_body"), (5, "bad_body")]
    assert [(r["account"], r["address"]) for r in state.rows.filter("account = '0xE'").collect()] == [("0xE", None)]


def test_latest_lookup_wins(spark):
    responses = table(
        spark,
        "chain_responses",
        [lookup(1, "0xc1", "0xOld", 1, fetched="2025-06-01T00:00:00"), lookup(2, "0xc1", "0xNew", 2, fetched="2025-06-02T00:00:00")],
    )
    assert [(r["deployer_address"], r["timestamp"]) for r in chain.ingest_deployment_txs(responses).collect()] == [("0xNew", 2)]


def test_same_address_on_other_chain_is_new(spark):
    responses = table(
        spark,
        "chain_responses",
        [listing(1, "0xA", ["0xc1"], chain_id=TEST), lookup(2, "0xc1", "0xA", 5, chain_id=TEST)],
    )
    stored = table(spark, "contracts", [{"id": 1, "chain_id": MAIN, "address": "0xc1", "deployer_address": "0xA", "timestamp": 5}])
    assert [(r["chain_id"], r["address"]) for r in compute_contracts(responses, stored).unseen.collect()] == [(TEST, "0xc1")]


def test_rerun_appends_nothing(spark, scratch):
    root = write_tables(
        spark,
        scratch + "/in",
        {
            "chain_responses": [listing(1, "0xA", ["0xc1", "0xc2"]), lookup(2, "0xc1", "0xA", 1), lookup(3, "0xc2", "0xA", 2)],
            "contracts": [{"id": 1, "chain_id": MAIN, "address": "0xc0", "deployer_address": "0xA", "timestamp": 0}],
        },
    )
    catalog = Catalog(spark, root, store=scratch + "/store")
    first = sorted((r["address"], r["is_new"]) for r in run_contracts(catalog).collect())
    assert first == [("0xc0", False), ("0xc1", True), ("0xc2", True)]
    assert catalog.contracts.count() == 3
    second = sorted((r["address"], r["is_new"]) for r in run_contracts(catalog).collect())
    assert second == [("0xc0", False), ("0xc1", False), ("0xc2", False)]
    assert catalog.contracts.count() == 3
    ids = [r["id"] for r in catalog.contracts.collect()]
    assert len(set(ids)) == 3


def test_append_check_fails_on_wrong_count(spark):
    stored = table(spark, "contracts", [{"id": 1, "chain_id": MAIN, "address": "0xc0", "deployer_address": "0xA", "timestamp": 0}])
    unseen = spark.createDataFrame([(MAIN, "0xc1", "0xA", 1)], "chain_id bigint, address string, deployer_address string, timestamp bigint")
    with pytest.raises(ops.AppendCountMismatch):
        ops.verify_appended(spark, stored, stored, unseen)
    assert ops.verify_appended(spark, ops.insert_contracts(stored, unseen), stored, unseen) == 1
