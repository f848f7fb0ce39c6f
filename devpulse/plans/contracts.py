"""Contract jobs over landed chain replies and the contract store.

``run_contracts`` lands the replies (unusable ones go to the rejects table),
finds contracts the store does not hold, appends them with fresh ids, checks
the appended count, and answers per polled wallet and chain from the store it
wrote.  A rerun over the written store appends nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.functions.json import json_lines
from devpulse.operators import contracts as ops
from devpulse.sources import chain
from devpulse.sources.tables import Catalog


@dataclass
class ContractState:
    accounts: DataFrame
    enriched: DataFrame
    unseen: DataFrame
    store: DataFrame
    rows: DataFrame
    rejects: DataFrame


def compute_contracts(responses: DataFrame, contracts: DataFrame) -> ContractState:
    accounts = ops.requested_accounts(responses)
    enriched = ops.enrich_deployments(chain.ingest_deployments(responses), chain.ingest_deployment_txs(responses))
    unseen = ops.unseen_contracts(enriched, contracts)
    return ContractState(
        accounts=accounts,
        enriched=enriched,
        unseen=unseen,
        store=ops.insert_contracts(contracts, unseen),
        rows=ops.account_contracts(accounts, unseen, contracts),
        rejects=chain.ingest_rejects(responses),
    )


def replies_for(responses: DataFrame, wallets: DataFrame) -> DataFrame:
    """Replies without the contract lists of wallets other than ``wallets``.

    ``wallets`` has ``account`` and, to ask for single chains, ``chain_id``.
    """
    lists = F.col("kind") == "deployments"
    wanted = wallets.withColumnRenamed("account", "key")
    own = responses.filter(lists).join(wanted, wanted.columns, "left_semi").select(*responses.columns)
    return own.unionByName(responses.filter(~lists))


def run_contracts(catalog: Catalog, wallets: DataFrame | None = None) -> DataFrame:
    """Land replies, append unseen contracts (count checked) and return per-account rows.

    ``wallets`` asks for some wallets only; see ``replies_for``.
    """
    contracts = catalog.contracts
    responses = catalog.chain_responses
    state = compute_contracts(responses if wallets is None else replies_for(responses, wallets), contracts)
    catalog.save("chain_rejects", chain.ingest_rejects(responses))
    # The unseen set is saved first so the append and its check see the same rows.
    unseen = catalog.keep("unseen_contracts", state.unseen)
    written = catalog.save("contracts", ops.insert_contracts(contracts, unseen))
    ops.verify_appended(catalog.spark, written, contracts, unseen)
    return ops.account_contracts(state.accounts, unseen, contracts)


def account_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Per polled wallet and chain: its new and stored contracts, new ones appended."""
    return run_contracts(Catalog(spark, root))


def contracts_by_account(spark: SparkSession, root: str) -> DataFrame:
    """Each polled wallet's contracts per chain, nested and sorted by address."""
    return ops.contracts_by_account(account_contracts(spark, root))


def export_contracts_json(spark: SparkSession, root: str) -> DataFrame:
    """Per wallet and chain, its contracts as one JSON array; written as JSON lines."""
    catalog = Catalog(spark, root)
    nested = ops.contracts_by_account(run_contracts(catalog))
    exported = nested.select(
        "account",
        "chain_id",
        F.to_json(F.col("contracts"), {"ignoreNullFields": "false"}).alias("json"),
    )
    return json_lines(exported, f"{catalog.store}/export_contracts_json")


def ingest_deployments(spark: SparkSession, root: str) -> DataFrame:
    """One row per chain, wallet and listed contract address."""
    return chain.ingest_deployments(Catalog(spark, root).chain_responses)


def ingest_deployment_txs(spark: SparkSession, root: str) -> DataFrame:
    """Deployer and block time per chain and contract."""
    return chain.ingest_deployment_txs(Catalog(spark, root).chain_responses)


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Landed replies that cannot be used, with the reason."""
    return chain.ingest_rejects(Catalog(spark, root).chain_responses)


def enrich_deployments(spark: SparkSession, root: str) -> DataFrame:
    """Listed deployments with deployer and block time."""
    responses = Catalog(spark, root).chain_responses
    return ops.enrich_deployments(chain.ingest_deployments(responses), chain.ingest_deployment_txs(responses))


def unseen_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Fetched contracts the store does not hold."""
    catalog = Catalog(spark, root)
    return compute_contracts(catalog.chain_responses, catalog.contracts).unseen


def contracts_by_deployer(spark: SparkSession, root: str) -> DataFrame:
    """Stored contracts of the polled wallets on their chain."""
    catalog = Catalog(spark, root)
    return ops.contracts_by_deployer(catalog.contracts, ops.requested_accounts(catalog.chain_responses))


def insert_contracts(spark: SparkSession, root: str) -> DataFrame:
    """The next contract store with unseen contracts appended (count checked, written)."""
    catalog = Catalog(spark, root)
    contracts = catalog.contracts
    unseen = catalog.keep("unseen_contracts", compute_contracts(catalog.chain_responses, contracts).unseen)
    written = catalog.save("contracts", ops.insert_contracts(contracts, unseen))
    ops.verify_appended(spark, written, contracts, unseen)
    return written


def union_contracts(spark: SparkSession, root: str) -> DataFrame:
    """New and stored contracts of the polled wallets, tagged by origin."""
    catalog = Catalog(spark, root)
    contracts = catalog.contracts
    state = compute_contracts(catalog.chain_responses, contracts)
    return ops.union_contracts(state.unseen, ops.contracts_by_deployer(contracts, state.accounts))


def testnet_to_mainnet(spark: SparkSession, root: str) -> DataFrame:
    """Per month: deployers that start on testnet, and how many go on to mainnet."""
    catalog = Catalog(spark, root)
    return ops.testnet_to_mainnet(compute_contracts(catalog.chain_responses, catalog.contracts).store)
