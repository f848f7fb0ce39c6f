"""Smart-contract deployments per wallet and chain.

Landed listings say which contracts a wallet deployed; landed transaction
lookups give each contract's deployer and block time.  A contract is new when
the store holds no row with the same ``(chain_id, address)``.  Each contract is
attributed to its own deployer only, so a wallet never receives another
wallet's contracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.sources.chain import latest_lookups
from devpulse.functions.ids import long_from_key
from devpulse.sources.chain import DEPLOYMENTS

CONTRACT_FIELDS = ["chain_id", "address", "deployer_address", "timestamp"]

# Chains a developer profile shows, in the order it shows them.
MAINNET = 43114
TESTNET = 43113


class AppendCountMismatch(RuntimeError):
    """The store gained a different number of rows than there were unseen contracts."""


def requested_accounts(responses: DataFrame) -> DataFrame:
    """The wallets polled for deployments: distinct ``(account, chain_id)``, ok or not."""
    return (
        responses.filter(F.col("kind") == DEPLOYMENTS)
        .select(F.col("key").alias("account"), "chain_id")
        .dropDuplicates(["account", "chain_id"])
    )


def enrich_deployments(deployments: DataFrame, txs: DataFrame) -> DataFrame:
    """Listed deployments with deployer and block time; failed lookups drop out."""
    return deployments.join(txs, ["chain_id", "address"]).select(
        "chain_id", "account", "address", "deployer_address", "timestamp"
    )


def unseen_contracts(enriched: DataFrame, contracts: DataFrame) -> DataFrame:
    """Distinct fetched ``(chain_id, address)`` that the store does not hold."""
    fetched = enriched.select(*CONTRACT_FIELDS).dropDuplicates(["chain_id", "address"])
    stored = contracts.select("chain_id", "address").filter(F.col("chain_id").isNotNull())
    return fetched.join(stored, ["chain_id", "address"], "left_anti")


def contracts_by_deployer(contracts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Stored contracts whose ``(deployer_address, chain_id)`` is a requested account."""
    wanted = accounts.select(F.col("account").alias("deployer_address"), "chain_id")
    return contracts.join(wanted, ["deployer_address", "chain_id"], "left_semi").select(
        "id", *CONTRACT_FIELDS
    )


def contract_id(chain_id, address):
    """The id an appended contract gets: a hash of its natural key."""
    return long_from_key(chain_id, address)


def insert_contracts(contracts: DataFrame, unseen: DataFrame) -> DataFrame:
    """The next store: every stored row plus each unseen contract with a fresh id."""
    added = unseen.select(contract_id(F.col("chain_id"), F.col("address")).alias("id"), *CONTRACT_FIELDS)
    return contracts.select("id", *CONTRACT_FIELDS).unionByName(added)


def verify_appended(spark: SparkSession, next_store: DataFrame, contracts: DataFrame, unseen: DataFrame) -> int:
    """Check the written store gained exactly the unseen contracts, with fresh ids.

    The work grows with the appended rows, not the store: row counts, distinct
    new ids, and a semi join of only the new ids against the stored ids.
    Returns the appended count; raises ``AppendCountMismatch`` otherwise.
    """
    new_ids = unseen.select(contract_id(F.col("chain_id"), F.col("address")).alias("id"))
    counts = new_ids.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("ids")).first()
    gained = next_store.count() - contracts.count()
    clashes = new_ids.join(contracts.select("id"), "id", "left_semi").limit(1).count()
    if gained != counts["rows"] or counts["ids"] != counts["rows"] or clashes:
        raise AppendCountMismatch(
            f"store gained {gained} rows for {counts['rows']} unseen contracts "
            f"({counts['ids']} distinct new ids, {clashes} clashing with stored ids)"
        )
    return counts["rows"]


def account_contracts(accounts: DataFrame, unseen: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per requested account: its new and stored contracts on that chain, with ``is_new``.

    Stored rows keep their own values; a stored row with a null chain matches
    no account.  An account with none gets one row with null contract fields.
    """
    rows = unseen.select(*CONTRACT_FIELDS, F.lit(True).alias("is_new")).unionByName(
        contracts.filter(F.col("chain_id").isNotNull()).select(*CONTRACT_FIELDS, F.lit(False).alias("is_new"))
    )
    columns = ["account", "chain_id", "address", "deployer_address", "timestamp", "is_new"]
    # An inner join lets Spark split a wallet with very many contracts; an outer one doesn't.
    owned = rows.withColumn("account", F.col("deployer_address"))
    found = owned.join(accounts, ["account", "chain_id"]).select(*columns)
    idle = accounts.join(owned.select("account", "chain_id").distinct(), ["account", "chain_id"], "left_anti")
    return found.unionByName(idle, allowMissingColumns=True).select(*columns)


def completed_contracts(listings: DataFrame, lookups: DataFrame) -> DataFrame:
    """Contracts as they stood when both a listing and a lookup of them had arrived.

    Replies arrive in the order of ``fetched_at, response_id``.  The latest lookup up to
    the completing reply gives the values; later ones don't matter.
    """
    key = ["chain_id", "address"]
    place = F.struct("fetched_at", "response_id")
    listed = listings.groupBy(*key).agg(F.min(place).alias("_listed"))
    looked = F.struct(F.col("reply.fetched_at"), F.col("reply.response_id"))
    first = lookups.groupBy(*key).agg(F.min(looked).alias("_first"))
    complete = listed.join(first, key).select(*key, F.greatest("_listed", "_first").alias("_complete"))
    return latest_lookups(lookups.join(complete, key).filter(looked <= F.col("_complete")))


def contracts_by_account(rows: DataFrame) -> DataFrame:
    """Nest each account's contracts per chain, sorted by address; ``[]`` for none."""
    fields = [F.col("address"), F.col("deployer_address"), F.col("timestamp"), F.col("is_new")]
    item = F.when(F.col("address").isNotNull(), F.struct(F.struct(*fields).alias("k"), F.struct(*fields).alias("v")))
    nested = rows.groupBy("account", "chain_id").agg(F.sort_array(F.collect_list(item)).alias("_items"))
    return nested.select("account", "chain_id", F.transform("_items", lambda x: x.getField("v")).alias("contracts"))


def union_contracts(unseen: DataFrame, stored: DataFrame) -> DataFrame:
    """New contracts (origin ``new``) and stored contracts of requested wallets (``stored``)."""
    return unseen.select(*CONTRACT_FIELDS, F.lit("new").alias("origin")).unionByName(
        stored.select(*CONTRACT_FIELDS, F.lit("stored").alias("origin"))
    )


def chain_ranks(spark: SparkSession) -> DataFrame:
    """The profile's chain order: mainnet first, then testnet."""
    return spark.createDataFrame([(MAINNET, 1), (TESTNET, 2)], "chain_id bigint, chain_rank int")


def multichain_contracts(users: DataFrame, rows: DataFrame, ranks: DataFrame) -> DataFrame:
    """Per user wallet: its contracts on mainnet then testnet, exact wallet match only."""
    wallets = users.filter(F.col("address").isNotNull()).select(F.col("id").alias("user_id"), F.col("address").alias("account"))
    listed = rows.filter(F.col("address").isNotNull()).join(F.broadcast(ranks), "chain_id")
    return wallets.join(listed, "account").select("user_id", "chain_rank", "chain_id", "address", "timestamp")


MILLIS_FROM = 100_000_000_000  # smaller timestamps are in seconds


def testnet_to_mainnet(contracts: DataFrame) -> DataFrame:
    """Per month of deployers' first testnet contract: how many went on to mainnet, and how fast.

    ``graduated`` deployers have their first mainnet contract at the same time or later,
    ``mainnet_before`` earlier.  ``mean_days`` is the graduates' mean time between the two.
    """
    millis = F.when(F.col("timestamp") >= MILLIS_FROM, F.col("timestamp")).otherwise(F.col("timestamp") * 1000)
    on = lambda chain: F.min(F.when(F.col("chain_id") == chain, millis))
    firsts = contracts.filter(F.col("deployer_address").isNotNull() & F.col("timestamp").isNotNull()).groupBy("deployer_address").agg(
        on(TESTNET).alias("_test"), on(MAINNET).alias("_main")
    )
    wait = F.col("_main") - F.col("_test")
    month = F.trunc(F.date_from_unix_date(F.floor(F.col("_test") / 86_400_000).cast("int")), "month")
    return firsts.filter(F.col("_test").isNotNull()).groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("deployers"),
        F.count_if(wait >= 0).alias("graduated"),
        F.count_if(wait < 0).alias("mainnet_before"),
        F.try_divide(F.sum(F.when(wait >= 0, wait)), F.count_if(wait >= 0) * 86_400_000).alias("mean_days"),
    )
