"""Landing replies of the chain data service.

Each landed reply is ``(response_id, kind, key, chain_id, ok, body, error,
fetched_at)``.  ``deployments`` replies list the contracts a wallet (the key)
deployed; ``transaction`` replies give the deployer and block time of one
contract (the key).  Bodies are parsed with declared schemas.  A failed fetch or
an unusable body goes to the rejects output and the rest proceeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql.types import StructType

from devpulse import schemas
from devpulse.functions.json import strict_json

DEPLOYMENTS = "deployments"
TRANSACTION = "transaction"


# Malformed text, a non-object body or a missing field parse to null fields, so
# "the body holds what its kind needs" is a null test on the parsed value and
# each body is parsed once.


def _object(body: Column, schema: StructType) -> Column:
    kind = schema.simpleString().removesuffix(">") + ",_end:boolean>"
    return strict_json(body, kind, '{"_end":true}', lambda last: last.getField("_end"))


def _contracts(body: Column) -> Column:
    """The listed contracts, each as JSON text, so that an odd one doesn't spoil the list."""
    return _object(body, schemas.DEPLOYMENTS_BODY).getField("contracts")


def _transaction(body: Column) -> Column:
    return _object(body, schemas.TRANSACTION_BODY).getField("nativeTransaction")


def _usable_transaction(tx: Column) -> Column:
    return tx.getField("from").getField("address").isNotNull() & tx.getField("blockTimestamp").isNotNull()


def ingest_deployments(responses: DataFrame) -> DataFrame:
    """One row per distinct ``(chain_id, account, address)`` over all listings.

    Uses ok ``deployments`` replies with a non-empty key and a body holding a
    contracts list; polls of the same wallet merge.  Keys compare exactly.
    """
    return listed_contracts(responses).select("chain_id", "account", "address").distinct()


def listed_contracts(responses: DataFrame) -> DataFrame:
    """Every listing of a contract, with the reply's ``fetched_at`` and ``response_id``."""
    listed = (
        responses.filter(
            (F.col("kind") == DEPLOYMENTS)
            & (F.col("ok") == F.lit(True))
            & F.col("key").isNotNull()
            & (F.col("key") != "")
        )
        .select("chain_id", F.col("key").alias("account"), _contracts(F.col("body")).alias("contracts"), "fetched_at", "response_id")
        .select("chain_id", "account", F.explode("contracts").alias("contract"), "fetched_at", "response_id")
    )
    return listed.select(
        "chain_id", "account", F.get_json_object("contract", "$.address").alias("address"), "fetched_at", "response_id"
    ).filter(F.col("address").isNotNull())


def ingest_deployment_txs(responses: DataFrame) -> DataFrame:
    """Deployer and block time per ``(chain_id, address)`` from transaction lookups.

    Of several usable replies for one contract the latest ``fetched_at`` wins,
    ties to the greatest ``response_id``.  The block time is kept unscaled.
    """
    return latest_lookups(usable_lookups(responses))


def usable_lookups(responses: DataFrame) -> DataFrame:
    """Every usable lookup of a contract: ``chain_id, address`` and the ``reply``."""
    return (
        responses.filter((F.col("kind") == TRANSACTION) & (F.col("ok") == F.lit(True)))
        .select("chain_id", "key", "fetched_at", "response_id", _transaction(F.col("body")).alias("tx"))
        .filter(_usable_transaction(F.col("tx")))
        .select(
            "chain_id",
            F.col("key").alias("address"),
            F.struct(
                F.col("fetched_at"),
                F.col("response_id"),
                F.col("tx.from.address").alias("deployer_address"),
                F.col("tx.blockTimestamp").alias("timestamp"),
            ).alias("reply"),
        )
    )


def latest_lookups(lookups: DataFrame) -> DataFrame:
    """The latest reply for each contract."""
    latest = lookups.groupBy("chain_id", "address").agg(F.max("reply").alias("reply"))
    return latest.select(
        "chain_id",
        "address",
        F.col("reply.deployer_address").alias("deployer_address"),
        F.col("reply.timestamp").alias("timestamp"),
    )


def ingest_rejects(responses: DataFrame) -> DataFrame:
    """Replies that cannot be used, with the reason.

    ``fetch_failed`` when ``ok`` is false or null (error copied); otherwise
    ``bad_body`` when the body is missing, is not JSON, or lacks what its kind
    needs.  An empty contracts list is usable.  Rejects plus usable replies
    equal the input.
    """
    body = F.col("body")
    failed = F.coalesce(F.col("ok"), F.lit(False)) == F.lit(False)
    usable_body = (
        F.when(F.col("kind") == DEPLOYMENTS, _contracts(body).isNotNull())
        .when(F.col("kind") == TRANSACTION, _usable_transaction(_transaction(body)))
        .otherwise(F.lit(False))
    )
    reason = (
        F.when(failed, F.lit("fetch_failed"))
        .when(body.isNull() | ~F.coalesce(usable_body, F.lit(False)), F.lit("bad_body"))
    )
    return (
        responses.select(
            "response_id",
            "kind",
            "key",
            "chain_id",
            reason.alias("reason"),
            F.when(failed, F.col("error")).alias("error"),
        )
        .filter(F.col("reason").isNotNull())
    )
