"""Activity profile jobs.

``user_activity`` runs the contribution and contract jobs once each (their
table writes included), then joins their per-user reductions with badges into
one profile per registered developer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.functions.json import json_lines
from devpulse.operators import activity as ops
from devpulse.operators import contracts as contract_ops
from devpulse.plans.contracts import compute_contracts, run_contracts
from devpulse.plans.contributions import covered, run_contributions
from devpulse.sources.tables import Catalog


def run_activity(catalog: Catalog, logins: DataFrame | None = None, names: DataFrame | None = None) -> DataFrame:
    """Profiles of all developers, or of those that ``logins`` and project ``names`` ask for."""
    users, _ = covered(catalog, logins, names)
    asks = logins is not None or names is not None
    contribution_rows = run_contributions(catalog, logins=logins, names=names)
    contract_rows = run_contracts(catalog, users.select(F.col("address").alias("account")) if asks else None)
    multichain = contract_ops.multichain_contracts(users, contract_rows, contract_ops.chain_ranks(catalog.spark))
    return ops.assemble_activity(
        users,
        ops.contributions_by_user_id(contribution_rows),
        ops.contracts_by_user(multichain),
        ops.badges_by_user(users, catalog.user_badges, catalog.badges),
    )


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    """One profile per registered developer: contributions, contracts, badges."""
    return run_activity(Catalog(spark, root))


def assemble_activity(spark: SparkSession, root: str) -> DataFrame:
    """The profile join on its own: the same rows as ``user_activity``."""
    return run_activity(Catalog(spark, root))


def export_json(spark: SparkSession, root: str) -> DataFrame:
    """Profiles as one JSON document per developer, written as JSON lines."""
    catalog = Catalog(spark, root)
    return json_lines(ops.profile_json(run_activity(catalog)), f"{catalog.store}/export_json")


def multichain_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Per user wallet: its contracts on mainnet, then testnet."""
    catalog = Catalog(spark, root)
    rows = run_contracts(catalog)
    return contract_ops.multichain_contracts(catalog.users, rows, contract_ops.chain_ranks(spark))


def badges_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Each registered developer's badge awards with details."""
    catalog = Catalog(spark, root)
    return ops.badges_by_user(catalog.users, catalog.user_badges, catalog.badges)


def user_badge_rows(spark: SparkSession, root: str) -> DataFrame:
    """Registered developers joined to awards and badge details."""
    catalog = Catalog(spark, root)
    return ops.user_badge_rows(catalog.users, catalog.user_badges, catalog.badges)


def normalize_badge_awards(spark: SparkSession, root: str) -> DataFrame:
    """Awards with evidence ids and epoch-millisecond award times."""
    return ops.normalize_badge_awards(Catalog(spark, root).user_badges)


def uncredited_activity(spark: SparkSession, root: str) -> DataFrame:
    """Events and contracts lost to a login or wallet that differs in case or outer spaces only."""
    catalog = Catalog(spark, root)
    store = catalog.keep("contracts", compute_contracts(catalog.chain_responses, catalog.contracts).store)
    return ops.uncredited_activity(catalog.users, catalog.github_events, store)
