"""Reference SQL (DuckDB) for the contract jobs, over views named after the tables."""

# Guarded with CASE: DuckDB raises on JSON functions over malformed text.
USABLE_LISTING = """(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                     AND json_type(body, '$.contracts') = 'ARRAY' ELSE false END)"""
TX_DEPLOYER = "json_extract_string(body, '$.nativeTransaction.from.address')"
TX_TIME = """CASE WHEN json_type(body, '$.nativeTransaction.blockTimestamp') IN ('BIGINT', 'UBIGINT')
                  THEN CAST(json_extract(body, '$.nativeTransaction.blockTimestamp') AS BIGINT) END"""
USABLE_TX = f"""(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                 AND {TX_DEPLOYER} IS NOT NULL AND ({TX_TIME}) IS NOT NULL ELSE false END)"""

COMMON = f"""
listed AS (
  SELECT chain_id, key AS account, json_extract_string(c, '$.address') AS address
  FROM chain_responses, unnest(CAST(json_extract(body, '$.contracts') AS JSON[])) AS t(c)
  WHERE kind = 'deployments' AND ok AND key IS NOT NULL AND key <> '' AND {USABLE_LISTING}
),
deployments AS (SELECT DISTINCT chain_id, account, address FROM listed WHERE address IS NOT NULL),
txs AS (
  SELECT chain_id, key AS address, {TX_DEPLOYER} AS deployer_address, {TX_TIME} AS timestamp
  FROM chain_responses
  WHERE kind = 'transaction' AND ok AND {USABLE_TX}
  QUALIFY row_number() OVER (PARTITION BY chain_id, key ORDER BY fetched_at DESC, response_id DESC) = 1
),
enriched AS (
  SELECT d.chain_id, d.account, d.address, t.deployer_address, t.timestamp
  FROM deployments d JOIN txs t USING (chain_id, address)
),
fetched AS (SELECT DISTINCT chain_id, address, deployer_address, timestamp FROM enriched),
unseen AS (
  SELECT * FROM fetched f
  WHERE NOT EXISTS (SELECT 1 FROM contracts c WHERE c.chain_id = f.chain_id AND c.address = f.address)
),
accounts AS (SELECT DISTINCT key AS account, chain_id FROM chain_responses WHERE kind = 'deployments'),
candidates AS (
  SELECT chain_id, address, deployer_address, timestamp, true AS is_new FROM unseen
  UNION ALL
  SELECT chain_id, address, deployer_address, timestamp, false FROM contracts WHERE chain_id IS NOT NULL
),
account_rows AS (
  SELECT a.account, a.chain_id, r.address, r.deployer_address, r.timestamp, r.is_new
  FROM accounts a LEFT JOIN candidates r ON r.deployer_address = a.account AND r.chain_id = a.chain_id
)
"""

INGEST_DEPLOYMENTS = f"WITH {COMMON} SELECT chain_id, account, address FROM deployments"

INGEST_DEPLOYMENT_TXS = f"WITH {COMMON} SELECT chain_id, address, deployer_address, timestamp FROM txs"

INGEST_REJECTS = f"""
WITH marked AS (
  SELECT *,
    CASE WHEN kind = 'deployments' THEN coalesce({USABLE_LISTING}, false)
         WHEN kind = 'transaction' THEN coalesce({USABLE_TX}, false)
         ELSE false END AS usable
  FROM chain_responses
),
reasons AS (
  SELECT response_id, kind, key, chain_id,
    CASE WHEN NOT coalesce(ok, false) THEN 'fetch_failed'
         WHEN body IS NULL OR NOT usable THEN 'bad_body' END AS reason,
    CASE WHEN NOT coalesce(ok, false) THEN error END AS error
  FROM marked
)
SELECT * FROM reasons WHERE reason IS NOT NULL"""

ENRICH_DEPLOYMENTS = f"WITH {COMMON} SELECT chain_id, account, address, deployer_address, timestamp FROM enriched"

UNSEEN_CONTRACTS = f"WITH {COMMON} SELECT chain_id, address, deployer_address, timestamp FROM unseen"

CONTRACTS_BY_DEPLOYER = f"""WITH {COMMON}
SELECT c.id, c.chain_id, c.address, c.deployer_address, c.timestamp
FROM contracts c
WHERE EXISTS (SELECT 1 FROM accounts a WHERE a.account = c.deployer_address AND a.chain_id = c.chain_id)"""

ACCOUNT_CONTRACTS = f"""WITH {COMMON}
SELECT account, chain_id, address, deployer_address, timestamp, is_new FROM account_rows"""

CONTRACTS_BY_ACCOUNT = f"""WITH {COMMON}
SELECT account, chain_id,
  coalesce(
    list({{'address': address, 'deployer_address': deployer_address, 'timestamp': timestamp, 'is_new': is_new}}
         ORDER BY address NULLS FIRST, deployer_address NULLS FIRST, timestamp NULLS FIRST, is_new NULLS FIRST)
      FILTER (WHERE address IS NOT NULL),
    []) AS contracts
FROM account_rows GROUP BY account, chain_id"""

UNION_CONTRACTS = f"""WITH {COMMON}
SELECT chain_id, address, deployer_address, timestamp, 'new' AS origin FROM unseen
UNION ALL
SELECT c.chain_id, c.address, c.deployer_address, c.timestamp, 'stored'
FROM contracts c
WHERE EXISTS (SELECT 1 FROM accounts a WHERE a.account = c.deployer_address AND a.chain_id = c.chain_id)"""

MULTICHAIN_CONTRACTS = f"""WITH {COMMON}
SELECT u.id AS user_id, CASE r.chain_id WHEN 43114 THEN 1 ELSE 2 END AS chain_rank,
       r.chain_id, r.address, r.timestamp
FROM users u JOIN account_rows r ON r.account = u.address
WHERE u.address IS NOT NULL AND r.address IS NOT NULL AND r.chain_id IN (43114, 43113)"""

STREAM_CONTRACTS = f"""WITH {COMMON}
SELECT chain_id, address, deployer_address, timestamp FROM contracts
UNION ALL
SELECT chain_id, address, deployer_address, timestamp FROM unseen"""

EXPORT_CONTRACTS_JSON = f"""WITH nested AS ({CONTRACTS_BY_ACCOUNT})
SELECT account, chain_id, to_json(contracts)::VARCHAR AS json FROM nested"""

TESTNET_TO_MAINNET = f"""WITH {COMMON},
store AS ({STREAM_CONTRACTS.removeprefix(f"WITH {COMMON}")}),
times AS (
  SELECT deployer_address, chain_id, CASE WHEN timestamp >= 100000000000 THEN timestamp ELSE timestamp * 1000 END AS ms
  FROM store WHERE deployer_address IS NOT NULL AND timestamp IS NOT NULL
),
firsts AS (
  SELECT min(ms) FILTER (chain_id = 43113) AS test, min(ms) FILTER (chain_id = 43114) AS main FROM times GROUP BY deployer_address
)
SELECT CAST(date_trunc('month', make_timestamp(test * 1000)) AS DATE) AS month, count(*) AS deployers,
       count(*) FILTER (main >= test) AS graduated, count(*) FILTER (main < test) AS mainnet_before,
       sum(main - test) FILTER (main >= test) / nullif(count(*) FILTER (main >= test) * 86400000, 0) AS mean_days
FROM firsts WHERE test IS NOT NULL GROUP BY 1"""

SQL = {
    "testnet_to_mainnet": TESTNET_TO_MAINNET,
    "export_contracts_json": EXPORT_CONTRACTS_JSON,
    "ingest_deployments": INGEST_DEPLOYMENTS,
    "ingest_deployment_txs": INGEST_DEPLOYMENT_TXS,
    "ingest_rejects": INGEST_REJECTS,
    "enrich_deployments": ENRICH_DEPLOYMENTS,
    "unseen_contracts": UNSEEN_CONTRACTS,
    "contracts_by_deployer": CONTRACTS_BY_DEPLOYER,
    "account_contracts": ACCOUNT_CONTRACTS,
    "contracts_by_account": CONTRACTS_BY_ACCOUNT,
    "union_contracts": UNION_CONTRACTS,
    "multichain_contracts": MULTICHAIN_CONTRACTS,
}
