"""Reference SQL (DuckDB) for the badge and activity jobs."""

from devpulse.plans import contracts_sql, contributions_sql

EVIDENCE = r"""CASE
  WHEN regexp_matches(evidence, '^[\t\n\r ]*\[') AND json_valid(evidence)
    THEN list_transform(CAST(json(evidence) AS JSON[]), lambda e: {'id': json_extract_string(e, '$.id')})
  ELSE []
END"""

AWARDS = f"""
awards AS (
  SELECT id, user_id, badge_id, CAST(epoch_us(awarded_at) // 1000 AS VARCHAR) AS awarded_at,
         {EVIDENCE} AS evidence
  FROM user_badges
),
badge_lists AS (
  SELECT a.user_id,
    list({{'id': a.badge_id, 'name': b.name, 'description': b.description, 'category': b.category,
           'points': b.points, 'awarded_at': a.awarded_at, 'evidence': a.evidence}}
         ORDER BY CAST(a.awarded_at AS BIGINT), a.id) AS badges
  FROM awards a JOIN badges b ON b.id = a.badge_id
  GROUP BY a.user_id
)
"""

NORMALIZE_BADGE_AWARDS = f"WITH {AWARDS} SELECT id, user_id, badge_id, awarded_at, evidence FROM awards"

BADGES_BY_USER = f"""WITH {AWARDS}
SELECT u.id AS user_id, coalesce(l.badges, []) AS badges
FROM users u LEFT JOIN badge_lists l ON l.user_id = u.id
WHERE u.github_user_name IS NOT NULL"""

USER_BADGE_ROWS = """
SELECT u.id AS user_id, u.github_user_name AS login, a.id AS award_id, a.badge_id, a.awarded_at,
       a.evidence, b.name, b.description, b.category, b.points
FROM users u
LEFT JOIN user_badges a ON a.user_id = u.id
LEFT JOIN badges b ON b.id = a.badge_id
WHERE u.github_user_name IS NOT NULL"""

USER_ACTIVITY = f"""
WITH {contributions_sql.COMMON},
{contracts_sql.COMMON},
{AWARDS},
contribution_rows AS (
  SELECT user_id, repo_name, repo_id, commits, first_contribution, last_contribution FROM advanced_in_scope
  UNION ALL
  SELECT user_id, repo_name, repo_id, commits, first_contribution, last_contribution FROM new_rows
),
contribution_lists AS (
  SELECT user_id,
    list({{'repo_name': repo_name, 'repo_id': repo_id, 'commits': commits,
           'first_contribution': first_contribution, 'last_contribution': last_contribution}}
         ORDER BY repo_name NULLS FIRST, first_contribution NULLS FIRST, commits NULLS FIRST,
                  repo_id NULLS FIRST, last_contribution NULLS FIRST) AS contributions
  FROM contribution_rows GROUP BY user_id
),
contract_lists AS (
  SELECT u.id AS user_id,
    list({{'chain_id': r.chain_id, 'address': r.address, 'timestamp': r.timestamp}}
         ORDER BY CASE r.chain_id WHEN 43114 THEN 1 ELSE 2 END, r.address NULLS FIRST, r.timestamp NULLS FIRST)
      AS contracts
  FROM users u JOIN account_rows r ON r.account = u.address
  WHERE u.address IS NOT NULL AND r.address IS NOT NULL AND r.chain_id IN (43114, 43113)
  GROUP BY u.id
)
SELECT u.github_user_name AS login, u.id AS user_id,
       coalesce(c.contributions, []) AS contributions,
       coalesce(k.contracts, []) AS contracts,
       coalesce(b.badges, []) AS badges
FROM users u
LEFT JOIN contribution_lists c ON c.user_id = u.id
LEFT JOIN contract_lists k ON k.user_id = u.id
LEFT JOIN badge_lists b ON b.user_id = u.id
WHERE u.github_user_name IS NOT NULL"""

EXPORT_JSON = f"""WITH profiles AS ({USER_ACTIVITY})
SELECT user_id, login,
       to_json({{'contributionsData': contributions, 'chainData': contracts, 'badgesData': badges}})::VARCHAR AS json
FROM profiles"""

def _loose(value: str) -> str:
    space = contributions_sql.WHITE_SPACE
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return f"translate(regexp_replace({value}, '^[{space}]+|[{space}]+$', '', 'g'), '{upper}', '{upper.lower()}')"



UNCREDITED_ACTIVITY = f"""WITH {contracts_sql.COMMON},
store AS ({contracts_sql.STREAM_CONTRACTS.removeprefix(f"WITH {contracts_sql.COMMON}")}),
known AS (
  SELECT 'login' AS kind, id AS user_id, github_user_name AS registered FROM users
  UNION ALL SELECT 'wallet', id, address FROM users
),
seen AS (
  SELECT 'login' AS kind, actor.login AS found, count(DISTINCT id) AS lost FROM github_events GROUP BY ALL
  UNION ALL
  SELECT 'wallet', deployer_address, count(*) FROM (SELECT DISTINCT deployer_address, chain_id, address FROM store) GROUP BY ALL
)
SELECT k.kind, k.user_id, k.registered, s.found, s.lost
FROM known k JOIN seen s ON s.kind = k.kind AND {_loose("s.found")} = {_loose("k.registered")}
WHERE {_loose("k.registered")} <> ''
  AND NOT EXISTS (SELECT 1 FROM known x WHERE x.kind = s.kind AND x.registered = s.found)"""

SQL = {
    "uncredited_activity": UNCREDITED_ACTIVITY,
    "export_json": EXPORT_JSON,
    "normalize_badge_awards": NORMALIZE_BADGE_AWARDS,
    "badges_by_user": BADGES_BY_USER,
    "user_badge_rows": USER_BADGE_ROWS,
    "user_activity": USER_ACTIVITY,
    "assemble_activity": USER_ACTIVITY,
}
