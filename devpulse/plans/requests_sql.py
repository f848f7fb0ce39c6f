"""Reference SQL (DuckDB) for jobs that answer many requests at once."""

from devpulse.plans import activity_sql, contracts_sql, contributions_sql

HACKATHON_ACTIVITY = f"""
WITH {contributions_sql.COMMON},
{contracts_sql.COMMON},
{activity_sql.AWARDS},
entered AS (SELECT p.* FROM projects p JOIN hackathons h ON h.id = p.hackathon_id),
repos AS (SELECT DISTINCT e.hackathon_id, n.repo_name FROM entered e JOIN names n ON n.project_id = e.id),
members AS (
  SELECT DISTINCT m.hackathon_id, u.id AS user_id
  FROM (SELECT hackathon_id, unnest(member_ids) AS member FROM entered) m JOIN reg u ON u.id = m.member
),
asked AS (
  SELECT * FROM members
  UNION
  SELECT r.hackathon_id, s.user_id FROM repos r JOIN repositories s USING (repo_name) JOIN reg u ON u.id = s.user_id
  WHERE r.hackathon_id NOT IN (SELECT hackathon_id FROM members)
),
contributions AS (
  SELECT user_id, repo_name, commits, first_contribution, last_contribution FROM advanced_in_scope
  UNION ALL
  SELECT user_id, repo_name, commits, first_contribution, last_contribution FROM new_rows
),
sums AS (
  SELECT hackathon_id, user_id, count(DISTINCT repo_name) AS repos, CAST(sum(coalesce(commits, 0)) AS BIGINT) AS commits,
         min(first_contribution) AS first_contribution, max(last_contribution) AS last_contribution
  FROM contributions JOIN repos USING (repo_name) GROUP BY ALL
)
SELECT a.hackathon_id, a.user_id, u.github_user_name AS login, coalesce(s.repos, 0) AS repos,
       coalesce(s.commits, 0) AS commits, s.first_contribution, s.last_contribution,
       (SELECT count(DISTINCT address) FROM account_rows r WHERE r.account = u.address AND r.chain_id = 43114) AS mainnet_contracts,
       (SELECT count(DISTINCT address) FROM account_rows r WHERE r.account = u.address AND r.chain_id = 43113) AS testnet_contracts,
       coalesce((SELECT len(badges) FROM badge_lists b WHERE b.user_id = a.user_id), 0) AS badges
FROM asked a JOIN users u ON u.id = a.user_id LEFT JOIN sums s USING (hackathon_id, user_id)"""

SQL = {"hackathon_activity": HACKATHON_ACTIVITY}
