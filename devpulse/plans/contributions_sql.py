"""Reference SQL (DuckDB) for the contribution jobs, over views named after the tables.

Written independently of the Spark plans, as a check of what they compute.
Times use ``epoch_us(...) // 1000`` because DuckDB's ``epoch_ms`` rounds.
"""

# Epoch milliseconds of github_events.created_at, or NULL.
EVENT_MS = r"""
CASE
  WHEN regexp_full_match(created_at, '[0-9]+') THEN TRY_CAST(created_at AS BIGINT)
  WHEN regexp_full_match(created_at,
       '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
    THEN epoch_us(TRY_CAST(created_at AS TIMESTAMPTZ)) // 1000
END"""

# Unicode White_Space characters stripped from listed repos.
WHITE_SPACE = r"\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

COMMON = f"""
flat AS (
  SELECT id, type, actor.login AS login, repo.id AS repo_id, repo.name AS repo_name,
         {EVENT_MS} AS event_ms, fetched_at
  FROM github_events
),
timed AS (
  SELECT * FROM flat WHERE event_ms IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY fetched_at NULLS FIRST, type NULLS FIRST, login NULLS FIRST,
             repo_id NULLS FIRST, repo_name NULLS FIRST, event_ms NULLS FIRST) = 1
),
pieces AS (
  SELECT p.id AS project_id,
         regexp_replace(
           regexp_replace(piece, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g'),
           '^https://api\\.github\\.com/repos/', '') AS repo_name
  FROM projects p, unnest(string_split(coalesce(p.github_repository, ''), ',')) AS t(piece)
),
names AS (SELECT DISTINCT project_id, repo_name FROM pieces WHERE repo_name <> ''),
project_repos AS (SELECT DISTINCT repo_name FROM names),
reg AS (SELECT * FROM users WHERE github_user_name IS NOT NULL),
owners AS (SELECT github_user_name AS login, min(id) AS user_id FROM reg GROUP BY 1),
stats AS (
  SELECT login, repo_name,
         first(CAST(repo_id AS VARCHAR)
               ORDER BY event_ms DESC, TRY_CAST(id AS DECIMAL(38,0)) DESC NULLS LAST, id DESC) AS repo_id,
         count(*) AS commits, min(event_ms) AS first_contribution, max(event_ms) AS last_contribution
  FROM timed GROUP BY login, repo_name
),
stored AS (
  SELECT r.*, u.github_user_name AS login
  FROM repositories r JOIN reg u ON r.user_id = u.id
  WHERE r.repo_name IN (SELECT repo_name FROM project_repos)
),
pairs AS (
  SELECT s.id AS repository_id, e.id AS event_id, e.event_ms
  FROM stored s JOIN timed e
    ON e.login = s.login AND e.repo_name = s.repo_name
   AND e.event_ms > coalesce(s.last_contribution, 0)
),
deltas AS (
  SELECT repository_id, count(*) AS n, max(event_ms) AS newest FROM pairs GROUP BY 1
),
advanced AS (
  SELECT r.id, r.repo_id, r.repo_name, r.user_id,
         CASE WHEN d.n IS NULL THEN r.commits ELSE coalesce(r.commits, 0) + d.n END AS commits,
         r.first_contribution,
         CASE WHEN d.n IS NULL THEN r.last_contribution
              ELSE greatest(coalesce(r.last_contribution, 0), d.newest) END AS last_contribution
  FROM repositories r LEFT JOIN deltas d ON d.repository_id = r.id
),
new_rows AS (
  SELECT o.user_id, s.login, s.repo_name, s.repo_id, s.commits, s.first_contribution, s.last_contribution
  FROM stats s JOIN owners o USING (login)
  WHERE s.repo_name IN (SELECT repo_name FROM project_repos)
    AND NOT EXISTS (SELECT 1 FROM repositories r WHERE r.user_id = o.user_id AND r.repo_name = s.repo_name)
),
advanced_in_scope AS (
  SELECT a.* FROM advanced a JOIN reg u ON a.user_id = u.id
  WHERE a.repo_name IN (SELECT repo_name FROM project_repos)
)
"""

NORMALIZE_EVENTS = f"""
SELECT id, type, actor.login AS login, repo.id AS repo_id, repo.name AS repo_name, {EVENT_MS} AS event_ms
FROM github_events
"""

CONTRIBUTION_STATS = f"WITH {COMMON} SELECT login, repo_name, repo_id, commits, first_contribution, last_contribution FROM stats"

PROJECT_REPO_NAMES = f"WITH {COMMON} SELECT project_id, repo_name FROM names"

REPO_OWNER_PROJECT = f"WITH {COMMON} SELECT repo_name, max(project_id) AS project_id FROM names GROUP BY 1"

EVENTS_AFTER_HIGH_WATER = f"WITH {COMMON} SELECT repository_id, event_id, event_ms FROM pairs"

CONTRIBUTION_DELTAS = f"WITH {COMMON} SELECT repository_id, n, newest FROM deltas"

UPDATE_REPOSITORIES = f"""WITH {COMMON}
SELECT id, repo_id, repo_name, user_id, commits, first_contribution, last_contribution FROM advanced"""

NEW_CONTRIBUTIONS = f"""WITH {COMMON}
SELECT user_id, login, repo_name, repo_id, commits, first_contribution, last_contribution FROM new_rows"""

UNION_CONTRIBUTIONS = f"""WITH {COMMON}
SELECT user_id, repo_name, repo_id, commits, first_contribution, last_contribution, 'new' AS origin FROM new_rows
UNION ALL
SELECT user_id, repo_name, repo_id, commits, first_contribution, last_contribution, 'stored' FROM advanced_in_scope"""

USER_CONTRIBUTIONS = f"""WITH {COMMON},
rows AS (
  SELECT user_id, repo_name, repo_id, commits, first_contribution, last_contribution, false AS is_new
  FROM advanced_in_scope
  UNION ALL
  SELECT user_id, repo_name, repo_id, commits, first_contribution, last_contribution, true FROM new_rows
)
SELECT u.github_user_name AS login, u.id AS user_id, r.repo_name, r.repo_id, r.commits,
       r.first_contribution, r.last_contribution, r.is_new
FROM reg u LEFT JOIN rows r ON r.user_id = u.id"""

RECOUNT_CONTRIBUTIONS = f"""WITH {COMMON}
SELECT o.user_id, s.login, s.repo_name, s.repo_id, s.commits, s.first_contribution, s.last_contribution
FROM stats s JOIN owners o USING (login)
WHERE s.repo_name IN (SELECT repo_name FROM project_repos)"""

PROJECT_CATALOG = f"""WITH {COMMON},
pairs2 AS (
  SELECT n.project_id, r.id AS repository_id, r.repo_name, r.repo_id, r.user_id,
         r.first_contribution, r.last_contribution
  FROM names n JOIN repositories r ON r.repo_name = n.repo_name
)
SELECT p.id AS project_id, p.project_name, x.repository_id, x.repo_name, x.repo_id, x.user_id,
       x.first_contribution, x.last_contribution
FROM projects p LEFT JOIN pairs2 x ON x.project_id = p.id"""

CLASSIFY_CATALOG = f"""WITH {COMMON},
pairs2 AS (
  SELECT n.project_id, r.id AS repository_id, r.repo_id
  FROM names n JOIN repositories r ON r.repo_name = n.repo_name
)
SELECT p.id AS project_id, x.repository_id, x.repo_id IS NOT NULL AS is_tracked
FROM projects p LEFT JOIN pairs2 x ON x.project_id = p.id"""

DEFAULT_CONTRIBUTION_BOUNDS = """
SELECT id, coalesce(first_contribution, 0) AS first_contribution,
       coalesce(last_contribution, 0) AS last_contribution
FROM repositories"""

INGEST_EVENTS = f"""
WITH flat AS (
  SELECT id, type, actor.id AS actor_id, actor.login AS login, repo.id AS repo_id, repo.name AS repo_name,
         payload, created_at, {EVENT_MS} AS event_ms, fetched_at
  FROM github_events
)
SELECT * FROM flat
QUALIFY row_number() OVER (
  PARTITION BY id
  ORDER BY fetched_at NULLS FIRST, type NULLS FIRST, actor_id NULLS FIRST, login NULLS FIRST,
           repo_id NULLS FIRST, repo_name NULLS FIRST, payload NULLS FIRST, created_at NULLS FIRST,
           event_ms NULLS FIRST) = 1"""

PROJECT_CONTRIBUTORS = f"""WITH {COMMON}
SELECT u.id, u.github_user_name FROM reg u
WHERE u.id IN (SELECT user_id FROM repositories WHERE repo_name IN (SELECT repo_name FROM project_repos))"""

USER_PROJECTS = f"""WITH {COMMON}
SELECT DISTINCT r.user_id, n.project_id
FROM repositories r JOIN names n ON n.repo_name = r.repo_name
WHERE r.user_id IN (SELECT id FROM users)"""

# The id of a new stored row: a version-8 UUID from the SHA-256 of its key as JSON.
NEW_ID = """(WITH h AS (SELECT sha256(json_object('user_id', n.user_id, 'repo_name', n.repo_name)::VARCHAR) AS d)
  SELECT substr(d, 1, 8) || '-' || substr(d, 9, 4) || '-8' || substr(d, 14, 3) || '-a' || substr(d, 18, 3)
         || '-' || substr(d, 21, 12) FROM h)"""

NEXT_REPOSITORIES = f"""
next_repositories AS (
  SELECT id, repo_id, repo_name, user_id, commits, first_contribution, last_contribution FROM repositories
  UNION ALL
  SELECT {NEW_ID}, n.repo_id, n.repo_name, n.user_id, n.commits, n.first_contribution, n.last_contribution
  FROM new_rows n
)
"""

INSERT_REPOSITORIES = f"WITH {COMMON}, {NEXT_REPOSITORIES} SELECT * FROM next_repositories"

LINK_PROJECT_REPOSITORIES = f"""WITH {COMMON}, {NEXT_REPOSITORIES},
owners_ AS (SELECT repo_name, max(project_id) AS project_id FROM names GROUP BY 1)
SELECT o.project_id, r.id AS repository_id, r.user_id, r.repo_name
FROM next_repositories r JOIN owners_ o USING (repo_name)"""

CONTRIBUTIONS_BY_PROJECT = f"""WITH {COMMON},
rows AS (
  SELECT n.project_id, r.user_id, r.repo_name, r.commits, r.first_contribution, r.last_contribution
  FROM names n JOIN repositories r ON r.repo_name = n.repo_name
  WHERE r.user_id IN (SELECT id FROM reg)
),
totals AS (
  SELECT project_id, count(DISTINCT user_id) AS contributors, count(DISTINCT repo_name) AS repos,
         CAST(sum(coalesce(commits, 0)) AS BIGINT) AS commits,
         min(first_contribution) AS first_contribution, max(last_contribution) AS last_contribution
  FROM rows GROUP BY project_id
)
SELECT p.id AS project_id, p.project_name, coalesce(t.contributors, 0) AS contributors,
       coalesce(t.repos, 0) AS repos, coalesce(t.commits, 0) AS commits,
       t.first_contribution, t.last_contribution
FROM projects p LEFT JOIN totals t ON t.project_id = p.id"""

PROJECT_ACTIVITY_BY_MONTH = f"""WITH {COMMON},
landed AS (
  SELECT f.id, f.type, f.login, f.repo_name, f.event_ms, g.payload FROM timed f
  JOIN (SELECT DISTINCT id, fetched_at, payload FROM github_events) g USING (id, fetched_at)
),
activity AS (
  SELECT n.project_id, CAST(date_trunc('month', make_timestamp(e.event_ms * 1000)) AS DATE) AS month, e.*
  FROM landed e JOIN names n USING (repo_name)
),
since AS (SELECT project_id, login, min(month) AS month FROM activity WHERE login IS NOT NULL GROUP BY ALL),
newcomers AS (SELECT project_id, month, count(*) AS n FROM since GROUP BY ALL),
items AS (
  SELECT project_id, month, unnest(CAST(json_extract(payload, '$.commits') AS JSON[])) AS item FROM activity
  WHERE type = 'PushEvent' AND CASE WHEN json_valid(payload) THEN json_type(payload, '$.commits') = 'ARRAY' ELSE false END
),
pushed AS (
  SELECT project_id, month, count(DISTINCT json_extract_string(item, '$.sha')) AS n FROM items
  WHERE json_type(item, '$.sha') = 'VARCHAR' AND json_extract_string(item, '$.sha') <> '' GROUP BY ALL
)
SELECT project_id, month, count(*) AS events, coalesce(any_value(p.n), 0) AS commits,
       count(DISTINCT login) AS developers, coalesce(any_value(w.n), 0) AS new_developers
FROM activity LEFT JOIN newcomers w USING (project_id, month) LEFT JOIN pushed p USING (project_id, month)
GROUP BY project_id, month"""

REPAIR_PROJECT_LINKS = f"""WITH {COMMON},
owner AS (SELECT repo_name, max(project_id) AS project_id FROM names GROUP BY 1),
wanted AS (SELECT o.project_id, r.id AS repository_id FROM repositories r JOIN owner o USING (repo_name)),
links AS (SELECT DISTINCT project_id, repository_id FROM project_repositories)
SELECT project_id, repository_id,
       CASE WHEN project_id IN (SELECT id FROM projects) AND repository_id IN (SELECT id FROM repositories)
            THEN 'kept' ELSE 'removed' END AS action
FROM links
UNION ALL
SELECT *, 'added' FROM (SELECT * FROM wanted EXCEPT SELECT * FROM links)"""

HACKATHON_RETENTION = f"""WITH {COMMON},
entered AS (
  SELECT h.id AS hackathon_id, epoch_us(h.starts_at) AS start, p.id AS project_id, n.repo_name
  FROM hackathons h JOIN projects p ON p.hackathon_id = h.id JOIN names n ON n.project_id = p.id
),
later AS (
  SELECT r.hackathon_id, (e.event_ms * 1000 - r.start) // 2592000000000 AS period, e.id, e.login, e.repo_name
  FROM timed e JOIN (SELECT DISTINCT hackathon_id, start, repo_name FROM entered) r USING (repo_name)
  WHERE e.event_ms * 1000 >= r.start
)
SELECT hackathon_id, period, count(*) AS events,
  (SELECT count(DISTINCT e.project_id) FROM entered e JOIN later x USING (hackathon_id, repo_name)
   WHERE x.hackathon_id = l.hackathon_id AND x.period = l.period) AS projects,
  count(DISTINCT login) AS developers,
  count(DISTINCT login) FILTER ((hackathon_id, login) IN (SELECT (hackathon_id, login) FROM later WHERE period = 0 AND login IS NOT NULL)) AS returning
FROM later l GROUP BY hackathon_id, period"""

SQL = {
    "hackathon_retention": HACKATHON_RETENTION,
    "project_activity_by_month": PROJECT_ACTIVITY_BY_MONTH,
    "repair_project_links": REPAIR_PROJECT_LINKS,
    "contributions_by_project": CONTRIBUTIONS_BY_PROJECT,
    "insert_repositories": INSERT_REPOSITORIES,
    "link_project_repositories": LINK_PROJECT_REPOSITORIES,
    "normalize_events": NORMALIZE_EVENTS,
    "contribution_stats": CONTRIBUTION_STATS,
    "project_repo_names": PROJECT_REPO_NAMES,
    "repo_owner_project": REPO_OWNER_PROJECT,
    "events_after_high_water": EVENTS_AFTER_HIGH_WATER,
    "contribution_deltas": CONTRIBUTION_DELTAS,
    "update_repositories": UPDATE_REPOSITORIES,
    "new_contributions": NEW_CONTRIBUTIONS,
    "union_contributions": UNION_CONTRIBUTIONS,
    "user_contributions": USER_CONTRIBUTIONS,
    "recount_contributions": RECOUNT_CONTRIBUTIONS,
    "project_catalog": PROJECT_CATALOG,
    "classify_catalog": CLASSIFY_CATALOG,
    "default_contribution_bounds": DEFAULT_CONTRIBUTION_BOUNDS,
    "ingest_events": INGEST_EVENTS,
    "project_contributors": PROJECT_CONTRIBUTORS,
    "user_projects": USER_PROJECTS,
}
