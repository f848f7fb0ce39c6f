"""Reference SQL (DuckDB) for the table jobs."""

CONSTRAINT_VIOLATIONS = """
SELECT 'repositories_pk' AS rule, CAST(id AS VARCHAR) AS key_value, count(*) AS rows
FROM repositories GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'contracts_pk', CAST(id AS VARCHAR), count(*)
FROM contracts GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'contracts_address_unique', address, count(*)
FROM contracts WHERE address IS NOT NULL GROUP BY address HAVING count(*) > 1
UNION ALL
SELECT 'user_badges_not_null', id, count(*)
FROM user_badges WHERE user_id IS NULL OR badge_id IS NULL OR awarded_at IS NULL GROUP BY id
UNION ALL
SELECT 'repositories_user_fk', user_id, count(*)
FROM repositories r
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = r.user_id)
GROUP BY user_id
UNION ALL
SELECT 'user_badges_user_fk', user_id, count(*)
FROM user_badges b
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = b.user_id)
GROUP BY user_id
UNION ALL
SELECT 'user_badges_badge_fk', badge_id, count(*)
FROM user_badges b
WHERE badge_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM badges x WHERE x.id = b.badge_id)
GROUP BY badge_id"""

SCAN_TABLE = """
SELECT id, email, github_user_name, address, role, custom_attributes, notification_means,
       profile_privacy, created_at
FROM users"""

SQL = {
    "constraint_violations": CONSTRAINT_VIOLATIONS,
    "scan_table": SCAN_TABLE,
}
