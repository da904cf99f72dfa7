WITH sizes AS (
    SELECT 'profile_levels' AS table_name, count(*) AS rows_before, least(count(*), 1) AS rows_deleted
    FROM profile_levels
    UNION ALL
    SELECT 'trans_types', count(*), least(count(*), 1) FROM trans_types
    UNION ALL
    SELECT 'stored_users', count(*), count(*) FILTER (profilelevel = (SELECT min(profilelevel) FROM profile_levels))
    FROM stored_users
    UNION ALL
    SELECT 'stored_promotions', count(*), 0 FROM stored_promotions
    UNION ALL
    SELECT 'stored_transactions', count(*), count(*) FILTER (transtype = (SELECT min(transtype) FROM trans_types))
    FROM stored_transactions
)
SELECT *, rows_before - rows_deleted AS rows_after FROM sizes
