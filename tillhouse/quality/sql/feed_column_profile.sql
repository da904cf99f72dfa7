WITH cells AS (
    SELECT 'users' AS feed, * FROM (SELECT batch_date, COLUMNS(* EXCLUDE batch_date)::VARCHAR FROM user_feed)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE batch_date)))
    UNION ALL
    SELECT 'promotions', * FROM (SELECT batch_date, COLUMNS(* EXCLUDE batch_date)::VARCHAR FROM promo_feed)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE batch_date)))
    UNION ALL
    SELECT 'transactions', * FROM (
        SELECT batch_date, COLUMNS(* EXCLUDE (batch_date, amount))::VARCHAR,
               CASE WHEN amount = 0 THEN '0' WHEN isnan(amount) THEN 'nan' ELSE amount::VARCHAR END AS amount
        FROM trans_feed)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE batch_date)))
), frequencies AS (
    SELECT feed, batch_date, column_name, cell, count(*) AS n FROM cells GROUP BY ALL
)
SELECT feed, batch_date, column_name, sum(n)::BIGINT AS row_count,
       coalesce(max(n) FILTER (cell IS NULL), 0) AS null_count, count(cell) AS distinct_count,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM frequencies
GROUP BY ALL
