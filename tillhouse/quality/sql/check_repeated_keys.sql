WITH records AS (
    SELECT 'users' AS feed, batch_date, userid::VARCHAR AS row_key, copies
    FROM (SELECT *, count(*) AS copies FROM user_feed GROUP BY ALL)
    UNION ALL
    SELECT 'promotions', batch_date, vouchercode, copies FROM (SELECT *, count(*) AS copies FROM promo_feed GROUP BY ALL)
    UNION ALL
    SELECT 'transactions', batch_date, transid, copies FROM (SELECT *, count(*) AS copies FROM trans_feed GROUP BY ALL)
)
SELECT feed, batch_date, row_key, sum(copies)::BIGINT AS row_count, count(*) AS variants
FROM records
WHERE row_key IS NOT NULL
GROUP BY ALL
HAVING sum(copies) > 1
