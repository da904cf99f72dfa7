WITH deliveries AS (
    SELECT 'users' AS feed, batch_date, userid::VARCHAR AS row_key,
           userid IN (SELECT userid FROM stored_users) AS in_warehouse
    FROM user_feed
    UNION ALL
    SELECT 'promotions', batch_date, vouchercode, vouchercode IN (SELECT vouchercode FROM stored_promotions)
    FROM promo_feed
    UNION ALL
    SELECT 'transactions', batch_date, transid, transid IN (SELECT transid FROM stored_transactions) FROM trans_feed
)
SELECT feed, batch_date, row_key, in_warehouse,
       nullif(min(batch_date) OVER (PARTITION BY feed, row_key), batch_date) AS first_batch, count(*) AS row_count
FROM deliveries
WHERE row_key IS NOT NULL
GROUP BY feed, batch_date, row_key, in_warehouse
QUALIFY in_warehouse OR first_batch IS NOT NULL
