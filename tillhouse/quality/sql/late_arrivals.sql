WITH lags AS (
    SELECT 'users' AS feed, batch_date, batch_date - updatedtime::DATE AS lag FROM user_feed
    UNION ALL SELECT 'promotions', batch_date, batch_date - promotime::DATE FROM promo_feed
    UNION ALL SELECT 'transactions', batch_date, batch_date - transactiontime::DATE FROM trans_feed
)
SELECT feed, batch_date, count(*) AS row_count, count(*) FILTER (lag = 0) AS on_day,
       count(*) FILTER (lag > 0) AS late_rows, count(*) FILTER (lag < 0) AS early_rows,
       count(*) FILTER (lag IS NULL) AS undated_rows, min(lag) AS min_lag, max(lag) AS max_lag,
       list(lag ORDER BY lag NULLS LAST)[(95 * count(lag) + 99) // 100] AS p95_lag
FROM lags
GROUP BY feed, batch_date
