WITH batches AS (
    SELECT 'users' AS feed, batch_date, count(*) AS row_count FROM user_feed GROUP BY ALL
    UNION ALL SELECT 'promotions', batch_date, count(*) FROM promo_feed GROUP BY ALL
    UNION ALL SELECT 'transactions', batch_date, count(*) FROM trans_feed GROUP BY ALL
), compared AS (
    SELECT *, batch_date - lag(batch_date) OVER w AS days_since,
           CASE WHEN count(*) OVER recent = 7 THEN (median(row_count) OVER recent)::BIGINT END AS baseline
    FROM batches
    WINDOW w AS (PARTITION BY feed ORDER BY batch_date),
           recent AS (PARTITION BY feed ORDER BY batch_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN 2 * row_count > 3 * baseline THEN 'high' WHEN 3 * row_count < 2 * baseline THEN 'low' END AS alert
FROM compared
