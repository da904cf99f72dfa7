WITH spends AS (
    SELECT appid, date_trunc('month', transactiontime)::DATE AS month_start, appname, userid,
           sum(amount) AS total_amount, count(*) AS transaction_count
    FROM stored_transactions JOIN merchants USING (appid)
    GROUP BY ALL
)
SELECT appid, month_start,
       row_number() OVER (PARTITION BY appid, month_start ORDER BY total_amount DESC, userid) AS place,
       appname, userid, total_amount, transaction_count
FROM spends
QUALIFY place <= 10
