SELECT date_trunc('hour', transactiontime) AS hour_start, transtype, count(*) AS transaction_count,
       sum(amount::VARCHAR::DECIMAL(12, 2)) AS total_amount
FROM (SELECT DISTINCT * EXCLUDE batch_date FROM trans_feed
      WHERE transactiontime IS NOT NULL AND abs(amount) < 9999999999.995::DOUBLE)
GROUP BY ALL
