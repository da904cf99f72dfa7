SELECT transid, userid, transactiontime, count(*) OVER recent AS count_24h, sum(amount) OVER recent AS amount_24h,
       max(transactiontime) OVER earlier AS previous_time
FROM stored_transactions
WINDOW recent AS (PARTITION BY userid ORDER BY epoch_us(transactiontime)
                  RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW),
       earlier AS (PARTITION BY userid ORDER BY epoch_us(transactiontime)
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
