SELECT t.transactiontime::DATE AS trans_date, m.appid, t.transtype, m.appname, count(*) AS transaction_count,
       count(DISTINCT t.userid) AS user_count, sum(t.amount) AS total_amount, max(t.amount) AS max_amount
FROM stored_transactions t
LEFT JOIN merchants m ON m.appid = t.appid
GROUP BY ALL
