WITH checked AS (
    SELECT *, coalesce(
        length(rtrim(transid, ' ')) <= 64 AND transstatus IS NOT NULL AND userid IS NOT NULL
        AND transactiontime IS NOT NULL AND appid IS NOT NULL AND abs(amount) < 9999999999.995::DOUBLE
        AND transtype IN (SELECT transtype FROM trans_types), false) AS valid
    FROM trans_feed
), suspect AS (
    SELECT batch_date, count(*) AS rows_read, count(*) FILTER (valid) AS rows_valid FROM checked
    GROUP BY ALL HAVING 100 * (rows_read - rows_valid) >= 2 * rows_read
), unrivalled AS (
    SELECT * FROM (SELECT DISTINCT * FROM checked WHERE valid) ANTI JOIN stored_transactions USING (transid)
    QUALIFY count(*) OVER (PARTITION BY transid, batch_date) = 1
), filed AS (
    SELECT batch_date, transid, userid, amount::VARCHAR::DECIMAL(12, 2) AS amount FROM unrivalled
    QUALIFY row_number() OVER (PARTITION BY transid ORDER BY batch_date) = 1
    UNION ALL
    SELECT modifieddate::DATE, transid, userid, amount FROM stored_transactions
)
SELECT batch_date, transid, userid, amount, rows_read, rows_valid FROM filed JOIN suspect USING (batch_date)
