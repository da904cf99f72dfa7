WITH firsts AS (
    SELECT * FROM trans_feed
    WHERE length(rtrim(transid, ' ')) <= 64 AND transstatus IS NOT NULL AND userid IS NOT NULL
      AND transactiontime IS NOT NULL AND appid IS NOT NULL AND abs(amount) < 9999999999.995::DOUBLE
      AND transtype IN (SELECT transtype FROM trans_types)
      AND transid NOT IN (SELECT transid FROM stored_transactions)
    QUALIFY row_number() OVER (
        PARTITION BY transid
        ORDER BY batch_date, transactiontime, transstatus, amount, userid, appid, transtype, pmcid NULLS LAST
    ) = 1
)
SELECT * REPLACE (amount::VARCHAR::DECIMAL(12, 2) AS amount) FROM firsts
