WITH valid AS (
    SELECT DISTINCT * FROM trans_feed
    WHERE length(rtrim(transid, ' ')) <= 64 AND transstatus IS NOT NULL AND userid IS NOT NULL
      AND transactiontime IS NOT NULL AND appid IS NOT NULL AND abs(amount) < 9999999999.995::DOUBLE
      AND transtype IN (SELECT transtype FROM trans_types)
), unrivalled AS (
    SELECT * FROM valid QUALIFY count(*) OVER (PARTITION BY transid, batch_date) = 1
)
SELECT * FROM stored_transactions
UNION ALL
-- Going through text rounds the shortest decimal form and not the binary value.
SELECT transid, transstatus, userid, transactiontime, appid, transtype, amount::VARCHAR::DECIMAL(12, 2), pmcid,
       TIMESTAMP '2024-04-01'
FROM unrivalled
WHERE transid NOT IN (SELECT transid FROM stored_transactions)
QUALIFY row_number() OVER (PARTITION BY transid ORDER BY batch_date) = 1
