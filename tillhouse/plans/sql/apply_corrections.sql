WITH valid AS (
    SELECT DISTINCT * FROM trans_feed
    WHERE length(rtrim(transid, ' ')) <= 64 AND transstatus IS NOT NULL AND userid IS NOT NULL
      AND transactiontime IS NOT NULL AND appid IS NOT NULL AND abs(amount) < 9999999999.995::DOUBLE
      AND transtype IN (SELECT transtype FROM trans_types)
), states AS (
    SELECT transid, transstatus, userid, transactiontime, appid, transtype, amount, pmcid, NULL::DATE AS valid_from
    FROM stored_transactions
    UNION ALL
    SELECT transid, transstatus, userid, transactiontime, appid, transtype, amount::VARCHAR::DECIMAL(12, 2), pmcid, batch_date
    FROM valid QUALIFY count(*) OVER (PARTITION BY transid, batch_date) = 1
), changes AS (
    SELECT * FROM states
    QUALIFY (transstatus, userid, transactiontime, appid, transtype, amount, pmcid) IS DISTINCT FROM
        lag((transstatus, userid, transactiontime, appid, transtype, amount, pmcid))
        OVER (PARTITION BY transid ORDER BY valid_from NULLS FIRST)
)
SELECT transid, row_number() OVER in_order AS version_no, * EXCLUDE transid, lead(valid_from) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY transid ORDER BY valid_from NULLS FIRST)
