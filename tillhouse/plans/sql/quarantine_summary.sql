WITH checked AS (
    SELECT 'users' AS feed, batch_date, copies, NULL AS row_key, false AS stored,
           CASE WHEN userid IS NULL OR updatedtime IS NULL THEN 'null_required'
                WHEN profilelevel IS NOT NULL AND profilelevel NOT IN (SELECT profilelevel FROM profile_levels)
                    THEN 'unknown_level'
                WHEN gender IS NULL OR gender NOT IN (SELECT gender FROM gender_codes) THEN 'unknown_gender' END AS fault
    FROM (SELECT *, count(*) AS copies FROM user_feed GROUP BY ALL)
    UNION ALL
    SELECT 'promotions', batch_date, copies, vouchercode, vouchercode IN (SELECT vouchercode FROM stored_promotions),
           CASE WHEN vouchercode IS NULL OR userid IS NULL OR status IS NULL OR campaignid IS NULL
                     OR promotime IS NULL THEN 'null_required'
                WHEN length(rtrim(vouchercode, ' ')) > 64 OR length(rtrim(status, ' ')) > 32 THEN 'too_long'
                WHEN campaignid NOT IN (SELECT campaignid FROM campaigns) THEN 'unknown_campaign' END
    FROM (SELECT *, count(*) AS copies FROM promo_feed GROUP BY ALL)
    UNION ALL
    SELECT 'transactions', batch_date, copies, transid, transid IN (SELECT transid FROM stored_transactions),
           CASE WHEN transid IS NULL OR transstatus IS NULL OR userid IS NULL OR transactiontime IS NULL
                     OR appid IS NULL OR transtype IS NULL OR amount IS NULL THEN 'null_required'
                WHEN length(rtrim(transid, ' ')) > 64 THEN 'too_long'
                WHEN NOT abs(amount) < 9999999999.995::DOUBLE THEN 'bad_amount'
                WHEN transtype NOT IN (SELECT transtype FROM trans_types) THEN 'unknown_type' END
    FROM (SELECT *, count(*) AS copies FROM trans_feed GROUP BY ALL)
), rivalled AS (
    SELECT *, count(row_key) FILTER (fault IS NULL) OVER (PARTITION BY feed, row_key, batch_date) AS variants
    FROM checked
), judged AS (
    SELECT *, CASE WHEN fault IS NOT NULL THEN fault
                   WHEN stored OR batch_date > min(batch_date) FILTER (variants = 1) OVER (PARTITION BY feed, row_key)
                       THEN 'already_stored'
                   WHEN variants > 1 THEN 'key_clash' END AS reason
    FROM rivalled
)
SELECT feed, batch_date, reason, count(*) AS record_count, sum(copies)::BIGINT AS row_count
FROM judged
WHERE reason IS NOT NULL
GROUP BY ALL
