WITH users AS (
    SELECT userid, updatedtime FROM stored_users
    UNION ALL
    SELECT userid, updatedtime FROM user_feed
    WHERE userid IS NOT NULL AND updatedtime IS NOT NULL AND gender IN (SELECT gender FROM gender_codes)
      AND (profilelevel IS NULL OR profilelevel IN (SELECT profilelevel FROM profile_levels))
), valid AS (
    SELECT 'promotions' AS table_name, vouchercode AS row_key, batch_date, promotime AS event_time, NULL AS amount
    FROM (SELECT DISTINCT * FROM promo_feed) ANTI JOIN stored_promotions USING (vouchercode)
    WHERE length(rtrim(vouchercode, ' ')) <= 64 AND length(rtrim(status, ' ')) <= 32 AND userid IS NOT NULL
      AND promotime IS NOT NULL AND campaignid IN (SELECT campaignid FROM campaigns)
    UNION ALL
    SELECT 'transactions', transid, batch_date, transactiontime, amount
    FROM (SELECT DISTINCT * FROM trans_feed) ANTI JOIN stored_transactions USING (transid)
    WHERE length(rtrim(transid, ' ')) <= 64 AND transstatus IS NOT NULL AND userid IS NOT NULL
      AND transactiontime IS NOT NULL AND appid IS NOT NULL AND abs(amount) < 9999999999.995::DOUBLE
      AND transtype IN (SELECT transtype FROM trans_types)
), unrivalled AS (
    SELECT * FROM valid QUALIFY count(*) OVER (PARTITION BY table_name, row_key, batch_date) = 1
), seen(table_name, batch_date, event_time, amount) AS (
    SELECT table_name, batch_date, event_time, amount::VARCHAR::DECIMAL(12, 2) FROM unrivalled
    QUALIFY row_number() OVER (PARTITION BY table_name, row_key ORDER BY batch_date) = 1
    UNION ALL SELECT 'transactions', modifieddate::DATE, transactiontime, amount FROM stored_transactions
    UNION ALL SELECT 'promotions', modifieddate::DATE, promotime, NULL FROM stored_promotions
    UNION ALL SELECT 'users', NULL, max(updatedtime), NULL FROM users GROUP BY userid
    UNION ALL SELECT 'campaign', NULL, expiredate, NULL FROM campaigns
    UNION ALL SELECT 'merchants', NULL, NULL, NULL FROM merchants
    UNION ALL SELECT 'profile', NULL, NULL, NULL FROM profile_levels
    UNION ALL SELECT 'type', NULL, NULL, NULL FROM trans_types
)
SELECT table_name, batch_date, count(*) AS row_count, max(event_time) AS latest_time, sum(amount) AS total_amount
FROM seen
GROUP BY ALL
