WITH everyone AS (
    SELECT userid FROM stored_users UNION SELECT userid FROM stored_promotions UNION SELECT userid FROM stored_transactions
), spending AS (
    SELECT userid, count(*) AS transaction_count, sum(amount) AS total_amount,
           count(DISTINCT transactiontime::DATE) AS active_days,
           min(transactiontime) AS first_time, max(transactiontime) AS last_time
    FROM stored_transactions GROUP BY userid
), favourites AS (
    SELECT userid, appid FROM stored_transactions GROUP BY userid, appid
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY count(*) DESC, appid) = 1
), vouchers AS (
    SELECT userid, count(*) AS voucher_count, count(DISTINCT campaignid) AS campaign_count
    FROM stored_promotions GROUP BY userid
)
SELECT userid, u.updatedtime IS NOT NULL AS has_profile, u.profilelevel,
       coalesce(transaction_count, 0) AS transaction_count, coalesce(total_amount, 0)::DECIMAL(38, 2) AS total_amount,
       coalesce(active_days, 0) AS active_days, first_time, last_time, f.appid AS top_appid,
       coalesce(voucher_count, 0) AS voucher_count, coalesce(campaign_count, 0) AS campaign_count
FROM everyone
LEFT JOIN stored_users u USING (userid)
LEFT JOIN spending USING (userid)
LEFT JOIN favourites f USING (userid)
LEFT JOIN vouchers USING (userid)
