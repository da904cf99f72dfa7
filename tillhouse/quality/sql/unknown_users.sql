WITH activity AS (
    SELECT userid, vouchercode, NULL::VARCHAR AS transid, promotime AS seen FROM promo_feed
    UNION ALL SELECT userid, vouchercode, NULL, promotime FROM stored_promotions
    UNION ALL SELECT userid, NULL, transid, transactiontime FROM trans_feed
    UNION ALL SELECT userid, NULL, transid, transactiontime FROM stored_transactions
)
SELECT userid, count(DISTINCT vouchercode) AS voucher_count, count(DISTINCT transid) AS transaction_count,
       min(seen) AS first_seen, max(seen) AS last_seen
FROM activity ANTI JOIN stored_users USING (userid) ANTI JOIN user_feed USING (userid)
WHERE userid IS NOT NULL
GROUP BY userid
