SELECT 'user_feed' AS table_name, 'profilelevel' AS column_name, batch_date, userid::VARCHAR AS row_key,
       profilelevel::VARCHAR AS missing_value
FROM user_feed ANTI JOIN profile_levels USING (profilelevel)
WHERE profilelevel IS NOT NULL
UNION ALL
SELECT 'promo_feed', 'campaignid', batch_date, vouchercode, campaignid::VARCHAR
FROM promo_feed ANTI JOIN campaigns USING (campaignid)
WHERE campaignid IS NOT NULL
UNION ALL
SELECT 'trans_feed', 'transtype', batch_date, transid, transtype::VARCHAR
FROM trans_feed ANTI JOIN trans_types USING (transtype)
WHERE transtype IS NOT NULL
UNION ALL
SELECT 'stored_users', 'vouchercode', NULL, userid::VARCHAR, vouchercode
FROM stored_users ANTI JOIN stored_promotions USING (vouchercode)
WHERE vouchercode IS NOT NULL
