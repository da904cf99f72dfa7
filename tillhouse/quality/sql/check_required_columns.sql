SELECT feed, batch_date, unnest(missing) AS column_name, row_key
FROM (
    SELECT 'users' AS feed, batch_date, userid::VARCHAR AS row_key,
           [IF(userid IS NULL, 'userid', NULL), IF(updatedtime IS NULL, 'updatedtime', NULL)] AS flags
    FROM user_feed
    UNION ALL
    SELECT 'promotions', batch_date, vouchercode,
           [IF(vouchercode IS NULL, 'vouchercode', NULL), IF(userid IS NULL, 'userid', NULL),
            IF(status IS NULL, 'status', NULL), IF(campaignid IS NULL, 'campaignid', NULL),
            IF(promotime IS NULL, 'promotime', NULL)]
    FROM promo_feed
    UNION ALL
    SELECT 'transactions', batch_date, transid,
           [IF(transid IS NULL, 'transid', NULL), IF(transstatus IS NULL, 'transstatus', NULL),
            IF(userid IS NULL, 'userid', NULL), IF(transactiontime IS NULL, 'transactiontime', NULL),
            IF(appid IS NULL, 'appid', NULL), IF(transtype IS NULL, 'transtype', NULL),
            IF(amount IS NULL, 'amount', NULL)]
    FROM trans_feed
), LATERAL (SELECT [name FOR name IN flags IF name IS NOT NULL] AS missing)
