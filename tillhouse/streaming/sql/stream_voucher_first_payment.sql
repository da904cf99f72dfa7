WITH vouchers AS (
    SELECT DISTINCT vouchercode, userid, promotime FROM promo_feed
    WHERE vouchercode IS NOT NULL AND userid IS NOT NULL AND promotime IS NOT NULL
)
SELECT v.*, t.transid, t.transactiontime
FROM vouchers v
LEFT JOIN (SELECT * FROM trans_feed WHERE transid IS NOT NULL) t
       ON t.userid = v.userid AND t.transactiontime BETWEEN v.promotime AND v.promotime + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY v.vouchercode, v.userid, v.promotime ORDER BY t.transactiontime, t.transid) = 1
