WITH offers AS (
    SELECT userid, vouchercode FROM stored_promotions p
    WHERE NOT EXISTS (FROM stored_users u WHERE u.vouchercode = p.vouchercode)
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY promotime DESC, vouchercode) = 1
)
SELECT u.userid, coalesce(u.vouchercode, o.vouchercode) AS vouchercode,
       u.vouchercode IS NULL AND o.vouchercode IS NOT NULL AS linked
FROM stored_users u
LEFT JOIN offers o ON o.userid = u.userid
