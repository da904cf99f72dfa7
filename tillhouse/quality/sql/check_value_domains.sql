WITH texts AS (
    SELECT 'promotions' AS feed, batch_date, 'vouchercode' AS column_name, vouchercode AS row_key,
           length(rtrim(vouchercode, ' ')) AS text_length, 64 AS allowed
    FROM promo_feed
    UNION ALL
    SELECT 'promotions', batch_date, 'status', vouchercode, length(rtrim(status, ' ')), 32 FROM promo_feed
    UNION ALL
    SELECT 'transactions', batch_date, 'transid', transid, length(rtrim(transid, ' ')), 64 FROM trans_feed
)
SELECT feed, batch_date, column_name, 'too_long' AS rule_name, row_key, text_length
FROM texts
WHERE text_length > allowed
UNION ALL
SELECT 'transactions', batch_date, 'amount', IF(isfinite(amount), 'overflow', 'not_finite'), transid, NULL
FROM trans_feed
WHERE NOT isfinite(amount) OR abs(amount) >= 9999999999.995::DOUBLE
