WITH expired AS (
    SELECT campaignid FROM campaigns WHERE expiredate < TIMESTAMP '2023-11-01'
), vouchers AS (
    SELECT vouchercode, campaignid FROM stored_promotions JOIN expired USING (campaignid)
)
SELECT 'campaigns' AS table_name, campaignid::VARCHAR AS row_key, campaignid FROM expired
UNION ALL
SELECT 'stored_promotions', vouchercode, campaignid FROM vouchers
UNION ALL
SELECT 'stored_users', userid::VARCHAR, campaignid FROM stored_users JOIN vouchers USING (vouchercode)
