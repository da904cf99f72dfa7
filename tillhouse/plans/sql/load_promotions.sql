WITH valid AS (
    SELECT DISTINCT * FROM promo_feed
    WHERE length(rtrim(vouchercode, ' ')) <= 64 AND length(rtrim(status, ' ')) <= 32 AND userid IS NOT NULL
      AND promotime IS NOT NULL AND campaignid IN (SELECT campaignid FROM campaigns)
), unrivalled AS (
    SELECT * FROM valid QUALIFY count(*) OVER (PARTITION BY vouchercode, batch_date) = 1
)
SELECT * FROM stored_promotions
UNION ALL
SELECT vouchercode, userid, status, campaignid, promotime, TIMESTAMP '2024-04-01'
FROM unrivalled
WHERE vouchercode NOT IN (SELECT vouchercode FROM stored_promotions)
QUALIFY row_number() OVER (PARTITION BY vouchercode ORDER BY batch_date) = 1
