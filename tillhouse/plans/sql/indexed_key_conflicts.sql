WITH surviving AS (
    SELECT vouchercode,
           translate(trim(vouchercode, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS normal_form
    FROM stored_promotions
    WHERE campaignid NOT IN (SELECT campaignid FROM campaigns WHERE expiredate < TIMESTAMP '2023-11-01')
), tidied AS (
    SELECT IF(count(*) OVER (PARTITION BY normal_form) = 1, normal_form, vouchercode) AS vouchercode FROM surviving
), compared AS (
    SELECT DISTINCT vouchercode,
           vouchercode IN (SELECT vouchercode FROM stored_promotions) AS held_before,
           vouchercode IN (SELECT vouchercode FROM tidied) AS held_after
    FROM promo_feed
)
SELECT * FROM compared WHERE held_before OR held_after
