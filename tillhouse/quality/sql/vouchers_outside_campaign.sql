WITH periods AS (
    SELECT campaignid, expiredate,
           CASE WHEN micros >= epoch_us(TIMESTAMP '0001-01-01') AND micros < epoch_us(TIMESTAMP '10000-01-01')
                THEN make_timestamp(micros::BIGINT) END AS startdate
    FROM (SELECT *, epoch_us(expiredate) - expiretime::HUGEINT * 1000000 AS micros FROM campaigns)
)
SELECT vouchercode, userid, campaignid, promotime, batch_date, startdate, expiredate,
       IF(promotime > expiredate, 'after_expiry', 'before_start') AS timing,
       (abs(epoch_us(promotime) - epoch_us(IF(promotime > expiredate, expiredate, startdate)))::DECIMAL(30, 0)
        * 0.000001)::DECIMAL(18, 6) AS seconds_outside
FROM promo_feed JOIN periods USING (campaignid)
WHERE promotime > expiredate OR promotime < startdate
