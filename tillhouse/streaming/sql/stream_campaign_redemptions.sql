WITH uses AS (
    SELECT campaignid, vouchercode, expiredate, min(promotime) AS promotime
    FROM promo_feed JOIN campaigns USING (campaignid)
    WHERE vouchercode IS NOT NULL AND promotime IS NOT NULL AND regexp_full_match(status, ' *[Uu][Ss][Ee][Dd] *')
    GROUP BY ALL
), days AS (
    SELECT campaignid, promotime::DATE AS use_date, count(*) AS used_count,
           count(*) FILTER (promotime > expiredate) AS late_count
    FROM uses GROUP BY ALL
)
SELECT *, (sum(used_count) OVER (PARTITION BY campaignid ORDER BY use_date))::BIGINT AS running_count FROM days
