WITH vouchers AS (
    SELECT *, regexp_full_match(status, ' *[Uu][Ss][Ee][Dd] *') AS used
    FROM stored_promotions SEMI JOIN campaigns USING (campaignid)
), firsts AS (
    SELECT campaignid FROM vouchers WHERE used
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY promotime, campaignid) = 1
)
SELECT c.campaignid, count(v.vouchercode) AS voucher_count, count(*) FILTER (used) AS used_count,
       count(DISTINCT userid) FILTER (used) AS user_count,
       count(*) FILTER (used AND promotime > expiredate) AS late_count,
       (SELECT count(*) FROM firsts f WHERE f.campaignid = c.campaignid) AS first_time_users,
       min(promotime) FILTER (used) AS first_use, max(promotime) FILTER (used) AS last_use
FROM campaigns c
LEFT JOIN vouchers v ON v.campaignid = c.campaignid
GROUP BY c.campaignid
