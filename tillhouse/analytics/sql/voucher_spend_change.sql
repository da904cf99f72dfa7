SELECT p.vouchercode, p.userid, p.campaignid,
       count(*) FILTER (t.transactiontime < p.promotime) AS count_before,
       coalesce(sum(t.amount) FILTER (t.transactiontime < p.promotime), 0)::DECIMAL(38, 2) AS amount_before,
       count(*) FILTER (t.transactiontime >= p.promotime) AS count_after,
       coalesce(sum(t.amount) FILTER (t.transactiontime >= p.promotime), 0)::DECIMAL(38, 2) AS amount_after
FROM stored_promotions p
LEFT JOIN stored_transactions t
       ON t.userid = p.userid
      AND t.transactiontime >= p.promotime - INTERVAL 168 HOUR AND t.transactiontime < p.promotime + INTERVAL 168 HOUR
WHERE regexp_full_match(p.status, ' *[Uu][Ss][Ee][Dd] *')
GROUP BY ALL
