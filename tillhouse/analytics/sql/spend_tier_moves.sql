WITH spends AS (
    SELECT userid, date_trunc('month', transactiontime)::DATE AS month_start, sum(amount) AS spend
    FROM stored_transactions GROUP BY ALL
), tiers AS (
    SELECT userid, month_start,
           1 + 5 * (rank() OVER (PARTITION BY month_start ORDER BY spend) - 1)
               // count(*) OVER (PARTITION BY month_start) AS tier
    FROM spends
), earlier AS (
    SELECT userid, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, tier FROM tiers
)
SELECT month_start, coalesce(earlier.tier, 0)::INT AS from_tier, coalesce(tiers.tier, 0)::INT AS to_tier,
       count(*) AS user_count
FROM tiers FULL JOIN earlier USING (userid, month_start)
WHERE month_start > (SELECT min(month_start) FROM spends) AND month_start <= (SELECT max(month_start) FROM spends)
GROUP BY ALL
