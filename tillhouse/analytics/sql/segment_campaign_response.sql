WITH segments AS (
    SELECT userid,
           concat(1 + 5 * (rank() OVER (ORDER BY max(transactiontime::DATE)) - 1) // count(*) OVER (),
                  1 + 5 * (rank() OVER (ORDER BY count(*)) - 1) // count(*) OVER (),
                  1 + 5 * (rank() OVER (ORDER BY sum(amount)) - 1) // count(*) OVER ()) AS segment
    FROM stored_transactions
    GROUP BY userid
)
SELECT campaignid, segment, count(DISTINCT userid) AS reached_users,
       count(DISTINCT userid) FILTER (regexp_full_match(status, ' *[Uu][Ss][Ee][Dd] *')) AS responding_users,
       responding_users / reached_users AS response_rate
FROM stored_promotions LEFT JOIN segments USING (userid)
GROUP BY campaignid, segment
