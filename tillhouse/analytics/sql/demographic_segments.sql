WITH users AS (
    SELECT CASE WHEN birthdate <= DATE '2024-01-01'
                THEN (2024 - year(birthdate) - (dayofyear(birthdate) > 1)::INT) // 10 * 10 END::INT AS age_band,
           gender, profilelevel, t.transactions, t.amount
    FROM stored_users
    LEFT JOIN (SELECT userid, count(*) AS transactions, sum(amount) AS amount
               FROM stored_transactions GROUP BY userid) t USING (userid)
)
SELECT IF(grouping(age_band) = 0, 'A', '-') || IF(grouping(gender) = 0, 'G', '-')
           || IF(grouping(profilelevel) = 0, 'P', '-') AS grouped_by,
       age_band, gender, profilelevel, count(*) AS user_count, count(transactions) AS active_users,
       coalesce(sum(transactions), 0)::BIGINT AS transaction_count,
       coalesce(sum(amount), 0)::DECIMAL(38, 2) AS total_amount
FROM users
GROUP BY CUBE (age_band, gender, profilelevel)
HAVING count(*) > 0
