WITH weeks AS (
    SELECT DISTINCT userid, date_trunc('week', transactiontime)::DATE AS week FROM stored_transactions
), members AS (
    SELECT userid, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks GROUP BY userid
)
SELECT cohort_week, (week - cohort_week) // 7 AS week_no, cohort_size, count(*) AS active_users,
       count(*) / cohort_size AS retention
FROM weeks JOIN members USING (userid)
GROUP BY cohort_week, week, cohort_size
